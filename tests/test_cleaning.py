"""Cleaning rules, natural keys and their edge cases."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbside.functions.keys import category_key, geo_key, location_key
from curbside.functions.parse import extract_zip, finite_double, parse_created_ts, whole_number
from curbside.functions.text import normalize_address, std_text, upper_key
from curbside.operators.cleaning import CLEAN_COLUMNS, clean_requests
from curbside.sources.tables import RAW_COLUMNS


def one_column(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_std_text(spark):
    got = one_column(spark, [" a ", " None ", "nan", "  ", "NONE", None, "　b\t"], std_text)
    assert got == ["a", None, None, None, "NONE", None, "b"]


def test_upper_key(spark):
    assert one_column(spark, [" alley ", "nan", ""], upper_key) == ["ALLEY", "NAN", None]


def test_parse_created_ts(spark):
    got = one_column(
        spark, ["7/7/2017 0:03", "2/30/2020 1:00", "junk", "12/31/2021 23:59", "1/1/2021 24:00", " 1/1/2021 1:00"], parse_created_ts
    )
    assert got == [dt.datetime(2017, 7, 7, 0, 3), None, None, dt.datetime(2021, 12, 31, 23, 59), None, None]


def test_extract_zip(spark):
    assert one_column(spark, ["98103-1234", "98103.0", "981", "1234567", None], extract_zip) == [
        "98103",
        "98103",
        None,
        "12345",
        None,
    ]


def test_whole_number(spark):
    assert one_column(spark, ["3", "3.0", "x", " 4 ", "3.5", "D4", "1d", "inf"], whole_number) == [
        3,
        3,
        None,
        4,
        None,
        None,
        None,
        None,
    ]


def test_finite_double(spark):
    assert one_column(spark, ["45.5", " -121.7 ", "NaN", "inf", "1d", "45.5.1", "bad"], finite_double) == [
        45.5,
        -121.7,
        None,
        None,
        None,
        None,
        None,
    ]


def test_normalize_address(spark):
    got = one_column(spark, ["12 Oak St., #4", "A & B", "A\tB", "!!!", "café  x"], normalize_address)
    assert got == ["12 OAK ST 4", "A B", "AB", None, "CAF X"]


def test_geo_key(spark):
    df = spark.createDataFrame(
        [(47.70498, -122.35054), (47.0, -122.0), (None, -122.0), (0.0005, 45.00001)], "lat double, lon double"
    )
    got = [r[0] for r in df.select(geo_key(F.col("lat"), F.col("lon"))).collect()]
    assert got == ["47.705,-122.3505", "47.0,-122.0", None, "0.0005,45.0"]


def test_location_and_category_key(spark):
    df = spark.createDataFrame(
        [("Unknown", None, None, "Alley", "Litter"), ("1 Main St", 47.1, -122.2, "ALLEY", None)],
        "location string, lat double, lon double, vl string, dd string",
    )
    got = df.select(
        location_key(F.col("location"), F.col("lat"), F.col("lon")), category_key(F.col("vl"), F.col("dd"))
    ).collect()
    assert [tuple(r) for r in got] == [("UNKNOWN", "ALLEY|LITTER"), ("47.1,-122.2", None)]


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))


def blank(**values):
    return tuple(values.get(c) for c in RAW_COLUMNS)


def test_clean_requests_edge_rows(spark):
    # Made-up export rows exercising null tokens, null island and fills.
    rows = [
        blank(service_request_number="21-1", created_date="1/2/2021 3:04", latitude="0", longitude="0",
              zip_code="N/A", council_district="3.0", status="Closed "),
        blank(service_request_number="21-2", created_date="NULL", latitude="0", longitude="-122.3",
              zip_code="99104-0311", council_district="x", police_precinct="None", location="  "),
        blank(service_request_number="21-2", created_date="NULL", latitude="0", longitude="-122.3",
              zip_code="99104-0311", council_district="x", police_precinct="None", location="  "),
    ]
    out = clean_requests(raw_frame(spark, rows)).orderBy("service_request_number").collect()
    assert len(out) == 3
    first = out[0].asDict()
    assert first["latitude"] is None and first["longitude"] is None
    assert first["zip_code"] is None and first["council_district"] == 3 and first["status"] == "Closed"
    assert first["created_ts"] == dt.datetime(2021, 1, 2, 3, 4) and first["weekday"] == "Saturday"
    second = out[1].asDict()
    assert second["latitude"] == 0.0 and second["longitude"] == -122.3
    assert second["zip_code"] == "99104" and second["council_district"] is None
    assert second["police_precinct"] == "Unknown" and second["location"] == "Unknown"
    assert second["created_ts"] is None and second["year"] is None
    assert list(out[0].asDict()) == list(CLEAN_COLUMNS)


def py_std_text(v):
    if v is None:
        return None
    s = v.strip()
    return None if s in ("None", "nan", "") else s


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab N\t　\xa0\x1cone")), max_size=8), min_size=1, max_size=20))
def test_std_text_matches_python_strip(spark, values):
    assert one_column(spark, values, std_text) == [py_std_text(v) for v in values]


def test_cleaning_keeps_rows_and_is_partition_independent(spark, data_root):
    from curbside.sources.tables import read_requests_table

    raw = read_requests_table(spark, f"{data_root}/odd")
    a = clean_requests(raw)
    b = clean_requests(raw.repartition(13))
    assert a.count() == raw.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_scan_matches_parquet(spark, data_root, scratch_dir):
    from curbside.sources.tables import read_raw_requests

    data_dir = f"{data_root}/odd"
    parquet = read_raw_requests(spark, f"{data_dir}/dumping_requests.parquet")
    # Export with portal-style headers, then read back as text.
    headers = {c: c.replace("_", " ").title() for c in parquet.columns}
    headers["violation_location"] = "Where is the Illegal Dumping Violation located?"
    headers["dump_description"] = "Choose a description of the Illegal Dumping"
    headers["latitude_longitude"] = "Latitude/Longitude"
    exported = parquet.select(*[F.col(c).alias(h) for c, h in headers.items()])
    exported.write.option("header", True).option("escape", '"').csv(f"{scratch_dir}/raw_csv")
    back = read_raw_requests(spark, f"{scratch_dir}/raw_csv", fmt="csv")
    assert back.columns == parquet.columns
    # CSV cannot tell an empty field from a missing one; cleaning treats both as null.
    a = clean_requests(parquet)
    b = clean_requests(back)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_drop_sparse_columns(spark):
    from curbside.operators.cleaning import drop_sparse_columns

    df = spark.createDataFrame([(1, None, "a"), (2, None, None), (3, 5, None), (4, None, "b")], "a int, b int, c string")
    assert drop_sparse_columns(df, threshold=0.6).columns == ["a", "c"]
    assert drop_sparse_columns(df.withColumnRenamed("c", "community_reporting_area")).columns == ["a", "b"]
