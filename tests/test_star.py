"""Natural-key star, quality reports and the gated export job."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from curbside.operators import star
from curbside.operators.cleaning import clean_requests
from curbside.sources.export import latest_run, new_run
from curbside.sources.tables import INPUT_ORDER, RAW_COLUMNS, read_requests_table


def raw_frame(spark, rows, with_order=True):
    """Raw export rows made up for the test, with an explicit input order."""
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", pos long")
    if with_order:
        df = df.withColumn(INPUT_ORDER, F.struct(F.lit("f").alias("file"), F.col("pos").alias("row")))
    return df.drop("pos")


def blank(pos, **values):
    return tuple(values.get(c) for c in RAW_COLUMNS) + (pos,)


def test_dim_location_keeps_first_row_whole(spark):
    rows = [
        blank(2, service_request_number="b", location="1 Main St", zip_code="99101"),
        blank(1, service_request_number="a", location="1 MAIN ST.", zip_code=None, police_precinct="EAST"),
        blank(3, service_request_number="c", location="2 Oak", latitude="45.1", longitude="-121.2", zip_code="99102"),
    ]
    clean = clean_requests(raw_frame(spark, rows).repartition(3))
    dims = {r["location_key"]: r.asDict() for r in star.dim_location(clean).collect()}
    assert set(dims) == {"1 MAIN ST", "45.1,-121.2"}
    assert dims["1 MAIN ST"]["zip_code"] is None and dims["1 MAIN ST"]["police_precinct"] == "EAST"
    assert dims["1 MAIN ST"]["location"] == "1 MAIN ST."


def test_dim_location_matches_first_stored_row(spark, data_root):
    data_dir = f"{data_root}/odd"
    clean = clean_requests(read_requests_table(spark, data_dir, with_order=True))
    got = {r["location_key"]: r.asDict() for r in star.dim_location(clean).collect()}
    keyed = star.with_keys(clean).select("location_key", *star.LOCATION_COLUMNS, F.col(f"{INPUT_ORDER}.row").alias("row"))
    expected = {}
    for r in sorted(keyed.collect(), key=lambda r: r["row"]):
        expected.setdefault(r["location_key"], {k: r[k] for k in ("location_key", *star.LOCATION_COLUMNS)})
    assert len(got) == len(expected)
    assert all(got[k] == expected[k] for k in expected)
    assert pq.ParquetFile(f"{data_dir}/dumping_requests.parquet").metadata.num_rows == keyed.count()


def test_dim_date_weekday_and_iso_week(spark):
    fact = spark.createDataFrame([(dt.date(2021, 1, 1),), (None,), (dt.date(2021, 1, 1),)], "created_date date")
    rows = star.dim_date(fact).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["Year"], r["WeekOfYear"], r["DayOfWeekNumber"], r["DayOfWeekName"], r["MonthName"]) == (
        2021,
        53,
        4,
        "Friday",
        "January",
    )


def test_a_failed_run_leaves_the_latest_one(spark, scratch_dir):
    with new_run(spark, scratch_dir) as complete:
        spark.range(3).write.parquet(f"{complete}/numbers")
    with pytest.raises(ValueError), new_run(spark, scratch_dir):
        raise ValueError("stopped")
    assert latest_run(spark, scratch_dir) == complete
