"""Lasting keys, the refreshed star and live totals, against batch-by-batch bookkeeping in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from curbside.operators import star_refresh as ops
from curbside.operators.cleaning import clean_requests
from curbside.operators.commits import latest_commit
from curbside.operators.spatial import impute_zip
from curbside.plans import common, refresh, reporting, streaming
from curbside.sources.tables import FEED_SCHEMA
from curbside.streaming import daily_totals
from curbside.streaming.feed_stream import read_committed

DIMENSIONS = {"dump_type": "dump_description", "dump_location": "violation_location", "status": "status", "request_source": "method_received"}


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def versions(spark, data_dir):
    """Prepared feed rows in order of arrival."""
    rows = ops.prepared_versions(common.feed(spark, data_dir), common.zones(spark, data_dir)).collect()
    return sorted(rows, key=lambda r: (r["version"]["batch_id"], r["version"]["feed_row_id"]))


@pytest.fixture(scope="module")
def exported(spark, data_dir):
    return impute_zip(common.cleaned(spark, data_dir), common.zones(spark, data_dir)).select(*ops.REQUEST_COLUMNS).collect()


def members_of(row):
    place = (row["zip"], row["council_district"], row["police_precinct"])
    return [("geography", place), *((d, (row[c],)) for d, c in DIMENSIONS.items())]


def nulls_first(values):
    return [(v is not None, v) for v in values]


def numbered(exported, versions):
    """Keys given out batch by batch: {(dimension, values): (key, first batch)}."""
    keys, sizes = {}, Counter()
    batches = [(None, exported)] + [(b, [v for v in versions if v["batch_id"] == b]) for b in sorted({v["batch_id"] for v in versions})]
    for batch, rows in batches:
        new = {m for r in rows for m in members_of(r)} - keys.keys()
        for dimension, values in sorted(new, key=lambda m: (m[0], nulls_first(m[1]))):
            sizes[dimension] += 1
            keys[dimension, values] = (sizes[dimension], batch)
    return keys


def test_keys_last(spark, data_dir, scratch_dir, exported, versions):
    want = {
        (d, "|".join("" if v is None else str(v) for v in values), key, batch) for (d, values), (key, batch) in numbered(exported, versions).items()
    }
    partly = refresh.refresh_keys(spark, data_dir, scratch_dir, batches_per_commit=700, max_commits=1).collect()
    assert {tuple(r) for r in partly} < want
    assert {tuple(r) for r in refresh.refresh_keys(spark, data_dir, scratch_dir, batches_per_commit=700).collect()} == want
    assert any(batch for *_, batch in want)


def current_requests(exported, versions):
    """Rows that count after all batches: winners of the feed, and export rows of all other requests."""
    winners = {}
    for v in versions:
        held = winners.get(v["service_request_number"])
        if held is None or v["version"] > held["version"]:
            winners[v["service_request_number"]] = v
    return [r for r in exported if r["service_request_number"] not in winners] + [v for v in winners.values() if not v["is_deleted"]]


def test_star_after_refresh(spark, data_dir, scratch_dir, exported, versions):
    keys = {m: key for m, (key, _) in numbered(exported, versions).items()}
    want = Counter()
    for r in current_requests(exported, versions):
        ts = r["created_ts"]
        own = [keys[m] for m in members_of(r)]
        want[r["service_request_number"], ts and ts.date(), *own, 1, ts and ts.hour] += 1
    refresh.refresh_star(spark, data_dir, scratch_dir, batches_per_commit=900, max_commits=1)
    state = refresh.refresh_star(spark, data_dir, scratch_dir, batches_per_commit=900)
    assert Counter(tuple(r) for r in ops.read_fact(spark, scratch_dir, state).collect()) == want
    assert refresh.refresh_star(spark, data_dir, scratch_dir) == state  # nothing left to apply
    first = reporting.reporting_fact(spark, data_dir).select("GeographyKey", "StatusKey").distinct().count()
    assert first > 10
    tables = {name: spark.read.parquet(f"{state['dimensions']}/{name}") for name in ops.dimension_tables(ops.read_keys(spark, state), common.category_map(spark, data_dir))}
    assert sum(t.count() for t in tables.values()) == len(keys)
    assert tables["Dim_DumpType"].where("DumpType = 'Furniture'").first()["ViolationType"] == "Bulk Items"


def version(fid, sid, batch, updated, created, deleted=False, zip_code="99101"):
    at = dt.datetime(2025, 1, 1) + dt.timedelta(days=updated)
    return (fid, sid, batch, at, at, "Open", deleted, created, "Phone", zip_code, None, None, "Alley", "Garbage")


def test_only_touched_years_are_written(spark, data_dir, scratch_dir):
    zones = common.zones(spark, data_dir)
    # Made-up requests: one per year from 2021 to 2025, and one without a date.
    rows = [version(i, f"r{i}", 0, 0, f"3/1/{2021 + i} 5:00" if i < 5 else None) for i in range(6)]
    start = ops.prepared_versions(spark.createDataFrame(rows, FEED_SCHEMA), zones)
    before = ops.first_load(spark, scratch_dir, start)
    assert set(before["years"]) == {"2021", "2022", "2023", "2024", "2025", "undated"}
    moved = spark.createDataFrame([version(10, "r1", 1, 9, "4/1/2023 6:00"), version(11, "r3", 1, 9, None, deleted=True)], FEED_SCHEMA)
    after = ops.apply_versions(spark, scratch_dir, before, ops.prepared_versions(moved, zones))
    assert {y for y in after["years"] if after["years"][y] != before["years"].get(y)} == {"2023", "withdrawn"}
    assert set(after["years"]) == {"2021", "2023", "2025", "undated", "withdrawn"}
    late = spark.createDataFrame([version(12, "r3", 2, 5, "4/1/2021 6:00"), version(13, "r1", 2, 5, "4/1/2021 6:00")], FEED_SCHEMA)
    assert ops.apply_versions(spark, scratch_dir, after, ops.prepared_versions(late, zones))["years"] == after["years"]
    two = ops.read_fact(spark, scratch_dir, after, years=[2021, 2023])
    assert sorted(r["ServiceRequestID"] for r in two.collect()) == ["r0", "r1", "r2"]
    read = ops.read_stored_fact(spark, scratch_dir, after).where(F.col("filing_year").isin("2021", "2023"))
    assert "PartitionFilters: [filing_year" in read._jdf.queryExecution().executedPlan().toString()
    opened = {r[0].split("filing_year=")[1].split("/")[0] for r in read.select("_metadata.file_path").distinct().collect()}
    assert opened == {"2021", "2023"}


def test_live_totals(spark, data_dir, exported, versions):
    want = Counter((r["created_ts"] and r["created_ts"].date(), r["zip"]) for r in current_requests(exported, versions))
    got = streaming.live_daily_totals(spark, data_dir).collect()
    assert {(r["day"], r["zip"]): r["requests"] for r in got} == dict(want) and len(got) == len(want)
    for r in got:
        same = [n for (day, code), n in want.items() if day and r["day"] and code == r["zip"] and day.year == r["day"].year and day <= r["day"]]
        assert r["ytd"] == (sum(same) if r["day"] else None)


def test_totals_follow_a_request(spark, data_dir, scratch_dir):
    zones = common.zones(spark, data_dir)
    # Made-up requests: one that the export lists twice, and one that the feed never names.
    listed = [("r1", "3/1/2024 5:00", "99101"), ("r1", "3/1/2024 5:00", "99101"), ("r2", "3/1/2024 6:00", "99101")]
    export = spark.createDataFrame(listed, "service_request_number string, created_date string, zip_code string")
    daily_totals.start_from_export(clean_requests(export), zones, scratch_dir)
    assert read_committed(spark, f"{scratch_dir}/export").count() == 3  # stored as listed, without a shuffle by request

    def after(epoch, *rows):
        daily_totals.move_requests(spark.createDataFrame(rows, FEED_SCHEMA), epoch, scratch_dir, zones)
        return {f"{r['day']:%m-%d}": r["requests"] for r in daily_totals.daily_totals(spark, scratch_dir).collect()}

    assert after(0, version(1, "r1", 1, 9, "4/1/2024 6:00")) == {"03-01": 1, "04-01": 1}
    assert after(1, version(2, "r1", 2, 10, None, deleted=True), version(3, "r3", 2, 10, "5/1/2024 7:00")) == {"03-01": 1, "05-01": 1}
    # A version older than the withdrawal changes nothing.
    assert after(2, version(4, "r1", 3, 5, "5/1/2024 6:00"), version(5, "r3", 3, 11, "6/1/2024 7:00")) == {"03-01": 1, "06-01": 1}


def test_commit_records(spark, scratch_dir):
    assert latest_commit(spark, scratch_dir) is None
