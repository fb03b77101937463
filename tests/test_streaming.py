"""Streaming jobs: batch-by-batch landing, restart from checkpoint, lateness."""

from __future__ import annotations

import datetime as dt
import os
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from curbside.plans import streaming
from curbside.sources.tables import FEED_SCHEMA
from curbside.streaming import feed_stream as fs

COLUMNS = [f.name for f in FEED_SCHEMA.fields]


def batch_file(folder, batch_id, rows):
    """Write one made-up feed batch as its own Parquet file."""
    recs = []
    for fid, sid, updated, status, deleted in rows:
        recs.append(
            {
                "feed_row_id": fid,
                "service_request_number": sid,
                "batch_id": batch_id,
                "received_at": dt.datetime(2021, 1, 1) + dt.timedelta(days=batch_id, hours=2),
                "updated_at": updated,
                "status": status,
                "is_deleted": deleted,
                "created_date": "1/1/2021 1:00",
                "method_received": "Phone",
                "zip_code": "99101-1234",
                "latitude": "45.5",
                "longitude": "-121.7",
                "violation_location": "Alley",
                "dump_description": "Garbage",
            }
        )
    table = pa.Table.from_pandas(pd.DataFrame(recs, columns=COLUMNS), preserve_index=False)
    table = table.cast(
        pa.schema(
            [
                ("feed_row_id", pa.int64()),
                ("service_request_number", pa.string()),
                ("batch_id", pa.int64()),
                ("received_at", pa.timestamp("us")),
                ("updated_at", pa.timestamp("us")),
                ("status", pa.string()),
                ("is_deleted", pa.bool_()),
                ("created_date", pa.string()),
                ("method_received", pa.string()),
                ("zip_code", pa.string()),
                ("latitude", pa.string()),
                ("longitude", pa.string()),
                ("violation_location", pa.string()),
                ("dump_description", pa.string()),
            ]
        )
    )
    pq.write_table(table, os.path.join(folder, f"batch-{batch_id:05d}.parquet"))
    time.sleep(0.05)


def d(day, hour=0):
    return dt.datetime(2021, 1, day, hour)


BATCHES = {
    1: [(1, "a", d(1, 1), "Open", False), (2, "b", d(1, 5), "Open", False)],
    2: [(3, "a", d(2, 3), "Closed ", False), (4, "a", d(2, 3), "Closed ", False), (5, "c", d(2, 4), "Reported", False)],
    # Redelivery of row 3, a version 4 days behind (late), and a tombstone.
    3: [(6, "a", d(2, 3), "Closed ", False), (7, "b", d(1, 0), "Open", False), (8, "c", d(3, 1), None, True)],
}


def run(spark, start, landing, out, ck):
    q = start(fs.read_feed_stream(spark, landing, max_files_per_trigger=1), out, ck)
    q.awaitTermination()


def test_version_stream_restart_and_lateness(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    for b in (1, 2):
        batch_file(landing, b, BATCHES[b])
    run(spark, fs.start_version_stream, landing, out, ck)
    # Stop, land the next batch, restart from the same checkpoint.
    batch_file(landing, 3, BATCHES[3])
    run(spark, fs.start_version_stream, landing, out, ck)

    versions = fs.ingested_versions(spark, out).collect()
    assert len(versions) == 6  # 8 rows, one duplicate in batch 2, one redelivery in batch 3
    first = {(r["service_request_number"], r["updated_at"]): r for r in versions}
    assert first[("a", d(2, 3))]["first_batch_id"] == 2 and first[("a", d(2, 3))]["status"] == "Closed"
    assert first[("a", d(2, 3))]["zip_code"] == "99101"
    hourly = {r["window_start"]: (r["on_time"], r["late"]) for r in fs.hourly_intake(spark, out).collect()}
    # Batch 3's watermark is max(updated_at of batches 1-2) - 72 h = Jan 2 04:00 - 72 h = Dec 30 04:00,
    # so b's Jan 1 00:00 version is on time; nothing is late here.
    assert sum(v[1] for v in hourly.values()) == 0
    assert sum(v[0] for v in hourly.values()) == 6


def test_late_version_is_reported(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    batch_file(landing, 1, [(1, "a", d(20), "Open", False)])
    batch_file(landing, 2, [(2, "b", d(10), "Open", False), (3, "c", d(18), "Open", False)])
    run(spark, fs.start_version_stream, landing, out, ck)
    hourly = {r["window_start"]: (r["on_time"], r["late"]) for r in fs.hourly_intake(spark, out).collect()}
    assert hourly[d(10)] == (0, 1)
    assert hourly[d(18)] == (1, 0) and hourly[d(20)] == (1, 0)


def test_status_stream_restart(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    batch_file(landing, 1, BATCHES[1])
    run(spark, fs.start_status_stream, landing, out, ck)
    for b in (2, 3):
        batch_file(landing, b, BATCHES[b])
    run(spark, fs.start_status_stream, landing, out, ck)
    got = {r["service_request_number"]: (r["status"], r["versions"]) for r in fs.current_status(spark, out).collect()}
    # a: newest version Jan 2 03:00 "Closed " (stripped); b: the late Jan 1 00:00 version loses;
    # c: tombstoned by its newest version.
    assert got == {"a": ("Closed", 4), "b": ("Open", 2)}


def one_batch_per_trigger(spark, landing, scratch_dir):
    stream = fs.read_feed_stream(spark, landing, max_files_per_trigger=1)
    fs.start_version_stream(stream, f"{scratch_dir}/out", f"{scratch_dir}/ckpt").awaitTermination()
    return f"{scratch_dir}/out"


def test_versions_microseconds_apart_are_two(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    at = d(1, 1)
    batch_file(landing, 1, [(1, "a", at, "Open", False), (2, "a", at + dt.timedelta(microseconds=998), "Open", False)])
    assert fs.ingested_versions(spark, one_batch_per_trigger(spark, landing, scratch_dir)).count() == 2


def test_batch_in_two_files_is_not_late_to_itself(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    # Made-up batch 1: its second file holds a version ten days older than its first.
    batch_file(landing, 1, [(1, "a", d(20), "Open", False)])
    os.rename(f"{landing}/batch-00001.parquet", f"{landing}/batch-00000.parquet")
    batch_file(landing, 1, [(2, "b", d(10), "Open", False)])
    batch_file(landing, 2, [(3, "c", d(10), "Open", False), (4, "d", d(19), "Open", False)])
    hours = fs.hourly_intake(spark, one_batch_per_trigger(spark, landing, scratch_dir)).collect()
    assert sorted((r.window_start, r.on_time, r.late) for r in hours) == [(d(10), 1, 1), (d(19), 1, 0), (d(20), 1, 0)]


def test_landed_files_are_bounded_and_keep_the_order_of_batches(spark, scratch_dir):
    data, landing = f"{scratch_dir}/data", f"{scratch_dir}/landing"
    os.makedirs(f"{data}/request_feed.parquet")
    start = dt.datetime(2021, 1, 1)
    for batch in range(1, 9):
        rows = [(100 * batch + i, f"r{i}", start + dt.timedelta(days=batch, minutes=i), "Open", False) for i in range(50)]
        batch_file(f"{data}/request_feed.parquet", batch, rows)
    stream = streaming.land_feed(spark, data, landing, file_rows=60)
    files = sorted((os.path.join(landing, f) for f in os.listdir(landing) if f.endswith(".parquet")), key=os.path.getmtime)
    tables = [pq.read_table(f).to_pandas() for f in files]
    assert len(tables) == 8 and max(map(len, tables)) < 100
    assert max(t["batch_id"].max() for t in tables[:4]) < min(t["batch_id"].min() for t in tables[4:])
    fs.start_version_stream(stream, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint").awaitTermination()
    assert fs.read_committed(spark, f"{scratch_dir}/out/versions").groupBy("epoch").count().count() == 2
    assert fs.ingested_versions(spark, f"{scratch_dir}/out").count() == 400
