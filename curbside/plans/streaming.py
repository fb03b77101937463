"""Streaming jobs over the stored feed table.

Each job replays ``request_feed`` from ``data_dir`` into a landing folder, in two
halves in the order of their batches, and streams one half per micro-batch with
an available-now trigger and a checkpoint under the work folder.  Pointed at a
landing folder that receives one file per daily batch, the same streams run
continuously (``available_now=False``) and resume from their checkpoints after a stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbside.plans import common
from curbside.session import work_dir
from curbside.streaming import daily_totals
from curbside.streaming import feed_stream as fs


# Rows of a landed file; one task writes a file.
FILE_ROWS = 500_000


def land_feed(spark: SparkSession, data_dir: str, landing: str, file_rows: int = FILE_ROWS) -> DataFrame:
    """Write the stored feed to ``landing``, earlier batches first, and return it as a stream of two micro-batches.

    State crosses from the first half to the second.  They are written one after the other, because
    a file stream takes files by age, and the first one has as many files as a micro-batch takes.
    """
    feed = common.feed(spark, data_dir)
    middle, rows = feed.agg(F.percentile_approx("batch_id", 0.5, 1000), F.count("*")).first()
    files = 1 + rows // (2 * file_rows)
    halves = [feed] if middle is None else [feed.where(F.col("batch_id") <= middle), feed.where(F.col("batch_id") > middle)]
    for half in halves:
        half.repartition(files).write.mode("append").parquet(landing)
    return fs.read_feed_stream(spark, landing, max_files_per_trigger=files)


def run_stream(spark: SparkSession, data_dir: str, job: str, start: Callable[[DataFrame, str, str], StreamingQuery]) -> str:
    """Run a stream over the whole feed; returns the folder with its output."""
    base = work_dir(spark, job)
    start(land_feed(spark, data_dir, f"{base}/landing"), f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return f"{base}/out"


def feed_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct request versions ingested from the feed stream."""
    return fs.ingested_versions(spark, run_stream(spark, data_dir, "feed_stream_ingest", fs.start_version_stream))


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions per modification hour, on time versus behind the 72-hour bound."""
    return fs.hourly_intake(spark, run_stream(spark, data_dir, "stream_hourly_intake", fs.start_version_stream))


def feed_batch_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many versions each feed batch brings behind the 72-hour bound, and how far behind."""
    return fs.batch_lag(spark, run_stream(spark, data_dir, "feed_batch_lag", fs.start_version_stream))


def live_request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status of every live request after streaming the whole feed."""
    out = run_stream(spark, data_dir, "live_request_status", fs.start_status_stream)
    return fs.current_status(spark, out).select("service_request_number", "status", "updated_at", "versions")


def stream_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live open backlog per ZIP from the streamed current request states."""
    out = run_stream(spark, data_dir, "stream_open_backlog", fs.start_status_stream)
    return fs.open_backlog_by_zip(fs.current_status(spark, out), common.category_map(spark, data_dir))


def live_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and year-to-date requests per ZIP: the export's totals, moved along by the streamed feed."""
    zones = common.zones(spark, data_dir)

    def start(stream: DataFrame, base: str, checkpoint: str) -> StreamingQuery:
        daily_totals.start_from_export(common.cleaned(spark, data_dir), zones, base)
        return daily_totals.start_totals_stream(stream, base, checkpoint, zones)

    return daily_totals.daily_totals(spark, run_stream(spark, data_dir, "live_daily_totals", start))
