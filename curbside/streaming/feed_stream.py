"""Structured Streaming over the request feed.

The feed lands as Parquet files, one or more per daily batch, in a landing
folder.  Two streaming jobs consume it:

* ``start_version_stream`` keeps a table of distinct request versions (a
  redelivery adds nothing), a table of per-batch maximum modification
  times, and counts per hour and per feed batch that tell on-time versions
  from versions arriving behind the lateness bound.  Each micro-batch is handled in
  ``foreachBatch``; every output is written under ``epoch=<id>/attempt=<id>`` with
  a commit marker, and only committed attempts of earlier epochs are read
  as state, so re-running an epoch after a crash adds an equal attempt of
  which one is read: nothing is lost or counted twice.
* ``start_status_stream`` is a streaming aggregation: per request, the
  winning version (``max_by`` over updated_at, batch_id, feed_row_id) and
  the number of versions, kept in Spark's checkpointed state store.
  Updated rows of every trigger go to ``updates/epoch=<id>``; the current
  table is the newest update per request.

A micro-batch may hold several feed batches (e.g. on catch-up); all
order-dependent rules use the batch ids in the data, not arrival order of
micro-batches, so results do not depend on how triggers group the files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from curbside.functions.parse import extract_zip, finite_double, parse_created_ts
from curbside.functions.text import strip
from curbside.operators.feed import feed_status
from curbside.operators.sizing import broadcast_if_small
from curbside.sources.tables import FEED_SCHEMA

LATENESS = "72 hours"

# Raw content that defines a version (arrival bookkeeping excluded).
CONTENT_COLUMNS = (
    "service_request_number",
    "updated_at",
    "status",
    "is_deleted",
    "created_date",
    "method_received",
    "zip_code",
    "latitude",
    "longitude",
    "violation_location",
    "dump_description",
)


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame over Parquet feed files at ``source`` (folder or glob)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def version_key() -> F.Column:
    """SHA-256 of the version's raw content as text, to the microsecond; nulls encode as JSON nulls."""
    text = F.struct(*[F.col(c).cast("string").alias(c) for c in CONTENT_COLUMNS])
    content = F.to_json(text, {"ignoreNullFields": "false"})
    return F.sha2(content, 256)


def hour_start(ts: F.Column) -> F.Column:
    """Start of the hour of a timestamp_ntz, built from its own fields.

    ``date_trunc`` would pass through the session time zone, which shifts
    hours in zones with half-hour offsets or daylight-saving gaps.
    """
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def read_committed(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of the committed attempt of every epoch written under ``path``.

    Each epoch attempt writes to its own folder and then drops a commit
    marker; a replayed epoch writes a second, equal attempt.  One committed
    attempt per epoch is read, so a half-written or repeated attempt never
    counts and nothing has to be deleted.  None before the first commit; a
    folder that cannot be read raises.
    """
    commits = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_commits")
    if not commits.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(commits):
        return None
    marks = spark.read.schema("epoch long, attempt string").option("recursiveFileLookup", "true").json(f"{path}/_commits")
    chosen = marks.groupBy("epoch").agg(F.min("attempt").alias("attempt"))
    data = spark.read.parquet(path)
    return data.join(broadcast_if_small(chosen), ["epoch", "attempt"], "left_semi")


def _earlier(spark: SparkSession, path: str, epoch: int) -> DataFrame | None:
    """Committed rows written by epochs before ``epoch`` (None before the first)."""
    df = read_committed(spark, path)
    return None if df is None else df.where(F.col("epoch") < epoch)


def _write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    attempt = f"a{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{path}/epoch={epoch}/attempt={attempt}")
    marker = df.sparkSession.createDataFrame([(epoch, attempt)], "epoch long, attempt string")
    marker.coalesce(1).write.mode("errorifexists").json(f"{path}/_commits/e{epoch}-{attempt}")


def process_versions(micro: DataFrame, epoch: int, base: str, lateness: str = LATENESS) -> None:
    """One micro-batch of the version stream (see module docstring)."""
    spark = micro.sparkSession
    # Dealt by version first: finding first arrivals sorts whole rows, and a task may have read several files of them.
    keyed = micro.withColumn("version_key", version_key()).repartition("version_key")
    arrival = F.struct("batch_id", "feed_row_id")
    firsts = keyed.groupBy("version_key").agg(
        F.min_by(F.struct(*CONTENT_COLUMNS), arrival).alias("v"), F.min(arrival).alias("a")
    ).select("version_key", "v.*", F.col("a.batch_id").alias("first_batch_id"))
    seen = _earlier(spark, f"{base}/versions", epoch)
    fresh = firsts if seen is None else firsts.join(seen.select("version_key"), "version_key", "left_anti")

    # Watermark of each feed batch: greatest updated_at of all batches with a
    # smaller id, in this epoch or an earlier one, minus the bound.
    maxima = micro.groupBy("batch_id").agg(F.max("updated_at").alias("max_updated_at"))
    before = _earlier(spark, f"{base}/batch_max", epoch)
    known = maxima if before is None else maxima.unionByName(before.select(*maxima.columns))
    smaller = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = (
        known.groupBy("batch_id")
        .agg(F.max("max_updated_at").alias("max_updated_at"))
        .withColumn("watermark", F.max("max_updated_at").over(smaller) - F.expr(f"INTERVAL {lateness}"))
    )

    versions = fresh.select(
        "version_key",
        "service_request_number",
        "updated_at",
        "is_deleted",
        F.when(strip(F.col("status")) != "", strip(F.col("status"))).alias("status"),
        parse_created_ts(F.col("created_date")).alias("created_ts"),
        extract_zip(F.col("zip_code")).alias("zip_code"),
        finite_double(F.col("latitude")).alias("latitude"),
        finite_double(F.col("longitude")).alias("longitude"),
        "first_batch_id",
    )
    versions = versions.persist()
    _write_epoch(versions, f"{base}/versions", epoch)
    _write_epoch(maxima, f"{base}/batch_max", epoch)
    late = F.coalesce(F.col("updated_at") < F.col("watermark"), F.lit(False))
    behind = F.when(late, F.timestamp_diff("MICROSECOND", F.col("updated_at"), F.col("watermark")))
    arrived = versions.join(marks.select(F.col("batch_id").alias("first_batch_id"), "watermark"), "first_batch_id")
    hourly = arrived.groupBy(hour_start(F.col("updated_at")).alias("window_start")).agg(
        F.count_if(~late).alias("on_time"), F.count_if(late).alias("late")
    )
    lag = arrived.groupBy(F.col("first_batch_id").alias("batch_id")).agg(
        F.count("*").alias("versions"), F.count(behind).alias("late"), F.sum(behind).alias("behind"), F.max(behind).alias("most_behind")
    )
    _write_epoch(lag, f"{base}/lag", epoch)
    _write_epoch(hourly, f"{base}/hourly", epoch)
    versions.unpersist()


def start_version_stream(
    stream: DataFrame, base: str, checkpoint: str, available_now: bool = True, lateness: str = LATENESS
) -> StreamingQuery:
    """Start the version/intake stream writing under ``base``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, epoch: process_versions(df, epoch, base, lateness)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingested_versions(spark: SparkSession, base: str) -> DataFrame:
    """The distinct-version table written by the version stream."""
    return read_committed(spark, f"{base}/versions").select(
        "service_request_number",
        "updated_at",
        "is_deleted",
        "status",
        "created_ts",
        "zip_code",
        "latitude",
        "longitude",
        F.col("first_batch_id").cast("long").alias("first_batch_id"),
    )


def hourly_intake(spark: SparkSession, base: str) -> DataFrame:
    """On-time and late version counts per hour of modification time."""
    parts = read_committed(spark, f"{base}/hourly")
    return parts.groupBy("window_start").agg(
        F.sum("on_time").cast("long").alias("on_time"), F.sum("late").cast("long").alias("late")
    )


def batch_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per feed batch: new versions, those behind the lateness bound, and by how many hours."""
    batches = read_committed(spark, f"{base}/batch_max").select("batch_id").distinct()
    parts = read_committed(spark, f"{base}/lag").groupBy("batch_id").agg(
        *[F.sum(c).alias(c) for c in ("versions", "late", "behind")], F.max("most_behind").alias("most_behind")
    )
    return batches.join(parts, "batch_id", "left").select(
        "batch_id",
        F.coalesce("versions", F.lit(0)).cast("long").alias("versions"),
        F.coalesce("late", F.lit(0)).cast("long").alias("late"),
        (F.col("behind") / F.when(F.col("late") > 0, F.col("late")) / 3.6e9).alias("mean_hours_late"),
        (F.col("most_behind") / 3.6e9).alias("max_hours_late"),
    )


# ----------------------------------------------------------- live status --


def status_aggregation(stream: DataFrame) -> DataFrame:
    """Per request: winning version and number of versions (a streaming aggregate)."""
    winner = F.struct("updated_at", "batch_id", "feed_row_id", "status", "is_deleted", "zip_code")
    order = F.struct("updated_at", "batch_id", "feed_row_id")
    return stream.groupBy("service_request_number").agg(
        F.max_by(winner, order).alias("w"), F.count(F.lit(1)).alias("versions")
    )


def start_status_stream(stream: DataFrame, base: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the live-status stream; updated states land in ``base/updates``."""

    def write(df: DataFrame, epoch: int) -> None:
        _write_epoch(df.withColumn("_epoch", F.lit(epoch)), f"{base}/updates", epoch)

    writer = (
        status_aggregation(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_status(spark: SparkSession, base: str, with_deleted: bool = False) -> DataFrame:
    """Newest state per request from the update log; tombstoned requests removed."""
    updates = read_committed(spark, f"{base}/updates")
    newest = updates.groupBy("service_request_number").agg(
        F.max_by(F.struct("w", "versions"), F.col("_epoch")).alias("s")
    )
    flat = newest.select(
        "service_request_number",
        feed_status(F.col("s.w.status")).alias("status"),
        F.col("s.w.updated_at").alias("updated_at"),
        F.col("s.versions").cast("long").alias("versions"),
        F.col("s.w.is_deleted").alias("is_deleted"),
        F.col("s.w.zip_code").alias("raw_zip"),
    )
    return flat if with_deleted else flat.where(~F.col("is_deleted"))


def open_backlog_by_zip(current: DataFrame, category_map: DataFrame) -> DataFrame:
    """Current and open requests per ZIP of the winning version.

    A status is open when it matches, ignoring case, a status mapped to the
    Open class.  The open-status list is a reference table; it joins as a
    broadcast after a size check.
    """
    open_values = broadcast_if_small(
        category_map.where((F.col("dimension") == "status") & (F.col("class_name") == "Open"))
        .select(F.upper(strip(F.col("source_value"))).alias("_open"))
        .distinct()
    )
    keyed = current.withColumn("_status_key", F.upper(strip(F.col("status"))))
    joined = keyed.join(open_values, keyed["_status_key"] == open_values["_open"], "left")
    return joined.groupBy(extract_zip(F.col("raw_zip")).alias("zip")).agg(
        F.count(F.lit(1)).alias("current_requests"),
        F.count_if(F.col("_open").isNotNull()).alias("open_requests"),
    )
