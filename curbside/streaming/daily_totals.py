"""Daily request totals per ZIP, kept current from the feed stream.

A changed request leaves its old (day, ZIP) group and joins its new one, so a
micro-batch costs what its requests touch and nothing is counted anew.  Three
logs under ``base`` hold the state; of each key the newest row counts:

* ``export``: day and ZIP of every row of the batch export, written once;
* ``requests``: day, ZIP and version of every request with a feed version;
* ``totals``: requests per group, with a new row only for groups that a batch changed.

Each micro-batch reads what earlier ones committed and writes attempts of its own,
so one that is repeated after a stop counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from curbside.operators.cleaning import clean_requests
from curbside.operators.sizing import broadcast_if_small
from curbside.operators.spatial import impute_zip
from curbside.operators.star_refresh import VERSION, winning_versions
from curbside.session import work_dir
from curbside.sources.export import materialize
from curbside.streaming.feed_stream import _earlier, _write_epoch, read_committed

GROUP = ("day", "zip")
# The log entry that holds the export's totals, before those of all micro-batches.
EXPORT_EPOCH = -1


def placed(requests: DataFrame, zones: DataFrame, *more: str) -> DataFrame:
    """Filing day and imputed ZIP of cleaned requests."""
    return impute_zip(requests, zones).select("service_request_number", F.to_date("created_ts").alias("day"), "zip", *more)


def start_from_export(requests: DataFrame, zones: DataFrame, base: str) -> None:
    """Write what the cleaned export contributes, unless an earlier run has."""
    spark = requests.sparkSession
    if read_committed(spark, f"{base}/totals") is not None:
        return
    # One row per export row: nearly every request has one, so grouping them here would only move them about.
    counted = placed(requests, zones).withColumn("requests", F.lit(1).cast("long"))
    _write_epoch(counted, f"{base}/export", EXPORT_EPOCH)
    export = read_committed(spark, f"{base}/export")
    _write_epoch(export.groupBy(*GROUP).agg(F.sum("requests").alias("requests")), f"{base}/totals", EXPORT_EPOCH)


def same_group(a: DataFrame, b: DataFrame):
    return a["day"].eqNullSafe(b["day"]) & a["zip"].eqNullSafe(b["zip"])


def newest(log: DataFrame, *key: str) -> DataFrame:
    """The newest row of each key in a log."""
    others = [c for c in log.columns if c not in (*key, "epoch", "attempt")]
    return log.groupBy(*key).agg(F.max_by(F.struct(*others), F.col("epoch")).alias("row")).select(*key, "row.*")


def move_requests(micro: DataFrame, epoch: int, base: str, zones: DataFrame) -> None:
    """Apply one micro-batch of feed rows to the logs."""
    spark, work = micro.sparkSession, work_dir(micro.sparkSession, "daily_totals")
    rows = micro.withColumn("version", F.struct(*VERSION))
    latest = winning_versions(rows.select("service_request_number", "version", "is_deleted", "created_date", "zip_code", "latitude", "longitude"))
    latest = placed(clean_requests(latest, passthrough=("version", "is_deleted")), zones, "version", "is_deleted")

    # What a request counted for until now: its last feed version, or else its export rows.
    held = F.struct(*GROUP, "version", "is_deleted")
    log = _earlier(spark, f"{base}/requests", epoch)
    if log is None:
        latest = latest.withColumn("held", F.when(F.lit(False), held))
    else:
        ids = broadcast_if_small(micro.select("service_request_number").distinct())
        known = newest(log.join(ids, "service_request_number", "left_semi"), "service_request_number")
        latest = latest.join(known.select("service_request_number", held.alias("held")), "service_request_number", "left")
        latest = latest.where("held is null or version > held.version")
    latest = materialize(latest, f"{work}/latest")
    first = broadcast_if_small(latest.where("held is null").select("service_request_number"))
    exported = read_committed(spark, f"{base}/export").join(first, "service_request_number", "left_semi")
    left = exported.select(*GROUP, (-F.col("requests")).alias("change"))
    left = left.unionByName(latest.where("not held.is_deleted").select("held.day", "held.zip", F.lit(-1).cast("long").alias("change")))
    joined = latest.where("not is_deleted").select(*GROUP, F.lit(1).cast("long").alias("change"))
    changes = left.unionByName(joined).groupBy(*GROUP).agg(F.sum("change").alias("change")).where("change <> 0")
    changes = materialize(changes, f"{work}/changes")
    touched = _earlier(spark, f"{base}/totals", epoch)
    touched = newest(touched.join(broadcast_if_small(changes), same_group(touched, changes), "left_semi"), *GROUP)
    both = touched.unionByName(changes.withColumnRenamed("change", "requests"))
    _write_epoch(latest.drop("held"), f"{base}/requests", epoch)
    _write_epoch(both.groupBy(*GROUP).agg(F.sum("requests").alias("requests")), f"{base}/totals", epoch)


def start_totals_stream(stream: DataFrame, base: str, checkpoint: str, zones: DataFrame, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the totals under ``base``; ``start_from_export`` comes first."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda df, epoch: move_requests(df, epoch, base, zones))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_totals(spark: SparkSession, base: str) -> DataFrame:
    """Requests per day and ZIP, and since the start of the day's year; groups without requests are gone."""
    totals = newest(read_committed(spark, f"{base}/totals"), *GROUP).where("requests > 0")
    so_far = Window.partitionBy("zip", F.year("day")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return totals.select(*GROUP, "requests", F.when(F.col("day").isNotNull(), F.sum("requests").over(so_far)).alias("ytd"))
