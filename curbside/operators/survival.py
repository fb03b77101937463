"""How long requests stay open, with those that are open still (Kaplan-Meier curves)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from curbside.functions.parse import parse_created_ts
from curbside.functions.text import strip
from curbside.operators.feed import UNKNOWN, flag_closing, version_order


def closure_time_curve(feed: DataFrame, category_map: DataFrame) -> DataFrame:
    """Share of requests still open by age in days, per dump description.

    A request is watched from its filing to its first closing version; one that
    never closed, to its withdrawal or else to the newest version in the feed.  It counts as
    open at every age up to then, which an average over closed requests leaves out.
    Ages at which none closed have no row.
    """
    last = F.struct("updated_at", "is_deleted", "dump_description")
    requests = flag_closing(feed, category_map).groupBy("service_request_number").agg(
        F.min(parse_created_ts(F.col("created_date"))).alias("created_ts"),
        F.min(F.when(F.col("closing"), F.col("updated_at"))).alias("closed_at"),
        F.max_by(last, version_order()).alias("last"),
    )
    newest = F.broadcast(feed.agg(F.max("updated_at").alias("newest")))
    until = F.coalesce("closed_at", F.when(F.col("last.is_deleted"), F.col("last.updated_at")), "newest")
    days = F.timestamp_diff("DAY", F.col("created_ts"), until)
    text = strip(F.col("last.dump_description"))
    ages = requests.where("created_ts is not null").join(newest).select(
        F.when(text != "", text).otherwise(F.lit(UNKNOWN)).alias("dump_description"),
        F.greatest(days, F.lit(0)).cast("int").alias("day"),
        F.col("closed_at").isNotNull().alias("closed"),
    )
    # One row per description and age from here on.
    counted = ages.groupBy("dump_description", "day").agg(F.count("*").alias("ended"), F.count_if("closed").alias("closed"))
    later = Window.partitionBy("dump_description").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counted.withColumn("at_risk", F.sum("ended").over(later)).where("closed > 0")
    so_far = Window.partitionBy("dump_description").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    share = F.product(1 - F.col("closed") / F.col("at_risk")).over(so_far)
    return at_risk.select("dump_description", "day", "at_risk", "closed", share.alias("share_open"))
