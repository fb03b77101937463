"""Weekly volume forecast and anomalous-day detection per region.

Both are aggregation pipelines on the star: counts per (region, period) on
a gap-free spine, a learned baseline per region, then a join of each period
to its baseline.  No model leaves Spark and no series is gathered on the
driver.

* Forecast: level (mean of the last ``level_weeks`` weeks) times a seasonal
  index (mean volume of that ISO week across the history over the region's
  mean weekly volume), for each of the next ``horizon`` weeks.
* Anomalies: robust z-score of a day's count against the median and median
  absolute deviation of the same region, weekday and year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.operators.reporting import RequestTotals


def _dated(star: RequestTotals) -> DataFrame:
    return star.wide.where(F.col("CreatedDateOnly").isNotNull())


def weekly_by_region(star: RequestTotals, as_of: dt.date | None = None) -> tuple[DataFrame, dt.date, dt.date]:
    """Gap-free weekly counts per region, with the first and last week.

    With ``as_of``, only requests filed before that date count (for
    back-testing a forecast against weeks it has not seen).  A last week that
    the history does not reach the end of is left out.
    """
    wk = F.date_trunc("week", F.col("CreatedDateOnly")).cast("date")
    history = _dated(star)
    if as_of is not None:
        history = history.where(F.col("CreatedDateOnly") < F.lit(as_of))
    weekly = history.groupBy(F.col("Region").alias("region"), wk.alias("week_start")).agg(
        F.sum("RequestCount").cast("long").alias("requests")
    )
    newest = history.agg(F.max("CreatedDateOnly")).first()[0]
    if newest is not None:
        weekly = weekly.where(F.date_add("week_start", 6) <= F.lit(newest))
    lo, hi = weekly.agg(F.min("week_start"), F.max("week_start")).first()
    regions = weekly.select("region").distinct()
    spine = regions.select(
        "region",
        F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 7 DAYS"))).alias("week_start"),
    )
    filled = spine.join(weekly, ["region", "week_start"], "left").select(
        "region", "week_start", F.coalesce(F.col("requests"), F.lit(0)).cast("long").alias("requests")
    )
    return filled, lo, hi


def volume_forecast(
    star: RequestTotals, horizon: int = 8, level_weeks: int = 8, as_of: dt.date | None = None
) -> DataFrame:
    """Forecast weekly requests per region for the ``horizon`` weeks after the data.

    ``as_of`` limits the history to requests filed before that date; the
    forecast then covers the weeks following the last week of that history.
    """
    weekly, lo, hi = weekly_by_region(star, as_of)
    if hi is None:
        return star.wide.sparkSession.createDataFrame(
            [], "region string, week_start date, horizon int, forecast double, level double, seasonal_index double"
        )
    recent_from = hi - dt.timedelta(weeks=level_weeks - 1)
    level = weekly.where(F.col("week_start") >= F.lit(recent_from)).groupBy("region").agg(
        F.avg("requests").alias("level")
    )
    mean = weekly.groupBy("region").agg(F.avg("requests").alias("_mean"))
    woy = F.weekofyear("week_start")
    seasonal = (
        weekly.groupBy("region", woy.alias("woy"))
        .agg(F.avg("requests").alias("_woy_mean"))
        .join(mean, "region")
        .select("region", "woy", F.try_divide(F.col("_woy_mean"), F.col("_mean")).alias("seasonal_index"))
    )
    first = hi + dt.timedelta(weeks=1)
    last = hi + dt.timedelta(weeks=horizon)
    future = level.select(
        "region",
        "level",
        F.posexplode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 7 DAYS"))).alias("_h", "week_start"),
    )
    joined = future.join(seasonal, (future["region"] == seasonal["region"]) & (woy == seasonal["woy"]), "left")
    index = F.coalesce(F.col("seasonal_index"), F.lit(1.0))
    return joined.select(
        future["region"].alias("region"),
        "week_start",
        (F.col("_h") + 1).cast("int").alias("horizon"),
        (F.col("level") * index).alias("forecast"),
        "level",
        index.alias("seasonal_index"),
    )


def volume_anomaly_days(star: RequestTotals, threshold: float = 3.5, min_requests: int = 3) -> DataFrame:
    """Days and regions whose volume is far from the region's usual level.

    Flags a (date, region) when its robust z-score against the same region,
    weekday and year exceeds ``threshold`` and it has at least
    ``min_requests`` requests (or the usual level does).
    """
    daily = _dated(star).groupBy(F.col("Region").alias("region"), F.col("CreatedDateOnly").alias("date")).agg(
        F.sum("RequestCount").cast("long").alias("requests")
    )
    lo, hi = daily.agg(F.min("date"), F.max("date")).first()
    if lo is None:
        return star.wide.sparkSession.createDataFrame(
            [], "date date, region string, requests bigint, expected double, score double"
        )
    regions = daily.select("region").distinct()
    spine = regions.select("region", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("date"))
    days = spine.join(daily, ["region", "date"], "left").select(
        "region",
        "date",
        F.coalesce(F.col("requests"), F.lit(0)).cast("long").alias("requests"),
        F.weekday("date").alias("_wd"),
        F.year("date").alias("_yr"),
    )
    keys = ["region", "_wd", "_yr"]
    med = days.groupBy(*keys).agg(F.percentile_approx("requests", 0.5, 10000).cast("double").alias("expected"))
    dev = days.join(med, keys).withColumn("_absdev", F.abs(F.col("requests") - F.col("expected")))
    mad = dev.groupBy(*keys).agg(F.percentile_approx("_absdev", 0.5, 10000).cast("double").alias("_mad"))
    scored = dev.join(mad, keys).withColumn(
        "score",
        F.try_divide(F.col("requests") - F.col("expected"), F.greatest(F.col("_mad") * F.lit(1.4826), F.lit(0.5))),
    )
    unusual = (F.abs(F.col("score")) > threshold) & (
        (F.col("requests") >= min_requests) | (F.col("expected") >= min_requests)
    )
    return scored.where(unusual).select("date", "region", "requests", "expected", "score")
