"""Approximate aggregates for location spread, close-time quantiles and heavy hitters.

* distinct locations use the DataSketches HLL sketch (``hll_sketch_agg``):
  sketches merge across tasks, so no group's keys are ever gathered, and a
  small group keeps an exact list of hashed keys before it switches to
  registers, so small counts are exact and large ones carry about 0.8 %
  relative error at lgConfigK 14;
* quantiles use the Greenwald-Khanna summary of ``percentile_approx``;
* heavy hitters count each key with a partial (map-side) aggregation, then
  keep keys above the share threshold; exact counts satisfy the error bound
  and a hot key costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.session import work_dir
from curbside.sources.export import materialize

# log2 of the HLL sketch's register count: relative standard error about
# 1.04 / 2**7, so a 5 % bound is six standard errors away.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_locations(keyed: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per (zip, year_month): exact row count and an estimate of distinct location keys.

    ``keyed`` has ``zip``, ``created_date`` and ``location_key``; undated rows
    are left out.
    """
    dated = keyed.where(F.col("created_date").isNotNull())
    return dated.groupBy("zip", F.date_format("created_date", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.hll_sketch_estimate(F.hll_sketch_agg("location_key", lg_k)).cast("double").alias("distinct_locations"),
    )


def approx_quantiles(
    df: DataFrame, by: str, value: str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per group: exact count, approximate median and 90th percentile of ``value``."""
    q = F.percentile_approx(value, [0.5, 0.9], accuracy)
    agg = df.groupBy(by).agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
    return agg.select(by, "requests", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def heavy_hitters(fact: DataFrame, key: str = "location_key", k: int = 20, min_share: float = 0.005) -> DataFrame:
    """Keys holding the largest shares of all rows (at most ``k``).

    A key appears only if its count is at least ``min_share`` of all rows;
    the largest ``k`` of those are returned with their counts.  The counts per key
    are written once; their sum is the total that they are measured by.
    """
    counts = materialize(fact.groupBy(key).agg(F.count(F.lit(1)).alias("n")), work_dir(fact.sparkSession, "heavy_hitters"))
    total = F.broadcast(counts.agg(F.sum("n").alias("total")))
    kept = counts.join(total).where(F.col(key).isNotNull() & (F.col("n") >= F.col("total") * min_share))
    top = kept.orderBy(F.desc("n"), F.asc(key)).limit(k)
    return top.select(key, F.col("n").cast("double").alias("est_requests"))
