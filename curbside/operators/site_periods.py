"""Dump sites of any periods compared from stored monthly summaries.

A summary is a theta sketch of a month's location keys.  Sketches of months can be
united, and the results intersected and subtracted, so any two periods of whole months
are compared without reading a request again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.session import work_dir
from curbside.sources.export import materialize

# Binary logarithm of the entries of a sketch: exact up to 65,536 sites, then within about 0.8 % (two standard errors).
LOG_ENTRIES = 16


def monthly_sites(keyed: DataFrame) -> DataFrame:
    """One summary of the distinct sites of every month (its first day): ``month`` and ``sites``.

    Requests without a date or a location key are left out; repeated ones change nothing.
    """
    month = F.trunc(F.to_date("created_ts"), "month").alias("month")
    # Distinct sites first: a hot address is one entry per month.  They are written before they are
    # filtered, since a filter would move into the scan and make every key again for itself.
    sites = materialize(keyed.select(month, "location_key").distinct(), work_dir(keyed.sparkSession, "monthly_sites"))
    return sites.where("month is not null and location_key <> 'UNKNOWN'").groupBy("month").agg(F.theta_sketch_agg("location_key", LOG_ENTRIES).alias("sites"))


def sites_by_period(summaries: DataFrame, period: Column) -> DataFrame:
    """Summaries of longer periods: ``period`` names the one that each month belongs to."""
    return summaries.groupBy(period.alias("period")).agg(F.theta_union_agg("sites", LOG_ENTRIES).alias("sites"))


def compare_periods(periods: DataFrame) -> DataFrame:
    """For every two periods, the earlier one first: estimated sites in both, and in only one of them."""
    a = periods.select(F.col("period").alias("a"), F.col("sites").alias("_a"))
    b = periods.select(F.col("period").alias("b"), F.col("sites").alias("_b"))

    def size(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch).cast("double")

    return a.join(b, F.col("a") < F.col("b")).select(
        "a",
        "b",
        size(F.theta_intersection("_a", "_b")).alias("in_both"),
        size(F.theta_difference("_a", "_b")).alias("only_a"),
        size(F.theta_difference("_b", "_a")).alias("only_b"),
    )
