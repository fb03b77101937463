"""Reporting measures: totals, year comparison, year-to-date, baseline ranking.

Each measure is an aggregate over counted requests or the star's wide fact.  Conditional sums
(``sum(when(...))``) keep "no rows" as null rather than 0, and a measure's
own year filter is part of its aggregate, so it never interferes with the
caller's grouping.  Windows run only over small aggregated results
(one row per ZIP, per day of the calendar, ...), never over fact rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from curbside.operators.reporting import RequestTotals

BASE_YEAR = 2022
CURRENT_YEAR = 2025
MIN_BASELINE = 50


def filing_year() -> Column:
    """Year of the request's filing date."""
    return F.year("CreatedDateOnly")


def year_total(year: int) -> Column:
    """Requests filed in ``year``; null when there are none."""
    return F.sum(F.when(filing_year() == year, F.col("RequestCount")))


def change_ratio(base: Column, current: Column) -> Column:
    """(current - base) / base; a missing current counts as 0; null unless base > 0."""
    return F.when(base > 0, (F.coalesce(current, F.lit(0)) - base).cast("double") / base)


def baseline_flag(base: Column, threshold: int = MIN_BASELINE) -> Column:
    """'Yes' when the baseline total reaches ``threshold``, else 'No' (null gives 'No')."""
    return F.when(base >= threshold, F.lit("Yes")).otherwise(F.lit("No"))


def comparison(
    wide: DataFrame,
    by: list[str],
    base_year: int = BASE_YEAR,
    current_year: int = CURRENT_YEAR,
) -> DataFrame:
    """base, current and change per group of ``by`` (all groups kept)."""
    agg = wide.groupBy(*by).agg(
        year_total(base_year).cast("long").alias("base"),
        year_total(current_year).cast("long").alias("current"),
    )
    return agg.withColumn("change", change_ratio(F.col("base"), F.col("current")))


def ranked_growth(df: DataFrame, threshold: int = MIN_BASELINE) -> DataFrame:
    """Add sufficient_baseline and a dense growth rank among the sufficient rows.

    The window runs over the aggregated groups (one row per ZIP or type),
    partitioned by eligibility so ineligible rows never take a rank.
    """
    ok = F.col("base") >= threshold
    flagged = df.withColumn("sufficient_baseline", baseline_flag(F.col("base"), threshold)).withColumn(
        "_ok", F.coalesce(ok, F.lit(False))
    )
    w = Window.partitionBy("_ok").orderBy(F.desc("change"))
    return flagged.withColumn(
        "rank", F.when(F.col("_ok"), F.dense_rank().over(w)).cast("int")
    ).drop("_ok")


def period_change(star: RequestTotals, base_year: int = BASE_YEAR, current_year: int = CURRENT_YEAR) -> DataFrame:
    """One row: base, current and their change ratio over all requests."""
    agg = star.wide.agg(
        year_total(base_year).cast("long").alias("base"),
        year_total(current_year).cast("long").alias("current"),
    )
    return agg.withColumn("change", change_ratio(F.col("base"), F.col("current")))


def zip_year_comparison(
    star: RequestTotals,
    base_year: int = BASE_YEAR,
    current_year: int = CURRENT_YEAR,
    threshold: int = MIN_BASELINE,
) -> DataFrame:
    """Per ZIP of the geography dimension (null ZIP included): base, current, change, flag."""
    cmp = comparison(star.wide, ["ZIPCode"], base_year, current_year)
    return cmp.select(
        F.col("ZIPCode").alias("zip"),
        "base",
        "current",
        "change",
        baseline_flag(F.col("base"), threshold).alias("sufficient_baseline"),
    )


def zip_change_rank(
    star: RequestTotals,
    base_year: int = BASE_YEAR,
    current_year: int = CURRENT_YEAR,
    threshold: int = MIN_BASELINE,
) -> DataFrame:
    """ZIPs ranked by growth among those with a sufficient baseline (rank 1 = most growth)."""
    cmp = comparison(star.wide, ["ZIPCode"], base_year, current_year)
    ranked = ranked_growth(cmp, threshold)
    return ranked.select(
        F.col("ZIPCode").alias("zip"), "base", "current", "change", "sufficient_baseline", "rank"
    )


def total_requests(star: RequestTotals) -> DataFrame:
    """Requests per (year, ZIP); undated rows form the null year."""
    return star.wide.groupBy(filing_year().alias("year"), F.col("ZIPCode").alias("zip")).agg(
        F.sum("RequestCount").cast("long").alias("requests")
    )


def distinct_zips(star: RequestTotals) -> DataFrame:
    """Distinct ZIPs of the requests, a null ZIP counting as one value."""
    return star.wide.agg(F.count_distinct(F.struct("ZIPCode")).cast("long").alias("distinct_zips"))


def daily_requests(star: RequestTotals) -> DataFrame:
    """Calendar days with their request counts (null when none)."""
    daily = (
        star.wide.where(F.col("CreatedDateOnly").isNotNull())
        .groupBy(F.col("CreatedDateOnly").alias("Date"))
        .agg(F.sum("RequestCount").cast("long").alias("requests"))
    )
    return star.calendar.select("Date").join(daily, "Date", "left")


def requests_ytd(star: RequestTotals) -> DataFrame:
    """Year-to-date totals on every calendar day, restarting each 1 January.

    The running sum is a window over the calendar (one row per day,
    partitioned by year), fed by a distributed daily aggregate.
    """
    days = daily_requests(star)
    w = Window.partitionBy(F.year("Date")).orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("Date", "requests", F.sum("requests").over(w).cast("long").alias("ytd"))


def ytd_vs_prior_year(star: RequestTotals) -> DataFrame:
    """Each day's YTD against the YTD of the same day a year earlier (29 Feb -> 28 Feb)."""
    ytd = requests_ytd(star).select("Date", "ytd")
    prior = ytd.select(F.col("Date").alias("prior_date"), F.col("ytd").alias("prior_ytd"))
    joined = ytd.withColumn("prior_date", F.add_months("Date", -12)).join(prior, "prior_date", "left")
    p = F.col("prior_ytd")
    change = F.when(p > 0, (F.coalesce(F.col("ytd"), F.lit(0)) - p).cast("double") / p)
    return joined.select("Date", "ytd", "prior_ytd", change.alias("change"))


# ------------------------------------------------- measures in a filter context --


@dataclass(frozen=True)
class Measure:
    """An aggregate over the wide fact and the columns whose filters it replaces."""

    value: Callable[[], Column]
    replaces: tuple[str, ...] = ()


def standard_measures(base_year: int = BASE_YEAR, current_year: int = CURRENT_YEAR) -> dict[str, Measure]:
    """The reporting measures, by name."""
    n = F.col("RequestCount")
    return {
        "total_requests": Measure(lambda: F.sum(n).cast("long")),
        "requests_baseline_year": Measure(lambda: year_total(base_year).cast("long"), ("Year",)),
        "requests_comparison_year": Measure(lambda: year_total(current_year).cast("long"), ("Year",)),
        "bulk_item_requests": Measure(
            lambda: F.sum(F.when(F.col("ViolationType") == "Bulk Items", n)).cast("long"), ("ViolationType",)
        ),
        "hazmat_requests": Measure(
            lambda: F.sum(F.when(F.col("TypeCategory") == "Hazardous", n)).cast("long"), ("TypeCategory",)
        ),
    }


# Measures computed from other measures after aggregation.
DERIVED = {
    "period_change": (
        ("requests_baseline_year", "requests_comparison_year"),
        lambda: change_ratio(F.col("requests_baseline_year"), F.col("requests_comparison_year")),
    ),
    "sufficient_baseline": (("requests_baseline_year",), lambda: baseline_flag(F.col("requests_baseline_year"))),
}


def evaluate(
    star: RequestTotals,
    names: list[str],
    by: list[str] | None = None,
    where: dict[str, Callable[[Column], Column]] | None = None,
    measures: dict[str, Measure] | None = None,
) -> DataFrame:
    """Evaluate measures per group of ``by`` under the filters in ``where``.

    ``where`` maps a column of the wide fact (or ``Year``) to a predicate
    builder.  A measure's own filter replaces the caller's filter on the same
    column and keeps the others: the baseline-year total ignores a year
    filter but honours a region filter.  Rows are the ``by`` groups present
    under all filters; every measure group is one aggregation (map-side
    combined) and joins back to those rows on the ``by`` columns, null
    groups matching null groups.
    """
    by = list(by or [])
    where = dict(where or {})
    catalog = measures or standard_measures()
    wanted = list(dict.fromkeys(b for name in names for b in (DERIVED[name][0] if name in DERIVED else (name,))))
    wide = star.wide.withColumn("Year", filing_year())

    def filtered(skip: tuple[str, ...]) -> DataFrame:
        df = wide
        for col, predicate in where.items():
            if col not in skip:
                df = df.where(predicate(F.col(col)))
        return df

    rows = filtered(()).select(*by).distinct() if by else filtered(()).agg(F.count(F.lit(1)).alias("_rows"))
    # A measure whose own filters replace every grouping column has one value
    # for all rows; it joins on this constant column (a one-row build side).
    rows = rows.withColumn("_one", F.lit(1))
    groups: dict[tuple[str, ...], list[str]] = {}
    for name in wanted:
        groups.setdefault(tuple(sorted(catalog[name].replaces)), []).append(name)
    out = rows
    for replaced, members in groups.items():
        keys = [b for b in by if b not in replaced]
        agg = filtered(replaced).groupBy(*keys).agg(*[catalog[m].value().alias(m) for m in members])
        if keys:
            renamed = agg.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *members)
            cond = None
            for k in keys:
                c = out[k].eqNullSafe(renamed[f"_k_{k}"])
                cond = c if cond is None else cond & c
            out = out.join(renamed, cond, "left").drop(*[f"_k_{k}" for k in keys])
        else:
            out = out.join(F.broadcast(agg.withColumn("_one", F.lit(1))), "_one", "left")
    for name in names:
        if name in DERIVED:
            out = out.withColumn(name, DERIVED[name][1]())
    return out.select(*by, *names)
