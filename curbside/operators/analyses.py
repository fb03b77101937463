"""Dashboard analyses: the tables behind the executive, geographic, category
and temporal pages.

Every analysis aggregates the star's wide fact first (a distributed hash
aggregate with map-side combine), then shapes the small result: spines
such as the 7 x 24 grid or the month list are joined to aggregates, and
ranking windows run over aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from curbside.operators.measures import (
    BASE_YEAR,
    CURRENT_YEAR,
    MIN_BASELINE,
    filing_year,
    change_ratio,
    comparison,
    ranked_growth,
    year_total,
    zip_year_comparison,
)
from curbside.operators.reporting import RequestTotals



def _n() -> Column:
    return F.col("RequestCount")


def _dated() -> Column:
    return F.col("CreatedDateOnly").isNotNull()


def _count(cond: Column | None = None) -> Column:
    return (F.sum(_n()) if cond is None else F.sum(F.when(cond, _n()).otherwise(0))).cast("long")


def _closed() -> Column:
    return _count(F.col("IsClosed"))


def _open() -> Column:
    return _count(F.col("StatusCategory") == "Open")


def _top(df: DataFrame, k: int, order: list[Column], name: str = "rank") -> DataFrame:
    """First ``k`` rows in ``order`` with their position 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


# -------------------------------------------------------- executive page ---


def closure_rate(star: RequestTotals, by: str = "Region", name: str = "region") -> DataFrame:
    """Requests, closed requests (closed duplicates count) and their ratio per group."""
    agg = star.wide.groupBy(F.col(by).alias(name)).agg(_count().alias("requests"), _closed().alias("closed"))
    return agg.withColumn("closure_rate", F.col("closed") / F.col("requests"))


def open_backlog(star: RequestTotals) -> DataFrame:
    """Open requests (status class Open) per region; 0 when none."""
    return star.wide.groupBy(F.col("Region").alias("region")).agg(_open().alias("open_requests"))


def executive_summary(star: RequestTotals, base_year: int = BASE_YEAR, current_year: int = CURRENT_YEAR) -> DataFrame:
    """One row: total, closure rate, open backlog and the overall change."""
    agg = star.wide.agg(
        _count().alias("total_requests"),
        _closed().alias("_closed"),
        _open().alias("open_backlog"),
        year_total(base_year).alias("_base"),
        year_total(current_year).alias("_current"),
    )
    return agg.select(
        "total_requests",
        F.try_divide(F.col("_closed").cast("double"), F.col("total_requests")).alias("closure_rate"),
        "open_backlog",
        change_ratio(F.col("_base"), F.col("_current")).alias("change"),
    )


def monthly_trend(star: RequestTotals, years: tuple[int, int] = (BASE_YEAR, CURRENT_YEAR)) -> DataFrame:
    """Requests per calendar month for two years side by side (always 12 rows)."""
    a, b = years
    agg = (
        star.wide.where(filing_year().isin(a, b))
        .groupBy(F.month("CreatedDateOnly").alias("month"))
        .agg(year_total(a).cast("long").alias(f"requests_{a}"), year_total(b).cast("long").alias(f"requests_{b}"))
    )
    months = star.calendar.select(F.col("Month").alias("month")).distinct()
    spine = months.select(
        "month", F.date_format(F.make_date(F.lit(2000), F.col("month"), F.lit(1)), "MMMM").alias("month_name")
    )
    return spine.join(agg, "month", "left").select("month", "month_name", f"requests_{a}", f"requests_{b}")


def district_summary(star: RequestTotals, base_year: int = BASE_YEAR, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Per council district: volume, closure rate, open backlog and change."""
    agg = star.wide.groupBy(F.col("CouncilDistrict").alias("district")).agg(
        _count().alias("requests"),
        _closed().alias("_closed"),
        _open().alias("open_requests"),
        year_total(base_year).alias("_base"),
        year_total(current_year).alias("_current"),
    )
    return agg.select(
        "district",
        "requests",
        (F.col("_closed") / F.col("requests")).alias("closure_rate"),
        "open_requests",
        change_ratio(F.col("_base"), F.col("_current")).alias("change"),
    )


# ------------------------------------------------------- geographic page ---


def top_zip_hotspots(star: RequestTotals, k: int = 10) -> DataFrame:
    """The k ZIPs with the most requests (null ZIP left out)."""
    agg = star.wide.where(F.col("ZIPCode").isNotNull()).groupBy(F.col("ZIPCode").alias("zip")).agg(
        _count().alias("requests")
    )
    return _top(agg, k, [F.desc("requests"), F.asc("zip")]).select("rank", "zip", "requests")


def hazmat_hotspots(star: RequestTotals, k: int = 10) -> DataFrame:
    """The k ZIPs with the most hazardous-dumping requests."""
    agg = (
        star.wide.where((F.col("TypeCategory") == "Hazardous") & F.col("ZIPCode").isNotNull())
        .groupBy(F.col("ZIPCode").alias("zip"))
        .agg(_count().alias("hazmat_requests"))
    )
    return _top(agg, k, [F.desc("hazmat_requests"), F.asc("zip")]).select("rank", "zip", "hazmat_requests")


def most_improved_zips(
    star: RequestTotals,
    k: int = 10,
    base_year: int = BASE_YEAR,
    current_year: int = CURRENT_YEAR,
    threshold: int = MIN_BASELINE,
) -> DataFrame:
    """ZIPs with a sufficient baseline and the steepest decline (lowest change first)."""
    cmp = zip_year_comparison(star, base_year, current_year, threshold).where(
        F.col("sufficient_baseline") == "Yes"
    )
    order = [F.asc("change"), F.asc_nulls_first("zip")]
    return _top(cmp, k, order, "position").select("position", "zip", "base", "current", "change")


def region_summary(star: RequestTotals, base_year: int = BASE_YEAR, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Per region: all requests, base and comparison year totals, change."""
    agg = star.wide.groupBy(F.col("Region").alias("region")).agg(
        _count().alias("requests"),
        year_total(base_year).cast("long").alias("base"),
        year_total(current_year).cast("long").alias("current"),
    )
    return agg.withColumn("change", change_ratio(F.col("base"), F.col("current")))


def geography_drilldown(star: RequestTotals) -> DataFrame:
    """Totals along region > district > ZIP with subtotals and a grand total.

    ``rollup`` emits all four levels in one aggregation; ``grouping_id``
    tells a rolled-up column from a real null member.
    """
    agg = star.wide.rollup(
        F.col("Region").alias("region"), F.col("CouncilDistrict").alias("district"), F.col("ZIPCode").alias("zip")
    ).agg(F.grouping_id().alias("_gid"), _count().alias("requests"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return agg.select(level.cast("int").alias("level"), "region", "district", "zip", "requests")


def hazmat_requests(star: RequestTotals) -> DataFrame:
    """Per region: all requests and hazardous-dumping requests (null when none)."""
    return star.wide.groupBy(F.col("Region").alias("region")).agg(
        _count().alias("requests"),
        F.sum(F.when(F.col("TypeCategory") == "Hazardous", _n())).cast("long").alias("hazmat_requests"),
    )


def enforcement_window(
    star: RequestTotals, weekday: int = 5, first_hour: int = 0, last_hour: int = 4
) -> DataFrame:
    """Requests filed in a weekday/hour window per region, and their share of dated rows.

    ``weekday`` counts Monday as 1 (Friday = 5).
    """
    day = F.weekday("CreatedDateOnly") + 1
    inside = _dated() & (day == weekday) & F.col("Hour").between(first_hour, last_hour)
    agg = star.wide.groupBy(F.col("Region").alias("region")).agg(
        _count(inside).alias("requests"), _count(_dated()).alias("_dated")
    )
    return agg.select("region", "requests", F.try_divide(F.col("requests").cast("double"), F.col("_dated")).alias("share"))


# --------------------------------------------------------- category page ---


def category_ranking(star: RequestTotals) -> DataFrame:
    """Dump types by volume with a dense rank (equal counts share a rank)."""
    agg = star.wide.groupBy(
        F.col("DumpType").alias("dump_type"), F.col("TypeCategory").alias("type_category")
    ).agg(_count().alias("requests"))
    w = Window.orderBy(F.desc("requests"))
    return agg.withColumn("rank", F.dense_rank().over(w).cast("int"))


def bulk_item_requests(star: RequestTotals) -> DataFrame:
    """Per year: all requests and bulk-item requests (null when none), with the share."""
    agg = star.wide.where(_dated()).groupBy(filing_year().alias("year")).agg(
        _count().alias("requests"),
        F.sum(F.when(F.col("ViolationType") == "Bulk Items", _n())).cast("long").alias("bulk_requests"),
    )
    return agg.withColumn("bulk_share", F.col("bulk_requests") / F.col("requests"))


def counter_trend_categories(
    star: RequestTotals, base_year: int = BASE_YEAR, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Violation types whose change runs against the overall change.

    The overall totals are window sums over the per-type aggregate (the
    types partition the fact), so no second pass or join is needed.
    """
    per = star.wide.groupBy(F.col("ViolationType").alias("violation_type")).agg(
        year_total(base_year).cast("long").alias("base"),
        year_total(current_year).cast("long").alias("current"),
    )
    everything = Window.partitionBy()
    overall = change_ratio(F.sum("base").over(everything), F.sum("current").over(everything))
    out = per.withColumns(
        {"change": change_ratio(F.col("base"), F.col("current")), "overall_change": overall}
    )
    c, o = F.col("change"), F.col("overall_change")
    counter = F.coalesce(((c > 0) & (o < 0)) | ((c < 0) & (o > 0)), F.lit(False))
    return out.withColumn("counter_trend", counter)


def category_growth(
    star: RequestTotals,
    base_year: int = BASE_YEAR,
    current_year: int = CURRENT_YEAR,
    threshold: int = MIN_BASELINE,
) -> DataFrame:
    """Per dump type: change with the baseline rule and a growth rank."""
    cmp = comparison(star.wide, ["DumpType"], base_year, current_year)
    ranked = ranked_growth(cmp, threshold)
    return ranked.select(
        F.col("DumpType").alias("dump_type"), "base", "current", "change", "sufficient_baseline", "rank"
    )


def region_category_matrix(star: RequestTotals) -> DataFrame:
    """Requests by region x type class with every subtotal (``cube``)."""
    agg = star.wide.cube(F.col("Region").alias("region"), F.col("TypeCategory").alias("type_category")).agg(
        F.grouping_id().cast("int").alias("level"), _count().alias("requests")
    )
    return agg.select("level", "region", "type_category", "requests")


def top_location_per_region(star: RequestTotals, k: int = 1) -> DataFrame:
    """Most frequent dump-location types per region (ties all kept)."""
    agg = star.wide.groupBy(F.col("Region").alias("region"), F.col("LocationType").alias("location_type")).agg(
        _count().alias("requests")
    )
    w = Window.partitionBy("region").orderBy(F.desc("requests"))
    ranked = agg.withColumn("rank", F.dense_rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k)


# --------------------------------------------------------- temporal page ---


def day_hour_heatmap(star: RequestTotals) -> DataFrame:
    """Requests per (weekday, hour) on the full 7 x 24 grid (Monday = 1)."""
    agg = star.wide.where(_dated()).groupBy(
        (F.weekday("CreatedDateOnly") + 1).alias("weekday"), F.col("Hour").alias("hour")
    ).agg(_count().alias("requests"))
    spark = star.wide.sparkSession
    grid = spark.range(7 * 24).select(
        (F.col("id") / 24 + 1).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour")
    )
    # Any Monday names its weekday: 2024-01-01 was a Monday.
    name = F.date_format(F.date_add(F.lit("2024-01-01").cast("date"), F.col("weekday") - 1), "EEEE")
    return grid.join(agg, ["weekday", "hour"], "left").select(
        "weekday", name.alias("weekday_name"), "hour", F.coalesce(F.col("requests"), F.lit(0)).cast("long").alias("requests")
    )


def slot_spike_ratio(star: RequestTotals) -> DataFrame:
    """Each slot against the mean of the same hour on the other six weekdays."""
    grid = day_hour_heatmap(star)
    same_hour = F.sum("requests").over(Window.partitionBy("hour"))
    comparable = (same_hour - F.col("requests")) / F.lit(6.0)
    return grid.select(
        "weekday",
        "hour",
        "requests",
        comparable.alias("comparable"),
        F.try_divide(F.col("requests").cast("double"), comparable).alias("ratio"),
    )


def peak_hours(star: RequestTotals, k: int = 3) -> DataFrame:
    """The k busiest filing hours."""
    agg = star.wide.where(_dated()).groupBy(F.col("Hour").alias("hour")).agg(_count().alias("requests"))
    return _top(agg, k, [F.desc("requests"), F.asc("hour")]).select("rank", "hour", "requests")


def weekly_volume(star: RequestTotals) -> DataFrame:
    """Requests per Monday-to-Sunday week, gap-free, with the seasonal weekly mean."""
    wk = F.date_trunc("week", F.col("CreatedDateOnly")).cast("date")
    agg = star.wide.where(_dated()).groupBy(wk.alias("week_start")).agg(_count().alias("requests"))
    bounds = agg.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    spine = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start")
    )
    weeks = spine.join(agg, "week_start", "left").select(
        "week_start", F.coalesce(F.col("requests"), F.lit(0)).cast("long").alias("requests")
    )
    season = F.when(F.month("week_start").isin(6, 7, 8), "summer").otherwise("other")
    w = Window.partitionBy(F.year("week_start"), "season")
    return weeks.withColumn("season", season).withColumn("season_avg", F.avg("requests").over(w))


def same_period_last_year(star: RequestTotals) -> DataFrame:
    """Monthly volume against the same month a year earlier, on the calendar's months."""
    ym = F.date_format("CreatedDateOnly", "yyyy-MM")
    agg = star.wide.where(_dated()).groupBy(ym.alias("year_month")).agg(_count().alias("requests"))
    months = star.calendar.select(F.col("YearMonth").alias("year_month")).distinct()
    spine = months.join(agg, "year_month", "left").select(
        "year_month", F.coalesce(F.col("requests"), F.lit(0)).cast("long").alias("requests")
    )
    prior = F.lag("requests", 12).over(Window.orderBy("year_month"))
    out = spine.withColumn("prior_requests", prior)
    p = F.col("prior_requests")
    return out.withColumn("change", F.when(p > 0, (F.col("requests") - p).cast("double") / p))


def monthly_closure_trend(star: RequestTotals) -> DataFrame:
    """Closure rate by filing month."""
    ym = F.date_format("CreatedDateOnly", "yyyy-MM")
    agg = star.wide.where(_dated()).groupBy(ym.alias("year_month")).agg(
        _count().alias("requests"), _closed().alias("closed")
    )
    return agg.withColumn("closure_rate", F.col("closed") / F.col("requests"))


def channel_shift(star: RequestTotals) -> DataFrame:
    """Share of each intake-channel class per year."""
    agg = star.wide.where(_dated()).groupBy(
        filing_year().alias("year"), F.col("SourceCategory").alias("source_category")
    ).agg(_count().alias("requests"))
    share = F.col("requests") / F.sum("requests").over(Window.partitionBy("year"))
    return agg.withColumn("share", share)


def temporal_coverage(star: RequestTotals, min_rows: int = MIN_BASELINE) -> DataFrame:
    """Requests per calendar year (0 when none), flagging years below ``min_rows``."""
    per_year = star.wide.where(_dated()).groupBy(filing_year().alias("year")).agg(_count().alias("requests"))
    years = star.calendar.select(F.col("Year").alias("year")).distinct()
    out = years.join(per_year, "year", "left").select(
        "year", F.coalesce(F.col("requests"), F.lit(0)).cast("long").alias("requests")
    )
    return out.withColumn("sufficient", F.col("requests") >= min_rows)
