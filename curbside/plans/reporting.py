"""Reporting jobs: the keyed star, its measures and the dashboard tables.

The dimension and fact jobs build the reporting star from the tables in
``data_dir`` (clean -> impute ZIP -> dimensions -> keyed fact).  A measure
needs no keys: its job counts the cleaned requests on the few attributes the
measure uses and evaluates it over the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.operators import analyses, measures, reporting
from curbside.operators.reporting import unresolved_keys
from curbside.plans import common
from curbside.session import work_dir
from curbside.sources.export import materialize, new_run, write_parquet_tables


def reporting_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed reporting fact: surrogate keys, RequestCount = 1, filing hour."""
    return common.star(spark, data_dir).fact


def calendar_dimension(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the gap-free reporting calendar, and beside it the filing dates that it lacks (``missing_dates``)."""
    calendar = reporting.calendar_dimension(spark)
    filed = common.cleaned(spark, data_dir).groupBy(F.to_date("created_ts").alias("Date")).agg(F.count("*").alias("requests"))
    with new_run(spark, output or work_dir(spark, "calendar_dimension")) as out:
        missing = filed.join(calendar, "Date", "left_anti").where("Date is not null")
        write_parquet_tables({"Dim_Date": calendar, "missing_dates": missing}, out)
    return spark.read.parquet(f"{out}/Dim_Date")


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.star(spark, data_dir).geography


def dim_dump_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.dump_type_dimension(common.cleaned(spark, data_dir), common.category_map(spark, data_dir))


def dim_dump_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.dump_location_dimension(common.cleaned(spark, data_dir), common.category_map(spark, data_dir))


def dim_status_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.status_dimension(common.cleaned(spark, data_dir), common.category_map(spark, data_dir))


def dim_request_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.source_dimension(common.cleaned(spark, data_dir), common.category_map(spark, data_dir))


TABLE_ROWS = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])


def reporting_star_build(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Build and write the seven reporting tables; report rows written per table.

    The keyed fact is written first; the key check then reads that copy and
    fails the job, before the dimensions are written, if any key did not
    resolve to exactly one dimension row.
    """
    with new_run(spark, output or work_dir(spark, "reporting_star_build")) as out:
        s = common.star(spark, data_dir)
        tables = s.tables()
        fact = materialize(tables.pop("Fact_IllegalDumping"), f"{out}/Fact_IllegalDumping")
        check = fact.agg(F.count(F.lit(1)).alias("rows"), F.count_if(unresolved_keys(fact)).alias("bad")).first()
        if check["bad"]:
            raise ValueError(f"{check['bad']} fact rows have a key that resolves to no dimension row")
        for name, key in (
            ("Dim_Geography", "GeographyKey"),
            ("Dim_DumpType", "CategoryKey"),
            ("Dim_DumpLocation", "CategoryKey"),
            ("Dim_Status", "StatusKey"),
            ("Dim_RequestSource", "IntakeKey"),
        ):
            dup = tables[name].groupBy(key).count().where("count > 1").limit(1).count()
            if dup:
                raise ValueError(f"{name} repeats a value of {key}")
        counts = {"Fact_IllegalDumping": int(check["rows"])}
        counts.update(write_parquet_tables(tables, out))
    return spark.createDataFrame(sorted(counts.items()), TABLE_ROWS)


def _measure(fn, *attributes: str):
    """A job that evaluates ``fn`` over requests counted per value of ``attributes``."""

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(common.totals(spark, data_dir, *attributes))

    job.table = fn, attributes
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


period_change = _measure(measures.period_change, "CreatedDateOnly")
requests_ytd = _measure(measures.requests_ytd, "CreatedDateOnly")
ytd_vs_prior_year = _measure(measures.ytd_vs_prior_year, "CreatedDateOnly")
zip_year_comparison = _measure(measures.zip_year_comparison, "CreatedDateOnly", "ZIPCode")
zip_change_rank = _measure(measures.zip_change_rank, "CreatedDateOnly", "ZIPCode")
total_requests = _measure(measures.total_requests, "CreatedDateOnly", "ZIPCode")
distinct_zips = _measure(measures.distinct_zips, "ZIPCode")

closure_rate = _measure(analyses.closure_rate, "Region", "IsClosed")
open_backlog = _measure(analyses.open_backlog, "Region", "StatusCategory")
executive_summary = _measure(analyses.executive_summary, "CreatedDateOnly", "IsClosed", "StatusCategory")
monthly_trend = _measure(analyses.monthly_trend, "CreatedDateOnly")
district_summary = _measure(analyses.district_summary, "CreatedDateOnly", "CouncilDistrict", "IsClosed", "StatusCategory")
top_zip_hotspots = _measure(analyses.top_zip_hotspots, "ZIPCode")
hazmat_hotspots = _measure(analyses.hazmat_hotspots, "ZIPCode", "TypeCategory")
most_improved_zips = _measure(analyses.most_improved_zips, "CreatedDateOnly", "ZIPCode")
region_summary = _measure(analyses.region_summary, "CreatedDateOnly", "Region")
geography_drilldown = _measure(analyses.geography_drilldown, "Region", "CouncilDistrict", "ZIPCode")
hazmat_requests = _measure(analyses.hazmat_requests, "Region", "TypeCategory")
enforcement_window = _measure(analyses.enforcement_window, "CreatedDateOnly", "Hour", "Region")
category_ranking = _measure(analyses.category_ranking, "DumpType", "TypeCategory")
bulk_item_requests = _measure(analyses.bulk_item_requests, "CreatedDateOnly", "ViolationType")
counter_trend_categories = _measure(analyses.counter_trend_categories, "CreatedDateOnly", "ViolationType")
category_growth = _measure(analyses.category_growth, "CreatedDateOnly", "DumpType")
region_category_matrix = _measure(analyses.region_category_matrix, "Region", "TypeCategory")
top_location_per_region = _measure(analyses.top_location_per_region, "Region", "LocationType")
day_hour_heatmap = _measure(analyses.day_hour_heatmap, "CreatedDateOnly", "Hour")
slot_spike_ratio = _measure(analyses.slot_spike_ratio, "CreatedDateOnly", "Hour")
peak_hours = _measure(analyses.peak_hours, "CreatedDateOnly", "Hour")
weekly_volume = _measure(analyses.weekly_volume, "CreatedDateOnly")
same_period_last_year = _measure(analyses.same_period_last_year, "CreatedDateOnly")
monthly_closure_trend = _measure(analyses.monthly_closure_trend, "CreatedDateOnly", "IsClosed")
channel_shift = _measure(analyses.channel_shift, "CreatedDateOnly", "SourceCategory")
temporal_coverage = _measure(analyses.temporal_coverage, "CreatedDateOnly")


# The four dashboard pages and the tables each one shows.
DASHBOARD_PAGES = {
    "executive": {
        "executive_summary": executive_summary,
        "monthly_trend": monthly_trend,
        "closure_rate": closure_rate,
        "open_backlog": open_backlog,
        "district_summary": district_summary,
    },
    "geographic": {
        "zip_change_rank": zip_change_rank,
        "top_zip_hotspots": top_zip_hotspots,
        "most_improved_zips": most_improved_zips,
        "region_summary": region_summary,
        "geography_drilldown": geography_drilldown,
        "hazmat_hotspots": hazmat_hotspots,
    },
    "category": {
        "category_ranking": category_ranking,
        "category_growth": category_growth,
        "counter_trend_categories": counter_trend_categories,
        "region_category_matrix": region_category_matrix,
        "top_location_per_region": top_location_per_region,
        "bulk_item_requests": bulk_item_requests,
    },
    "temporal": {
        "requests_ytd": requests_ytd,
        "same_period_last_year": same_period_last_year,
        "day_hour_heatmap": day_hour_heatmap,
        "slot_spike_ratio": slot_spike_ratio,
        "peak_hours": peak_hours,
        "weekly_volume": weekly_volume,
        "channel_shift": channel_shift,
    },
}

PAGE_ROWS = T.StructType(
    [
        T.StructField("page", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def dashboard_extract(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Refresh all four dashboard pages in one job.

    The columns that the pages use are cleaned and written once; every table counts
    that copy on its own few columns.
    Each page's tables land under ``<page>/<table>`` of a new run in ``output``, as Parquet.
    """
    requests = materialize(common.enriched(spark, data_dir).select(*reporting.FACT_SOURCE_COLUMNS), work_dir(spark, "dashboard_requests"))
    categories, built = common.category_map(spark, data_dir), {}
    for page, tables in DASHBOARD_PAGES.items():
        for name, job in tables.items():
            measure, attributes = job.table
            built[f"{page}/{name}"] = measure(reporting.request_totals(requests, categories, *attributes))
    with new_run(spark, output or work_dir(spark, "dashboard_extract")) as out:
        counts = write_parquet_tables(built, out)
    rows = [(key.split("/")[0], key.split("/")[1], n) for key, n in counts.items()]
    return spark.createDataFrame(rows, PAGE_ROWS)
