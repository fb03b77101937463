"""Jobs about where dump sites lie: nearest ZIP areas, hot spots and sites in use over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators import hotspots, nearest, site_periods
from curbside.plans import common, spatial
from curbside.session import work_dir
from curbside.sources.export import materialize, new_run


def nearest_zip_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose point lies in no ZIP area, with the nearest area and the ZIP it gives them within 2 km."""
    outside = materialize(spatial.points_outside_zones(spark, data_dir), work_dir(spark, "nearest_zip_fill"))
    return nearest.fill_nearest_zip(outside, common.zones(spark, data_dir), limit_m=2000.0)


def significant_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells where more dump sites crowd together than chance explains, and all others beside them."""
    return hotspots.significant_hot_spots(common.keyed(spark, data_dir), common.zones(spark, data_dir))


def site_overlap_periods(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Dump sites used in both of two years, and in only one of them, from stored monthly summaries."""
    with new_run(spark, output or work_dir(spark, "monthly_sites")) as path:
        summaries = materialize(site_periods.monthly_sites(common.keyed(spark, data_dir)), path)
    compared = site_periods.compare_periods(site_periods.sites_by_period(summaries, F.year("month")))
    return compared.withColumnsRenamed({"a": "year_a", "b": "year_b"})
