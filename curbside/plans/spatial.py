"""Spatial enrichment jobs: ZIP, district and precinct from boundary polygons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.operators import spatial
from curbside.plans import common
from curbside.session import work_dir
from curbside.sources.export import materialize, new_run


def zip_imputation(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Fill missing ZIPs from the containing ZIP polygon; write the enriched table.

    Returns the ZIP imputation report read back from the written table.
    """
    enriched = common.enriched(spark, data_dir)
    with new_run(spark, output or work_dir(spark, "zip_imputation")) as out:
        written = materialize(enriched, out)
    return written.select("service_request_number", "latitude", "longitude", "zip_before", "zip", "zip_source")


def district_precinct_imputation(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Fill missing council district and precinct from their polygons; write the enriched cleaned table.

    Returns the filled columns and their sources, read back from that table.
    """
    clean = common.cleaned(spark, data_dir, fill_unknown=False)
    filled = spatial.impute_district_precinct(clean, common.zones(spark, data_dir))
    with new_run(spark, output or work_dir(spark, "district_precinct_imputation")) as out:
        written = materialize(filled, out)
    return written.select(
        "service_request_number", "council_district", "district_source", "police_precinct", "precinct_source"
    )


def zip_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP completeness before and after imputation."""
    return spatial.zip_completeness(common.enriched(spark, data_dir))


def points_outside_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with valid coordinates outside every ZIP polygon."""
    return spatial.points_outside_zones(common.cleaned(spark, data_dir), common.zones(spark, data_dir))


def zip_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose stated ZIP contradicts their coordinates."""
    return spatial.zip_conflicts(common.cleaned(spark, data_dir), common.zones(spark, data_dir))
