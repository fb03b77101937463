"""Loaders shared by the jobs: raw tables, cleaned and enriched requests, the star.

``data_dir`` holds one Parquet table per name (``dumping_requests``,
``request_feed``, ``boundary_zones``, ``category_map``).  Every job reads only
the tables it needs and cleans them itself; nothing is kept between jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.operators.cleaning import CLEAN_COLUMNS, clean_requests
from curbside.operators.reporting import (
    FACT_SOURCE_COLUMNS,
    ReportingStar,
    RequestTotals,
    reporting_star,
    request_totals,
)
from curbside.operators.spatial import impute_zip
from curbside.operators.star import with_keys
from curbside.session import work_dir
from curbside.sources.export import materialize
from curbside.sources.tables import (
    INPUT_ORDER,
    read_boundaries,
    read_category_map,
    read_feed,
    read_requests_table,
    table_path,
)


def raw_requests(spark: SparkSession, data_dir: str, with_order: bool = False) -> DataFrame:
    return read_requests_table(spark, data_dir, with_order=with_order)


def cleaned(spark: SparkSession, data_dir: str, with_order: bool = False, fill_unknown: bool = True) -> DataFrame:
    """The cleaned request table (``fill_unknown=False`` keeps nulls unfilled)."""
    cols = list(CLEAN_COLUMNS) + ([INPUT_ORDER] if with_order else [])
    return clean_requests(raw_requests(spark, data_dir, with_order), fill_unknown=fill_unknown).select(*cols)


def keyed(spark: SparkSession, data_dir: str, with_order: bool = False) -> DataFrame:
    """Cleaned requests with their location and category keys."""
    return with_keys(cleaned(spark, data_dir, with_order))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_boundaries(spark, table_path(data_dir, "boundary_zones"))


def category_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_category_map(spark, table_path(data_dir, "category_map"))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "request_feed"))


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned requests with the polygon-imputed ``zip`` (and the natural keys)."""
    return with_keys(impute_zip(cleaned(spark, data_dir), zones(spark, data_dir)))


def totals(spark: SparkSession, data_dir: str, *attributes: str) -> RequestTotals:
    """Requests counted per value of ``attributes``; the polygons are read only where ``ZIPCode`` is one."""
    requests = cleaned(spark, data_dir)
    if "ZIPCode" in attributes:
        requests = impute_zip(requests, zones(spark, data_dir))
    return request_totals(requests, category_map(spark, data_dir), *attributes)


def star(spark: SparkSession, data_dir: str) -> ReportingStar:
    """The reporting star built from the tables in ``data_dir``.

    The dimensions and the fact both read the enriched requests, so their
    nine source columns are written once per star.
    """
    requests = enriched(spark, data_dir).select(*FACT_SOURCE_COLUMNS)
    requests = materialize(requests, work_dir(spark, "star_requests"))
    return reporting_star(requests, category_map(spark, data_dir))
