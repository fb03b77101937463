"""Readers for the request export, the change feed and the reference tables.

The raw export is read with every column as text: typing is the cleaner's
job, and text keeps ZIP codes with leading zeros and junk values intact.
Readers accept Parquet (the landed form) or headed CSV (the portal's export).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The sixteen raw columns, in export order.
RAW_COLUMNS = (
    "service_request_number",
    "created_date",
    "method_received",
    "status",
    "location",
    "x_value",
    "y_value",
    "latitude",
    "longitude",
    "latitude_longitude",
    "zip_code",
    "council_district",
    "police_precinct",
    "community_reporting_area",
    "violation_location",
    "dump_description",
)

# Portal headers whose snake-case form is not the column name used here.
PORTAL_HEADERS = {
    "Latitude/Longitude": "latitude_longitude",
    "Where is the Illegal Dumping Violation located?": "violation_location",
    "Choose a description of the Illegal Dumping": "dump_description",
}

# Hidden column that records input order: (file path, row position in file).
INPUT_ORDER = "_input_order"

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_row_id", T.LongType(), False),
        T.StructField("service_request_number", T.StringType(), False),
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("received_at", T.TimestampNTZType(), False),
        T.StructField("updated_at", T.TimestampNTZType(), False),
        T.StructField("status", T.StringType(), True),
        T.StructField("is_deleted", T.BooleanType(), False),
        T.StructField("created_date", T.StringType(), True),
        T.StructField("method_received", T.StringType(), True),
        T.StructField("zip_code", T.StringType(), True),
        T.StructField("latitude", T.StringType(), True),
        T.StructField("longitude", T.StringType(), True),
        T.StructField("violation_location", T.StringType(), True),
        T.StructField("dump_description", T.StringType(), True),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def snake_case(header: str) -> str:
    """Portal header to column name: ``ZIP Code`` -> ``zip_code``."""
    if header in PORTAL_HEADERS:
        return PORTAL_HEADERS[header]
    return re.sub(r"[^0-9a-z]+", "_", header.strip().lstrip("﻿").lower()).strip("_")


def _as_text(df: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`").cast("string").alias(snake_case(c)) for c in df.columns]


def read_raw_requests(
    spark: SparkSession, path: str, fmt: str = "parquet", with_order: bool = False, multi_line: bool = False
) -> DataFrame:
    """Raw request export, every column as text.

    ``with_order`` adds ``_input_order``, a struct of the file path and the
    row's position in its file, so that keep-first rules follow the stored
    order no matter how the scan is split.  ``multi_line`` reads CSV fields that
    hold line breaks; Spark then cannot split a file, so export such data as
    several files.
    """
    if fmt == "csv":
        df = (
            spark.read.option("header", True)
            .option("escape", '"')
            .option("multiLine", multi_line)
            .option("inferSchema", False)
            .csv(path)
        )
        order = F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        )
    else:
        df = spark.read.parquet(path)
        order = F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        )
    cols = _as_text(df)
    if with_order:
        cols.append(order.alias(INPUT_ORDER))
    return df.select(*cols)


def spread(df: DataFrame) -> DataFrame:
    """Spread a table with fewer splits than cores over all cores; every other scan is left alone.

    A small file is cut into a few splits, of which one may hold its only row
    group, and the CPU-heavy cleaning would then run on one core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_requests_table(spark: SparkSession, data_dir: str, with_order: bool = False) -> DataFrame:
    return spread(read_raw_requests(spark, table_path(data_dir, "dumping_requests"), with_order=with_order))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Change feed: one row per delivered version of a request."""
    df = spark.read.parquet(path)
    return spread(df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields]))


def read_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Boundary polygons: boundary_id, layer, zone_id, rings (x = lon, y = lat)."""
    return spark.read.parquet(path).select("boundary_id", "layer", "zone_id", "rings")


def read_category_map(spark: SparkSession, path: str) -> DataFrame:
    """Value-to-class mappings for the reporting dimensions."""
    return spark.read.parquet(path).select(
        "map_id", "dimension", "source_value", "class_name", "violation_type", "is_closed"
    )
