"""Cleaning pass over the raw request export.

Every step is a projection of native expressions, so the whole pass fuses
into the scan stage: no shuffle, no Python, and no row is ever dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.parse import extract_zip, finite, number_text, parse_created_ts, whole
from curbside.functions.text import NULL_TOKENS, std_text
from curbside.sources.tables import INPUT_ORDER, RAW_COLUMNS

# Text columns that cleaning fills with a placeholder when missing.
FILLED_COLUMNS = (
    "police_precinct",
    "status",
    "method_received",
    "violation_location",
    "dump_description",
    "location",
)
UNKNOWN = "Unknown"

# Columns dropped as too sparse to use (over three quarters missing).
SPARSE_COLUMNS = ("community_reporting_area",)

# Output columns of the cleaned request table, in order.
CLEAN_COLUMNS = (
    "service_request_number",
    "created_ts",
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
    "violation_location",
    "dump_description",
    "year",
    "month",
    "day",
    "weekday",
    "hour",
)

# As one SQL text: sixteen columns times nineteen separate literals would take
# longer to declare than to evaluate on a small table.
NULL_TOKENS_SQL = ", ".join(f"'{t}'" for t in NULL_TOKENS)

_TYPED = ("created_date", "latitude", "longitude", "zip_code", "council_district")


def conform_raw(raw: DataFrame, passthrough: tuple[str, ...] = ()) -> DataFrame:
    """All sixteen raw columns as text; absent ones become all-null columns.

    ``_input_order`` and the ``passthrough`` columns are carried unchanged.
    """
    present = set(raw.columns)
    cols = [
        (F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
        for c in RAW_COLUMNS
    ]
    extra = [c for c in (INPUT_ORDER, *passthrough) if c in present]
    return raw.select(*cols, *extra)


def with_null_tokens(raw: DataFrame, passthrough: tuple[str, ...] = ()) -> DataFrame:
    """Whole-field null markers and empty fields to null, in every raw column."""
    conformed = conform_raw(raw, passthrough)
    return conformed.select(
        *[F.expr(f"CASE WHEN `{c}` NOT IN ({NULL_TOKENS_SQL}) THEN `{c}` END").alias(c) for c in RAW_COLUMNS],
        *[c for c in conformed.columns if c not in RAW_COLUMNS],
    )


def null_island(lat: Column, lon: Column) -> tuple[Column, Column]:
    """Both coordinates null when both are exactly zero; a single zero stays."""
    keep = ~((lat == 0) & (lon == 0))
    return F.when(keep | keep.isNull(), lat), F.when(keep | keep.isNull(), lon)


def clean_requests(
    raw: DataFrame,
    fill_unknown: bool = True,
    drop_sparse: bool = True,
    passthrough: tuple[str, ...] = (),
) -> DataFrame:
    """Clean and type the raw export (one output row per input row).

    * null markers and empty fields become null;
    * ``created_ts`` from ``M/d/yyyy H:mm``; ZIP is the first five-digit run;
      council district a whole number; coordinates finite numbers, with the
      (0, 0) pair nulled;
    * other text is stripped of Unicode white space, then ``None``, ``nan``
      and empty become null;
    * with ``fill_unknown`` the categorical columns take ``Unknown`` for null;
    * ``year``, ``month``, ``day``, ``hour`` and ``weekday`` from ``created_ts``.

    A hidden ``_input_order`` column, if present, and the ``passthrough``
    columns are carried along unchanged.
    """
    t = with_null_tokens(raw, passthrough)
    extra = [c for c in (INPUT_ORDER, *passthrough) if c in t.columns]
    text_cols = [c for c in CLEAN_COLUMNS if c in RAW_COLUMNS and c not in _TYPED]
    if not drop_sparse:
        text_cols.append("community_reporting_area")

    # Stage 1: strip and parse text once.  Later stages refer to these
    # columns by name, so no regex is evaluated twice per row.
    stage1 = t.select(
        *[std_text(F.col(c)).alias(c) for c in text_cols],
        parse_created_ts(F.col("created_date")).alias("created_ts"),
        extract_zip(F.col("zip_code")).alias("zip_code"),
        number_text(F.col("latitude")).try_cast("double").alias("_lat"),
        number_text(F.col("longitude")).try_cast("double").alias("_lon"),
        number_text(F.col("council_district")).try_cast("double").alias("_district"),
        *extra,
    )
    # Stage 2: finite numbers only; whole district numbers.
    stage2 = stage1.select(
        *[c for c in stage1.columns if c not in ("_lat", "_lon", "_district")],
        finite(F.col("_lat")).alias("_lat"),
        finite(F.col("_lon")).alias("_lon"),
        whole(finite(F.col("_district"))).alias("council_district"),
    )
    lat, lon = null_island(F.col("_lat"), F.col("_lon"))
    ts = F.col("created_ts")
    derived = {
        "latitude": lat,
        "longitude": lon,
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "weekday": F.date_format(ts, "EEEE"),
        "hour": F.hour(ts),
    }
    if fill_unknown:
        for c in FILLED_COLUMNS:
            derived[c] = F.coalesce(F.col(c), F.lit(UNKNOWN))
    out = [derived[c].alias(c) if c in derived else F.col(c) for c in CLEAN_COLUMNS]
    kept = [] if drop_sparse else ["community_reporting_area"]
    return stage2.select(*out, *kept, *extra)


def drop_sparse_columns(df: DataFrame, threshold: float | None = None, names: tuple[str, ...] = SPARSE_COLUMNS) -> DataFrame:
    """Drop columns too sparse to use.

    Without ``threshold`` the fixed ``names`` are dropped (if present).  With
    it, every column whose null share exceeds ``threshold`` (0-1) is dropped;
    the shares come from one aggregate pass (a single small row to the
    driver).
    """
    if threshold is None:
        return df.drop(*[c for c in names if c in df.columns])
    shares = df.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in df.columns]).first()
    sparse = [c for c in df.columns if shares[c] is not None and shares[c] > threshold]
    return df.drop(*sparse)
