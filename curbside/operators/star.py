"""Natural-key star schema: one fact and five dimensions from the cleaned table.

The fact is a projection of the cleaned rows (no shuffle).  Each dimension
is one hash aggregation with map-side partial aggregation, so a hot key (one
address may hold a tenth of all rows) is pre-combined in every task before
the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.keys import category_key, round_half_even, shortest_decimal
from curbside.functions.text import normalize_address
from curbside.sources.tables import INPUT_ORDER

FACT_COLUMNS = (
    "service_request_number",
    "created_ts",
    "created_date",
    "method_received",
    "status",
    "police_precinct",
    "council_district",
    "zip_code",
    "violation_location",
    "dump_description",
    "location_key",
    "category_key",
)

LOCATION_COLUMNS = (
    "location",
    "latitude",
    "longitude",
    "zip_code",
    "police_precinct",
    "council_district",
)


def with_keys(clean: DataFrame) -> DataFrame:
    """Add ``location_key`` and ``category_key`` to cleaned rows.

    Rows that already carry both keys are returned as they are.  The rounded
    coordinates get their own projection first: the key formatting refers to each several times, and keeping them as columns
    keeps the generated code small instead of repeating the rounding.
    """
    if {"location_key", "category_key"} <= set(clean.columns):
        return clean
    rounded = clean.withColumns(
        {"_lat4": round_half_even(F.col("latitude"), 4), "_lon4": round_half_even(F.col("longitude"), 4)}
    )
    coords = F.concat(shortest_decimal(F.col("_lat4")), F.lit(","), shortest_decimal(F.col("_lon4")))
    has_point = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    keyed = rounded.withColumns(
        {
            "location_key": F.coalesce(F.when(has_point, coords), normalize_address(F.col("location"))),
            "category_key": category_key(F.col("violation_location"), F.col("dump_description")),
        }
    )
    return keyed.drop("_lat4", "_lon4")


def fact_requests(clean: DataFrame) -> DataFrame:
    """Natural-key fact: one row per cleaned row, repeats kept."""
    keyed = with_keys(clean).withColumn("created_date", F.to_date("created_ts"))
    return keyed.select(*FACT_COLUMNS)


def dim_location(clean: DataFrame, order_col: str = INPUT_ORDER) -> DataFrame:
    """One row per location key, taken whole from the key's first row in input order.

    ``min_by`` over the input-order column is an aggregate with partial
    aggregation, so a hot key costs one small row per task, unlike a
    window sort that would pull the whole key into one task.  A null key
    forms one group.
    """
    keyed = with_keys(clean)
    first = F.min_by(F.struct(*LOCATION_COLUMNS), F.col(order_col)).alias("first")
    return keyed.groupBy("location_key").agg(first).select("location_key", "first.*")


def dim_category(clean: DataFrame) -> DataFrame:
    """Distinct (violation_location, dump_description) pairs, case-sensitive, with key."""
    pairs = clean.select("violation_location", "dump_description").distinct()
    return pairs.withColumn(
        "category_key", category_key(F.col("violation_location"), F.col("dump_description"))
    )


def dim_date(fact: DataFrame) -> DataFrame:
    """Observed dates only (gaps possible); Monday = 0 and ISO week."""
    d = F.col("Date")
    dates = fact.select(F.col("created_date").alias("Date")).where(d.isNotNull()).distinct()
    return dates.select(
        d,
        F.year(d).alias("Year"),
        F.month(d).alias("MonthNumber"),
        F.date_format(d, "MMMM").alias("MonthName"),
        F.weekday(d).alias("DayOfWeekNumber"),
        F.date_format(d, "EEEE").alias("DayOfWeekName"),
        F.weekofyear(d).alias("WeekOfYear"),
    )


def distinct_values(fact: DataFrame, column: str, name: str) -> DataFrame:
    """Distinct non-null values of one fact column."""
    return fact.select(F.col(column).alias(name)).where(F.col(name).isNotNull()).distinct()


@dataclass
class NaturalStar:
    """The natural-key star: fact plus five dimensions, all lazy DataFrames."""

    fact: DataFrame
    dim_date: DataFrame
    dim_location: DataFrame
    dim_category: DataFrame
    dim_intake: DataFrame
    dim_status: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Tables under their export names."""
        return {
            "fact_illegal_dumping": self.fact,
            "dim_date": self.dim_date,
            "dim_location": self.dim_location,
            "dim_category": self.dim_category,
            "dim_intake": self.dim_intake,
            "dim_status": self.dim_status,
        }


def star_schema(clean: DataFrame, order_col: str = INPUT_ORDER) -> NaturalStar:
    """Build the fact and the five dimensions from one cleaned table.

    Sorting is left to the consumer: exports are sets of part files, and a
    global sort would add a range shuffle for no reader's benefit.
    """
    fact = fact_requests(clean)
    return NaturalStar(
        fact=fact,
        dim_date=dim_date(fact),
        dim_location=dim_location(clean, order_col),
        dim_category=dim_category(clean),
        dim_intake=distinct_values(fact, "method_received", "method_received"),
        dim_status=distinct_values(fact, "status", "status"),
    )
