"""Reporting star: gap-free calendar, classed dimensions with surrogate keys, keyed fact.

All five value dimensions come from ONE grouping-sets aggregation over the
enriched requests (one scan, one shuffle, partial aggregation per task).
That small result is written once to the shared work folder (counted on the way),
and each dimension is broadcast into the fact's key-assignment join only
when its count is under the bound; otherwise the join is shuffled.

Surrogate keys number the sorted distinct values in one window: these are
class values and combinations of zones, never fact rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from curbside.operators.sizing import DEFAULT_MAX_BROADCAST_ROWS, broadcast_if_small
from curbside.session import work_dir
from curbside.sources.export import materialize

CALENDAR_START = "2021-01-01"
CALENDAR_END = "2026-12-31"
CITY = "Port Alder"
STATE = "WA"
OTHER = "Other"

FACT_COLUMNS = (
    "ServiceRequestID",
    "CreatedDateOnly",
    "GeographyKey",
    "DumpTypeKey",
    "DumpLocationKey",
    "StatusKey",
    "IntakeKey",
    "RequestCount",
    "Hour",
)

# Dimension attributes the wide fact carries for analyses.
ATTRIBUTES = (
    "ZIPCode",
    "CouncilDistrict",
    "Region",
    "DumpType",
    "ViolationType",
    "TypeCategory",
    "LocationType",
    "LocationCategory",
    "Status",
    "StatusCategory",
    "IsClosed",
    "Source",
    "SourceCategory",
)


def calendar_dimension(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Gap-free calendar from ``start`` to ``end``: 16 columns, Monday = 1, ISO week."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("Date")
    )
    d = F.col("Date")
    return days.select(
        d,
        F.year(d).alias("Year"),
        F.quarter(d).alias("Quarter"),
        F.month(d).alias("Month"),
        F.date_format(d, "MMMM").alias("MonthName"),
        F.date_format(d, "MMM").alias("MonthShort"),
        F.dayofmonth(d).alias("Day"),
        (F.weekday(d) + 1).alias("DayOfWeek"),
        F.date_format(d, "EEEE").alias("DayOfWeekName"),
        (F.weekday(d) >= 5).alias("IsWeekend"),
        F.weekofyear(d).alias("WeekOfYear"),
        F.dayofyear(d).alias("DayOfYear"),
        F.date_format(d, "yyyy-MM").alias("YearMonth"),
        (F.year(d) * 100 + F.month(d)).alias("YearMonthNum"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "), F.year(d).cast("string")).alias(
            "QuarterName"
        ),
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).alias("DateKey"),
    )


def class_map(category_map: DataFrame, dimension: str) -> DataFrame:
    """One mapping row per source value of ``dimension`` (lowest map_id wins)."""
    rows = category_map.where(F.col("dimension") == dimension)
    first = F.min_by(F.struct("class_name", "violation_type", "is_closed"), F.col("map_id"))
    return rows.groupBy("source_value").agg(first.alias("m")).select("source_value", "m.*")


# Columns of the enriched requests that the star is built from.
FACT_SOURCE_COLUMNS = (
    "service_request_number",
    "created_ts",
    "zip",
    "council_district",
    "police_precinct",
    "dump_description",
    "violation_location",
    "status",
    "method_received",
)


def _numbered(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Surrogate key ``key``: rows numbered 1, 2, ... in ascending ``order``, nulls first.

    The rows are distinct class values and zone combinations, whose number
    does not grow with the requests.
    """
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.withColumn(key, F.row_number().over(w).cast("int"))


def _classed(values: DataFrame, column: str, name: str, category_map: DataFrame, mapping: str) -> DataFrame:
    """Distinct values of ``column`` as ``name``, each with its row of the category map."""
    classes = class_map(category_map, mapping)
    named = values.select(F.col(column).alias(name)).distinct()
    return named.join(classes, named[name] == classes["source_value"], "left")


def dump_type_dimension(requests: DataFrame, category_map: DataFrame) -> DataFrame:
    """Dump types of the cleaned ``requests``, classed and numbered; unmapped ones are ``Other``."""
    types = _classed(requests, "dump_description", "DumpType", category_map, "dump_type")
    # A mapped type may have no violation type, and keeps none.
    violation = F.when(F.col("source_value").isNotNull(), F.col("violation_type")).otherwise(F.lit(OTHER))
    types = types.select("DumpType", violation.alias("ViolationType"), F.coalesce("class_name", F.lit(OTHER)).alias("TypeCategory"))
    return _numbered(types, "CategoryKey", ["DumpType"]).select("CategoryKey", *types.columns)


def dump_location_dimension(requests: DataFrame, category_map: DataFrame) -> DataFrame:
    """Kinds of dump location, classed and numbered."""
    places = _classed(requests, "violation_location", "LocationType", category_map, "dump_location")
    places = places.select("LocationType", F.coalesce("class_name", F.lit(OTHER)).alias("LocationCategory"))
    return _numbered(places, "CategoryKey", ["LocationType"]).select("CategoryKey", *places.columns)


def status_dimension(requests: DataFrame, category_map: DataFrame) -> DataFrame:
    """Statuses, classed and numbered, and whether each counts as closed."""
    statuses = _classed(requests, "status", "Status", category_map, "status")
    closed = F.coalesce("is_closed", F.lit(False)).alias("IsClosed")
    statuses = statuses.select("Status", F.coalesce("class_name", F.lit(OTHER)).alias("StatusCategory"), closed)
    return _numbered(statuses, "StatusKey", ["Status"]).select("StatusKey", *statuses.columns)


def source_dimension(requests: DataFrame, category_map: DataFrame) -> DataFrame:
    """Intake channels, classed and numbered."""
    sources = _classed(requests, "method_received", "Source", category_map, "request_source")
    sources = sources.select("Source", F.coalesce("class_name", F.lit(OTHER)).alias("SourceCategory"))
    return _numbered(sources, "IntakeKey", ["Source"]).select("IntakeKey", *sources.columns)


# Grouping sets of the enriched requests, one per value dimension.
_DIM_SETS = {
    "geography": ("zip", "council_district", "police_precinct"),
    "dump_type": ("dump_description",),
    "dump_location": ("violation_location",),
    "status": ("status",),
    "source": ("method_received",),
}


def dimension_values(enriched: DataFrame) -> DataFrame:
    """Distinct values of every dimension, tagged by dimension, in one aggregation."""
    cols = sorted({c for cs in _DIM_SETS.values() for c in cs})
    tag = None
    for name, cs in _DIM_SETS.items():
        cond = F.grouping(cs[0]) == 0
        tag = F.when(cond, F.lit(name)) if tag is None else tag.when(cond, F.lit(name))
    return enriched.groupingSets([list(cs) for cs in _DIM_SETS.values()], *cols).agg(
        tag.alias("dimension"), F.count(F.lit(1)).alias("requests")
    )


@dataclass
class RequestTotals:
    """What the measures read.  ``wide`` has a RequestCount per row, which measures sum, beside the attributes."""

    calendar: DataFrame
    wide: DataFrame


# Attributes that the cleaned requests hold, by column, and those that are part of one.
_PARTS = {
    "CreatedDateOnly": F.to_date,
    "Hour": F.hour,
}
_OWN = {
    "CreatedDateOnly": "created_ts",
    "Hour": "created_ts",
    "ZIPCode": "zip",
    "CouncilDistrict": "council_district",
    "Region": "police_precinct",
    "DumpType": "dump_description",
    "LocationType": "violation_location",
    "Status": "status",
    "Source": "method_received",
}
# Attributes that the category map gives: the attribute mapped, the mapping, and the value.
_CLASSED = {
    "ViolationType": ("DumpType", "dump_type", "violation_type"),
    "TypeCategory": ("DumpType", "dump_type", "class_name"),
    "LocationCategory": ("LocationType", "dump_location", "class_name"),
    "StatusCategory": ("Status", "status", "class_name"),
    "IsClosed": ("Status", "status", "is_closed"),
    "SourceCategory": ("Source", "request_source", "class_name"),
}


def request_totals(requests: DataFrame, category_map: DataFrame, *attributes: str) -> RequestTotals:
    """Requests counted per value of ``attributes``, the only ones a measure over the result can use.

    The requests are counted on their own columns first; classes are then
    looked up once per distinct value combination, not once per request.
    """
    own = list(dict.fromkeys(_CLASSED[a][0] if a in _CLASSED else a for a in attributes))
    columns = [_PARTS.get(a, F.col)(_OWN[a]).alias(a) for a in own]
    totals = requests.groupBy(*columns).agg(F.count(F.lit(1)).alias("RequestCount"))
    for attribute, mapping in dict.fromkeys(_CLASSED[a][:2] for a in attributes if a in _CLASSED):
        classes = class_map(category_map, mapping)
        found = classes.select(F.col("source_value").alias("_value"), F.struct(*classes.columns).alias(f"_{mapping}"))
        totals = totals.join(found, F.col(attribute) == F.col("_value"), "left").drop("_value")
    classed = {}
    for a in attributes:
        if a in _CLASSED:
            _, mapping, value = _CLASSED[a]
            found = F.col(f"_{mapping}")
            if a == "ViolationType":  # a mapped type may have none
                classed[a] = F.when(found.isNotNull(), found[value]).otherwise(F.lit(OTHER))
            else:
                classed[a] = F.coalesce(found[value], F.lit(False if a == "IsClosed" else OTHER))
    wide = totals.select(*own, "RequestCount", *[c.alias(a) for a, c in classed.items()])
    return RequestTotals(calendar=calendar_dimension(requests.sparkSession), wide=wide)


@dataclass
class ReportingStar(RequestTotals):
    """Reporting star.  ``wide`` is the fact with every dimension attribute."""

    geography: DataFrame
    dump_type: DataFrame
    dump_location: DataFrame
    status: DataFrame
    source: DataFrame

    @property
    def fact(self) -> DataFrame:
        """The keyed fact table (surrogate keys, RequestCount, Hour)."""
        return self.wide.select(*FACT_COLUMNS)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "Fact_IllegalDumping": self.fact,
            "Dim_Date": self.calendar,
            "Dim_Geography": self.geography,
            "Dim_DumpType": self.dump_type,
            "Dim_DumpLocation": self.dump_location,
            "Dim_Status": self.status,
            "Dim_RequestSource": self.source,
        }


def reporting_star(
    enriched: DataFrame,
    category_map: DataFrame,
    city: str = CITY,
    state: str = STATE,
    start: str = CALENDAR_START,
    end: str = CALENDAR_END,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> ReportingStar:
    """Build the reporting star from cleaned requests with an imputed ``zip``.

    Region is the cleaned police precinct.  Class mappings come from
    ``category_map``; values without a mapping are classed ``Other``.
    """
    spark = enriched.sparkSession
    # One pass over the requests; the written copy cuts the lineage, so the
    # size check and the five dimension joins read a few kilobytes.
    # Row counts per dimension come from ``observe`` on that write: the size
    # check needs no extra job.
    obs = Observation()
    counted = dimension_values(enriched).observe(
        obs, *[F.count_if(F.col("dimension") == name).alias(name) for name in _DIM_SETS]
    )
    values = materialize(counted, work_dir(spark, "dimension_values"))
    sizes = {name: int(obs.get[name]) for name in _DIM_SETS}

    def of(name: str) -> DataFrame:
        return values.where(F.col("dimension") == name)

    geography = _numbered(
        of("geography").select(
            F.col("zip").alias("ZIPCode"),
            F.col("council_district").alias("CouncilDistrict"),
            F.col("police_precinct").alias("Region"),
        ),
        "GeographyKey",
        ["ZIPCode", "CouncilDistrict", "Region"],
    ).select("GeographyKey", "ZIPCode", "CouncilDistrict", "Region", F.lit(city).alias("City"), F.lit(state).alias("State"))

    dump_type = dump_type_dimension(of("dump_type"), category_map)
    dump_location = dump_location_dimension(of("dump_location"), category_map)
    status = status_dimension(of("status"), category_map)
    source = source_dimension(of("source"), category_map)

    def side(df: DataFrame, name: str) -> DataFrame:
        return broadcast_if_small(df, max_broadcast_rows, rows=sizes.get(name, 0))

    # Fact-side join columns get private names: column resolution is
    # case-insensitive, so ``status`` would clash with the dimension's ``Status``.
    e = enriched.select(
        F.col("service_request_number").alias("_id"),
        F.col("created_ts").alias("_ts"),
        F.col("zip").alias("_zip"),
        F.col("council_district").alias("_district"),
        F.col("police_precinct").alias("_region"),
        F.col("dump_description").alias("_type"),
        F.col("violation_location").alias("_location"),
        F.col("status").alias("_status"),
        F.col("method_received").alias("_source"),
    )
    g = side(geography, "geography").drop("City", "State")
    w = e.join(
        g,
        e["_zip"].eqNullSafe(g["ZIPCode"])
        & e["_district"].eqNullSafe(g["CouncilDistrict"])
        & e["_region"].eqNullSafe(g["Region"]),
        "left",
    )
    t = side(dump_type, "dump_type").withColumnRenamed("CategoryKey", "DumpTypeKey")
    w = w.join(t, w["_type"].eqNullSafe(t["DumpType"]), "left")
    loc = side(dump_location, "dump_location").withColumnRenamed("CategoryKey", "DumpLocationKey")
    w = w.join(loc, w["_location"].eqNullSafe(loc["LocationType"]), "left")
    s = side(status, "status")
    w = w.join(s, w["_status"].eqNullSafe(s["Status"]), "left")
    so_b = side(source, "source")
    w = w.join(so_b, w["_source"].eqNullSafe(so_b["Source"]), "left")

    wide = w.select(
        F.col("_id").alias("ServiceRequestID"),
        F.to_date("_ts").alias("CreatedDateOnly"),
        "GeographyKey",
        "DumpTypeKey",
        "DumpLocationKey",
        "StatusKey",
        "IntakeKey",
        F.lit(1).alias("RequestCount"),
        F.hour("_ts").alias("Hour"),
        *ATTRIBUTES,
    )
    return ReportingStar(
        calendar=calendar_dimension(spark, start, end),
        geography=geography,
        dump_type=dump_type,
        dump_location=dump_location,
        status=status,
        source=source,
        wide=wide,
    )


def unresolved_keys(fact: DataFrame) -> Column:
    """Predicate: some surrogate key of a fact row did not resolve."""
    keys = ["GeographyKey", "DumpTypeKey", "DumpLocationKey", "StatusKey", "IntakeKey"]
    out = F.col(keys[0]).isNull()
    for k in keys[1:]:
        out = out | F.col(k).isNull()
    return out
