"""Daily refresh of the reporting star: lasting surrogate keys, and a fact table stored by filing year.

Keys are registered once and kept for good.  The registry is a table of
dimension members that every batch can extend; members that a batch brings take
the numbers after the greatest one so far, in the order in which a first load
would number them.

The fact is stored in one folder per filing year.  A batch changes only the years
that its requests leave or join; those are written anew, and the state names the
current folder of every year, so the files of all other years stay as they are.
Reads by filing year open the folders of those years alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from curbside.functions.parse import whole
from curbside.operators.cleaning import UNKNOWN, clean_requests
from curbside.operators.commits import State, folder_names
from curbside.operators.reporting import CITY, FACT_COLUMNS, OTHER, STATE, class_map, unresolved_keys
from curbside.operators.sizing import broadcast_if_small
from curbside.operators.spatial import impute_zip, locate
from curbside.session import work_dir
from curbside.sources.export import materialize, write_counted

# The dimensions, the request columns that make up a member, and the fact's key column.
GEOGRAPHY = ("zip", "council_district", "police_precinct")
VALUES = {
    "dump_type": ("dump_description", "DumpTypeKey"),
    "dump_location": ("violation_location", "DumpLocationKey"),
    "status": ("status", "StatusKey"),
    "request_source": ("method_received", "IntakeKey"),
}
MEMBER = ("dimension", "zip", "district", "value")

# When a version of a request came about; export rows have none.
VERSION = ("updated_at", "batch_id", "feed_row_id")
REQUEST_COLUMNS = ("service_request_number", "created_ts", *GEOGRAPHY, *(column for column, _ in VALUES.values()))

UNDATED, WITHDRAWN = "undated", "withdrawn"


def prepared_versions(feed: DataFrame, zones: DataFrame) -> DataFrame:
    """Feed rows with the columns of cleaned, ZIP-imputed requests.

    The feed has neither district nor precinct, so both come from the zones
    around the point; on a shared edge, the smallest zone_id counts.
    """
    clean = clean_requests(feed, passthrough=(*VERSION, "is_deleted"))
    located = locate(impute_zip(clean, zones), zones, ("council_district", "police_precinct"), edges=True)
    located = located.withColumn("council_district", whole(F.col("council_district_zone").try_cast("double")))
    located = located.withColumn("police_precinct", F.coalesce("police_precinct_zone", F.lit(UNKNOWN)))
    return located.select(*REQUEST_COLUMNS, F.struct(*VERSION).alias("version"), "batch_id", "is_deleted")


# ---------------------------------------------------------------- keys --


def members(requests: DataFrame, batch: Column | None = None) -> DataFrame:
    """Distinct members of all dimensions in ``requests``, with the first batch that has each."""
    empty = F.lit(None)
    kinds = [F.struct(F.lit("geography").alias("dimension"), F.col("zip"), F.col("council_district").alias("district"), F.col("police_precinct").alias("value"))]
    for dimension, (column, _) in VALUES.items():
        kinds.append(F.struct(F.lit(dimension).alias("dimension"), empty.cast("string").alias("zip"), empty.cast("long").alias("district"), F.col(column).alias("value")))
    batch = empty.cast("long") if batch is None else batch
    return requests.select(F.inline(F.array(*kinds)), batch.alias("batch")).groupBy(*MEMBER).agg(F.min("batch").alias("first_batch"))


def same_member(a: DataFrame, b: DataFrame) -> Column:
    return (a["dimension"] == b["dimension"]) & a["zip"].eqNullSafe(b["zip"]) & a["district"].eqNullSafe(b["district"]) & a["value"].eqNullSafe(b["value"])


def new_keys(found: DataFrame, known: DataFrame | None) -> DataFrame:
    """Keys for the members in ``found`` that ``known`` lacks: batch by batch, in ascending order of their values.

    Members are class values and combinations of zones, whose number does not
    grow with the requests; each dimension's new ones are numbered together.
    """
    last = F.lit(0)
    if known is not None:
        found = found.join(known, same_member(found, known), "left_anti")
        greatest = known.groupBy(F.col("dimension").alias("_dimension")).agg(F.max("surrogate_key").alias("_last"))
        found = found.join(F.broadcast(greatest), F.col("dimension") == F.col("_dimension"), "left")
        last = F.coalesce("_last", F.lit(0))
    order = Window.partitionBy("dimension").orderBy(*[F.col(c).asc_nulls_first() for c in ("first_batch", "zip", "district", "value")])
    return found.select(*MEMBER, (last + F.row_number().over(order)).cast("int").alias("surrogate_key"), "first_batch")


def read_keys(spark: SparkSession, state: State) -> DataFrame:
    """The key registry: dimension, zip, district, value, surrogate_key, first_batch."""
    return spark.read.parquet(*state["keys"])


def extend_keys(spark: SparkSession, state_dir: str, state: State, found: DataFrame) -> State:
    """Register the new members in ``found``; the part written for them joins those of earlier commits."""
    known = read_keys(spark, state) if state.get("keys") else None
    path = f"{state_dir}/keys/{uuid.uuid4().hex}"
    added = write_counted(new_keys(found, known), path)
    return state if known is not None and not added else {**state, "keys": [*state.get("keys", []), path]}


def key_list(keys: DataFrame) -> DataFrame:
    """The registry with each member as one text; the parts of a geography are joined by ``|``, nulls being empty."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("zip", "district", "value")]
    member = F.when(F.col("dimension") == "geography", F.concat_ws("|", *parts)).otherwise(F.col("value"))
    return keys.select("dimension", member.alias("member"), "surrogate_key", "first_batch")


def dimension_tables(keys: DataFrame, category_map: DataFrame) -> dict[str, DataFrame]:
    """The five keyed dimensions of the registry, classed by ``category_map``; values without a class are ``Other``."""

    def classed(dimension: str, key: str, name: str, **columns: tuple[str, object]) -> DataFrame:
        classes = class_map(category_map, dimension)
        rows = keys.where(F.col("dimension") == dimension).join(classes, F.col("value") == F.col("source_value"), "left")
        found = F.col("source_value").isNotNull()
        # A mapped type may have no violation type, and keeps none.
        values = [F.when(found, F.col(c)).otherwise(F.lit(other)).alias(alias) for alias, (c, other) in columns.items()]
        return rows.select(F.col("surrogate_key").alias(key), F.col("value").alias(name), *values)

    return {
        "Dim_Geography": keys.where("dimension = 'geography'").select(
            F.col("surrogate_key").alias("GeographyKey"), F.col("zip").alias("ZIPCode"), F.col("district").alias("CouncilDistrict"),
            F.col("value").alias("Region"), F.lit(CITY).alias("City"), F.lit(STATE).alias("State"),
        ),
        "Dim_DumpType": classed("dump_type", "CategoryKey", "DumpType", ViolationType=("violation_type", OTHER), TypeCategory=("class_name", OTHER)),
        "Dim_DumpLocation": classed("dump_location", "CategoryKey", "LocationType", LocationCategory=("class_name", OTHER)),
        "Dim_Status": classed("status", "StatusKey", "Status", StatusCategory=("class_name", OTHER), IsClosed=("is_closed", False)),
        "Dim_RequestSource": classed("request_source", "IntakeKey", "Source", SourceCategory=("class_name", OTHER)),
    }


# ---------------------------------------------------------------- fact --


def with_surrogate_keys(requests: DataFrame, keys: DataFrame) -> DataFrame:
    """``requests`` with the five key columns of the fact."""
    size = keys.count()

    def side(dimension: str, key: str, *columns: str) -> DataFrame:
        chosen = keys.where(F.col("dimension") == dimension)
        return broadcast_if_small(chosen.select(*[F.col(c).alias(f"_{c}") for c in columns], F.col("surrogate_key").alias(key)), rows=size)

    places = side("geography", "GeographyKey", "zip", "district", "value")
    same = F.col("zip").eqNullSafe(places["_zip"]) & F.col("council_district").eqNullSafe(places["_district"])
    keyed = requests.join(places, same & F.col("police_precinct").eqNullSafe(places["_value"]), "left").drop("_zip", "_district", "_value")
    for dimension, (column, key) in VALUES.items():
        values = side(dimension, key, "value")
        keyed = keyed.join(values, F.col(column).eqNullSafe(values["_value"]), "left").drop("_value")
    return keyed


def fact_rows(requests: DataFrame, keys: DataFrame, version: Column, withdrawn: Column) -> DataFrame:
    """Rows of the stored fact: its columns, the version they come from, and the part they belong to."""
    day = F.to_date("created_ts")
    year = F.when(withdrawn, WITHDRAWN).otherwise(F.coalesce(F.year(day).cast("string"), F.lit(UNDATED)))
    return with_surrogate_keys(requests, keys).select(
        F.col("service_request_number").alias("ServiceRequestID"), day.alias("CreatedDateOnly"),
        *FACT_COLUMNS[2:7], F.lit(1).alias("RequestCount"), F.hour("created_ts").alias("Hour"),
        version.alias("version"), year.alias("filing_year"),
    )


def write_years(spark: SparkSession, state_dir: str, rows: DataFrame, replaced: list[str], state: State) -> State:
    """Write ``rows`` by filing year; they take the place of the ``replaced`` years, and all other years stay."""
    part = f"part={uuid.uuid4().hex}"
    path = f"{state_dir}/fact/{part}"
    rows.repartition("filing_year", F.pmod(F.xxhash64("ServiceRequestID"), F.lit(8))).write.mode("errorifexists").partitionBy("filing_year").parquet(path)
    written = {name.split("=", 1)[1]: f"{part}/{name}" for name in folder_names(spark, path) if "=" in name}
    if written:
        loose = spark.read.option("basePath", f"{state_dir}/fact").parquet(*[f"{state_dir}/fact/{p}" for p in written.values()]).where(unresolved_keys(rows))
        if not loose.isEmpty():
            raise ValueError("a fact row has a key that resolves to no dimension row")
    kept = {year: p for year, p in state.get("years", {}).items() if year not in replaced}
    return {**state, "years": {**kept, **written}}


def read_stored_fact(spark: SparkSession, state_dir: str, state: State) -> DataFrame:
    """All stored rows, those of withdrawn requests included, with ``filing_year`` as partition column."""
    paths = [f"{state_dir}/fact/{p}" for p in state["years"].values()]
    schema = "ServiceRequestID string, CreatedDateOnly date, GeographyKey int, DumpTypeKey int, DumpLocationKey int, StatusKey int, IntakeKey int, RequestCount int, Hour int"
    schema += ", version struct<updated_at: timestamp_ntz, batch_id: bigint, feed_row_id: bigint>, part string, filing_year string"
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{state_dir}/fact").parquet(*paths)


def read_fact(spark: SparkSession, state_dir: str, state: State, years: list[int] | None = None) -> DataFrame:
    """The current fact; with ``years``, only the requests filed then, reading no other year's files."""
    stored = read_stored_fact(spark, state_dir, state)
    chosen = F.col("filing_year") != WITHDRAWN if years is None else F.col("filing_year").isin([str(y) for y in years])
    return stored.where(chosen).select(*FACT_COLUMNS)


def first_load(spark: SparkSession, state_dir: str, requests: DataFrame) -> State:
    """Register the members of the exported ``requests`` and store their fact."""
    requests = materialize(requests.select(*REQUEST_COLUMNS), work_dir(spark, "refresh_first_load"))
    state = extend_keys(spark, state_dir, {}, members(requests))
    no_version = F.lit(None).cast("struct<updated_at: timestamp_ntz, batch_id: bigint, feed_row_id: bigint>")
    return write_years(spark, state_dir, fact_rows(requests, read_keys(spark, state), no_version, F.lit(False)), [], state)


def winning_versions(prepared: DataFrame) -> DataFrame:
    """The latest version of every request among ``prepared`` feed rows."""
    columns = [c for c in prepared.columns if c != "service_request_number"]
    latest = prepared.groupBy("service_request_number").agg(F.max_by(F.struct(*columns), F.col("version")).alias("w"))
    return latest.select("service_request_number", "w.*")


def apply_versions(spark: SparkSession, state_dir: str, state: State, prepared: DataFrame) -> State:
    """Apply prepared feed rows: register their members, then replace the rows of requests with a newer version.

    A withdrawn request leaves a row in a part of its own, so that an older
    version that arrives later cannot bring it back.
    """
    work = work_dir(spark, "refresh_versions")
    prepared = materialize(prepared, f"{work}/prepared")
    state = extend_keys(spark, state_dir, state, members(prepared, F.col("batch_id")))
    stored, latest = read_stored_fact(spark, state_dir, state), winning_versions(prepared)
    ids = broadcast_if_small(latest.select(F.col("service_request_number").alias("ServiceRequestID")))
    held = stored.join(ids, "ServiceRequestID", "left_semi").groupBy(F.col("ServiceRequestID").alias("_id"))
    held = held.agg(F.max("version").alias("_version"), F.collect_set("filing_year").alias("_years"))
    newer = latest.join(held, F.col("service_request_number") == F.col("_id"), "left").where("_version is null or version > _version")
    newer = materialize(newer.drop("_id", "_version"), f"{work}/newer")
    fresh = fact_rows(newer, read_keys(spark, state), F.col("version"), F.col("is_deleted"))
    left = newer.select(F.explode("_years").alias("filing_year"))
    years = sorted(r["filing_year"] for r in left.union(fresh.select("filing_year")).distinct().collect())  # one row per year
    replaced = broadcast_if_small(newer.select(F.col("service_request_number").alias("ServiceRequestID")))
    kept = stored.where(F.col("filing_year").isin(years)).join(replaced, "ServiceRequestID", "left_anti").select(*fresh.columns)
    return write_years(spark, state_dir, kept.unionByName(fresh), years, state) if years else state
