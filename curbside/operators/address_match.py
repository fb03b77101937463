"""District and precinct from other requests at the same street address, spelling mistakes included.

Two streets can be the same place only if their numbers and short words agree, since
``12 N PINE`` and ``12 S PINE`` are different places one letter apart.  Among
those, streets at most ``MAX_EDITS`` edits apart are found without comparing all
pairs: cut into one part more than there may be edits, a street keeps at least one part
unchanged, moved by no more places than there are edits.  Such parts are joined by equality of a hash,
and the edit distance decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.text import normalize_address
from curbside.operators.cleaning import UNKNOWN
from curbside.session import work_dir
from curbside.sources.export import materialize

MAX_EDITS = 2
# Share of the requests at an address that must agree on a district or precinct.
AGREED = 0.9


def street(location: Column) -> Column:
    """The address before its first comma, normalised; null where there is none."""
    found = normalize_address(F.substring_index(location, ",", 1))
    return F.when(found != UNKNOWN.upper(), found)


def fixed_parts(name: str) -> Column:
    """What spelling mistakes leave alone: the digits of a street, and its words of one or two characters."""
    short = F.filter(F.split(name, " "), lambda w: F.length(w) <= 2)
    return F.concat(F.regexp_replace(name, "[^0-9]", ""), F.lit("|"), F.array_join(short, " "))


def _part_keys(size: str, part: str, text: str) -> str:
    """SQL: one number that is equal for equal parts of streets with the same fixed parts."""
    return f"xxhash64(fixed, {size}, {part}, {text})"


def _stored_parts(name: str) -> str:
    """SQL: keys of the parts of a street."""
    n, parts = f"length({name})", MAX_EDITS + 1
    cut = f"substring({name}, 1 + {n} * i div {parts}, {n} * (i + 1) div {parts} - {n} * i div {parts})"
    return f"transform(sequence(0, {MAX_EDITS}), i -> {_part_keys(n, 'i', cut)})"


def _sought_parts(name: str) -> str:
    """SQL: keys of the parts that any street within the edit bound could share with this one.

    Of the parts that edits leave unchanged, one has at most as many edits before it as parts, and at
    most as many behind it as parts.  So the first part has not moved, counted from the start,
    nor the last one, counted from the end.
    """
    parts, n = MAX_EDITS + 1, f"length({name})"
    begin, width = f"l * i div {parts}", f"l * (i + 1) div {parts} - l * i div {parts}"
    shifts = f"filter(sequence(-i, i), s -> abs(s - {n} + l) <= {MAX_EDITS} - i AND {begin} + s >= 0)"
    each = f"transform({shifts}, s -> {_part_keys('l', 'i', f'substring({name}, 1 + {begin} + s, {width})')})"
    lengths = f"sequence(greatest({n} - {MAX_EDITS}, 1), {n} + {MAX_EDITS})"
    return f"array_distinct(flatten(flatten(transform({lengths}, l -> transform(sequence(0, {MAX_EDITS}), i -> {each})))))"


def similar_streets(sought: DataFrame, known: DataFrame) -> DataFrame:
    """For each distinct ``sought`` street: the ``known`` streets with the fewest ``edits``, where those are within the bound."""
    left = sought.select("street", fixed_parts("street").alias("fixed")).select("street", F.explode(F.expr(_sought_parts("street"))).alias("part"))
    right = known.select(F.col("street").alias("match"), fixed_parts("street").alias("fixed")).select("match", F.explode(F.expr(_stored_parts("match"))).alias("part"))
    # Streets are few bytes before they are cut and many after, so a broadcast chosen by their size would not fit in memory.
    pairs = left.hint("merge").join(right.hint("merge"), "part").select("street", "match").distinct()
    near = pairs.withColumn("edits", F.levenshtein("street", "match", MAX_EDITS)).where("edits >= 0").where(fixed_parts("street") == fixed_parts("match"))
    near = materialize(near, work_dir(sought.sparkSession, "similar_streets"))
    fewest = near.groupBy(F.col("street").alias("_street")).agg(F.min("edits").alias("_edits"))
    return near.join(fewest, (F.col("street") == F.col("_street")) & (F.col("edits") == F.col("_edits"))).select("street", "match", "edits")


def match_places(requests: DataFrame) -> DataFrame:
    """District and precinct of cleaned ``requests`` that lack a coordinate, one row for each.

    A given value always stays.  A missing one comes from the requests with
    coordinates at the most similar streets, if nine in ten of them agree; otherwise it
    stays null.  ``edits`` tells how similar, null if no street is.
    """
    precinct = F.upper(F.when(F.col("police_precinct") != UNKNOWN, F.col("police_precinct")))
    rows = requests.select(
        "service_request_number", street(F.col("location")).alias("street"), "council_district", precinct.alias("police_precinct"),
        (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("placed"),
    )
    rows = materialize(rows, work_dir(requests.sparkSession, "match_places"))
    placed, lacking = rows.where("placed and street is not null"), rows.where("not placed")

    # How often each place is named at each street: a hot address is one row per value.
    values = F.array(
        F.struct(F.lit("district").alias("kind"), F.col("council_district").cast("string").alias("value")),
        F.struct(F.lit("precinct").alias("kind"), F.col("police_precinct").alias("value")),
    )
    named = placed.select(F.col("street").alias("match"), F.inline(values)).where("value is not null").groupBy("match", "kind", "value").count()
    similar = similar_streets(lacking.select("street").where("street is not null").distinct(), placed.select("street").distinct())
    votes = similar.join(named, "match").groupBy("street", "kind", "value").agg(F.sum("count").alias("n"))
    agreed = votes.groupBy("street", "kind").agg(F.max_by("value", "n").alias("value"), F.max("n").alias("most"), F.sum("n").alias("all"))
    agreed = agreed.where(F.col("most") * 10 >= F.col("all") * round(AGREED * 10))
    places = agreed.groupBy("street").agg(*[F.max(F.when(F.col("kind") == k, F.col("value"))).alias(k) for k in ("district", "precinct")])
    found = similar.groupBy("street").agg(F.min("edits").alias("edits")).join(places, "street", "left")
    joined = lacking.join(found, "street", "left")
    return joined.select(
        "service_request_number",
        "edits",
        F.coalesce("council_district", F.col("district").cast("long")).alias("council_district"),
        F.coalesce("police_precinct", "precinct").alias("police_precinct"),
    )
