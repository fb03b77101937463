"""Quality rules on text statistics: fixed limits, then robust multivariate outliers.

Each document gets a vector of transformed statistics.  For every language
and source a minimum-covariance-determinant estimate finds the centre and
covariance of the three quarters of documents that lie closest together.
Concentration steps lead there from several starts, the medians and random
samples of the group, and the result with the smallest determinant is taken.
Documents whose Mahalanobis distance from it is too large are rejected.  The
estimate is not pulled by the junk it is to find.

Everything is DataFrame expressions: statistics are computed where a text is
read, groups of any size are aggregated with partial results, and group
parameters are joined back by group.  The parameters are written first, so
Spark knows their size when it plans the join and, while they are small, sends
them to the documents instead of gathering a group's documents in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.session import work_dir
from curbside.sources.export import materialize

BLANKS = " \t\n\x0b\f\r"
WINDOW = 5
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20

# Transformed statistics, and the deviation of each that is never held against a document.
FEATURES = {
    "x_words": ("log1p(n_words)", 1.0),
    "x_word_length": ("ln((word_chars + 5) / (n_words + 1))", 0.2),
    "x_symbols": ("log1p(100 * n_symbols / (n_words + 10))", 0.6),
    "x_lines": ("log1p(100 * n_dup_lines / (n_words + 10))", 0.6),
    "x_repeats": ("log1p(100 * n_repeat_words / (n_words + 10))", 0.9),
}
CORE = 0.75  # share of a group that the estimate rests on
STEPS = 3  # concentration steps
SAMPLES = 3  # random samples of every group to start from, beside its medians
CHI2_MEDIAN = 4.351  # median of a chi-squared distribution with five degrees of freedom
LIMIT = 45.0  # squared distance beyond which a document is rejected
MIN_GROUP = 50  # smaller groups of a language are taken together


def text_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns of ``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of ``text``.

    Words are separated by ASCII white space; a null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    bare = F.btrim(text, F.lit(BLANKS))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[ \t-\r]+"))
    # One projection per step: a column that is used twice is computed once.
    rows = docs.select(*keep, text.alias("text"), words.alias("words"), lines.alias("lines"))
    last = F.size("words") - WINDOW
    windows = F.transform(
        F.when(last >= 0, F.sequence(F.lit(0), last)),
        lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]),
    )
    rows = rows.select(
        *keep,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size(F.split("text", r"[#*$%&|<>]", -1)) - 1).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    numbers = [*keep, "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.select(*numbers, F.when(some, placed).alias("placed"))
    repeated = F.filter(
        "placed", lambda p, i: (p["h"] == F.get("placed", i - 1)["h"]).eqNullSafe(True) | (p["h"] == F.get("placed", i + 1)["h"]).eqNullSafe(True)
    )
    rows = rows.select(*numbers, F.array_sort(F.transform(repeated, lambda p: p["i"])).alias("at"))
    # A window adds the words up to the next repeated window, at most its own length.
    covered = F.transform("at", lambda p, i: F.coalesce(F.least(F.lit(WINDOW), F.get("at", i + 1) - p), F.lit(WINDOW)))
    total = F.aggregate(covered, F.lit(0), lambda a, b: a + b)
    return rows.select(*numbers, F.coalesce(total, F.lit(0)).cast("long").alias("n_repeat_words"))


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance from m_* under the lower Cholesky factor l_*."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * solved[j]
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return sum((z * z for z in solved), F.lit(0.0))


def _estimate(core: DataFrame, group: list[str], names: list[str]) -> DataFrame:
    """Mean and Cholesky factor of the covariance of every group, with the tolerated deviations on the diagonal."""
    n = len(names)
    moments = core.groupBy(*group).agg(
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(names)],
        *[F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i in range(n) for j in range(i + 1)],
    )
    for i in range(n):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") + (F.lit(FEATURES[names[i]][1] ** 2) if i == j else 0)
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            moments = moments.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l_{j}_{j}"))
    return moments.drop(*[f"c_{i}_{j}" for i in range(n) for j in range(i + 1)])


def _starts(rows: DataFrame, group: list[str], names: list[str]) -> DataFrame:
    """First estimates of every group, numbered by ``start``: its medians with the tolerated deviations, and random samples."""
    centre = rows.groupBy(*group).agg(*[F.percentile_approx(c, 0.5).alias(f"m_{i}") for i, c in enumerate(names)])
    spread = {f"l_{i}_{j}": F.lit(FEATURES[a][1] if i == j else 0.0) for i, a in enumerate(names) for j in range(i + 1)}
    sampled = rows.withColumn("start", F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLES)))
    medians = centre.withColumns(spread).withColumn("start", F.lit(SAMPLES).cast("long"))
    return medians.unionByName(_estimate(sampled, [*group, "start"], names))


def minimum_determinant(rows: DataFrame, group: list[str], names: list[str], folder: str) -> DataFrame:
    """Per group the estimate (m_*, l_*) of its tightest ``CORE`` share, the one with the smallest determinant of all starts."""
    parameters, each = _starts(rows, group, names), [*group, "start"]
    for step in range(STEPS):
        parameters = materialize(parameters, f"{folder}/estimate-{step}")
        placed = rows.join(parameters, group).select(*each, *names, _distance(names).alias("distance"))
        bounds = placed.groupBy(*each).agg(F.percentile_approx("distance", CORE, 1000).alias("bound"))
        bounds = materialize(bounds, f"{folder}/bound-{step}")
        parameters = _estimate(placed.join(bounds, each).where("distance <= bound"), each, names)
    # The determinant is the squared product of the factor's diagonal.
    volume = sum((F.ln(f"l_{i}_{i}") for i in range(len(names))), F.lit(0.0))
    found = F.struct(*[c for c in parameters.columns if c not in each])
    return parameters.groupBy(*group).agg(F.min_by(found, F.struct(volume, "start")).alias("found")).select(*group, "found.*")


def mark_outliers(rows: DataFrame, group: list[str], folder: str) -> DataFrame:
    """``rows`` (doc_id and ``text_statistics``) with ``distance``, the squared robust distance within the group."""
    names = list(FEATURES)
    rows = rows.withColumns({name: F.expr(value) for name, (value, _) in FEATURES.items()})
    parameters = minimum_determinant(rows, group, names, folder)
    parameters = materialize(parameters, f"{folder}/estimate-{STEPS}")
    placed = rows.join(parameters, group).withColumn("distance", _distance(names))
    # The core is tighter than its group: distances are scaled to the expected median.
    scale = placed.groupBy(*group).agg(F.greatest(F.percentile_approx("distance", 0.5) / CHI2_MEDIAN, F.lit(1.0)).alias("scale"))
    scale = materialize(scale, f"{folder}/scale")
    return placed.join(scale, group).withColumn("distance", F.col("distance") / F.col("scale"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang, source): the statistics, base_failed, distance and kept.

    ``base_failed``: fewer than 10 words, or over a fifth of the words lie in
    repeated five-word windows.  Null languages and sources are groups of
    their own; groups of under 50 documents are judged with the other small
    groups of their language.
    """
    folder = work_dir(docs.sparkSession, "quality_rules")
    known = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"))
    rows = materialize(text_statistics(known, "doc_id", "lang", "source"), f"{folder}/statistics")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    sizes = rows.groupBy("lang", "source").agg((F.count("*") < MIN_GROUP).alias("small"))
    sizes = materialize(sizes, f"{folder}/sizes")
    rows = rows.withColumn("base_failed", failed).join(sizes, ["lang", "source"])
    rows = rows.withColumn("source", F.when(F.col("small"), F.lit(None)).otherwise(F.col("source")))
    rows = rows.withColumn("group", F.concat_ws("\n", "lang", "source"))
    marked = mark_outliers(rows, ["group"], folder)
    return marked.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= LIMIT)).alias("kept"), "distance",
    )
