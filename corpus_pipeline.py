"""From raw documents to packed training sequences: five stages, each a written table.

Language identification, quality rules, near-duplicate removal, benchmark
decontamination, packing.  A stage takes the documents that its predecessor
kept and returns those it keeps, with the columns unchanged; the last one
returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import decontamination, jobs, language, quality_rules, simhash
from curbside.session import work_dir
from curbside.sources.export import materialize
from curbside.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language stays ambiguous."""
    model = language.fit_languages(docs.where(f"not {jobs.HELD_OUT}"))
    marked = docs.select(F.struct(*docs.columns).alias("doc"), language.predicted_language("text", model).alias("found"))
    clear = (F.col("found")["lang_pred"] != language.UNDETERMINED) & ~F.col("found")["ambiguous"]
    return marked.where(clear).select("doc.*")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; rows that share a doc_id are judged each."""
    row = F.struct("doc_id", "lang", "source", F.xxhash64("text").alias("hash"))
    verdicts = quality_rules.quality_verdicts(docs.select(row.alias("doc_id"), "text", "lang", "source"))
    rejected = verdicts.where("not kept").select(F.col("doc_id").alias("rejected")).distinct()
    return docs.join(rejected, row == F.col("rejected"), "left_anti")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near copies: the smallest doc_id, and one of equal rows. A null doc_id is the smallest."""
    row = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    found = simhash.near_duplicates(docs.select(row.alias("doc_id"), "text"))
    rows = found.groupBy(F.col("doc_id").alias("row")).agg(
        F.first(F.col("doc_id") == F.col("component_id")).alias("first"), (F.count("*") > 1).alias("repeated")
    )
    # Few rows are repeated as a rule, so only their texts are gathered.
    others = materialize(rows.where("repeated or not first"), f"{work_dir(spark, 'one_of_each')}/others")
    single = docs.join(others, row == F.col("row"), "left_anti")
    repeated = docs.select(F.struct(*docs.columns).alias("doc"), row.alias("row")).join(others.where("first"), "row", "left_semi")
    return single.unionByName(repeated.dropDuplicates(["row"]).select("doc.*"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten or more words in a row of a benchmark item."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    marked = decontamination.mark_passages(docs.select(F.struct(*docs.columns).alias("doc"), "text"), benchmark)
    return marked.where(F.size(F.col("passages")["spans"]) == 0).select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences beside related ones."""
    return jobs.sequence_pieces(docs)


STAGES = [
    ("language", known_language),
    ("quality_rules", good_quality),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``, each written and read again."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), work_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
