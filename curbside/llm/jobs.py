"""The corpus operators as jobs over a folder of Parquet tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import (
    decontamination,
    fill_in_middle,
    language,
    packing,
    periodic_runs,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    site_style,
    token_counts,
    token_files,
    toxicity,
)
from curbside.session import work_dir
from curbside.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _vocabulary(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document placed in training sequences of 2048 ids beside related documents."""
    return sequence_pieces(_table(spark, data_dir))


def sequence_pieces(docs: DataFrame) -> DataFrame:
    """Packed pieces of ``docs`` with a checksum in place of their ids."""
    pieces = packing.pack_documents(docs, _vocabulary(), end_id=1, window=2048)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and list them as read back, each with a checksum of its ids."""
    path = work_dir(spark, "token_files")
    token_files.write_token_files(_table(spark, data_dir), path, _vocabulary(), end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 2048 tokens."""
    return token_counts.count_tokens(_table(spark, data_dir), _vocabulary())


SHARD_BYTES = 64 << 20

# One document in five, by checksum of its id, is never learned from.
HELD_OUT = "coalesce(crc32(cast(doc_id as string)) % 5 = 0, false)"


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with no shard over 64 MB of text."""
    return sharding.assign_shards(_table(spark, data_dir), SHARD_BYTES)


def quality_rules_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_rules.quality_verdicts(_table(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality score of every document; one labelled document in five is held out."""
    docs = _table(spark, data_dir)
    model = quality_classifier.fit_quality(docs.where(f"not {HELD_OUT}"), _table(spark, data_dir, "labels").where(f"not {HELD_OUT}"))
    return quality_classifier.quality_scores(docs, model)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id of its group of near copies."""
    found = simhash.near_duplicates(_table(spark, data_dir), shingle_words=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = _table(spark, data_dir)
    model = language.fit_languages(docs.where(f"not {HELD_OUT}"))
    found = docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), language.predicted_language("text", model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat a ten-word window of a benchmark item, and the items as a digest."""
    found = decontamination.contamination(_table(spark, data_dir), _table(spark, data_dir, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled documents that are not held out."""
    docs = _table(spark, data_dir)
    labels = _table(spark, data_dir, "labels").where(f"not {HELD_OUT}").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    scored = docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), toxicity.toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def line_infills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its middle lines moved to the end, as digests of the result and of the text restored from it."""
    moved = fill_in_middle.fill_in_middle(_table(spark, data_dir).select("doc_id", "text"), seed=7, percent=100, spm_percent=50)
    fim = F.col("fim")
    return moved.select(
        "doc_id",
        *[fim[c].alias(c) for c in ("n", "form", "prefix_chars", "middle_chars")],
        F.sha2(fim["output"], 256).alias("output_sha256"),
        F.sha2(fill_in_middle.original_text(fim["output"], fim["form"]), 256).alias("restored_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    found = site_style.main_text(_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document of ``docs``: their number, the one with the most periods, and digests of all runs and of the text without repetitions."""
    found = periodic_runs.document_runs(docs, min_length=6, min_exponent=4)
    found = found.withColumn("longest", periodic_runs.longest_repetition(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
