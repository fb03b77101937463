"""Shards of bounded size by extendible hashing.

Documents are hashed by id, and a directory maps the first bits of the hash
to shards.  A shard over the byte limit splits on the next bit until its parts
fit; the others stay as they are.  Only sizes per entry are gathered, never documents.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.session import work_dir
from curbside.sources.export import materialize

HASH_BITS = 128
# Bits by which the entries of an oversized bucket are longer than its own.
BITS_PER_SPLIT = 4


def hash_bits() -> Column:
    """128 hash bits as text: 64 of doc_id, then 64 of the text, which part different texts under one id."""
    return F.concat(*[F.lpad(F.bin(F.xxhash64(F.col(c))), 64, "0") for c in ("doc_id", "text")])


def split_buckets(sizes: DataFrame, above: int, depth: int, max_bytes: int) -> DataFrame:
    """Directory entries for documents whose buckets of ``above`` bits are all too large.

    One row per ``entry`` of ``depth`` bits: ``shard`` is its shortest prefix that fits
    ``max_bytes``, with shard_bytes and shard_docs.  It is null for an entry that must split
    further.  One document, or rows that agree in all bits, cannot be parted and are a shard.
    """
    entries = sizes.groupBy(F.substring("bits", 1, depth).alias("entry")).agg(
        F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("docs"), (F.min("bits") == F.max("bits")).alias("alike")
    )
    shortest = above + 1 if above else 0
    prefixes = entries.withColumn("length", F.explode(F.sequence(F.lit(shortest), F.lit(depth)))).withColumn("shard", F.expr("substring(entry, 1, length)"))
    totals = prefixes.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("docs").alias("shard_docs"), F.min("alike").alias("whole"))
    totals = totals.where((F.col("shard_bytes") <= max_bytes) | ((F.length("shard") == depth) & F.col("whole")))
    chosen = prefixes.join(totals, "shard").groupBy("entry").agg(F.min_by(F.struct("shard", "shard_bytes", "shard_docs"), F.length("shard")).alias("best"))
    return entries.select("entry").join(chosen, "entry", "left").select("entry", "best.*")


def build_directory(sizes: DataFrame, max_bytes: int, folder: str) -> dict[int, DataFrame]:
    """The directory for ``sizes`` (bits, n_bytes), by the number of bits of its entries.

    The first entries are about as many as there will be shards.  Only those that are still too
    large get longer ones, so an outsized document lengthens its own path and no other.
    """
    total = sizes.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    above, depth, levels = 0, ceil(log2(total / max_bytes)) + 2 if total > max_bytes else 0, {}
    while True:
        entries = materialize(split_buckets(sizes, above, depth, max_bytes), f"{folder}/depth={depth}")
        levels[depth] = entries.where("shard is not null")
        crowded = entries.where("shard is null").select(F.col("entry").alias("_entry"))
        if crowded.isEmpty():
            return levels
        sizes = sizes.join(crowded, F.substring("bits", 1, depth) == F.col("_entry"), "left_semi")
        above, depth = depth, min(depth + BITS_PER_SPLIT, HASH_BITS)


def sharded(docs: DataFrame, max_bytes: int) -> DataFrame:
    """``bits``, doc_id and n_bytes of every row of ``docs``, with its shard, shard_bytes and shard_docs."""
    sizes = docs.select("doc_id", hash_bits().alias("bits"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    folder = work_dir(docs.sparkSession, "sharding")
    sizes = materialize(sizes, f"{folder}/sizes")
    # Every document has an entry in just one level.
    levels = build_directory(sizes, max_bytes, f"{folder}/directory").items()
    found = [sizes.join(entries, F.substring("bits", 1, depth) == F.col("entry")).drop("entry") for depth, entries in levels]
    return reduce(DataFrame.unionByName, found)


def assign_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes, shard, shard_bytes, shard_docs.

    ``shard`` is the hash prefix that its documents share ("" for a single
    shard); null texts have no bytes.  A document over ``max_bytes`` has a
    shard to itself; rows that repeat one another share one.
    """
    return sharded(docs, max_bytes).select("doc_id", "n_bytes", "shard", "shard_bytes", "shard_docs")


def write_shards(docs: DataFrame, path: str, max_bytes: int) -> None:
    """Write ``docs`` to ``path`` as Parquet, one folder ``shard=<prefix>`` per shard; repeated rows are kept."""
    shards = sharded(docs, max_bytes).select("bits", F.concat(F.lit("b"), "shard").alias("shard")).distinct()
    placed = docs.withColumn("bits", hash_bits()).join(shards, "bits").drop("bits")
    placed.repartition("shard").write.partitionBy("shard").parquet(path)
