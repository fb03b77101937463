"""Near-duplicate documents by SimHash fingerprints, joined under a pigeonring filter.

A fingerprint has 64 bits, read as a ring of four 16-bit segments.  If two
fingerprints differ in at most 3 bits, some segment starts a chain whose
cumulative differences stay within the proportional budgets 0, 1, 2, 3.  Such
a pair agrees on that first segment and on three quarters of the next one, so
it shares one of 16 keys of 28 bits; only fingerprints that share a key are
compared, and the chain test drops most of those before the full comparison.

Equal fingerprints are merged before the search, and a key's members yield a
spanning forest of their links, never all pairs.  Keys with many members are
split into blocks that meet pairwise in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.components import connected_components
from curbside.session import work_dir
from curbside.sources.export import materialize

MAX_DISTANCE = 3
SEGMENTS = 4
SEED = 42
BLOCK = 4096


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """SimHash of the word shingles of ``text`` as a signed 64-bit number; 0 without words.

    A-Z count as lower case; words are separated by ASCII white space.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8).reshape(-1, 8)
    ones = np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    def of_column(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([fingerprint_of(t.as_py(), shingle_words) for t in column], pa.int64())

    return F.arrow_udf(of_column, "long")(text)


def ring_keys() -> list[tuple[int, int]]:
    """(start segment, bits to agree on): a whole segment and the next one without one of its quarters."""
    width = 64 // SEGMENTS
    keys = []
    for start in range(SEGMENTS):
        segment, following = ((1 << width) - 1 << width * s for s in (start, (start + 1) % SEGMENTS))
        for quarter in range(4):
            left_out = (1 << width // 4) - 1 << width * ((start + 1) % SEGMENTS) + quarter * width // 4
            keys.append((start, segment | following & ~left_out))
    return keys


def linked(start: int, one: np.uint64, others: np.ndarray) -> np.ndarray:
    """Which ``others`` are within the distance of ``one``, by the chain from segment ``start``."""
    width = 64 // SEGMENTS
    differing = one ^ others
    turn = np.uint64(width * start)  # the chain's first segment goes to the low end
    ring = differing >> turn | differing << np.uint64(64 - width * start) if start else differing
    within = np.ones(len(others), bool)
    for length in range(1, SEGMENTS):
        chain = ring & np.uint64((1 << width * length) - 1)
        within &= np.bitwise_count(chain) <= length * MAX_DISTANCE // SEGMENTS
    within[within] = np.bitwise_count(ring[within]) <= MAX_DISTANCE
    return within


def forest(start: int, members: np.ndarray) -> Iterator[tuple[np.uint64, np.uint64]]:
    """Links that connect ``members`` exactly as all their links would."""
    rest = members
    while len(rest):
        root, waiting, rest = rest[0], [rest[0]], rest[1:]
        while waiting and len(rest):
            near = linked(start, waiting.pop(), rest)
            found, rest = rest[near], rest[~near]
            waiting.extend(found)
            yield from ((root, other) for other in found)


def fingerprint_links(values: DataFrame) -> DataFrame:
    """Links (a, b) between the distinct ``fingerprint`` values that connect them as all links would."""
    keys = F.array(
        *[
            F.struct(F.lit(i).alias("slot"), F.lit(_signed(bits)).bitwiseAND(F.col("fingerprint")).alias("bits"))
            for i, (_, bits) in enumerate(ring_keys())
        ]
    )
    members = values.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    # Keys beyond a block: each member goes to its block's meetings with every block.
    large = members.groupBy("slot", "bits").count().where(F.col("count") > BLOCK)
    large = large.select("slot", "bits", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(large, ["slot", "bits"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("own", F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    group = ["slot", "bits", "low", "high"]
    placed = placed.select(
        "slot", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint"
    )
    starts = [start for start, _ in ring_keys()]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((5, 0), np.int64)
        for batch in _then_none(batches):
            if batch is not None:
                held = np.concatenate([held, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])], axis=1)
            new = np.flatnonzero(np.any(held[:4, 1:] != held[:4, :-1], axis=0)) + 1
            edges = [0, *new.tolist()] + ([held.shape[1]] if batch is None else [])
            found = []
            for a, b in zip(edges, edges[1:]):
                if b - a > 1:
                    found += forest(starts[held[0, a]], held[4, a:b].view(np.uint64))
            held = held[:, edges[-1] :]  # the last group may go on in the next batch
            if found:
                pair = np.array(found, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pair[:, 0].copy()), pa.array(pair[:, 1].copy())], ["a", "b"])

    return placed.repartition(*group).sortWithinPartitions(*group).mapInArrow(links, "a long, b long")


def _then_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, fingerprint (long) and component_id.

    Documents are linked when their fingerprints differ in at most 3 bits;
    ``component_id`` is the smallest doc_id that links lead to, itself
    included.  Null, empty and blank texts have fingerprint 0 and are linked
    like any other.
    """
    folder = work_dir(docs.sparkSession, "near_duplicates")
    prints = materialize(docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")), f"{folder}/prints")
    values = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(values)).withColumnRenamed("node", "fingerprint")
    values = values.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = values.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = values.select("fingerprint", "root").join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")
