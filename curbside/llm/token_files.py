"""Token-id files: one id array over all documents, with Elias-Fano document boundaries.

The corpus is range-partitioned by document id and every task writes a
*shard*: segments of up to a few million ids, each with the code of its
document ends.  A segment is one row of a Parquet table, so Spark's commit
protocol keeps the files whole when an executor is lost, and any store that
Spark reads can hold them.  Within a segment the i-th document is found
through the code's select structure; no table of 64-bit offsets is kept.

Columns: ``shard`` and ``first_token`` (position of the segment in its
shard), ``n_tokens``, ``id_bytes`` (2 or 4), ``ids`` (little-endian),
``ends`` (Elias-Fano code of the document ends), ``doc_ids``, and
``first_doc`` and ``last_doc``, the bounds of ``doc_ids``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.llm import elias_fano
from curbside.llm.tokens import encoder, ids_of_texts, load_vocabulary

SEGMENT_TOKENS = 1 << 21

_SEGMENT = (
    "shard int, first_token long, n_tokens long, id_bytes int, ids binary, ends binary, doc_ids array<long>, "
    "first_doc long, last_doc long"
)
_DOCUMENT = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, segment_tokens: int = SEGMENT_TOKENS
) -> None:
    """Write the ids of ``docs`` (doc_id, text) to ``path`` in ascending doc_id order.

    Every document ends with ``end_id``, so null and empty texts take one id.
    Null doc_ids come first; repeated rows are all written.
    """
    vocabulary = load_vocabulary(tokenizer_path)

    def segment(shard: int, first: int, parts: list[np.ndarray], doc_ids: list[int | None]) -> pa.RecordBatch:
        ends = np.cumsum([len(p) for p in parts])
        ids = np.concatenate(parts)
        width = 2 if ids.max() < 1 << 16 else 4
        row = {
            "shard": shard, "first_token": first, "n_tokens": len(ids), "id_bytes": width,
            "ids": ids.astype(f"<u{width}").tobytes(), "ends": elias_fano.encode(ends), "doc_ids": doc_ids,
            "first_doc": next((i for i in doc_ids if i is not None), None), "last_doc": doc_ids[-1],
        }
        return pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema(
        [("shard", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()), ("id_bytes", pa.int32()),
         ("ids", pa.binary()), ("ends", pa.binary()), ("doc_ids", pa.list_(pa.int64())),
         ("first_doc", pa.int64()), ("last_doc", pa.int64())]
    )

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        shard, first, size = TaskContext.get().partitionId(), 0, 0
        parts, doc_ids = [], []
        for batch in batches:
            texts = ids_of_texts(encode, batch.column(1).to_pylist(), end_id)
            for doc_id, ids in zip(batch.column(0).to_pylist(), texts):
                if parts and size + len(ids) > segment_tokens:
                    yield segment(shard, first, parts, doc_ids)
                    first, size, parts, doc_ids = first + size, 0, [], []
                parts.append(ids)
                doc_ids.append(doc_id)
                size += len(ids)
        if parts:
            yield segment(shard, first, parts, doc_ids)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, _SEGMENT).write.parquet(path)


def _placed(spark: SparkSession, path: str) -> DataFrame:
    """The segments at ``path``, with ``first_token`` counted over all shards."""
    table = spark.read.parquet(path)
    # One row per shard, that is per writing task.
    starts = table.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shard_start"))
    return table.join(F.broadcast(starts), "shard").withColumn("first_token", F.col("first_token") + F.col("shard_start"))


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """A few documents of the files at ``path`` by their ids, with the columns of ``read_token_files``.

    Only segments whose bounds may hold one of them are read, and only the
    boundaries of the documents themselves are decoded.  Ids that are not
    there give no row; repeated ones give a row for each time they were written.
    """
    wanted = frozenset(doc_ids)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends, found = elias_fano.EliasFano(row["ends"]), []
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}")
                for i, doc_id in enumerate(row["doc_ids"]):
                    if doc_id in wanted:
                        start, stop = ends.select(i - 1) if i else 0, ends.select(i)
                        found.append((doc_id, row["first_token"] + start, stop - start, ids[start:stop].astype("<u4").tobytes()))
                yield pa.RecordBatch.from_pylist([dict(zip(_DOCUMENT.names, f)) for f in found], _DOCUMENT)

    near = F.lit(False)
    for doc_id in wanted:
        near = near | F.lit(doc_id).between(F.col("first_doc"), F.col("last_doc"))
    segments = _placed(spark, path).where(near).select("first_token", "id_bytes", "ids", "ends", "doc_ids")
    return segments.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files at ``path``: doc_id, start (ids before it), n_tokens, ids (little-endian uint32)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = elias_fano.EliasFano(row["ends"]).all()
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["first_token"]),
                        pa.array(ends - starts),
                        pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]),
                    ],
                    _DOCUMENT.names,
                )

    return _placed(spark, path).select("first_token", "id_bytes", "ids", "ends", "doc_ids").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary"
    )
