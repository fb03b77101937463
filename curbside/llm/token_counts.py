"""Token counts of whole texts, the lengths only.

Texts go to an Arrow function, which returns one number per text and no ids.
Inside it, texts longer than a bound are cut where no token crosses, and the
pieces are encoded in batches of about equal bytes, so a batch takes the same
memory whether it holds one long text or thousands of short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.tokens import BATCH_BYTES, balanced_batches, encoder, load_vocabulary


def token_count(text: str | Column, tokenizer_path: str, batch_bytes: int = BATCH_BYTES) -> Column:
    """Number of tokens of ``text``; 0 for null and empty texts."""
    vocabulary = load_vocabulary(tokenizer_path)

    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder(vocabulary)
        for column in columns:
            totals = np.zeros(len(column), np.int64)
            for owners, pieces in balanced_batches(column.to_pylist(), encode.keep_space, batch_bytes):
                np.add.at(totals, owners, encode.lengths(pieces))
            yield pa.array(totals)

    return F.arrow_udf(count, "long")(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_tokens and whether it exceeds ``max_tokens``.

    A null text counts as empty; repeated rows are counted each.  Other
    columns are ignored.
    """
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", tokenizer_path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)
