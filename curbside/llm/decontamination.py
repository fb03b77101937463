"""Benchmark passages in documents, by a prefix-filtered join of word windows.

A window is ``window`` consecutive words of a benchmark item (a shorter item
is one window).  A document contains a window only if it contains the
window's rarest word, so that word alone is looked up: this is the prefix of
a set join at full containment.  Rarity is the number of documents that hold
a word, counted over the whole corpus.  Where a document has such a word, the
place of the word in the item says where the passage would begin and end; a
passage that does not fit the document is dropped, and the rest is compared
word by word.

Benchmarks of any size are worked off in blocks of items of bounded size,
each block against all documents.  What a block finds is written before the
next one is read, so only one block is in memory.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.session import work_dir
from curbside.sources.export import materialize

BLOCK_BYTES = 32 << 20

# A-Z as lower case; ASCII other than letters and digits as a space.
_LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256)
)

_SPANS = "struct<n_words: long, spans: array<struct<item_id: string, start: long, stop: long>>>"
_SPANS_ARROW = pa.struct(
    [("n_words", pa.int64()),
     ("spans", pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("stop", pa.int64())])))]
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_LETTERS).split()


def document_frequency(text: Column, docs: DataFrame, vocabulary: set[bytes]) -> Counter:
    """In how many of ``docs`` each word of ``vocabulary`` occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for value in batch.column(0):
                seen.update(vocabulary.intersection(words_of(value.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    counted = docs.select(text.alias("text")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return Counter({bytes(r.word): r.n for r in counted.toLocalIterator()})


def anchors(items: dict[tuple[str, int], list[bytes]], frequency: Counter, window: int) -> dict[bytes, list[tuple[tuple[str, int], int]]]:
    """Places (item, word position) of each word that is the rarest of a window."""
    places = defaultdict(set)
    for item_id, words in items.items():
        order = [(frequency[w], w, -i) for i, w in enumerate(words)]
        for start in range(max(1, len(words) - window + 1)):
            _, word, at = min(order[start : start + window])
            places[word].add((item_id, -at))
    return {word: sorted(found) for word, found in places.items()}


def passages(words: list[bytes], items: dict, index: dict, window: int) -> Iterator[tuple[tuple[str, int], int, int]]:
    """(item, start, stop) of runs of ``words`` that repeat at least one whole window of an item."""
    if index.keys().isdisjoint(words):
        return
    for at in [i for i, word in enumerate(words) if word in index]:
        for item_id, place in index[words[at]]:
            item = items[item_id]
            need = min(window, len(item))
            before, after = min(at, place, need - 1), min(len(words) - at, len(item) - place, need)
            if before + after < need:
                continue
            left = right = 0
            while left < before and words[at - left - 1] == item[place - left - 1]:
                left += 1
            while right < after and words[at + right] == item[place + right]:
                right += 1
            if left + right >= need:
                yield item_id, at - left, at + right


def find_passages(text: Column, items: dict[tuple[str, int], list[bytes]], index: dict, window: int) -> Column:
    """Struct of the number of words of ``text`` and the spans of words that repeat benchmark windows."""

    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = []
            for value in column:
                words = words_of(value.as_py())
                spans = sorted({(item[0], start, stop) for item, start, stop in passages(words, items, index, window)})
                found.append({"n_words": len(words), "spans": [dict(zip(("item_id", "start", "stop"), s)) for s in spans]})
            yield pa.array(found, _SPANS_ARROW)

    return F.arrow_udf(find, _SPANS)(text)


def mark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, into: str = "passages") -> DataFrame:
    """``docs`` with a column ``into``: n_words, and the spans (item_id, start, stop) found in the text.

    ``benchmark`` has item_id and text.  Null texts have no words, items
    without words are never found, and an empty benchmark finds nothing.  A
    column named ``into`` is replaced; all other columns and rows stay.
    """
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    item_id = F.col("item_id").cast("string")
    text, marked = F.col("text"), None
    folder = work_dir(docs.sparkSession, "decontamination") if blocks > 1 else None
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64(item_id), F.lit(blocks)) == block).select(item_id.alias("item_id"), "text")
        # Keyed by id and a running number, since ids may repeat; a null id is "".
        items = {(r.item_id or "", n): words for n, r in enumerate(rows.toLocalIterator()) if (words := words_of(r.text))}
        frequency = document_frequency(text, docs, {w for words in items.values() for w in words})
        found = find_passages(text, items, anchors(items, frequency, window), window)
        if marked is None:
            marked = docs.withColumn(into, found)
        else:
            both = F.struct(F.col(into)["n_words"].alias("n_words"), F.concat(F.col(into)["spans"], found["spans"]).alias("spans"))
            marked = marked.withColumn(into, both)
        if folder:
            marked = materialize(marked, f"{folder}/block-{block}")
    return marked


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside a repeated window), the items found, and whether any was."""
    marked = mark_passages(docs.select("doc_id", "text"), benchmark, window)
    spans = F.col("passages")["spans"]
    places = F.flatten(F.transform(spans, lambda s: F.sequence(s["start"], s["stop"] - 1)))
    return marked.select(
        "doc_id",
        F.col("passages")["n_words"].alias("n_words"),
        F.size(F.array_distinct(places)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(spans["item_id"])).alias("items"),
        (F.size(spans) > 0).alias("contaminated"),
    )
