"""Lexical retrieval packing: training sequences filled with documents that share words.

The corpus is dealt into shards by a lexical key (the last word of a document
in sort order), so related documents meet in one shard; ties are dealt by
doc_id, which keeps shards even however many documents share a word.  Each
shard is worked off in blocks of bounded size.  A block gets a BM25 inverted
index over token ids, with the block's own document frequencies.  A seed
document asks the index for its nearest unused neighbours, by every term it
holds, and they fill the seed's window in order of score.  The neighbour that crosses the window's end
is cut there and its rest is the next seed, so windows have no padding but for
the last one of a shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.tokens import encoder, ids_of_texts, load_vocabulary

# A block ends at either bound; each placement looks at all documents of a block.
BLOCK_TOKENS = 1 << 21
BLOCK_DOCUMENTS = 1 << 14
# Terms in more than one document of so many have their weights in a full row.
COMMON = 16
K1, B = 1.2, 0.75
# A shard's last, unfilled window is cut at powers of two down to this length.
SHORTEST_PART = 256

_PIECE = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


class Index:
    """BM25 inverted index over documents given as arrays of token ids."""

    def __init__(self, docs: list[np.ndarray]):
        self.n = n = len(docs)
        sizes = np.array([len(d) for d in docs], np.int64)
        flat = np.concatenate(docs).astype(np.int64)
        pairs = np.sort(np.repeat(np.arange(n), sizes) << 32 | flat)
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        tf = np.diff(first, append=len(pairs)).astype(np.float32)
        owner, term = pairs[first] >> 32, pairs[first] & 0xFFFFFFFF
        frequency = np.bincount(term)
        idf = np.log1p((n - frequency + 0.5) / (frequency + 0.5)).astype(np.float32)
        norm = (K1 * (1 - B + B * sizes / max(1.0, sizes.mean()))).astype(np.float32)
        weight = idf[term] * tf * (K1 + 1) / (tf + norm[owner])
        # By document: its terms.  By term: the postings, or a row over all documents.
        self.doc_start, self.doc_terms = np.searchsorted(owner, np.arange(n + 1)), term
        order = np.argsort(term, kind="stable")
        self.owners, self.weights = owner[order], weight[order]
        self.term_start = np.concatenate([[0], np.cumsum(frequency)])
        self.rows = {}
        for t in np.flatnonzero(frequency * COMMON > n).tolist():
            postings = slice(self.term_start[t], self.term_start[t + 1])
            self.rows[t] = np.zeros(n, np.float32)
            self.rows[t][self.owners[postings]] = self.weights[postings]

    def scores(self, i: int) -> np.ndarray:
        """BM25 scores of all documents for the terms of document ``i``."""
        found = np.zeros(self.n, np.float32)
        terms = self.doc_terms[self.doc_start[i] : self.doc_start[i + 1]]
        for t, a, b in zip(terms.tolist(), self.term_start[terms].tolist(), self.term_start[terms + 1].tolist()):
            if t in self.rows:
                found += self.rows[t]
            elif b - a > 1:  # a term of no other document finds nothing
                found[self.owners[a:b]] += self.weights[a:b]
        return found


class Packer:
    """Fills the windows of one shard; pieces come out as rows of ``_PIECE``."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.open: list[tuple] = []  # pieces of the unfilled window: (doc_id, start, ids, doc_tokens)
        self.filled = 0

    def _emit(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            yield doc_id, start, len(ids), ids.tobytes(), total, self.sequence, offset
            offset += len(ids)
        self.sequence += 1

    def _add(self, doc_id: int, start: int, ids: np.ndarray, total: int) -> Iterator[tuple]:
        self.open.append((doc_id, start, ids, total))
        self.filled += len(ids)
        if self.filled == self.window:
            yield from self._emit(self.open)
            self.open, self.filled = [], 0

    def pack(self, docs: list[tuple[int, np.ndarray]]) -> Iterator[tuple]:
        """Place every id of ``docs`` (doc_id, ids); the last window stays open."""
        at = []  # how far each document is placed
        for doc_id, ids in docs:
            whole = len(ids) // self.window * self.window
            for start in range(0, whole, self.window):
                yield from self._emit([(doc_id, start, ids[start : start + self.window], len(ids))])
            at.append(whole)
        rest = [i for i, (_, ids) in enumerate(docs) if at[i] < len(ids)]
        if not rest:
            return
        index = Index([docs[i][1][at[i] : -1] for i in rest])  # the end id, which all share, is no term
        unused = np.ones(len(rest), np.float32)
        scores, seed = None, 0
        while True:
            if scores is None:
                while seed < len(rest) and not unused[seed]:
                    seed += 1
                if seed == len(rest):
                    return
                best, scores = seed, index.scores(seed) * unused
            else:
                best = int(scores.argmax())
                if scores[best] <= 0:  # no neighbour left: the next seed goes on filling
                    scores = None
                    continue
            i = rest[best]
            while True:
                doc_id, ids = docs[i]
                start, room = at[i], self.window - self.filled
                at[i] = min(len(ids), start + room)
                yield from self._add(doc_id, start, ids[start : at[i]], len(ids))
                if at[i] == len(ids):
                    break
                scores = index.scores(best) * unused  # the rest of a cut document is the next seed
            unused[best] = scores[best] = 0
            if not self.filled:
                scores = None

    def close(self) -> Iterator[tuple]:
        """Sequences of the unfilled window: power-of-two lengths need no padding, the rest is padded."""
        part = self.window // 2
        while self.open:
            if part >= SHORTEST_PART and self.filled < part:
                part //= 2
                continue
            take, room = [], part if part >= SHORTEST_PART else self.filled
            while room:
                doc_id, start, ids, total = self.open.pop(0)
                take.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    self.open.insert(0, (doc_id, start + room, ids[room:], total))
                room -= len(take[-1][2])
            self.filled -= sum(len(p[2]) for p in take)
            yield from self._emit(take)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 2048, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) in sequences of at most ``window`` ids.

    Returns doc_id, start (ids of the document before the piece), length, ids
    (little-endian uint32), doc_tokens, sequence_id and offset (place in the
    sequence).  Every document ends with ``end_id``; null and empty texts are
    that one id.  Repeated rows are packed each.  Sequences shorter than
    ``window`` are to be padded, except at a power of two.
    """
    vocabulary = load_vocabulary(tokenizer_path)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        packer = Packer(window, TaskContext.get().partitionId() << 40)

        def rows() -> Iterator[tuple]:
            block, size = [], 0
            for batch in batches:
                texts = ids_of_texts(encode, batch.column(1).to_pylist(), end_id)
                for doc_id, ids in zip(batch.column(0).to_pylist(), texts):
                    block.append((doc_id, ids))
                    size += len(ids)
                    if size >= block_tokens or len(block) == BLOCK_DOCUMENTS:
                        yield from packer.pack(block)
                        block, size = [], 0
            yield from packer.pack(block)
            yield from packer.close()

        held = []
        for row in rows():
            held.append(row)
            if len(held) == 4096:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), _PIECE)], schema=_PIECE)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), _PIECE)], schema=_PIECE)

    key = F.array_max(F.split("text", " "))
    dealt = docs.select(F.col("doc_id").cast("long"), "text", key.alias("key")).repartitionByRange("key", "doc_id")
    return dealt.sortWithinPartitions("key", "doc_id").select("doc_id", "text").mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
