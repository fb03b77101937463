"""Periodic runs in sequences of words: stretches that repeat one group of words again and again.

Every run has a Lyndon root: a rotation of its period that is smaller than all
its suffixes, in the order of the words or in the reverse order.  The first
phase of Baier's suffix sorter groups the suffixes of a sequence by their
longest Lyndon prefix, which is all that is needed here: it gives the length of
the longest Lyndon word at every position, once for each order.  Where such a
word is followed by itself, it is extended to both sides as far as the text
agrees with itself one period away, which yields the whole run.

A run of exponent ``e`` holds each of its words at least ``floor(e)`` times, and
so would a longer run that reached over its ends.  Words that are rarer within
their stretch therefore part the text into independent stretches, and most of a
normal text needs no sorting at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes of text whose words are numbered at once (more where one text is longer).
PART_BYTES = 8 << 20

_RUNS = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each position, by Baier's grouping.

    Suffixes are grouped by the prefix known of them, and the groups are worked
    off from the greatest to the smallest.  Each member points to the nearest
    earlier suffix of a smaller group.  The prefix of that suffix goes on with
    the member's, once for every member pointing there, so it leaves its group
    for a new one directly above: the more repetitions, the higher.
    """
    members: list[list[int]] = [[] for _ in range(max(ranks, default=-1) + 1)]
    for i, rank in enumerate(ranks):
        members[rank].append(i)
    group, width = list(ranks), [1] * len(members)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    earlier = list(range(len(ranks)))  # itself for a suffix that is not worked off
    lengths = [0] * len(ranks)
    now = len(members) - 1
    while now >= 0:
        done, size = [i for i in members[now] if group[i] == now], width[now]
        for i in done:
            lengths[i], earlier[i] = size, i - 1
        pointed: dict[int, int] = {}
        for i in done:
            while i >= 0 and earlier[i] != i:
                if earlier[i] >= 0:
                    earlier[i] = earlier[earlier[i]]
                i = earlier[i]
            if i >= 0:
                pointed[i] = pointed.get(i, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for i, times in pointed.items():
            moved.setdefault((group[i], times), []).append(i)
        last = -1
        for old, times in sorted(moved):
            if last < 0 or old != previous:
                last = previous = old
            new, over = len(members), above[last]
            members.append(moved[old, times])
            width.append(width[old] + times * size)
            below.append(last)
            above.append(over)
            above[last] = below[over] = new
            last = new
            for i in members[new]:
                group[i] = new
        now = below[now]
    return lengths


def agreement(words: list[int], a: int, b: int, step: int) -> int:
    """How many words from ``a`` on equal those from ``b`` (> ``a``) on, going forward (``step`` 1) or back (-1)."""
    limit = len(words) - b if step > 0 else a + 1
    same, block = 0, 8
    while same < limit and block:
        size = min(block, limit - same)
        if step > 0:
            equal = words[a + same : a + same + size] == words[b + same : b + same + size]
        else:
            equal = words[a - same - size + 1 : a - same + 1] == words[b - same - size + 1 : b - same + 1]
        same += size if equal else 0
        block = block * 2 if equal and size == block else size // 2
    return same


def runs_of(words: list[int], min_length: int, min_exponent: int) -> set[tuple[int, int, int]]:
    """(start, length, period) of all runs with at least ``min_length`` words and ``min_exponent`` (3 or more) periods."""
    ranks = np.unique(words, return_inverse=True)[1]
    found = set()
    for order in (ranks, ranks.max(initial=0) - ranks):
        lengths = lyndon_lengths(order.tolist())
        until: dict[int, int] = {}  # end of the latest run of each period
        for i, period in enumerate(lengths):
            then = i + period
            if then + period > len(words) or lengths[then] != period or then <= until.get(period, 0):
                continue
            if words[i:then] != words[then : then + period]:
                continue
            stop = then + agreement(words, i, then, 1)
            start = i - agreement(words, i - 1, then - 1, -1)
            until[period] = stop
            if stop - start >= max(min_length, min_exponent * period):
                found.add((start, stop - start, period))
    return found


def repetitive_stretches(words: np.ndarray, text: np.ndarray, min_length: int, times: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of ``words`` that can hold a run.

    ``text`` numbers the text of each word.  Every word of a stretch occurs at
    least ``times`` times in it, and it has at least ``min_length`` words.
    """
    at, stretch = np.arange(len(words)), text.astype(np.int64)
    while len(at):
        keys = stretch * (int(words.max()) + 1) + words[at]
        _, which, count = np.unique(keys, return_inverse=True, return_counts=True)
        frequent = count[which] >= times
        kept, own = at[frequent], stretch[frequent]
        first = np.flatnonzero(np.concatenate([[True], (np.diff(kept) != 1) | (np.diff(own) != 0)])[: len(kept)])
        sizes = np.diff(first, append=len(kept))
        long = sizes >= min_length
        if frequent.all() and long.all():
            return at[first], at[first] + sizes
        at, stretch = kept[np.repeat(long, sizes)], np.repeat(np.arange(long.sum()), sizes[long])
    return at, at


def _number_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of ``texts``, a number for each (equal words, equal numbers), and the number of words per text."""
    split = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    flat, parent = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.not_equal(flat, "")
    flat, parent = flat.filter(real), parent.filter(real).to_numpy(zero_copy_only=False)
    numbers = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    return flat, numbers, np.bincount(parent, minlength=len(texts))


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of ``texts`` of about ``PART_BYTES``, one text at least."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + PART_BYTES, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def find_in(texts: pa.Array, min_length: int, min_exponent: int) -> Iterator[dict]:
    """n_words, runs and collapsed text of each text."""
    words, numbers, sizes = _number_words(texts)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    text = np.repeat(np.arange(len(sizes)), sizes)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in sizes]
    kept = np.ones(len(numbers), bool)
    for start, stop in zip(*repetitive_stretches(numbers, text, min_length, min_exponent)):
        own = text[start]
        for at, length, period in runs_of(numbers[start:stop].tolist(), min_length, min_exponent):
            runs[own].append((int(start - bounds[own]) + at, length, period))
            kept[start + at + period : start + at + length] = False
    remaining = np.bincount(text[kept], minlength=len(sizes))
    lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(remaining)]).astype(np.int32), words.filter(pa.array(kept)))
    for n, found, collapsed in zip(sizes.tolist(), runs, pc.binary_join(lists, " ")):
        ordered = sorted(found, key=lambda run: (run[0], run[2]))
        yield {"n_words": n, "runs": [dict(zip(("start", "length", "period"), run)) for run in ordered], "collapsed": collapsed.as_py()}


def periodic_runs(text: str | Column, min_length: int = 6, min_exponent: int = 4) -> Column:
    """Struct of ``n_words``, ``runs`` and ``collapsed`` for a text column.

    Words are parted by ASCII white space and numbered from 0.  A run is a
    stretch with smallest period ``period`` (words that far apart are equal)
    that no neighbouring word extends, of at least ``min_length`` words and
    ``min_exponent`` periods (3 or more).  ``runs`` has each with start, length
    and period, by start, then period.  ``collapsed`` is the text, joined by
    single spaces, without the repetitions: of every run only the first period
    stays, unless another run drops it.

    Null, empty and blank texts have no words, no runs and an empty collapsed text.
    """

    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [row for part in _parts(column) for row in find_in(part, min_length, min_exponent)]
            yield pa.array(found, _FOUND)

    return F.arrow_udf(find, _RUNS)(text)


def longest_repetition(runs: Column) -> Column:
    """The run with the most periods (the smallest start, then period, among equals); null without runs."""
    ranked = F.transform(runs, lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("a"), (-r["period"]).alias("b"), r.alias("run")))
    return F.array_max(ranked)["run"]


def document_runs(docs: DataFrame, min_length: int = 6, min_exponent: int = 4) -> DataFrame:
    """doc_id, n_words, runs and collapsed text for every row of ``docs`` (doc_id, text); repeated rows are kept."""
    found = periodic_runs("text", min_length, min_exponent)
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
