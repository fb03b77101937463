"""Periodic runs against a search over all periods and places.  All texts are made up."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
from pyspark.sql import functions as F

from curbside.llm import jobs, periodic_runs


def slow_runs(words, min_length=6, min_exponent=4):
    found = set()
    for q in range(1, len(words) // min_exponent + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            smaller = any(all(words[k] == words[k + d] for k in range(i, i + length - d)) for d in range(1, q))
            if length >= max(min_length, min_exponent * q) and not smaller:
                found.add((i, length, q))
            i = max(j, i + 1)
    return found


def word_mixes(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        words = []
        for _ in range(rng.randrange(1, 6)):
            unit = [f"w{rng.randrange(rng.choice([1, 2, 4, 9]))}" for _ in range(rng.randrange(1, 7))]
            words += (unit * rng.randrange(1, 9))[: rng.randrange(1, 40)]
        yield words


def test_lyndon_lengths_equal_definition():
    rng = random.Random(1)
    for _ in range(800):
        s = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randrange(14))]
        s = [sorted(set(s)).index(v) for v in s]
        want = [next(j for j in range(i + 1, len(s) + 1) if j == len(s) or s[i:] > s[j:]) - i for i in range(len(s))]
        assert periodic_runs.lyndon_lengths(s) == want


def test_runs_equal_search_over_all_periods():
    for words in word_mixes(2, 700):
        for limits in ((6, 4), (2, 3)):
            got = next(periodic_runs.find_in(pa.array([" ".join(words)]), *limits))
            assert {tuple(r.values()) for r in got["runs"]} == slow_runs(words, *limits), words


def test_parts_and_odd_texts(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(periodic_runs, "PART_BYTES", 64)
    rows = periodic_runs.document_runs(odd_docs)
    assert rows.count() == odd_docs.count()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    for r in rows.collect():
        words = (texts[r.doc_id] or "").encode().split()
        assert (r.n_words, r.runs, r.collapsed.encode()) == (len(words), [], b" ".join(words))
    assert periodic_runs.document_runs(no_docs).count() == 0


def test_digests(spark):
    texts = {i: "  ".join(words) + "\n" for i, words in enumerate(word_mixes(3, 60))} | {99: "a b " * 3000, 100: None, 101: "no runs here"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for r in jobs.periodic_run_digests(docs).collect():
        words = (texts[r.doc_id] or "").split()
        runs = [(0, 6000, 2)] if r.doc_id == 99 else sorted(slow_runs(words), key=lambda x: (x[0], x[2]))
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        best = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None, None, None))
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in dropped).encode()).hexdigest()


def test_text_function_beside_others(odd_docs):
    row = odd_docs.where("doc_id = 6").select(periodic_runs.periodic_runs(F.lit("go go go go go go stop")).alias("found")).first()
    assert row.found.collapsed == "go stop" and [tuple(r) for r in row.found.runs] == [(0, 6, 1)]
