"""Near copies, decontamination, rules, shards and the text classifiers, against brute force or held-out texts.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from curbside.llm import decontamination, language, quality_classifier, quality_rules, sharding, simhash, toxicity
from curbside.llm.components import connected_components
from curbside.llm.ngrams import SparseRows

DOC = "doc_id long, text string"


def union(pairs, nodes):
    """Smallest reachable node of every node."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def test_components_equal_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(i, i + 1) for i in range(1000, 1100)] + [(2000, i) for i in range(2001, 2200)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = union(edges, {n for e in edges for n in e})
    assert set(got) == {n for e in edges if e[0] != e[1] for n in e}
    assert all((got[a] == got[b]) == (want[a] == want[b]) for a in got for b in (1050, 2100, a // 2) if b in got)


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark, odd_docs, no_docs, monkeypatch):
    rng = random.Random(5)
    base = [f"w{rng.randrange(999)}" for _ in range(400)]
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    for i in range(100, 180):
        words = list(base)
        for _ in range(i % 4):
            words[rng.randrange(400)] = "changed"
        rows.append((i, " ".join(words)))
    monkeypatch.setattr(simhash, "BLOCK", 16)  # several blocks for one key
    got = simhash.near_duplicates(spark.createDataFrame(rows, DOC).repartition(4)).collect()
    prints = {i: slow_fingerprint(t) for i, t in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    component = union(links, prints)
    assert len(got) == len(rows)
    assert {(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got} == {(i, prints[i], component[i]) for i in prints}
    assert simhash.near_duplicates(no_docs).count() == 0


def test_chain_keys_find_every_pair_within_distance():
    rng, keys = np.random.default_rng(2), simhash.ring_keys()
    for _ in range(3000):
        one = int(rng.integers(0, 2**63)) * 2 + 1
        other = one
        for b in rng.choice(64, rng.integers(0, 6), replace=False):
            other ^= 1 << int(b)
        found = any(
            one & bits == other & bits and simhash.linked(start, np.uint64(one), np.array([other], np.uint64))[0] for start, bits in keys
        )
        assert found == ((one ^ other).bit_count() <= 3)


def slow_contamination(text, items, window=10):
    words, hit, found = decontamination.words_of(text), set(), set()
    for item_id, item in items:
        item = decontamination.words_of(item)
        for start in range(max(1, len(item) - window + 1)) if item else ():
            part = item[start : start + window]
            for at in range(len(words) - len(part) + 1):
                if words[at : at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_contamination_equals_brute_force(spark, odd_docs, no_docs, monkeypatch):
    rng = random.Random(7)
    words = ["red", "blue", "Green,", "é", "two", "2"]  # few words, so windows repeat and overlap
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 4, 10, 14, 30])))) for i in range(12)] + [(3, "same id, other text"), (77, None), (78, " .! ")]
    rows = [(r.doc_id, r.text) for r in odd_docs.where("doc_id <> 5").collect()]
    for i in range(100, 140):
        cut = items[i % 12][1].split()
        rows.append((i, " ".join(rng.choices(words, k=20) + cut[i % 3 :] + rng.choices(words, k=9))))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = sorted((i, *slow_contamination(t, items)) for i, t in rows)
    docs = spark.createDataFrame(rows, DOC)
    for block in (1 << 20, 100):  # one block of items, then several
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        got = decontamination.contamination(docs, benchmark).collect()
        assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got) == want
        assert all(r.contaminated == (r.n_hit > 0) for r in got)
    monkeypatch.undo()
    assert decontamination.contamination(no_docs, benchmark).count() == 0
    assert not decontamination.contamination(docs, benchmark.limit(0)).where("contaminated").count()


def slow_statistics(text):
    text = text or ""
    words = text.encode().split()
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    return len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_brute_force(odd_docs):
    got = quality_rules.text_statistics(odd_docs, "doc_id").collect()
    want = sorted((r.doc_id, *slow_statistics(r.text)) for r in odd_docs.collect())
    assert sorted(tuple(r) for r in got) == want


def test_rules_reject_outliers_and_keep_the_rest(spark, odd_docs, no_docs):
    rng = random.Random(1)
    rows = [(i, " ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randrange(30, 300))), "en", "a") for i in range(300)]
    rows += [(i, " ".join(f"w{rng.randrange(5000)}#$%" for _ in range(100)), "en", "a") for i in range(300, 330)]
    got = {r.doc_id: r for r in quality_rules.quality_verdicts(spark.createDataFrame(rows, DOC + ", lang string, source string")).collect()}
    assert [i for i in range(330) if not got[i].kept] == list(range(300, 330))
    odd = quality_rules.quality_verdicts(odd_docs).collect()
    assert len(odd) == odd_docs.count()
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) and not (r.base_failed and r.kept) for r in odd)
    assert quality_rules.quality_verdicts(no_docs).count() == 0


def test_shards_fit_and_share_prefixes(spark, odd_docs, no_docs, scratch_dir):
    docs = spark.createDataFrame([(i, "x" * (i % 50)) for i in range(4000)], DOC)
    got = sharding.assign_shards(docs, 3000).collect()
    sizes, prefixes = Counter(), {r.shard for r in got}
    for r in got:
        sizes[r.shard] += r.n_bytes
    assert len(got) == 4000 and max(sizes.values()) <= 3000
    assert all(r.shard_bytes == sizes[r.shard] for r in got)
    assert not any(a != b and b.startswith(a) for a in prefixes for b in prefixes)
    # Only shards that had to split did: every pair of halves is too large together.
    assert all(sum(n for s, n in sizes.items() if s.startswith(p[:-1])) > 3000 for p in prefixes)
    assert sharding.assign_shards(odd_docs, 100).count() == odd_docs.count()
    assert {r.shard for r in sharding.assign_shards(odd_docs, 1 << 30).collect()} == {""}
    assert sharding.assign_shards(no_docs, 100).count() == 0
    sharding.write_shards(docs, f"{scratch_dir}/shards", 20_000)
    assert spark.read.parquet(f"{scratch_dir}/shards").count() == 4000


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    return docs, labels, docs.join(labels, "doc_id")


def test_an_outsized_document_lengthens_only_its_own_path(spark, scratch_dir):
    rows = [(i, "x" * 50) for i in range(5000)] + [(5001, "y" * 40_000)] + [(5002, "z" * 15_000)] * 3
    docs = spark.createDataFrame(rows, DOC)
    sizes = docs.select(sharding.hash_bits().alias("bits"), F.length("text").cast("long").alias("n_bytes"))
    levels = sharding.build_directory(sizes, 20_000, f"{scratch_dir}/directory")
    entries = {depth: level.count() for depth, level in levels.items()}
    first = min(entries)
    assert entries.pop(first) <= 2**first
    # At most 16 entries below each of the two crowded buckets of every level.
    assert all(n <= 2 * 16 for n in entries.values()) and len(entries) <= 4
    got = sharding.assign_shards(docs, 20_000).collect()
    sizes = Counter()
    for r in got:
        sizes[r.shard] += r.n_bytes
    large = {r.shard: r.shard_docs for r in got if sizes[r.shard] > 20_000}
    assert len(got) == len(rows) and sorted(large.values()) == [1, 3]
    sharding.write_shards(docs, f"{scratch_dir}/shards", 20_000)
    assert spark.read.parquet(f"{scratch_dir}/shards").count() == len(rows)


def test_sparse_rows_multiply_like_dense_ones():
    rng = np.random.default_rng(4)
    dense = (rng.random((30, 50)) < 0.2) * rng.random(50).astype(np.float32)
    sparse = SparseRows([np.flatnonzero(r) for r in dense], dense.max(axis=0))
    for shape in ((), (3,)):
        assert np.allclose(sparse @ (v := rng.random((50, *shape))), dense @ v, atol=1e-4)
        assert np.allclose(sparse.T @ (v := rng.random((30, *shape))), dense.T @ v, atol=1e-4)


def test_language_of_held_out_texts(labelled, odd_docs, no_docs):
    docs = labelled[0]
    model = language.fit_languages(docs.where("doc_id % 5 <> 0"))
    found = docs.where("doc_id % 5 = 0").select("lang", language.predicted_language("text", model).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang_pred for r in found]) > 0.97
    odd = odd_docs.select("doc_id", language.predicted_language("text", model).alias("p")).collect()
    assert {r.doc_id for r in odd if r.p.lang_pred == "und"} == {1, 2, 3, 11}
    assert all(0 <= r.p.score <= 1 for r in odd)
    nothing = language.fit_languages(no_docs)
    assert {r[0].lang_pred for r in odd_docs.select(language.predicted_language("text", nothing)).collect()} == {"und"}


def test_codewords_differ_in_half_the_places():
    for n in (2, 4, 7, 20):
        words = language.codewords(n)
        assert min((words[i] != words[j]).sum() for i in range(n) for j in range(i)) >= 4


def test_toxicity_of_held_out_texts(labelled, odd_docs, no_docs):
    rows = labelled[2]
    model = toxicity.fit_toxicity(rows.where("doc_id % 5 <> 0"))
    found = rows.where("doc_id % 5 = 0").select("toxic", toxicity.toxicity("text", model).alias("score")).collect()
    bad, good = ([r.score for r in found if r.toxic == t] for t in (1, 0))
    assert np.mean([a > b for a in bad for b in good]) > 0.85
    assert all(0 <= r[0] <= 1 for r in odd_docs.select(toxicity.toxicity("text", model)).collect())
    nothing = toxicity.fit_toxicity(no_docs.selectExpr("text", "1 as toxic"))
    assert len({r[0] for r in odd_docs.select(toxicity.toxicity("text", nothing)).collect()}) == 1


def test_quality_of_held_out_documents(labelled, odd_docs, no_docs):
    docs, labels, rows = labelled
    model = quality_classifier.fit_quality(docs.where("doc_id % 5 <> 0"), labels.where("doc_id % 5 <> 0"))
    held = rows.where("doc_id % 5 = 0")
    found = quality_classifier.quality_scores(held, model).join(labels, "doc_id").collect()
    good, bad = ([r.score for r in found if r.quality == q] for q in (1, 0))
    assert np.mean([a > b for a in good for b in bad]) > 0.9
    assert quality_classifier.quality_scores(odd_docs, model).count() == odd_docs.count()
    nothing = quality_classifier.fit_quality(no_docs, labels)
    assert quality_classifier.quality_scores(odd_docs, nothing).count() == odd_docs.count()
