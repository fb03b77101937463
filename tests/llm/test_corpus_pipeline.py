"""The corpus pipeline keeps clean documents and drops junk, copies and benchmark passages."""

from __future__ import annotations

import corpus_pipeline
from curbside.llm import jobs


def test_stages_on_odd_rows(spark, odd_docs, no_docs, data_root):
    docs = odd_docs.select("doc_id", "text", "lang", "source", "n_chars", "score")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, f"{data_root}/sf0.001")
        assert kept.columns == docs.columns, name
        assert kept.count() <= docs.count()
        assert stage(spark, no_docs, f"{data_root}/sf0.001").count() == 0
    copies = corpus_pipeline.one_of_each(spark, docs.where("doc_id in (9, 10, 13)"), "").collect()
    assert [r.doc_id for r in copies] == [9]


def test_rows_that_share_an_id(spark):
    """Equal rows are copies of each other; different texts under one id are judged each."""
    good = [" ".join(f"w{(i * k + 7 * k * k) % 997}" for k in range(60)) for i in range(1, 80)]
    rows = [(i, text, "en", "a") for i, text in enumerate(good)]
    rows += [(3, "too short", "en", "a"), (5, good[5], "en", "a"), (None, good[8], "en", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {(r.doc_id, r.text) for r in corpus_pipeline.good_quality(spark, docs, "").collect()}
    assert (3, good[3]) in kept and (3, "too short") not in kept
    left = sorted((r.doc_id or -1, r.text) for r in corpus_pipeline.one_of_each(spark, docs, "").collect())
    assert left.count((5, good[5])) == 1 and (-1, good[8]) in left and (8, good[8]) not in left
    assert (3, good[3]) in left and (3, "too short") in left


def test_run_packs_what_is_left(spark, data_root):
    pieces = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    left = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{data_root}/sf0.001/labels.parquet").collect()}
    found = {r.doc_id: r for r in jobs.benchmark_contamination(spark, f"{data_root}/sf0.001").collect()}
    assert len(left) > 0.6 * len(found)
    assert not any(found[i].contaminated for i in left)
    assert sum(labels.get(i) == 0 for i in left) < sum(q == 0 for q in labels.values())
