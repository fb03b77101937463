"""Documents with a moved middle, against cuts made with plain regular expressions.  All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from curbside.llm import jobs
from curbside.llm.fill_in_middle import LineIndex, fill_in_middle, line_widths, original_text


def plainly(doc_id, text, percent=100):
    """The transformation by its definition."""
    units = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text or ""
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_rank_has_its_place():
    rng = random.Random(4)
    for n in (0, 1, 7, 8, 9, 64, 65, 700):
        widths = np.array([rng.randrange(1, 90) for _ in range(n)], np.int64)
        index = LineIndex(widths)
        assert [index.place(rank) for rank in range(n + 1)] == [int(widths[:rank].sum()) for rank in range(n + 1)]


def test_line_widths_over_several_parts(monkeypatch):
    monkeypatch.setattr("curbside.llm.fill_in_middle.PART_CHARS", 5)
    for text in ("", "\n", "a", "a\n", "\n\nab🙂cdefgh\nü\n", "abcde\nfghij\n\n"):
        assert line_widths(text).tolist() == [len(u) for u in re.findall(r"[^\n]*\n|[^\n]+", text)]


@pytest.mark.parametrize("percent", [100, 40])
def test_equals_definition_and_can_be_undone(spark, odd_docs, percent):
    lines = ["first line\nsecond 🙂 line\n\nthird line\n" * k for k in range(40)] + ["with <P> marker\nline", "<S", "S>\n<"]
    more = spark.createDataFrame([(100 + i, t) for i, t in enumerate(lines)] + [(None, "no\nid\n")], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text", "key").unionByName(more, allowMissingColumns=True).withColumnRenamed("key", "fim")
    rows = fill_in_middle(docs, percent=percent)
    assert rows.columns == ["doc_id", "text", "fim"] and rows.count() == docs.count()
    for r in rows.withColumn("original", original_text(rows.fim.output, rows.fim.form)).collect():
        assert tuple(r.fim) == plainly(r.doc_id, r.text, percent)
        assert r.original == (r.text or "")


def test_no_documents(no_docs):
    assert fill_in_middle(no_docs).count() == 0


def test_job_returns_digests(spark, odd_docs, tmp_path):
    odd_docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    texts = {(r.doc_id, r.text) for r in odd_docs.collect()}
    def sha(s):
        return hashlib.sha256(s.encode()).hexdigest()

    want = {(i, *plainly(i, t)[:4], sha(plainly(i, t)[4]), sha(t or "")) for i, t in texts}
    assert {tuple(r) for r in jobs.line_infills(spark, str(tmp_path)).collect()} == want
