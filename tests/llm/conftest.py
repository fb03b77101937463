"""Small document tables for the corpus operators.  All texts are made up."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, ids string, key string"


def row(doc_id, text, lang="en", source="a"):
    return (doc_id, text, lang, source, None if text is None else len(text), 0.5, "other", "other")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, very long, repeated and unusual texts, with extra columns whose names operators use too."""
    long_text = " ".join(f"word{i % 977} again{i % 13}." for i in range(8_000))
    rows = [
        row(1, None), row(2, ""), row(3, " \n\t "), row(4, "one"), row(5, long_text), row(6, "x" * 20_000),
        row(7, "The same line here.\nThe same line here.\n", None, None), row(8, "Ünïcödé 日本語 🙂 ½ don't", "de", "b"),
        row(9, "same text of five words"), row(10, "same text of five words"), row(11, "12 34 !? ..."),
        row(12, "a<|endoftext|>b \x00 \x1c c", None, "c"), row(13, "same text of five words"), row(13, "same text of five words"),
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
