"""Language of whole texts by error-correcting output codes.

Every language gets a codeword whose bits differ from every other codeword's
in half the places.  One binary classifier per bit, over character n-grams,
predicts it, and the language whose codeword has the least loss wins, with
each bit weighted by how reliably its classifier did on texts it was not
fitted to.  A few wrong bits therefore do not change the language, and a
small lead over the second codeword marks a text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.ngrams import bounded_sample, fit_logistic, frequencies

SIZES, BITS = (1, 2, 3), 12
UNDETERMINED = "und"
# Below this share of the decision a language is ambiguous.
CLEAR = 0.6

_RESULT = "struct<lang_pred: string, score: double, ambiguous: boolean>"
_RESULT_ARROW = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())])


def codewords(n: int) -> np.ndarray:
    """``n`` rows of 0 and 1, of which any two differ in half the places (rows of a Hadamard matrix)."""
    size = max(8, 1 << n.bit_length())
    rows, columns = np.arange(n)[:, None], np.arange(1, size)[None, :]
    words = np.bitwise_count(rows & columns) & 1
    return words[:, words.min(axis=0) < words.max(axis=0)] if n > 1 else words


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray
    biases: np.ndarray
    trust: np.ndarray  # of each bit

    def decide(self, text: str | None) -> tuple[str, float, bool]:
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        margins = frequencies(text.lower(), SIZES, BITS) @ self.weights + self.biases
        loss = np.logaddexp(0, -self.codes * margins) @ self.trust
        share = np.exp(loss.min() - loss)
        share /= share.sum()
        best = int(share.argmax())
        return self.languages[best], float(share[best]), bool(share[best] < CLEAR)


def fit_languages(rows: DataFrame, per_language: int = 600) -> LanguageModel:
    """Learn from ``rows`` (text, lang), about ``per_language`` of each language; null texts and langs are ignored.

    The sample is chosen by a hash of the text.
    """

    def vectors(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([frequencies(t.as_py().lower(), SIZES, BITS).astype(np.float16).tobytes() for t in column], pa.binary())

    sample = bounded_sample(rows.where(F.col("text").isNotNull()).select("text", "lang"), "lang", F.col("text"), per_language)
    found = sample.select("lang", F.arrow_udf(vectors, "binary")("text").alias("vector")).collect()
    languages = sorted({r.lang for r in found})
    codes = codewords(len(languages)).astype(np.float32)
    x = np.array([np.frombuffer(r.vector, np.float16) for r in found], np.float32).reshape(len(found), 1 << BITS)
    y = codes[[languages.index(r.lang) for r in found]]
    fold = np.arange(len(found)) % 5 == 0
    w, b = fit_logistic(x[~fold], y[~fold])
    right = ((x[fold] @ w + b > 0) == (y[fold] > 0)).mean(axis=0) if fold.any() else np.ones(codes.shape[1])
    return LanguageModel(languages, 2 * codes - 1, w, b, np.maximum(0.05, 2 * right - 1))


def predicted_language(text: str | Column, model: LanguageModel) -> Column:
    """Struct lang_pred, score (0 to 1) and ambiguous; ``und`` for null texts and texts without a letter."""

    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = zip(*(model.decide(t.as_py()) for t in column)) if len(column) else ([], [], [])
            yield pa.StructArray.from_arrays([pa.array(v, f.type) for v, f in zip(found, _RESULT_ARROW)], fields=list(_RESULT_ARROW))

    return F.arrow_udf(predict, _RESULT)(text)
