"""Quality of documents by co-training a text view and a metadata view.

One classifier reads the text (character n-grams, case kept), the other only
what is known about the page: source, language and length.  In every round
both score all unlabelled documents, and those that one is surest of teach the
other.  At the end both are calibrated on labelled documents that neither was
fitted to, and the calibrated views together score every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.ngrams import bounded_sample, fit_logistic, frequencies, sigmoid
from curbside.session import work_dir
from curbside.sources.export import materialize

SIZES, BITS, META_BITS = (1, 3), 11, 8
ROUNDS = 4  # of exchange
SURE = 1.4  # distance from the boundary at which a view is 80 % sure


def metadata_vector(source: str | None, lang: str | None, n_chars: int | None) -> np.ndarray:
    """Hashed indicators of source, language and length class (powers of two); unknown values are a class of their own."""
    vector = np.zeros(1 << META_BITS, np.float32)
    for value in (f"source {source}", f"lang {lang}", f"length {(n_chars or 0).bit_length() if n_chars is not None else None}"):
        vector[zlib.crc32(value.encode()) >> 32 - META_BITS] = 1
    return vector


@dataclass
class QualityModel:
    text: tuple[np.ndarray, np.ndarray]
    metadata: tuple[np.ndarray, np.ndarray]
    combined: tuple[np.ndarray, np.ndarray]

    def margins(self, texts: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        return np.column_stack([texts @ self.text[0] + self.text[1], metadata @ self.metadata[0] + self.metadata[1]])


def _vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    text, *known = (batch.column(n).to_pylist() for n in ("text", "source", "lang", "n_chars"))
    texts = np.array([frequencies(t, SIZES, BITS) for t in text], np.float32).reshape(-1, 1 << BITS)
    return texts, np.array([metadata_vector(*k) for k in zip(*known)], np.float32).reshape(-1, 1 << META_BITS)


def _view(docs: DataFrame, *more: str) -> DataFrame:
    return docs.select(*more, "text", F.col("source").cast("string"), F.col("lang").cast("string"), F.col("n_chars").cast("long"))


def _vectorised(rows: DataFrame, label: str) -> tuple[np.ndarray, list[np.ndarray]]:
    """Labels and both views of a bounded number of rows."""

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(t.astype(np.float16).tobytes(), m.astype(np.float16).tobytes()) for t, m in zip(*_vectors(batch))]
            texts, metadata = zip(*pairs) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(label), pa.array(texts, pa.binary()), pa.array(metadata, pa.binary())], ["y", "t", "m"])

    found = rows.mapInArrow(vectors, "y int, t binary, m binary").collect()
    views = [np.array([np.frombuffer(r[c], np.float16) for r in found], np.float32).reshape(len(found), 1 << b) for c, b in (("t", BITS), ("m", META_BITS))]
    return np.array([r.y for r in found], np.float32), views


def _margins(rows: DataFrame, model: QualityModel) -> DataFrame:
    """How far each row lies from the boundary of both views: doc_id, v0, v1."""

    def margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                found = model.margins(*_vectors(part)).astype(float)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found[:, 0]), pa.array(found[:, 1])], ["doc_id", "v0", "v1"])

    return rows.mapInArrow(margins, "doc_id long, v0 double, v1 double")


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 1000, taught: int = 75) -> QualityModel:
    """Learn from ``docs`` (doc_id, text, source, lang, n_chars) and ``labels`` (doc_id, quality: 0 or 1).

    About ``per_class`` labelled documents of each class, chosen by a hash of doc_id, start
    the two views.  In every round both score all unlabelled documents, and each
    teaches the other the ``taught`` ones of either class that it is surest of.  Null
    labels count as none, and a document with both labels is good.
    """
    rows = _view(docs, F.col("doc_id").cast("long").alias("doc_id"))
    known = labels.where("quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("quality").cast("int")).alias("quality"))
    # Only ids are joined with the labels and shuffled; texts stay where they are.
    known = known.join(rows.select("doc_id"), "doc_id", "left_semi")
    examples = F.broadcast(bounded_sample(known, "quality", F.col("doc_id"), per_class))
    y, views = _vectorised(rows.join(examples, "doc_id").distinct(), "quality")
    calibrating = np.arange(len(y)) % 4 == 0
    learned = [(x[~calibrating], y[~calibrating]) for x in views]
    nothing = (np.zeros((2, 1), np.float32), np.zeros(1, np.float32))
    given: list[list[int]] = [[], []]
    for turn in range(ROUNDS + 1):
        model = QualityModel(*[fit_logistic(*own) for own in learned], nothing)
        if turn == ROUNDS or len({*y}) < 2:
            break
        scored = materialize(_margins(rows, model), work_dir(docs.sparkSession, "co_training")).join(known, "doc_id", "left_anti")
        for view in (0, 1):
            # Only what this view itself is sure of, on either side of its boundary.
            margin, new = F.col(f"v{view}"), scored.where(~F.col("doc_id").isin(given[1 - view]))
            good = new.where(margin > SURE).orderBy(F.desc(margin), "doc_id").limit(taught).select("doc_id", F.lit(1).alias("y"))
            bad = new.where(margin < -SURE).orderBy(margin, "doc_id").limit(taught).select("doc_id", F.lit(0).alias("y"))
            chosen = {r["doc_id"]: r["y"] for r in good.union(bad).collect()}
            if chosen:
                lesson = F.create_map(*[F.lit(v) for pair in chosen.items() for v in pair])
                labels_, found = _vectorised(rows.where(F.col("doc_id").isin(*chosen)).withColumn("y", lesson[F.col("doc_id")]), "y")
                x, old = learned[1 - view]
                learned[1 - view] = np.concatenate([x, found[1 - view]]), np.concatenate([old, labels_])
                given[1 - view] += chosen
    margins = np.clip(model.margins(*(v[calibrating] for v in views)), -20, 20).astype(np.float32)
    model.combined = fit_logistic(margins, y[calibrating], ridge=1e-3, steps=400)
    return model


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Per row of ``docs``: doc_id, text_score, metadata_score and their combination score (0 to 1), and ``kept`` (score at least 0.5)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                margins = model.margins(*_vectors(part))
                both = sigmoid(np.clip(margins, -20, 20) @ model.combined[0] + model.combined[1])[:, 0].astype(float)
                own = sigmoid(margins).astype(float)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(own[:, 0]), pa.array(own[:, 1]), pa.array(both)], ["doc_id", "text_score", "metadata_score", "score"])

    rows = _view(docs, F.col("doc_id").cast("long"))
    scored = rows.mapInArrow(score, "doc_id long, text_score double, metadata_score double, score double")
    return scored.withColumn("kept", F.col("score") >= 0.5)
