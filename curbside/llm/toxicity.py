"""Toxicity of whole texts: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

The ratio of an n-gram compares how many toxic and how many other training
texts contain it.  N-grams whose ratio could be chance are left out; the
others enter a logistic regression with their ratio as value.  A text is
scored by the set of n-grams it contains, so neither its length nor
repetition matters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.ngrams import SparseRows, bounded_sample, codes, fit_logistic, sigmoid
from curbside.session import work_dir
from curbside.sources.export import materialize

SIZES, BITS = (4, 5), 20
# Standard errors by which a log-count ratio must differ from 0.
CERTAIN = 3.0


@dataclass
class ToxicityModel:
    features: np.ndarray  # hashes of the n-grams
    weights: np.ndarray
    bias: float

    def places(self) -> np.ndarray:
        """For every hash, the place of its n-gram among the features, or -1."""
        place = np.full(1 << BITS, -1, np.int32)
        place[self.features] = np.arange(len(self.features))
        return place

    def score(self, texts: list[str | None]) -> np.ndarray:
        place = self.places()
        sums = np.array([self.weights[features_of(t, place)].sum() for t in texts], float)
        return sigmoid(sums + self.bias)


def features_of(text: str | None, place: np.ndarray) -> np.ndarray:
    """Places of the features that ``text`` has, each once."""
    found = place[codes((text or "").lower(), SIZES, BITS)]
    return np.unique(found[found >= 0])


def count_ngrams(sample: DataFrame) -> DataFrame:
    """In how many toxic and how many other texts of ``sample`` each hashed n-gram occurs: gram, toxic, other."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                counts[toxic][np.unique(codes((text.as_py() or "").lower(), SIZES, BITS))] += 1
        grams = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts[1, grams]), pa.array(counts[0, grams])], ["gram", "toxic", "other"])

    counted = sample.mapInArrow(count, "gram long, toxic long, other long")
    return counted.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def fit_toxicity(rows: DataFrame, per_class: int = 2500) -> ToxicityModel:
    """Learn from ``rows`` (text, toxic: 0 or 1), about ``per_class`` of each class, chosen by a hash of the text.

    N-grams are counted where the texts are; only those that pass the test of
    certainty reach the driver, and every one of them is a feature.  Null labels are ignored, null
    texts count as empty.  Without examples of both classes every text gets the
    same score.
    """
    labelled = rows.select("text", F.col("toxic").cast("int").alias("toxic"))
    sample = bounded_sample(labelled, "toxic", F.coalesce("text", F.lit("")), per_class)
    sample = materialize(sample, work_dir(rows.sparkSession, "toxicity_sample"))
    toxic, other = sample.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    with_it, without = F.col("toxic") + 1, F.col("other") + 1
    ratio = F.log(with_it / (toxic + 2)) - F.log(without / (other + 2))
    certain = F.abs(ratio) > CERTAIN * F.sqrt(1 / with_it + 1 / without)
    chosen = count_ngrams(sample).where(certain).select("gram", ratio.alias("ratio")).toPandas().sort_values("gram")
    ratios = chosen["ratio"].to_numpy(np.float32)
    model = ToxicityModel(chosen["gram"].to_numpy(np.int64), ratios, 0.0)

    def sets(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        place = model.places()
        for column in columns:
            yield pa.array([features_of(t.as_py(), place).astype("<u4").tobytes() for t in column], pa.binary())

    found = sample.select("toxic", F.arrow_udf(sets, "binary")("text").alias("features")).collect()
    own = [np.frombuffer(r.features, "<u4") for r in found]
    w, b = fit_logistic(SparseRows(own, ratios), np.array([r.toxic for r in found], np.float32), steps=300)
    return ToxicityModel(model.features, w[:, 0] * ratios, float(b[0]))


def toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """Score of ``text`` from 0 to 1, higher where toxic is likelier; null counts as empty."""

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(model.score(column.to_pylist()), pa.float64())

    return F.arrow_udf(score, "double")(text)
