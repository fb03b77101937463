"""Hashed character n-grams, logistic regression and bounded training samples for the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def codes(text: str | None, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """Hashes (below ``2**bits``) of all n-grams of UTF-8 bytes of ``text`` between two spaces."""
    data = np.frombuffer(f" {text or ''} ".encode(), np.uint8)
    found = []
    for size in sizes:
        h = np.full(max(0, len(data) - size + 1), size, np.uint32)
        for k in range(size):
            h = h * np.uint32(0x01000193) ^ data[k : k + len(h)]
        found.append(h * np.uint32(0x9E3779B1) >> np.uint32(32 - bits))
    return np.concatenate(found)


def frequencies(text: str | None, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """Square roots of the shares of hashed n-grams: a vector of length 1."""
    counts = np.bincount(codes(text, sizes, bits), minlength=1 << bits).astype(np.float32)
    return np.sqrt(counts / max(1.0, counts.sum()))


class SparseRows:
    """A matrix of few non-zero entries for ``fit_logistic``: each row lists its columns, and every column has one value."""

    def __init__(self, rows: list[np.ndarray], values: np.ndarray):
        self.row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.column = np.concatenate([np.zeros(0, np.int64), *rows]).astype(np.int64)
        self.values, self.shape = values, (len(rows), len(values))

    def _sums(self, at: np.ndarray, entries: np.ndarray, size: int) -> np.ndarray:
        flat = entries.reshape(len(entries), entries[:1].size or int(np.prod(entries.shape[1:])))
        sums = [np.bincount(at, column, minlength=size) for column in flat.T]
        return np.stack(sums, axis=1).astype(np.float32).reshape(size, *entries.shape[1:])

    def __matmul__(self, vectors: np.ndarray) -> np.ndarray:
        return self._sums(self.row, (vectors.T * self.values).T[self.column], self.shape[0])

    @property
    def T(self) -> Transposed:
        return Transposed(self)


class Transposed:
    """The product of the columns of ``SparseRows`` with vectors."""

    def __init__(self, rows: SparseRows):
        self.rows = rows

    def __matmul__(self, vectors: np.ndarray) -> np.ndarray:
        return (self.rows._sums(self.rows.column, vectors[self.rows.row], self.rows.shape[1]).T * self.rows.values).T


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(x: np.ndarray | SparseRows, y: np.ndarray, ridge: float = 1e-4, steps: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases of one logistic regression per column of ``y`` (0 or 1), classes weighted evenly.

    A column of one class gets no weights and a bias towards that class.
    """
    y = np.asarray(y, np.float32)
    y = y[:, None] if y.ndim == 1 else y
    positive = y.sum(axis=0)
    one_class = (positive == 0) | (positive == len(y))
    share = np.clip(positive / len(y), 0.02, 0.98) if len(y) else np.full(y.shape[1], 0.5)
    weight = np.where(y > 0, 0.5 / share, 0.5 / (1 - share)).astype(np.float32) / max(1, len(y))
    # The steepest curvature, by power iteration, bounds the step.
    direction, steepest = np.ones(x.shape[1], np.float32), 0.0
    for _ in range(20):
        direction = x.T @ (weight.max(axis=1, initial=0) * (x @ direction))
        steepest = float(np.linalg.norm(direction))
        direction /= max(steepest, 1e-12)
    rate = np.float32(4 / (1.2 * steepest + 1 + 4 * ridge))
    w = v = np.zeros((x.shape[1], y.shape[1]), np.float32)
    b = c = np.zeros(y.shape[1], np.float32)
    for step in range(steps):  # accelerated gradient descent
        error = (sigmoid(x @ v + c) - y) * weight
        w_next, b_next = v - rate * (x.T @ error + ridge * v), c - rate * error.sum(axis=0)
        momentum = np.float32(step / (step + 3))
        v, c = w_next + momentum * (w_next - w), b_next + momentum * (b_next - b)
        w, b = w_next, b_next
    w, b = w.copy(), b.copy()
    w[:, one_class] = 0
    b[one_class] = np.log(share / (1 - share))[one_class]
    return w, b


def bounded_sample(rows: DataFrame, by: str, key: Column, per_class: int) -> DataFrame:
    """About ``per_class`` rows of every non-null value of ``by``, chosen by a hash of ``key``; all of rarer values.

    Rows that are equal in every column count once, so a text with very many copies cannot fill the sample.
    """
    sizes = {r[by]: r["count"] for r in rows.where(F.col(by).isNotNull()).groupBy(by).count().collect()}
    cells = 1 << 20
    place = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(cells))
    chosen = F.lit(False)
    for value, size in sizes.items():
        chosen |= (F.col(by) == value) & (place < int(cells * per_class / size) + 1)
    return rows.where(chosen).distinct()
