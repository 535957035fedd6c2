"""Whiten embeddings: centre them, turn them to their principal axes and scale each axis to unit variance.

1. Sums of all vectors give the mean.
2. Each task sums the products of its centred vectors; the sums of the tasks are added up a row of the matrix at a time.
   Only this matrix, whose size is that of a vector squared, reaches the driver.
3. Its leading eigenvectors come from :mod:`starlens.llm.vector_algebra` and are sent to all tasks, which project their rows.

Vectors are centred before they are multiplied, so a mean far from zero costs no precision. Sums of whole numbers are exact,
and all sums are the same in every run, however rows are spread over tasks.

Defined cases: rows without a vector, or with a missing or infinite component, are left out; so are rows whose vector has
another length than most. Axes without variance are left out, hence equal vectors, or a single one, have no component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.vector_algebra import as_matrix, finite, leading_vectors

#: Axes whose variance is a smaller share of the largest one count as having none.
NO_VARIANCE = 1e-12

_PART = "key bigint, total array<double>"


def _added(parts: DataFrame) -> dict[int, np.ndarray]:
    """Add up the arrays of each key. Sorted terms make the sum independent of the order of rows."""
    def add(rows: pa.Table) -> pa.Table:
        terms = rows.column("total").combine_chunks()
        total = np.sort(terms.flatten().to_numpy().reshape(len(terms), -1), axis=0).sum(axis=0)
        return pa.table({"key": rows.column("key").slice(0, 1), "total": pa.array([total], pa.list_(pa.float64()))})

    return {key: np.array(total) for key, total in parts.groupBy("key").applyInArrow(add, _PART).collect()}


def _part(keys: list[int], totals: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(totals, pa.list_(pa.float64()))], names=["key", "total"])


def _sums(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each length of vector: the number of vectors, then the sum of each component."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            rows = batch.column(0)
            sizes = pc.list_value_length(rows)
            for size in pc.unique(sizes).to_pylist():
                x = as_matrix(rows.filter(pc.equal(sizes, size)), size)
                totals[size] = totals.get(size, 0) + np.r_[len(x), x.sum(axis=0)]
        if totals:
            yield _part(list(totals), list(totals.values()))

    return _added(vectors.mapInArrow(work, _PART))


def covariance(vectors: DataFrame, n: float, mean: np.ndarray) -> np.ndarray:
    """Covariance matrix (divisor ``n``) of the single column of ``vectors``, all as long as ``mean``."""
    centre = np.round(mean)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(centre) + 1, len(centre)))
        for batch in batches:
            x = as_matrix(batch.column(0), len(centre)) - centre
            products[:-1] += x.T @ x
            products[-1] += x.sum(axis=0)
        yield _part(list(range(len(products))), list(products))

    found = _added(vectors.mapInArrow(work, _PART))
    # The centre is a whole number, which keeps whole vectors exact; what it misses of the mean is taken off here.
    rest = found[len(centre)] / n
    return np.array([found[i] for i in range(len(centre))]) / n - np.outer(rest, rest)


@dataclass
class Whitening:
    """A fitted projection. ``values`` are the variances along the axes, falling; ``axes`` has a unit vector a column."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    axes: np.ndarray
    variance: float

    @property
    def explained(self) -> list[float]:
        """Each axis's share of the whole variance."""
        return (self.values / self.variance).tolist() if self.variance else []

    def takes(self, vector: str) -> Column:
        return finite(vector) & (F.size(vector) == len(self.sums))

    def whitened(self, spark: SparkSession, vector: str) -> Column:
        """The whitened vector: an array with one number an axis."""
        mean = self.sums / max(self.n, 1)
        centre = np.round(mean)
        shared = spark.sparkContext.broadcast((centre, mean - centre, self.axes / np.sqrt(self.values)))

        def work(vectors: pa.Array) -> pa.Array:
            centre, rest, turn = shared.value
            found = (as_matrix(vectors, len(centre)) - centre - rest) @ turn
            return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * turn.shape[1]), pa.array(found.reshape(-1)))

        work.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
        return F.arrow_udf(work, "array<double>")(F.col(vector).cast("array<double>"))

    def deviation(self, vector: str) -> Column:
        """Sum of ``(n * x - sum)**2`` over the components of a vector of whole numbers, exact; NULL where no long holds it."""
        sums = [int(s) for s in self.sums]
        whole, rest = [s // self.n for s in sums], [s % self.n for s in sums]
        n, constant = self.n, sum(r * r for r in rest)

        def work(vectors: pa.Array) -> pa.Array:
            x = as_matrix(vectors, len(whole)) - np.array(whole)
            found = [n * n * square - 2 * n * product + constant for square, product in zip((x * x).sum(axis=1).tolist(), (x @ np.array(rest)).tolist())]
            return pa.array([value if value < 2**63 else None for value in found], pa.int64())

        work.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
        return F.arrow_udf(work, "bigint")(F.col(vector).cast("array<bigint>"))


def fit_whitening(vectors: DataFrame, vector: str, n_axes: int) -> Whitening:
    """Fit on all rows of ``vectors``; at most ``n_axes`` axes, those of the largest variance."""
    usable = vectors.where(finite(vector)).select(F.col(vector).cast("array<double>").alias("_vector"))
    found = _sums(usable)
    if not found:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    size = max(found, key=lambda size: (found[size][0], size))
    n, sums = int(found[size][0]), found[size][1:]
    matrix = covariance(usable.where(F.size("_vector") == size), n, sums / n)
    values, axes = leading_vectors(matrix, min(n_axes, size))
    real = values > NO_VARIANCE * values.max(initial=0)
    return Whitening(n, sums, values[real], axes[:, real], float(np.trace(matrix)))


def identity_error(whitened: DataFrame, fitted: Whitening) -> float | None:
    """Largest entry of the covariance of whitened vectors minus the identity matrix; NULL without axes."""
    k = len(fitted.values)
    return float(np.abs(covariance(whitened, fitted.n, np.zeros(k)) - np.eye(k)).max()) if k else None
