"""Vectors in tables, and the leading eigenvectors of a symmetric matrix that fits in memory.

Reflections bring the matrix to three diagonals. Counting sign changes there tells how many eigenvalues lie above any
number, so bisection finds the leading ones. Inverse iteration gives their vectors; those of close eigenvalues are kept
orthogonal to each other at every step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Eigenvalues closer than this share of the largest one count as a cluster.
CLOSE = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, side diagonal and the orthogonal ``q`` with ``matrix = q @ t @ q.T``, by Householder reflections."""
    a, n = np.array(matrix, float), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_above(diagonal: np.ndarray, side: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues are larger than each number of ``at``."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot, found = np.ones_like(at), np.zeros(len(at), np.int64)
    for d, s in zip(diagonal, np.r_[0.0, side]):
        pivot = d - at - s * s / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        found += pivot > 0
    return found


def leading_values(diagonal: np.ndarray, side: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` largest eigenvalues, falling, by bisection down to the last bit."""
    reach = np.abs(np.r_[side, 0.0]) + np.abs(np.r_[0.0, side])
    low, high = np.full(n, (diagonal - reach).min()), np.full(n, (diagonal + reach).max())
    rank = np.arange(1, n + 1)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return high
        above = count_above(diagonal, side, middle) >= rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(diagonal: np.ndarray, side: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve ``(t - shift) x = right`` by elimination with row exchanges."""
    n, tiny = len(diagonal), np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(side).max(initial=0)) or 1.0
    up = np.zeros((n, 3))
    up[:, 0] = diagonal - shift
    up[:-1, 1] = side
    x = right.copy()
    for i in range(n - 1):
        below = np.array([side[i], up[i + 1, 0], up[i + 1, 1]])
        if abs(below[0]) > abs(up[i, 0]):
            up[i], below = below, up[i].copy()
            x[i], x[i + 1] = x[i + 1], x[i]
        if up[i, 0] == 0:
            up[i, 0] = tiny
        factor = below[0] / up[i, 0]
        up[i + 1, 0], up[i + 1, 1] = below[1] - factor * up[i, 1], below[2] - factor * up[i, 2]
        x[i + 1] -= factor * x[i]
    if abs(up[-1, 0]) < tiny:
        up[-1, 0] = tiny
    for i in range(n - 1, -1, -1):
        x[i] = (x[i] - up[i, 1:1 + n - 1 - i] @ x[i + 1:i + 3]) / up[i, 0]
    return x


def leading_vectors(matrix: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    scale = np.abs(matrix).max(initial=0) or 1.0
    diagonal, side, q = tridiagonal(matrix / scale)
    values = leading_values(diagonal, side, n)
    vectors, chance = np.zeros((len(matrix), n)), np.random.default_rng(0)
    first = 0
    for k in range(n):
        if k and values[k - 1] - values[k] > CLOSE * abs(values[0]):
            first = k
        x = chance.standard_normal(len(matrix))
        # Equal eigenvalues need different shifts, or all their vectors would turn to the same one.
        shift = values[k] - (k - first) * 4 * np.finfo(float).eps * abs(values[0])
        for _ in range(5):
            x = _solve(diagonal, side, shift, x / np.linalg.norm(x))
            x /= np.linalg.norm(x)
            for _ in range(2):
                x -= vectors[:, first:k] @ (vectors[:, first:k].T @ x)
            x /= np.linalg.norm(x)
        vectors[:, k] = x
    return values * scale, q @ vectors


def finite(vector: Column | str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))), F.lit(False))


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones are filled with zeros."""
    size = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    if (size == width).all():
        return flat.reshape(len(vectors), width)
    found = np.zeros((len(vectors), width), flat.dtype)
    found[np.repeat(np.arange(len(size)), size), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)] = flat
    return found
