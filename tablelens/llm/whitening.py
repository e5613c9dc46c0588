"""Whitening of embeddings by a covariance that is known exactly.

Entries become integers.  For every dimension and for the sum of every two
dimensions the squares of the centred values are added up; the variance of a sum
of two dimensions, less those of both, is twice their covariance.  Centring first
takes off the mean's whole part, which keeps the numbers small, and the rest, the
same for every row, is taken off the sums, so no step rounds.  The matrix is as
large as the dimensions squared, for any number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.vectors import decimals, scaled_vectors, summed, vector_column

SCALE, SHIFT = 1024, 100_000
_LEAST_SHARE = 1e-11
_ERROR_UNIT = 1 << 64


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` vectors; dimension d has the mean ``means[d] + rests[d] / n``.

    ``directions`` has a column per component: a unit eigenvector over the root of
    its eigenvalue.  ``explained`` are the shares of all variance, and
    ``identity_error`` is how far the covariance of the whitened vectors is from the
    identity, at most.
    """

    n: int
    means: np.ndarray
    rests: np.ndarray
    directions: np.ndarray
    explained: list[float]
    identity_error: float

    def project(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.means) - (self.rests / max(self.n, 1)).astype(float)) @ self.directions


def _safe(values: np.ndarray, times: int, terms: int) -> np.ndarray:
    """``values``, as Python's integers if the squares of ``terms`` of them, ``times`` as large, may pass 64 bits."""
    largest = (int(np.abs(values).max(initial=0)) + 1) * times
    return values.astype(object) if largest * largest * terms >= 1 << 62 else values


def _pair_squares(z: np.ndarray) -> np.ndarray:
    """Sums of squares of every dimension, then of every sum of two dimensions, in order."""
    z = np.ascontiguousarray(_safe(z, 2, len(z)).T)
    pairs = [np.square(z[d] + z[d + 1:]).sum(axis=1) for d in range(len(z) - 1)]
    return np.concatenate([np.square(z).sum(axis=1), *pairs])


def covariance(squares: list[int], sums: list[int], n: int) -> np.ndarray:
    """The covariance matrix from ``_pair_squares`` over ``n`` rows with the ``sums`` per dimension."""
    dims = len(sums)
    variance = [n * squares[d] - sums[d] ** 2 for d in range(dims)]
    out, at = np.empty((dims, dims)), dims
    for i in range(dims):
        out[i, i] = Fraction(variance[i], n * n)
        for j in range(i + 1, dims):
            both = n * squares[at] - (sums[i] + sums[j]) ** 2
            out[i, j] = out[j, i] = Fraction(both - variance[i] - variance[j], 2 * n * n)
            at += 1
    return out


def fit_whitening(vectors: DataFrame, column: str = "embedding", dims: int = 64, components: int = 8) -> Whitening:
    """Learn from all whole vectors: those with ``dims`` entries, none null, NaN or infinite.

    Components come by falling variance; one without variance is left out, so few
    or equal vectors give fewer than ``components``, and none give no component.
    """
    rows = vectors.select(vector_column(column))
    x = lambda batch: scaled_vectors(batch.column(0), dims, SCALE)[1] + SHIFT
    n, *sums = summed(rows, dims + 1, lambda batch: (lambda v: np.append(len(v), v.sum(axis=0)))(x(batch)))
    means = np.array([s // max(n, 1) for s in sums], np.int64)
    rests = [s - n * int(m) for s, m in zip(sums, means)]
    if not n:
        return Whitening(0, means, np.array(rests, object), np.zeros((dims, 0)), [], 0.0)
    squares = summed(rows, dims * (dims + 1) // 2, lambda batch: _pair_squares(x(batch) - means))
    matrix = covariance(squares, rests, n)
    values, directions = np.linalg.eigh(matrix)
    first = [k for k in np.argsort(-values)[:components] if values[k] > _LEAST_SHARE * np.trace(matrix)]
    if not first:
        return Whitening(n, means, np.array(rests, object), np.zeros((dims, 0)), [], 0.0)
    model = Whitening(n, means, np.array(rests, object), directions[:, first] / np.sqrt(values[first]), (values[first] / np.trace(matrix)).tolist(), 0.0)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        white = model.project(x(batch))
        return np.array([round(p * _ERROR_UNIT) for p in (white.T @ white).ravel().tolist()], object)

    found = np.array(summed(rows, len(first) ** 2, products), float).reshape(len(first), -1) / _ERROR_UNIT / n
    return replace(model, identity_error=float(np.abs(found - np.eye(len(first))).max()))


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``key``, ``deviation`` and ``whitened``, one number per component, of every whole vector.

    ``deviation`` is the sum over dimensions of (n * x - sum of x) squared, exact
    (null beyond 38 digits).  Null and repeated keys stay; other columns are not read.
    """
    dims = len(model.means)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = scaled_vectors(batch.column(1), dims, SCALE)
            x += SHIFT
            z = _safe(x - model.means, model.n, dims)
            far = np.square(z * model.n - model.rests.astype(z.dtype)).sum(axis=1)
            white = model.project(x)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32()), pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), decimals(far), lists], ["key", "deviation", "whitened"])

    rows = vectors.select(F.col(f"`{key}`").cast("long").alias("key"), vector_column(column))
    return rows.mapInArrow(work, "key long, deviation decimal(38,0), whitened array<double>").withColumnRenamed("key", key)
