"""Whitening of embeddings: uncorrelated leading components of variance one.

The tasks add up the covariance of the vectors around their mean, a matrix
whose size depends on the dimensions alone. Its leading eigenvectors are worked
out from a tridiagonal form: Householder reflections lead to it, Sturm counts
tell how many eigenvalues lie below a number, so bisection finds each of them,
and inverse iteration finds its vector. Vectors of eigenvalues close to each
other are kept orthogonal to one another. The few components then travel to
the tasks, which project every vector on them.

Mean and covariance are those of the distinct vectors, so copies don't bend the
components towards them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_workspace
from .common import table
from .vectors import group_sums, longs, matrix, square_sums, usable, whole

EPS = float(np.finfo(np.float64).eps)


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and Householder reflectors of a symmetric matrix."""
    a, reflectors = a.copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        edge = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= edge
        v /= np.linalg.norm(v) or 1.0
        rest = a[k + 1:, k + 1:]
        w = rest @ v
        w -= (v @ w) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1, k] = edge
        reflectors.append(v)
    return a.diagonal().copy(), a.diagonal(-1).copy(), reflectors


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix are smaller than each number, by Sturm's rule."""
    tiny = EPS * EPS * (np.abs(diagonal).max() + np.abs(off).max(initial=0)) + np.finfo(np.float64).tiny
    pivot, below = np.ones(len(at)), np.zeros(len(at), int)
    for d, square in zip(diagonal, [0.0, *off ** 2]):
        pivot = d - at - square / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, the largest first."""
    reach = np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0)
    low, high = np.full(k, -reach), np.full(k, reach)
    smaller = len(diagonal) - 1 - np.arange(k)  # eigenvalues below the one looked for
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= EPS * EPS * reach)):
            return middle
        above = count_below(diagonal, off, middle) <= smaller
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def solve(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination with row exchanges; zero pivots count as ``tiny``."""
    n = len(diagonal)
    rows = []  # each eliminated row: its three entries and its right side
    a, b, c, r = diagonal[0], off[0] if n > 1 else 0.0, 0.0, right[0]
    for i in range(1, n):
        below = off[i - 1], diagonal[i], off[i] if i < n - 1 else 0.0, right[i]
        if abs(below[0]) > abs(a):
            (a, b, c, r), below = below, (a, b, c, r)
        a = a or tiny
        factor = below[0] / a
        rows.append((a, b, c, r))
        a, b, c, r = below[1] - factor * b, below[2] - factor * c, 0.0, below[3] - factor * r
    rows.append((a if abs(a) > tiny else tiny, b, c, r))
    x = np.zeros(n + 2)
    for i in range(n - 1, -1, -1):
        a, b, c, r = rows[i]
        x[i] = (r - b * x[i + 1] - c * x[i + 2]) / a
    return x[:n]


def leading_eigenvectors(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as rows."""
    diagonal, off, reflectors = tridiagonal(a)
    values = leading_eigenvalues(diagonal, off, k)
    size = float(np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0)) or 1.0
    vectors = np.random.default_rng(1).normal(size=(k, len(a)))
    for i, value in enumerate(values):
        cluster = [j for j in range(i) if values[j] - value < 1e-3 * size]
        for _ in range(5):
            vectors[i] = solve(diagonal - value, off, vectors[i] / np.linalg.norm(vectors[i]), EPS * size)
            vectors[i] /= np.linalg.norm(vectors[i])
            for j in cluster * 2:
                vectors[i] -= (vectors[i] @ vectors[j]) * vectors[j]
        vectors[i] /= np.linalg.norm(vectors[i])
    for k, v in reversed(list(enumerate(reflectors))):
        vectors[:, k + 1:] -= 2 * np.outer(vectors[:, k + 1:] @ v, v)
    return values, vectors


def covariance(vectors: DataFrame, n: int, mean: np.ndarray, basis: np.ndarray | None = None) -> np.ndarray:
    """Covariance of ``n`` vectors ``x`` around their mean, seen along the columns of ``basis`` if given.

    One row for each pair of dimensions reaches the driver.
    """
    dims = len(mean)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            centred = matrix(batch.column("x"), dims) - mean
            centred = centred if basis is None else centred @ basis
            total = centred.T @ centred + (0 if total is None else total)
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "v"])

    found = np.zeros((dims, dims) if basis is None else (basis.shape[1],) * 2)
    for i, j, v in vectors.mapInArrow(run, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v")).collect():
        found[i, j] = found[j, i] = v / n
    return found


@dataclass(frozen=True)
class Whitening:
    """``basis`` has a column for each component; a vector's values are ``(x - mean) @ basis``.

    Columns of components without variance are zero and their ``scaled`` is false.
    """

    n: int
    sums: list[int]
    basis: np.ndarray
    scaled: np.ndarray
    explained: np.ndarray
    identity_error: float | None

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def fit(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Learn the leading components of the distinct vectors ``x``, or None if there are none.

    ``vectors`` holds each vector once, all of one length. ``identity_error``
    is measured on the whitened vectors: the largest entry by which their
    covariance differs from the identity matrix.
    """
    first = vectors.first()
    if first is None or not first["x"]:
        return None
    n, sums = group_sums(vectors, len(first["x"]), lambda batch: np.zeros(batch.num_rows, np.int64))[0]
    mean = np.array([s / n for s in sums])
    spread = covariance(vectors, n, mean)
    total = float(np.trace(spread))
    values, directions = leading_eigenvectors(spread, min(components, len(mean)))
    scaled = values > 8 * len(mean) * EPS * max(total, 0.0)
    basis = (directions / np.sqrt(np.where(scaled, values, np.inf))[:, None]).T
    error = None
    if scaled.any():
        kept = basis[:, scaled]
        error = float(np.abs(covariance(vectors, n, mean, kept) - np.eye(kept.shape[1])).max())
    return Whitening(n, sums, basis, scaled, np.where(scaled, values, 0.0) / (total or 1.0), error)


def project(rows: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` of rows ``vec_id, x``."""
    out = T.StructType([rows.schema["vec_id"], *T._parse_datatype_string(
        "component int, n long, deviation long, whitened double, explained double, identity_error double").fields])
    mean, sums, n, k = model.mean, model.sums, model.n, len(model.explained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), len(mean))
            reach = n * int(np.abs(x.astype(np.float64)).max(initial=0)) + max(map(abs, sums))
            kind = np.int64 if reach < 1 << 62 else object
            deviation = square_sums(n * x.astype(kind) - np.array(sums, kind), reach)
            row, component = np.divmod(np.arange(len(x) * k), k)
            whitened = ((x - mean) @ model.basis).ravel()
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(row)), pa.array((component + 1).astype(np.int32)),
                pa.array(np.full(len(row), n)), longs(deviation).take(pa.array(row)),
                pa.array(whitened, mask=~model.scaled[component]), pa.array(model.explained[component]),
                pa.array([model.identity_error] * len(row), pa.float64())], out.names)

    return rows.mapInArrow(run, out)


def whiten(vectors: DataFrame, components: int = 4, vector: str = "embedding") -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``.

    One row for each usable row of ``vectors`` and each of the leading
    components, numbered from 1. Entries are rounded down to whole steps first.
    ``n`` counts the distinct vectors, ``deviation`` is n^2 times the squared
    distance to their mean, ``explained`` the component's share of all
    variance.

    Left out are vectors that are null, hold an entry that is null or not
    finite, or have another length than most distinct ones (the longer of
    equally frequent lengths). Repeated rows are whitened each. ``whitened``
    is null for components without variance, as all are if only one vector is
    there, and ``deviation`` where it doesn't fit a long.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(vector)).select("vec_id", whole(vector).alias("x"))
    stored = new_workspace(spark, "whitening").path("distinct")
    rows.select("x").distinct().write.parquet(stored)
    distinct = spark.read.parquet(stored)
    lengths = distinct.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = lengths["dims"] if lengths else 0
    model = fit(distinct.where(F.size("x") == dims), components)
    if model is None:  # no vectors, or none with an entry
        nothing = Whitening(1, [0], np.zeros((1, 1)), np.zeros(1, bool), np.zeros(1), None)
        return project(rows.limit(0), nothing)
    return project(rows.where(F.size("x") == dims), model)


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four leading components of all embeddings."""
    return whiten(table(spark, folder, "embeddings"))
