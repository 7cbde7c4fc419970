"""Clusters of embeddings around centroids, with fewer distances by Ptolemy's inequality.

For a vector x, a centroid c and two fixed pivots p and q,

    |x - c| >= | |x - p| |c - q| - |x - q| |c - p| | / |p - q|

A vector's distances to the pivots never change, so they are stored with it
once. In every round the inequality then rules out most centroids without
looking at the vector's entries; only the rest are compared exactly. Bounds are
lowered by more than rounding can have raised them, so none that is nearest is
ever ruled out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_workspace
from .common import table
from .vectors import group_sums, longs, matrix, usable, whole

#: Fixed pivots; each two that follow one another make a pair.
PIVOTS = 6
#: Share of a bound that is given up for rounding.
MARGIN = 1e-12
#: Vectors that are compared at a time.
ROWS_AT_A_TIME = 2048


def exact_numbers(*parts: np.ndarray) -> list[np.ndarray]:
    """Whole numbers in a type that holds all squared distances between rows of ``parts`` exactly.

    Doubles do up to 2^53, and are fast; beyond that it is Python integers.
    """
    reach = sum(float(np.abs(part.astype(np.float64)).max(initial=0)) for part in parts)
    kind = np.float64 if 4 * parts[0].shape[1] * reach ** 2 < 1 << 53 else object
    return [part.astype(kind) for part in parts]


def distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distance of each vector from each of a few points."""
    x, points = exact_numbers(x, points)
    return np.stack([np.sqrt(((x - p) ** 2).sum(axis=1).astype(np.float64)) for p in points], axis=1)


def choose_pivots(points: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """Up to ``n`` different points, each as far as possible from those before it."""
    chosen = [0]
    while len(chosen) < n:
        nearest = distances(points, points[chosen]).min(axis=1)
        if not nearest.max() > 0:
            break
        chosen.append(int(nearest.argmax()))
    return points[chosen]


class Nearest:
    """Finds the nearest centroid of vectors whose pivot distances are known."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray):
        self.centroids, self.to_pivots = centroids, distances(centroids, pivots)
        between = distances(pivots, pivots)
        self.pairs = [(a, a + 1, between[a, a + 1]) for a in range(len(pivots) - 1)]

    def bounds(self, to_pivots: np.ndarray) -> np.ndarray:
        """A number that no squared distance (row: vector, column: centroid) is below."""
        low = np.zeros((len(to_pivots), len(self.centroids)))
        for a, b, apart in self.pairs:
            one = np.outer(to_pivots[:, a], self.to_pivots[:, b])
            other = np.outer(to_pivots[:, b], self.to_pivots[:, a])
            np.maximum(low, (np.abs(one - other) - MARGIN * (one + other)) / apart, out=low)
        return low * low * (1 - MARGIN)

    def __call__(self, x: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid, the smaller one of a tie, and its exact squared distance."""
        low = self.bounds(to_pivots)
        cluster = low.argmin(axis=1)
        x, centroids = exact_numbers(x, self.centroids)
        best, squares = ((x - centroids[cluster]) ** 2).sum(axis=1), (x * x).sum(axis=1)
        for c, centroid in enumerate(centroids):
            left = np.flatnonzero((low[:, c] <= best) & (cluster != c))
            exact = squares[left] - 2 * (x[left] @ centroid) + centroid @ centroid
            closer = (exact < best[left]) | ((exact == best[left]) & (c < cluster[left]))
            best[left[closer]], cluster[left[closer]] = exact[closer], c
        return cluster, best if best.dtype == object else best.astype(np.int64)

    def of_batch(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        x = matrix(batch.column("x"), self.centroids.shape[1])
        near = matrix(batch.column("to_pivots"), self.to_pivots.shape[1])
        found = [self(x[at:at + ROWS_AT_A_TIME], near[at:at + ROWS_AT_A_TIME]) for at in range(0, max(len(x), 1), ROWS_AT_A_TIME)]
        return np.concatenate([c for c, _ in found]), np.concatenate([d for _, d in found])


def _with_pivots(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``rows`` (vec_id, x) with the distances from the pivots."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = distances(matrix(batch.column("x"), pivots.shape[1]), pivots)
            ends = pa.array(np.arange(len(near) + 1, dtype=np.int32) * len(pivots))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(near.ravel()))],
                                             ["vec_id", "x", "to_pivots"])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("to_pivots", T.ArrayType(T.DoubleType()))]))


def _assign(rows: DataFrame, nearest: Nearest) -> DataFrame:
    """``vec_id, cluster, distance`` of stored rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest.of_batch(batch)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), longs(distance)],
                                             ["vec_id", "cluster", "distance"])

    return rows.mapInArrow(run, T.StructType([rows.schema["vec_id"], T.StructField("cluster", T.IntegerType()),
                                              T.StructField("distance", T.LongType())]))


def clusters(vectors: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, vector: str = "embedding",
             seed: str = "2:") -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.

    Entries are rounded down to whole steps first, which makes every sum exact
    and the result independent of how rows are spread. The first centroids
    are the ``k`` vectors whose id, behind ``seed``, has the smallest SHA-256;
    rows without an id come last. Each round moves every centroid that has
    vectors to their mean, rounded down. Then all vectors go to the nearest
    centroid, the smaller number of a tie.

    ``distance`` is squared, and the inertias are its sums over the cluster
    and over all; they are null where a distance doesn't fit a long. Left out
    are vectors that are null, hold an entry that is null or not finite, or
    haven't ``dims`` entries. Repeated rows count each. Fewer than ``k``
    vectors give as many centroids.
    """
    spark, work = vectors.sparkSession, new_workspace(vectors.sparkSession, "vector_clusters")
    rows = vectors.where((F.size(vector) == dims) & usable(vector)).select("vec_id", whole(vector).alias("x"))
    drawn = F.sha2(F.concat(F.lit(seed), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(drawn.asc_nulls_last(), "x").limit(k).collect()  # k rows
    if not first:
        return rows.limit(0).selectExpr("vec_id", "0 AS cluster", *(f"0L AS {c}" for c in ("distance", "cluster_inertia", "inertia")),
                                        "'' AS centroid_sha256")
    centroids = np.array([r["x"] for r in first], np.int64)
    pivots = choose_pivots(centroids)
    _with_pivots(rows, pivots).write.parquet(work.path("vectors"))
    stored = spark.read.parquet(work.path("vectors"))
    for _ in range(rounds):
        nearest = Nearest(centroids, pivots)
        for cluster, (n, sums) in group_sums(stored, dims, lambda batch: nearest.of_batch(batch)[0]).items():
            centroids[cluster] = [s // n for s in sums]
    _assign(stored, Nearest(centroids, pivots)).write.parquet(work.path("assigned"))
    assigned = spark.read.parquet(work.path("assigned"))

    # One row for each centroid, k at most.
    sums = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(
        F.when(F.count("distance") == F.count(F.lit(1)), F.sum(F.col("distance").cast("decimal(20,0)"))).alias("inertia")).collect()}
    total = None if None in sums.values() else sum(sums.values())
    fits = [None if s is None or s >= 1 << 63 else int(s) for s in (*sums.values(), total)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = spark.createDataFrame([(c, own, fits[-1], digests[c]) for c, own in zip(sums, fits)],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters of all embeddings."""
    return clusters(table(spark, folder, "embeddings"))
