"""What the operators on embeddings share: whole-number vectors and exact sums of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps that an entry is divided into, so that sums don't depend on their order.
STEPS = 256


def usable(vector: str) -> Column:
    """True for vectors whose entries are all finite numbers; null vectors are not usable."""
    # NaN counts as larger than infinity.
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf"))), F.lit(False))


def whole(vector: str) -> Column:
    """The vector in whole steps, each entry rounded down. Entries beyond a long's range count as its limits."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS))


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """A column of vectors without nulls as one array, a row for each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dims)


def group_sums(rows: DataFrame, dims: int, group: Callable[[pa.RecordBatch], np.ndarray]) -> dict[int, tuple[int, list[int]]]:
    """Group -> how many vectors ``x`` it has and their exact sum in each dimension.

    ``group`` numbers the rows of a batch. Tasks add up what they hold, so a
    frequent vector or group costs no more than any other, and one row for
    each group and dimension reaches the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            x, number = matrix(batch.column("x"), dims), group(batch)
            for g in np.unique(number).tolist():
                own = x[number == g]
                # Halves of 32 bits, whose sums can't overflow within a task.
                halves = np.stack([np.full(dims, len(own)), (own >> 32).sum(0), (own & 0xFFFFFFFF).sum(0)])
                held[g] = held.get(g, 0) + halves
        for g, halves in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(dims, g)), pa.array(np.arange(dims)), *map(pa.array, halves)], ["g", "dim", "n", "high", "low"])

    total = rows.mapInArrow(run, "g long, dim long, n long, high long, low long").groupBy("g", "dim").agg(
        F.sum("n").alias("n"), *(F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("high", "low")))
    found: dict[int, tuple[int, list[int]]] = {}
    for g, _, n, high, low in sorted(total.collect()):
        found.setdefault(g, (n, []))[1].append((int(high) << 32) + int(low))
    return found


def square_sums(values: np.ndarray, reach: int) -> np.ndarray:
    """The exact sum of squares of each row of integers, none of which is beyond ``reach``.

    Sums that might not fit 64 bits are returned as Python integers.
    """
    values = values.astype(object) if reach ** 2 * values.shape[1] >= 1 << 63 else values
    return (values * values).sum(axis=1)


def longs(values: np.ndarray) -> pa.Array:
    """Integers as a column of longs, null where one doesn't fit."""
    return pa.array(values if values.dtype != object else [v if v < 1 << 63 else None for v in values], pa.int64())
