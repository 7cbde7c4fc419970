"""Keyed operators: counts, co-groups, grouped lists, means, top-k, unions.

Reductions are written as ``groupBy().agg()`` directly, never as a grouped
list followed by a fold, so Spark runs a partial aggregate before the
shuffle. The two operators whose output *is* the whole group (grouped
lists and co-groups) are marked as such.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_per_element(df: DataFrame, col: str, count_col: str = "n") -> DataFrame:
    """Occurrences of each distinct value of ``col`` (NULL is one value)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group, without gaps.

    ``row_number() <= k`` plans as a partial ``WindowGroupLimit`` before the
    shuffle, so each map task sends at most k rows per group even when one
    group holds a large share of the input.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("int"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union matching columns by name; repeats are kept."""
    if not frames:
        raise ValueError("union_all needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b), frames)


def _sorted_values(values: Column) -> Column:
    return F.sort_array(values, asc=True)


def cogroup(inputs: dict[str, DataFrame], key: str, value_cols: dict[str, str | Sequence[str]]) -> DataFrame:
    """Co-group tagged inputs: one row per key over all inputs, one list per tag.

    Inputs are unioned with one boxed value column per tag (NULL in the
    other tags' rows) and grouped once, so there is a single shuffle and
    NULL keys stay together (a full outer join would split them). Boxing
    keeps NULL values through ``collect_list``; lists are sorted, NULL
    first, for a stable result, and a key missing from an input gets an
    empty list. Each output row holds the key's whole group: that is the
    operator's result, not a side effect.
    """
    values = {}
    for tag, frame in inputs.items():
        cols = value_cols[tag]
        values[tag] = F.col(cols) if isinstance(cols, str) else F.struct(*[F.col(c) for c in cols])
    types = {tag: frame.select(values[tag].alias("v")).schema["v"].dataType.simpleString()
             for tag, frame in inputs.items()}
    parts = []
    for tag, frame in inputs.items():
        boxes = [
            (F.struct(values[tag].alias("v")) if other == tag
             else F.lit(None).cast(f"struct<v:{types[other]}>")).alias(f"_box_{other}")
            for other in inputs
        ]
        parts.append(frame.select(F.col(key).alias(key), *boxes))
    aggs = [_sorted_values(F.transform(F.collect_list(f"_box_{tag}"), lambda b: b["v"])).alias(tag)
            for tag in inputs]
    return union_all(parts).groupBy(key).agg(*aggs)


def group_values(df: DataFrame, key: str, value: str, out_col: str) -> DataFrame:
    """Each key with the sorted list of its values, repeats and NULLs kept."""
    boxed = F.collect_list(F.struct(F.col(value).alias("v")))
    return df.groupBy(key).agg(_sorted_values(F.transform(boxed, lambda b: b["v"])).alias(out_col))


class MeanCombiner:
    """A mergeable mean written as accumulator columns.

    ``create``/``add`` are the partial aggregates (sum and count of non-NULL
    values), ``merge`` is what Spark's final aggregate does with them, and
    ``extract`` turns the merged accumulator into the mean, 0.0 when the
    count is zero. Spark runs the partial phase map-side, so only one
    accumulator per key and partition crosses the shuffle.
    """

    def __init__(self, value_col: str):
        self.value_col = value_col

    def accumulators(self) -> list[Column]:
        v = F.col(self.value_col).cast("double")
        return [F.sum(v).alias("_sum"), F.count(v).alias("_count")]

    @staticmethod
    def extract(sum_col: str = "_sum", count_col: str = "_count") -> Column:
        return F.when(F.col(count_col) > 0, F.col(sum_col) / F.col(count_col)).otherwise(F.lit(0.0))


def mean_per_key(df: DataFrame, key: str, value: str, out_col: str = "mean_mark") -> DataFrame:
    """Mean of the non-NULL values per key; a key with only NULLs gets 0.0."""
    comb = MeanCombiner(value)
    return df.groupBy(key).agg(*comb.accumulators()).select(key, MeanCombiner.extract().alias(out_col))


def overall_mean(df: DataFrame, value: str, out_col: str = "mean_mark") -> DataFrame:
    """Exactly one row: the mean of the non-NULL values, 0.0 when there are none."""
    comb = MeanCombiner(value)
    return df.agg(*comb.accumulators()).select(MeanCombiner.extract().alias(out_col))


def sum_per_key(df: DataFrame, key: str, value: str, out_col: str = "total") -> DataFrame:
    """Sum of the non-NULL values per key; 0 when all are NULL."""
    return df.groupBy(key).agg(F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(out_col))


def row_multiplicity(df: DataFrame, cols: Sequence[str], count_col: str = "n") -> DataFrame:
    """Each distinct row (NULL equal to NULL) with how often it occurs."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))


def count_and_mean_per_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key, n_marks, mean_mark``: non-NULL count and mean (0.0 if none)."""
    comb = MeanCombiner(value)
    return df.groupBy(key).agg(*comb.accumulators()).select(
        key, F.col("_count").alias("n_marks"), MeanCombiner.extract().alias("mean_mark"))


def row_count(df: DataFrame, out_col: str = "n") -> DataFrame:
    """Rows of ``df`` as a one-row DataFrame, counted on the cluster."""
    return df.agg(F.count(F.lit(1)).alias(out_col))


def sequence_number(df: DataFrame, order: Sequence[Column], seq_col: str = "seq") -> DataFrame:
    """Number the rows 1..n in a global order without one task seeing them all.

    A window with no partition key would move every row to a single task.
    Instead the rows are range-sorted across many tasks, the sorted result
    is checkpointed (so numbering and counting see the same stored order,
    even after a lost executor), the per-task row counts are turned into
    starting offsets (one small row per task), and each row gets its task's
    offset plus its position within the task. Rows equal in the sort keys
    get consecutive numbers in an arbitrary order; a per-row tie-breaker
    taken from the input is the last sort key, so even many equal rows
    (copies) are split across tasks by the range partitioner.
    """
    from ..session import reliable_checkpoint

    tagged = df.withColumn("_tie", F.monotonically_increasing_id())
    ordered = reliable_checkpoint(tagged.orderBy(*order, F.col("_tie")).drop("_tie")
                                  .withColumn("_task", F.spark_partition_id())
                                  .withColumn("_row", F.monotonically_increasing_id()))
    low_bits = (1 << 33) - 1
    counts = ordered.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_task", (F.sum("_n").over(Window.orderBy("_task")) - F.col("_n")).alias("_offset"))
    numbered = ordered.join(F.broadcast(offsets), "_task").withColumn(
        seq_col, F.col("_offset") + F.col("_row").bitwiseAND(F.lit(low_bits)) + F.lit(1))
    return numbered.drop("_task", "_row", "_offset")
