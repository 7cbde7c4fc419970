"""Extension points for user functions written in Python.

All three run Arrow-batched pandas code inside tasks, never per row:

* :func:`map_column` / :func:`filter_rows`: a vectorised user function as a
  projection or a predicate, with extra constant arguments;
* :func:`flat_map`: a user function that turns each batch of rows into zero
  or more output rows each (optionally tagged), via ``mapInPandas``;
* :func:`combine_per_key` / :func:`combine_globally`: a mergeable user
  aggregate. Each task first folds its rows into one accumulator per key
  (the partial phase); only those accumulators are shuffled and merged, so a
  key holding a large share of the rows sends one row per task, not all
  its rows. (A grouped ``applyInPandas`` has no partial phase and calls
  Python once per key.)
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import tessera

# Ship this package's functions to Python workers by value, so user
# functions built on it run even where the package is not installed.
cloudpickle.register_pickle_by_value(tessera)


def map_column(fn: Callable[..., pd.Series], return_type: str, *cols: str | Column, args: tuple = ()) -> Column:
    """Column computed by ``fn(series..., *args)`` on Arrow batches."""
    udf = F.pandas_udf(lambda *series: fn(*series, *args), return_type)
    return udf(*cols)


def filter_rows(df: DataFrame, predicate: Callable[..., pd.Series], *cols: str | Column,
                args: tuple = ()) -> DataFrame:
    """Rows for which the vectorised ``predicate`` is true (NULL counts as false)."""
    return df.where(F.coalesce(map_column(predicate, "boolean", *cols, args=args), F.lit(False)))


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to every batch; each input row may give any number of rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = fn(batch)
            if len(out):
                yield out
    return df.mapInPandas(run, schema)


class PandasCombiner(Protocol):
    """A mergeable aggregate over pandas data.

    ``partial`` folds rows (grouped by the key columns) into one accumulator
    row per key; ``merge`` folds accumulator rows of one key into one;
    ``extract`` turns accumulator rows into output rows. ``empty`` is the
    accumulator of no rows, used by :func:`combine_globally`.
    """

    accumulator_schema: str
    output_schema: str

    def partial(self, rows: pd.DataFrame, keys: list[str]) -> pd.DataFrame: ...
    def merge(self, accs: pd.DataFrame, keys: list[str]) -> pd.DataFrame: ...
    def extract(self, accs: pd.DataFrame) -> pd.DataFrame: ...
    def empty(self) -> pd.DataFrame: ...


def _partials(df: DataFrame, keys: list[str], combiner: PandasCombiner, key_schema: str) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        so_far = None  # one accumulator per key, whatever the number of batches
        for batch in batches:
            if len(batch):
                new = combiner.partial(batch, keys)
                so_far = new if so_far is None else combiner.merge(pd.concat([so_far, new], ignore_index=True), keys)
        if so_far is not None:
            yield so_far
    schema = f"{key_schema}, {combiner.accumulator_schema}" if key_schema else combiner.accumulator_schema
    return df.mapInPandas(run, schema)


def _finish(combiner: PandasCombiner, accs: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    merged = combiner.merge(accs, keys)
    out = combiner.extract(merged)
    for i, k in enumerate(keys):
        out.insert(i, k, merged[k].values)
    return out


def combine_per_key(df: DataFrame, keys: Sequence[str], combiner: PandasCombiner) -> DataFrame:
    """One output row per key (NULL keys form one group); no rows for empty input.

    Partial accumulators (at most one per key and task) are hash-distributed
    and sorted by key; a second vectorised pass merges them batch by batch,
    carrying only the last key's rows into the next batch, so Python is
    called per batch, not per key, and memory stays bounded.
    """
    keys = list(keys)
    key_schema = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)
    partial = _partials(df, keys, combiner, key_schema)

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for batch in batches:
            if carry is not None:
                batch = pd.concat([carry, batch], ignore_index=True)
            if not len(batch):
                continue
            group = batch.groupby(keys, dropna=False, sort=False).ngroup()
            last = (group == group.iloc[-1]).to_numpy()
            carry = batch[last]
            if (~last).any():
                yield _finish(combiner, batch[~last], keys)
        if carry is not None and len(carry):
            yield _finish(combiner, carry, keys)

    ordered = partial.repartition(*keys).sortWithinPartitions(*keys)
    return ordered.mapInPandas(final, f"{key_schema}, {combiner.output_schema}")


def combine_globally(df: DataFrame, combiner: PandasCombiner) -> DataFrame:
    """Exactly one output row, also for empty input (from the empty accumulator)."""
    spark = df.sparkSession
    partial = _partials(df.withColumn("_all", F.lit(0)), ["_all"], combiner, "_all int")
    seed = spark.createDataFrame(combiner.empty().assign(_all=0), partial.schema)

    def final(accs: pd.DataFrame) -> pd.DataFrame:
        return combiner.extract(combiner.merge(accs, ["_all"]).drop(columns=["_all"]))
    return partial.unionByName(seed).groupBy("_all").applyInPandas(final, combiner.output_schema)


class PandasMean:
    """Mean of one numeric column; NULLs skipped, 0.0 when nothing is left."""

    accumulator_schema = "_sum double, _count long"

    def __init__(self, value: str, out_col: str = "mean"):
        self.value = value
        self.output_schema = f"`{out_col}` double"
        self.out_col = out_col

    def partial(self, rows: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        g = rows.groupby(keys, dropna=False, sort=False)[self.value]
        return g.agg(_sum="sum", _count="count").reset_index()

    def merge(self, accs: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        return accs.groupby(keys, dropna=False, sort=False)[["_sum", "_count"]].sum().reset_index()

    def extract(self, accs: pd.DataFrame) -> pd.DataFrame:
        count = accs["_count"].astype("float64")
        mean = (accs["_sum"] / count.where(count > 0)).fillna(0.0)
        return pd.DataFrame({self.out_col: mean.values})

    def empty(self) -> pd.DataFrame:
        return pd.DataFrame({"_sum": [0.0], "_count": [0]})
