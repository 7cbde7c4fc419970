"""Split rows into disjoint numbered parts by a value's position in a list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def category_index(value: str | Column, categories: Sequence[str]) -> Column:
    """0-based position of ``value`` in ``categories`` (exact match), else NULL."""
    v = F.col(value) if isinstance(value, str) else value
    pos = F.array_position(F.array(*[F.lit(c) for c in categories]), v)
    return F.when(pos > 0, (pos - 1).cast("int"))


def assign_parts(df: DataFrame, col: str, categories: Sequence[str], strict: bool = True,
                 part_col: str = "part") -> DataFrame:
    """Add ``part``, the position of ``col`` in ``categories``.

    Strict: a NULL or unknown value raises when the rows are computed, so a
    write of the result fails as a whole. Otherwise such rows get NULL.
    """
    idx = category_index(col, categories)
    if strict:
        message = F.concat(F.lit(f"unknown {col}: "), F.coalesce(F.col(col).cast("string"), F.lit("NULL")))
        idx = F.when(idx.isNotNull(), idx).otherwise(F.raise_error(message).cast("int"))
    return df.withColumn(part_col, idx)


QUARANTINE = "quarantine"


def route_label(part_col: str = "part") -> Column:
    """Output folder label of a part: its number, or ``quarantine`` for NULL."""
    return F.coalesce(F.col(part_col).cast("string"), F.lit(QUARANTINE))


def write_parts(df: DataFrame, path: str, part_col: str = "part", fmt: str = "parquet",
                replace: bool = False) -> None:
    """Write every part, and the quarantine if any, in one partitioned write
    (an existing ``path`` is an error unless ``replace``)."""
    routed = df.withColumn("route", route_label(part_col)).drop(part_col)
    routed.write.mode("overwrite" if replace else "errorifexists").partitionBy("route").format(fmt).save(path)


def read_parts(spark, path: str, schema, part_col: str = "part") -> DataFrame:
    """Read :func:`write_parts` output back with ``part`` (NULL for quarantine).

    ``schema`` is the schema of the rows written (``part`` included); it is
    given explicitly so an output without any part still reads as empty.
    """
    from pyspark.sql.types import StringType, StructField, StructType

    fields = [f for f in schema.fields if f.name != part_col] + [StructField("route", StringType())]
    df = spark.read.schema(StructType(fields)).option("basePath", path).parquet(path)
    route = F.col("route").cast("string")
    return df.withColumn(part_col, F.when(route != QUARANTINE, route.cast("int"))).drop("route")
