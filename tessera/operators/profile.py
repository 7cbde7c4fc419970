"""What the columns of a table hold: gaps, keys and hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, StringType, StructType, TimestampType


def _comparable(value: Column, kind: DataType) -> Column:
    """``value`` in a form whose text is the same for equal values, and for no others."""
    if isinstance(kind, (DoubleType, FloatType)):
        return value + F.lit(0.0).cast(kind)  # makes a negative zero positive
    if isinstance(kind, TimestampType):
        return F.unix_micros(value)  # a rendered hour can stand for two when clocks go back
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda v: _comparable(v, kind.elementType))
    if isinstance(kind, StructType):
        return F.when(value.isNotNull(), F.struct(*[_comparable(value[f.name], f.dataType).alias(f.name) for f in kind]))
    return value


def _as_text(value: Column, kind: DataType) -> Column:
    shown = _comparable(value, kind)
    if isinstance(kind, StringType):
        return shown
    return F.to_json(shown) if isinstance(kind, (ArrayType, StructType)) else shown.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """``column_name, n_rows, n_null, n_distinct, n_top`` of each top-level column.

    ``n_top`` counts the rows of the most frequent value. All columns are
    counted in one pass over the table, and equal values are added up in each
    task before they are shuffled. A table without rows gives zeros.
    """
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), _as_text(F.col(f"`{f.name}`"), f.dataType).alias("value")) for f in df.schema])).alias("c"))
    values = cells.groupBy("c.column_name", "c.value").agg(F.count(F.lit(1)).alias("n"))
    held = F.when(F.col("value").isNotNull(), F.col("n"))
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_null"),
        F.count(held).alias("n_distinct"), F.max(held).alias("n_top"))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(found, "column_name", "left").na.fill(0)
