"""Text files in and out.

Lines are read with Spark's text source, which splits on ``\\n``, ``\\r\\n``
and a lone ``\\r``. NULL values are written as empty lines. Writers refuse
an existing path unless asked to replace it; the jobs write into folders
they created in the same run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str | list[str], with_file: bool = False) -> DataFrame:
    """``line`` (and ``file_path`` when asked) for every line of the files."""
    df = spark.read.text(path).withColumnRenamed("value", "line")
    if with_file:
        df = df.select(F.input_file_name().alias("file_path"), "line")
    return df


def write_lines(df: DataFrame, path: str, line: str | Column | None = None, replace: bool = False) -> None:
    """Write one text line per row at ``path``.

    ``line`` is the expression to render; by default the single column.
    ``replace`` replaces earlier output at ``path``; otherwise an existing
    path is an error.
    """
    expr = F.col(line) if isinstance(line, str) else line
    out = df if expr is None else df.select(expr.alias("value"))
    out.write.mode("overwrite" if replace else "errorifexists").text(path)


def read_tagged_lines(spark: SparkSession, path: str, tag_col: str = "tag") -> DataFrame:
    """Read text written with ``partitionBy(tag_col)``: ``value`` and ``tag_col``.

    An output without any rows has no tag folders; it reads as empty with
    the same two columns.
    """
    df = spark.read.text(path)
    if tag_col not in df.columns:
        df = df.withColumn(tag_col, F.lit(None).cast("string"))
    return df.select("value", F.col(tag_col).cast("string").alias(tag_col))


def materialize(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write ``df`` once as Parquet at ``path`` and return a reader of it.

    Jobs that both write an output and return their result use this so the
    heavy plan runs once; the text outputs are then rendered from the stored
    result.
    """
    df.write.mode("overwrite" if replace else "errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
