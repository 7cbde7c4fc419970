"""Jobs that run user functions written in Python through the extension
points, over the same tables as the built-in jobs (so each can be checked
against its built-in twin)."""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import WORD_PATTERN
from ..operators import extend as X
from ..session import read_table

_WORD = regex.compile(WORD_PATTERN)


def _length(lines: pd.Series) -> pd.Series:
    return lines.map(len).astype("int32")


def _non_empty(lines: pd.Series, minimum: int) -> pd.Series:
    return lines.map(len) >= minimum


def udf_map_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Line lengths computed by a Python function, keeping lines a Python
    predicate accepts (at least one character)."""
    lines = read_table(spark, folder, "book_lines")
    kept = X.filter_rows(lines, _non_empty, "line", args=(1,))
    return kept.select("line_id", X.map_column(_length, "int", "line").alias("length"))


UDF_MAP_FILTER_SQL = "SELECT line_id, CAST(length(line) AS INTEGER) AS length FROM book_lines WHERE length(line) > 0"


def route_batch(batch: pd.DataFrame, bound: int = 5, prefix: str = "O") -> pd.DataFrame:
    """Python routing of every token of a batch of lines into tagged rows."""
    tags, words = [], []
    low_prefix = prefix.lower()
    for line in batch["line"]:
        for w in _WORD.findall(line):
            if w.lower().startswith(low_prefix):
                tags.append("Start_With")
                words.append(w)
            tags.append("Short_Words" if len(w) <= bound else "Long_Words")
            words.append(w)
    return pd.DataFrame({"tag": tags, "word": words})


def udtf_flat_map(spark: SparkSession, folder: str) -> DataFrame:
    """Word routing written as a Python flat-map emitting tagged rows."""
    lines = read_table(spark, folder, "book_lines").select("line")
    return X.flat_map(lines, route_batch, "tag string, word string")


def udaf_combine(spark: SparkSession, folder: str) -> DataFrame:
    """Mean mark per name through the two-phase Python combiner."""
    marks = read_table(spark, folder, "student_marks").select("name", "mark")
    return X.combine_per_key(marks, ["name"], X.PandasMean("mark", "mean_mark"))


def udaf_combine_global(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of all marks through the Python combiner; one row, 0.0 when empty."""
    marks = read_table(spark, folder, "student_marks").select("mark")
    return X.combine_globally(marks, X.PandasMean("mark", "mean_mark"))


def composite_transform(spark: SparkSession, folder: str) -> DataFrame:
    """A named chain of transforms applied with ``DataFrame.transform``."""
    from .text_jobs import count_words
    return read_table(spark, folder, "book_lines").transform(count_words).where(F.col("n") > 0)
