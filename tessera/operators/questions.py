"""Operators on forum questions (id, title, tags joined by ``|``, view_count, created_at)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.temporal import utc_year
from ..functions.text import WHITE_SPACE_CLASS
from .keyed import top_k_per_group

# Page address of a question: this prefix followed by the decimal id.
QUESTION_URL_PREFIX = "https://stackoverflow.com/questions/"


def question_url(id_col: str = "id") -> Column:
    return F.concat(F.lit(QUESTION_URL_PREFIX), F.col(id_col).cast("string"))


def has_tag_text(tag: str, tags_col: str = "tags") -> Column:
    """Case-sensitive literal substring test, for ``where``: NULL tags give
    NULL, which a filter drops. Kept as a bare ``contains`` so Spark pushes
    it into the Parquet scan."""
    return F.col(tags_col).contains(tag)


def normalised_tags(tags_col: str = "tags") -> Column:
    """Distinct tags of a row: split at ``|``, trimmed, lower-cased, empties dropped."""
    pieces = F.split(F.col(tags_col), r"\|", -1)
    cleaned = F.transform(pieces, lambda p: F.lower(
        F.regexp_replace(p, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")))
    return F.array_distinct(F.filter(cleaned, lambda p: F.length(p) > 0))


def tag_counts(questions: DataFrame) -> DataFrame:
    """``tag, n``: questions carrying each normalised tag (a row counts once per tag)."""
    tags = questions.select(F.explode(normalised_tags()).alias("tag"))
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))


def top_questions_per_tag(questions: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most viewed questions of each tag, ties by smaller id.

    The ranking plans as a partial top-k before the shuffle, so the tag on a
    large share of rows sends only k rows per map task.
    """
    per_tag = questions.where(F.col("view_count").isNotNull()).select(
        F.explode(normalised_tags()).alias("tag"), "id", "view_count")
    ranked = top_k_per_group(per_tag, ["tag"], [F.desc("view_count"), F.asc("id")], k)
    return ranked.select("tag", "rank", "id", "view_count")


def yearly_summary(questions: DataFrame) -> DataFrame:
    """Per UTC year: questions, total views, and the most viewed id (ties by smaller id)."""
    vc = F.col("view_count")
    best = F.max_by(F.col("id"), F.when(vc.isNotNull(), F.struct(vc, -F.col("id"))))
    return questions.groupBy(utc_year("created_at").alias("year")).agg(
        F.count(F.lit(1)).alias("n_questions"),
        F.coalesce(F.sum(vc), F.lit(0)).cast("bigint").alias("total_views"),
        best.alias("top_id"),
    )


def view_quantiles_per_year(questions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of views per UTC year (rank error ~1/accuracy)."""
    q = F.percentile_approx("view_count", [0.5, 0.99], accuracy)
    return questions.where(F.col("view_count").isNotNull()).groupBy(utc_year("created_at").alias("year")) \
        .agg(q.alias("_q")).select("year", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))
