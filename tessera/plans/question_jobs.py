"""Jobs over forum questions (the ``questions`` table), including SQL with
typed named parameters: values are bound by Spark, never spliced into text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import questions as Q
from ..session import new_workspace, read_table
from ..sources import tables as TB

DEFAULT_TAG = "warehouse-sql"


def _questions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "questions")


def run_sql(spark: SparkSession, query: str, params: dict | list | None = None, **frames: DataFrame) -> DataFrame:
    """Run SQL with parameters bound as typed values: a dict for named
    markers (``:name``) or a list for positional ones (``?``).

    ``frames`` are DataFrames referenced in the text as ``{name}``.
    """
    return spark.sql(query, args=params if params is not None else {}, **frames)


# Most viewed question whose tags contain :tag, as a page address.
TOP_QUESTION_BY_TAG_QUERY = """
SELECT concat(:prefix, CAST(id AS STRING)) AS url, view_count
FROM {questions}
WHERE contains(tags, :tag)
ORDER BY view_count DESC NULLS LAST, id ASC
LIMIT 1
"""


def query_to_table(spark: SparkSession, result: DataFrame, destination: str, path: str | None = None,
                   cluster_by: tuple[str, ...] = ()) -> DataFrame:
    """Store a query result in ``destination`` (created with the given clustering)."""
    TB.create_table(spark, destination, result.schema, TB.Layout(cluster_by=cluster_by), path)
    TB.insert_rows(spark, destination, result, overwrite=True)
    return spark.table(destination)


def top_question_by_tag(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Whole query job: the most viewed question with ``tag``, stored in a destination table."""
    ws = new_workspace(spark, "top_question")
    result = run_sql(spark, TOP_QUESTION_BY_TAG_QUERY, {"tag": tag, "prefix": Q.QUESTION_URL_PREFIX},
                     questions=_questions(spark, folder))
    return query_to_table(spark, result, ws.table("top"), ws.path("top"))


TOP_QUESTION_BY_TAG_SQL = f"""
SELECT '{Q.QUESTION_URL_PREFIX}' || CAST(id AS VARCHAR) AS url, view_count FROM questions
WHERE contains(tags, '{DEFAULT_TAG}') ORDER BY view_count DESC NULLS LAST, id LIMIT 1
"""


def question_urls_by_tag(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Every question whose tags contain ``tag``, with its page address."""
    q = _questions(spark, folder)
    return q.where(Q.has_tag_text(tag)).select("id", Q.question_url().alias("url"), "view_count")


QUESTION_URLS_BY_TAG_SQL = f"""
SELECT id, '{Q.QUESTION_URL_PREFIX}' || CAST(id AS VARCHAR) AS url, view_count FROM questions
WHERE contains(tags, '{DEFAULT_TAG}')
"""

PARAM_QUERY = """
SELECT id, tags, view_count FROM {questions}
WHERE contains(tags, CAST(:tag AS STRING)) AND view_count >= CAST(:min_views AS BIGINT)
"""


def questions_param_query(spark: SparkSession, folder: str, tag: str = "sql", min_views: int = 1000) -> DataFrame:
    """SQL over questions with ``tag`` (string) and ``min_views`` (bigint) bound as values."""
    return run_sql(spark, PARAM_QUERY, {"tag": tag, "min_views": int(min_views)},
                   questions=_questions(spark, folder))


QUESTIONS_PARAM_QUERY_SQL = """
SELECT id, tags, view_count FROM questions WHERE contains(tags, 'sql') AND view_count >= 1000
"""


def question_query_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly summary of questions stored in a destination table clustered by year."""
    ws = new_workspace(spark, "question_years")
    summary = Q.yearly_summary(_questions(spark, folder))
    return query_to_table(spark, summary, ws.table("years"), ws.path("years"), cluster_by=("year",))


QUESTION_QUERY_TO_TABLE_SQL = """
SELECT CAST(year(created_at) AS INTEGER) AS year, count(*) AS n_questions,
       CAST(coalesce(sum(view_count), 0) AS BIGINT) AS total_views,
       arg_max(id, (view_count, -id)) FILTER (WHERE view_count IS NOT NULL) AS top_id
FROM questions GROUP BY 1
"""


def tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Questions per normalised tag."""
    return Q.tag_counts(_questions(spark, folder))


_TAGS_SQL = r"""list_distinct(list_filter(list_transform(string_split(tags, '|'),
    lambda p: lower(regexp_replace(p, '^[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+|[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+$', '', 'g'))),
    lambda p: length(p) > 0))"""

TAG_COUNTS_SQL = f"""
SELECT tag, count(*) AS n FROM (SELECT unnest({_TAGS_SQL}) AS tag FROM questions) GROUP BY tag
"""


def top_questions_per_tag(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The three most viewed questions of each normalised tag."""
    return Q.top_questions_per_tag(_questions(spark, folder), k)


TOP_QUESTIONS_PER_TAG_SQL = f"""
SELECT tag, CAST(rank AS INTEGER) AS rank, id, view_count FROM (
  SELECT *, row_number() OVER (PARTITION BY tag ORDER BY view_count DESC, id) AS rank FROM (
    SELECT unnest({_TAGS_SQL}) AS tag, id, view_count FROM questions WHERE view_count IS NOT NULL))
WHERE rank <= 3
"""


def approx_view_quantiles_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 99th percentile of view counts per creation year."""
    return Q.view_quantiles_per_year(_questions(spark, folder))


def table_scan_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Store questions as a named table and read the rows back by name."""
    ws = new_workspace(spark, "questions_roundtrip")
    name = ws.table("questions")
    TB.save_table(_questions(spark, folder), name, path=ws.path("questions"))
    return spark.table(name)


TABLE_SCAN_ROUNDTRIP_SQL = "SELECT id, title, tags, view_count, created_at FROM questions"
