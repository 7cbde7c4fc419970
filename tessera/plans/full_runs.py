"""The two whole jobs, each from one entry point.

``dataflow_run`` reads the text once and runs every text and
collection branch, writing all their text outputs. ``warehouse_run``
creates tables, inserts and loads weather rows, ingests people into hourly,
range-partitioned and clustered tables, copies tables and runs queries.
Each returns a report: one row per output with its location and row count,
counted on the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import code_point_length, lower_full, python_tuple_literal, word_tokens
from ..operators import keyed as K
from ..operators import text as T
from ..operators.routing import assign_parts, read_parts, write_parts
from ..session import new_workspace, read_table
from ..sources import tables as TB
from ..sources.text import read_tagged_lines, write_lines
from . import feed_jobs, question_jobs
from .contact_jobs import cogroup_contacts
from .marks_jobs import SUBJECTS
from .people_jobs import PEOPLE_SCHEMA, ingest_hourly
from .weather_jobs import WEATHER_WITH_ADDRESS_SCHEMA


def _report(spark: SparkSession, outputs: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    counts = [K.row_count(df).select(F.lit(name).alias("output"), F.lit(where).alias("location"), "n")
              for name, (where, df) in outputs.items()]
    return K.union_all(counts)


def dataflow_run(spark: SparkSession, folder: str, bound: int = 5, prefix: str = "O",
                          lower: int = 2, upper: int = 5) -> DataFrame:
    """Run every dataflow branch over the inputs of ``folder``.

    The lines are tokenised once into a stored token table (token and its
    lower-case form); every word branch reads that table instead of running
    the regular expression again.
    """
    ws = new_workspace(spark, "dataflow_run")
    lines = read_table(spark, folder, "book_lines")
    tokens_path = ws.path("tokens")
    lines.select(F.explode(word_tokens("line")).alias("word")) \
        .withColumn("lower", lower_full("word")).write.mode("overwrite").parquet(tokens_path)
    tokens = spark.read.parquet(tokens_path)
    out: dict[str, tuple[str, DataFrame]] = {}

    def text(name: str, df: DataFrame, line) -> None:
        write_lines(df, ws.path(name), line)
        out[name] = (ws.path(name), spark.read.text(ws.path(name)))

    counts = tokens.groupBy(F.col("lower").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    text("word_count", counts, T.format_pair("word", "n"))
    chars = tokens.select(F.explode(F.regexp_extract_all("lower", F.lit(r"(?s)."), 0)).alias("ch")) \
        .groupBy("ch").agg(F.count(F.lit(1)).alias("n"))
    text("char_count", chars, T.format_pair("ch", "n"))
    text("short_words", tokens.where(code_point_length("word").between(lower, upper)), "word")
    routed = T.route_words(tokens, bound, prefix)
    routed.write.mode("overwrite").partitionBy("tag").text(ws.path("routed"))
    out["routed"] = (ws.path("routed"), read_tagged_lines(spark, ws.path("routed")))
    case_counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    text("case_word_count", case_counts, T.format_pair("word", "n"))
    text("line_lengths", T.line_lengths(lines, keep=["line_id"]), F.col("length").cast("string"))

    emails, phones = read_table(spark, folder, "contact_emails"), read_table(spark, folder, "contact_phones")
    text("contacts", cogroup_contacts(emails, phones), "line")

    marks = read_table(spark, folder, "student_marks")
    text("overall_mean", K.overall_mean(marks, "mark"), F.col("mean_mark").cast("string"))
    text("mean_per_student", K.mean_per_key(marks, "name", "mark"),
         python_tuple_literal((F.col("name"), True), (F.col("mean_mark"), False)))
    union = K.union_all([marks.select("name", "subject", "mark"),
                         read_table(spark, folder, "makeup_marks").select("name", "subject", "mark")])
    text("marks_union", union, python_tuple_literal((F.col("name"), True), (F.col("subject"), True),
                                                    (F.col("mark"), False)))
    parts = assign_parts(marks, "subject", SUBJECTS, strict=False)
    write_parts(parts, ws.path("subject_parts"))
    out["subject_parts"] = (ws.path("subject_parts"), read_parts(spark, ws.path("subject_parts"), parts.schema))
    return _report(spark, out)


def warehouse_run(spark: SparkSession, folder: str, tag: str = question_jobs.DEFAULT_TAG) -> DataFrame:
    """Create, load, ingest, copy and query tables from the inputs of ``folder``."""
    ws = new_workspace(spark, "warehouse_run")
    out: dict[str, tuple[str, DataFrame]] = {}

    weather = ws.table("weather")
    TB.append_rows(spark, weather, read_table(spark, folder, "weather_daily"),
                   schema=WEATHER_WITH_ADDRESS_SCHEMA, path=ws.path("weather"))
    out["weather"] = (weather, spark.table(weather))

    feed = read_table(spark, folder, "weather_feed")
    loaded = feed_jobs.load_feed(spark, feed, ws.table("weather_loaded"), ws.path("feed_report"),
                                 ws.path("weather_loaded"))
    out["weather_loaded"] = (ws.table("weather_loaded"), loaded)
    out["rejected_files"] = (ws.path("feed_report"), feed_jobs.rejected_files(spark, ws.path("feed_report")))

    people = read_table(spark, folder, "person_rows")
    hourly = ws.table("people_hourly")
    out["people_hourly"] = (hourly, ingest_hourly(spark, people, hourly, ws.path("people_hourly")))
    for name, layout in (("people_by_age", TB.Layout(range=TB.RangeSpec("age", 0, 100, 10))),
                         ("people_clustered", TB.Layout(cluster_by=("age", "dob")))):
        TB.create_table(spark, ws.table(name), PEOPLE_SCHEMA, layout, ws.path(name))
        TB.insert_rows(spark, ws.table(name), people)
        out[name] = (ws.table(name), spark.table(ws.table(name)))

    copies = [ws.table("weather_copy_1"), ws.table("weather_copy_2")]
    for c in copies:
        TB.copy_tables(spark, [weather], c, path=ws.path(c))
    both = TB.copy_tables(spark, copies, ws.table("weather_both"), path=ws.path("weather_both"))
    out["weather_both"] = (ws.table("weather_both"), both)

    questions = read_table(spark, folder, "questions")
    top = question_jobs.run_sql(spark, question_jobs.TOP_QUESTION_BY_TAG_QUERY,
                                {"tag": tag, "prefix": question_jobs.Q.QUESTION_URL_PREFIX}, questions=questions)
    out["top_question"] = (ws.table("top_question"),
                           question_jobs.query_to_table(spark, top, ws.table("top_question"),
                                                        ws.path("top_question")))
    summary = question_jobs.Q.yearly_summary(questions)
    out["question_years"] = (ws.table("question_years"),
                             question_jobs.query_to_table(spark, summary, ws.table("question_years"),
                                                          ws.path("question_years"), cluster_by=("year",)))
    return _report(spark, out)
