"""The two whole runs: every output is written and its reported row count
matches an independent count of the same rows."""

from __future__ import annotations

from tessera.operators import text as T
from tessera.plans import full_runs as M


def test_dataflow_run_report(spark, sf001):
    report = {r["output"]: r["n"] for r in M.dataflow_run(spark, sf001).collect()}
    lines = spark.read.parquet(f"{sf001}/book_lines.parquet")
    assert report["word_count"] == T.word_count(lines).count()
    assert report["case_word_count"] == T.word_count(lines, lower=False).count()
    assert report["char_count"] == T.char_count(lines).count()
    assert report["line_lengths"] == lines.count()
    tokens = T.tokenize(lines, token_col="word")
    assert report["short_words"] == T.length_filter(tokens, 2, 5).count()
    assert report["routed"] == T.route_words(tokens, 5, "O").count()
    marks = spark.read.parquet(f"{sf001}/student_marks.parquet")
    assert report["subject_parts"] == marks.count() and report["overall_mean"] == 1


def test_warehouse_run_report(spark, sf001):
    report = {r["output"]: r["n"] for r in M.warehouse_run(spark, sf001).collect()}
    weather = spark.read.parquet(f"{sf001}/weather_daily.parquet").count()
    people = spark.read.parquet(f"{sf001}/person_rows.parquet").count()
    assert report["weather"] == weather and report["weather_both"] == 2 * weather
    assert report["people_hourly"] == report["people_by_age"] == report["people_clustered"] == people
    assert report["top_question"] == 1
