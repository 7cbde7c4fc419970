"""Rules that only unusual input puts to the test: stray text behind JSON
values, odd line ends, tables named in several ways, stations without means."""

from __future__ import annotations

import pytest

from tessera.operators.learning import impute_min_temperature
from tessera.plans import feed_jobs, text_jobs
from tessera.session import new_workspace
from tessera.sources import feed, files, tables

# Made-up readings.
GOOD = '{"station_number":7042,"year":1987}'


def test_json_line_is_one_value(spark):
    bad = [GOOD + t for t in (" trailing", "]", "}", GOOD, "," + GOOD, ',"x":1', "],[")] + ['{"year":"1987\\n"}', "[" + GOOD + "]"]
    lines = spark.createDataFrame([("a.json", i, t) for i, t in enumerate([GOOD, GOOD + "  ", *bad], 1)],
                                  "feed_file string, line_no long, line string")
    found = {r.line_no: r.bad for r in feed.parse_json_lines(lines).collect()}
    assert found == {i: i > 2 for i in range(1, len(bad) + 3)}


def test_csv_line_ends(spark):
    row = "7042,1987,6,9,71.6,48.2,{},false"
    lines = [row.format("true"), row.format("true") + "\r", row.format("true") + "\r\r", row.format("true "), row.format("true\u0085")]
    df = spark.createDataFrame([("a.csv", i, t) for i, t in enumerate(lines, 2)], "feed_file string, line_no long, line string")
    assert {r.line_no: r.bad for r in feed.parse_csv_lines(df).collect()} == {2: False, 3: False, 4: True, 5: True, 6: True}


def test_ndjson_files_with_text_behind_a_value_fail(spark, tmp_path):
    (tmp_path / "a.json").write_text(GOOD + GOOD + "\n")
    with pytest.raises(Exception, match="malformed"):
        files.read_ndjson(spark, str(tmp_path / "a.json"), spark.createDataFrame([], "year long").schema).collect()


@pytest.mark.parametrize("written", ["default.{}", "`{}`", "spark_catalog.default.{}", "UPPER"])
def test_table_is_never_copied_onto_itself(spark, written):
    name = new_workspace(spark, "own_copy").table("t").lower()
    tables.save_table(spark.range(3), name)
    other = name.upper() if written == "UPPER" else written.format(name)
    for act in (tables.copy_tables, tables.move_tables):
        with pytest.raises(ValueError, match="also a source"):
            act(spark, [name], other, mode="append")
    assert spark.table(name).count() == 3


def test_missing_low_without_month_statistics(spark):
    known = [(1, 2000 + i % 9, 1 + i % 6, 1 + i % 28, 60.0 + i % 7, 40.0 + i % 5) for i in range(200)]
    gaps = [(1, 2001, 9, 1, 66.0, None), (1, 2001, 10, 1, None, None), (2, 2001, 1, 1, 30.0, None), (2, 2001, 1, 2, None, None)]
    df = spark.createDataFrame(known + gaps, "station_number long, year long, month long, day long, max_temperature double, min_temperature double")
    mean = sum(r[5] for r in known) / len(known)
    found = {(r.station_number, r.month, r.day): r.min_temperature for r in impute_min_temperature(df)[0].where("min_imputed").collect()}
    assert found == {(1, 9, 1): pytest.approx(mean), (1, 10, 1): pytest.approx(mean), (2, 1, 1): 30.0, (2, 1, 2): pytest.approx(mean)}


def test_stored_lines_are_not_dealt_out_anew(spark, sf0001):
    for df in (text_jobs.tokenize_lines(spark, sf0001), feed_jobs._feed(spark, sf0001)):
        assert "RoundRobin" not in df._jdf.queryExecution().toString()


def test_word_counts_of_text_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("River stone\nriver")
    (tmp_path / "in" / "b.txt").write_text("STONE, river\n")
    found = text_jobs.count_words_in_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert {r.word: r.n for r in found.collect()} == {"river": 3, "stone": 2}
    assert {r.value for r in spark.read.text(str(tmp_path / "out")).collect()} == {"('river', 3)", "('stone', 2)"}
