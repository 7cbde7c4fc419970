"""Delivered files read from a folder, batch and streaming, on made-up files."""

from __future__ import annotations

import os
import uuid

import pytest

from tessera.plans import feed_jobs as FJ
from tessera.plans.weather_jobs import WEATHER_WITH_ADDRESS_SCHEMA
from tessera.session import new_workspace
from tessera.sources import feed as FD
from tessera.sources import tables as TB
from tessera.streaming import jobs as S

from .compare import assert_same_bag, spark_bag
from .conftest import duck

# Made-up delivered files: one good JSON file, one CSV with a bad row, one good CSV.
FILES = {
    "a.json": '{"station_number":"7042","year":"1987","month":"6","day":"9","max_temperature":71.6,'
              '"min_temperature":48.2,"rain":true,"snow":false}\n\n',
    "b.csv": "station_number,year,month,day,max_temperature,min_temperature,rain,snow\r\n"
             "1000,1929,1,1,40.5,,false,false\r\n1001,x,1,1,1.0,,false,false\r\n",
    "c.csv": "station_number,year,month,day,max_temperature,min_temperature,rain,snow\n"
             "1002,1930,2,3,38.0,,TRUE,false",
}


def _land(folder, names):
    os.makedirs(folder, exist_ok=True)
    for n in names:
        with open(os.path.join(folder, n), "w", newline="") as fh:
            fh.write(FILES[n])


def test_read_delivered_files(spark, tmp_path):
    folder = str(tmp_path / "landing")
    _land(folder, FILES)
    lines = FD.read_delivered_files(spark, folder)
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(os.path.basename(r["feed_file"]), []).append((r["line_no"], r["line"]))
    assert sorted(by_file["a.json"]) == [(1, FILES["a.json"].split("\n")[0]), (2, "")]
    assert len(by_file["b.csv"]) == 3 and by_file["b.csv"][0][1].endswith("\r")
    report = {os.path.basename(r["feed_file"]): (r["n_bad"], r["accepted"])
              for r in FD.file_report(FD.parse_feed_lines(lines)).collect()}
    assert report == {"a.json": (0, True), "b.csv": (1, False), "c.csv": (0, True)}


def test_watched_folder_loads_each_file_once(spark, tmp_path):
    folder = str(tmp_path / "landing")
    _land(folder, ["a.json"])
    ws = new_workspace(spark, "landing_stream")
    stream = FD.delivered_files_stream(spark, folder)
    S.feed_load_stream(spark, folder, ws, lines=stream)
    _land(folder, ["b.csv", "c.csv"])
    out = S.feed_load_stream(spark, folder, ws, lines=FD.delivered_files_stream(spark, folder))
    assert spark_bag(out) == spark_bag(spark.createDataFrame(
        [(7042, 1987, 6, 9, 71.6, 48.2, True, False), (1002, 1930, 2, 3, 38.0, None, True, False)],
        out.schema))


HEADER = "station_number,year,month,day,max_temperature,min_temperature,rain,snow"


def test_large_file_is_read_in_blocks(spark, tmp_path):
    """A made-up file is split over tasks, yet its lines keep their numbers and it is accepted as a whole."""
    lines = [HEADER, *(f"{i},{1950 + i % 50},1,{1 + i % 28},{i}.5,,true,false" for i in range(5000))]
    (tmp_path / "in" / "deep").mkdir(parents=True)
    (tmp_path / "in" / "good.csv").write_text("\n".join(lines))
    (tmp_path / "in" / "deep" / "bad.csv").write_text("\r\n".join([*lines[:4000], "no reading", *lines[4000:]]) + "\r\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        read = FD.read_delivered_files(spark, str(tmp_path / "in"))
        found = sorted((r["line_no"], r["line"]) for r in read.where("feed_file LIKE '%good.csv'").collect())
        assert found == list(enumerate(lines, 1))
        table = new_workspace(spark, "load_in_blocks").table("weather")
        for path in ("in", "in/good.csv"):  # the folder, then one file of it again
            report = {os.path.basename(r["feed_file"]): (r["accepted"], r["n_lines"], r["first_bad_line"])
                      for r in FJ.load_files(spark, str(tmp_path / path), table).collect()}
            assert report["good.csv"] == (True, 5001, None)
            assert report.get("bad.csv") == ((False, 5002, 4001) if path == "in" else None)
        assert spark.table(table).count() == 10_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_gap_fill_adds_only_missing_days(spark):
    """Made-up readings: a known day, a missing one delivered twice with two values, one without a day, a bad file."""
    ws = new_workspace(spark, "gap_fill")
    TB.append_rows(spark, ws.table("w"), spark.createDataFrame(
        [(1, 2000, 1, 1, 50.0, None, True, False, None)] * 2, WEATHER_WITH_ADDRESS_SCHEMA), WEATHER_WITH_ADDRESS_SCHEMA)
    rows = [HEADER, "1,2000,1,1,99.0,,,", "1,2000,1,2,51.0,,,", "1,2000,1,2,51.0,,,", "1,2000,1,2,52.0,,,", "1,2000,1,,53.0,,,"]
    lines = [("a.csv", i, t) for i, t in enumerate(rows, 1)] * 2 + [("b.csv", 2, "1,2000,1,3,1.0,,,"), ("b.csv", 3, "bad")]
    feed = spark.createDataFrame(lines, "feed_file string, line_no long, line string")
    for run, want in enumerate(([51.0, 52.0], [])):
        added = FJ.fill_gaps(spark, feed, ws.table("w"), ws.path(f"report{run}"))
        assert sorted(r["max_temperature"] for r in added.collect()) == want
        assert [r["feed_file"] for r in FJ.rejected_files(spark, ws.path(f"report{run}")).collect()] == ["b.csv"]
        assert sorted(r["max_temperature"] for r in spark.table(ws.table("w")).collect()) == [50.0, 50.0, 51.0, 52.0]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_year_files_hold_every_reading_exactly(spark, data_root, name):
    folder = f"{data_root}/{name}"
    rows = FJ.weather_year_files(spark, folder)
    assert_same_bag(rows, duck(folder), FJ.WEATHER_YEAR_FILES_SQL)
    stored = spark.read.parquet(f"{folder}/weather_daily.parquet").select(*rows.columns[1:])
    assert rows.drop("file_name").exceptAll(stored).isEmpty()


def test_year_files_load_again_and_replace_nothing(spark, sf0001, tmp_path):
    weather = spark.read.parquet(f"{sf0001}/weather_daily.parquet").where("year between 1990 and 1992 and day < 28")
    path = str(tmp_path / "years")
    FJ.export_years(weather, path)
    assert {f for f in os.listdir(path) if f[0] not in "._"} == {f"weather_{y}.csv" for y in (1990, 1991, 1992)}
    target = f"years_{uuid.uuid4().hex}"
    report = FJ.load_files(spark, path, target, str(tmp_path / "table"))
    assert report.where("accepted").count() == 3 and spark.table(target).count() == weather.count()
    with pytest.raises(FileExistsError):
        FJ.export_years(weather, path)
