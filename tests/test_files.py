"""Typed file loads on small made-up weather files written here."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tessera.plans.weather_jobs import WEATHER_SCHEMA
from tessera.sources.files import read_csv, read_ndjson

# Made-up readings: the first with quoted integers, the second with bare ones.
JSON_LINES = [
    '{"station_number":"942","year":"1987","month":"6","day":"9","max_temperature":71.6,'
    '"min_temperature":48.2,"rain":true,"snow":false}',
    '{"station_number":1001,"year":1929,"month":1,"day":2,"max_temperature":51.099998474121094,"rain":false}',
]

CSV_LINES = [
    "station_number,year,month,day,max_temperature,min_temperature,rain,snow",
    "1000,1929,1,1,40.5,,false,false",
    "1001,1930,2,3,38.0,,true,true",
]


def test_quoted_integers_are_kept(spark, tmp_path):
    path = tmp_path / "w.json"
    path.write_text("\n".join(JSON_LINES) + "\n")
    rows = sorted(tuple(r) for r in read_ndjson(spark, str(path), WEATHER_SCHEMA).collect())
    assert rows == [(942, 1987, 6, 9, 71.6, 48.2, True, False),
                    (1001, 1929, 1, 2, 51.099998474121094, None, False, None)]


def test_bad_json_line_fails_the_load(spark, tmp_path):
    path = tmp_path / "bad.json"
    path.write_text(JSON_LINES[0] + "\n" + '{"station_number":1000,"year":19\n')
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_ndjson(spark, str(path), WEATHER_SCHEMA).collect()


def test_csv_with_header_and_empty_fields(spark, tmp_path):
    path = tmp_path / "w.csv"
    path.write_text("\n".join(CSV_LINES) + "\n")
    rows = sorted(tuple(r) for r in read_csv(spark, str(path), WEATHER_SCHEMA).collect())
    assert rows == [(1000, 1929, 1, 1, 40.5, None, False, False), (1001, 1930, 2, 3, 38.0, None, True, True)]


def test_bad_csv_row_fails_the_load(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("\n".join(CSV_LINES + ["1002,19x0,1,1,1.0,,false,false"]) + "\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv(spark, str(path), WEATHER_SCHEMA).collect()
