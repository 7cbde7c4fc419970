"""Feed loads checked against a plain-Python reading of the same rules."""

from __future__ import annotations

import json
import re
from collections import Counter

import pytest

from tessera.plans import feed_jobs as FJ
from tessera.sources import feed as FD

from .compare import spark_bag

INT_FIELDS = ("station_number", "year", "month", "day")
NUM_FIELDS = ("max_temperature", "min_temperature")
BOOL_FIELDS = ("rain", "snow")
FIELDS = INT_FIELDS + NUM_FIELDS + BOOL_FIELDS


def _json_line(line):
    if line.strip() == "" or re.fullmatch(r"[\s\x1c-\x1f\x85   -     　]*", line):
        return "skip", None
    try:
        pairs = json.loads(line, object_pairs_hook=lambda p: p)
    except ValueError:
        return "bad", None
    if not isinstance(pairs, list) or len({k for k, _ in pairs}) != len(pairs):
        return "bad", None
    obj = dict(pairs)
    if not set(obj) <= set(FIELDS):
        return "bad", None
    row = []
    for f in FIELDS:
        v = obj.get(f)
        if v is None:
            row.append(None)
        elif f in INT_FIELDS:
            if isinstance(v, bool) or not isinstance(v, (int, str)):
                return "bad", None
            if isinstance(v, str):
                if not re.fullmatch(r"[+-]?[0-9]+", v):
                    return "bad", None
                v = int(v)
            if not -2**63 <= v < 2**63:
                return "bad", None
            row.append(v)
        elif f in NUM_FIELDS:
            if isinstance(v, bool) or not isinstance(v, (int, float)):
                return "bad", None
            row.append(round(float(v), 6))
        else:
            if not isinstance(v, bool):
                return "bad", None
            row.append(v)
    return "ok", tuple(row)


def _csv_line(line, line_no):
    text = line[:-1] if line.endswith("\r") else line
    if line_no == 1 or text == "":
        return "skip", None
    parts = text.split(",")
    if len(parts) != 8:
        return "bad", None
    row = []
    for f, p in zip(FIELDS, parts):
        if p == "":
            row.append(None)
        elif f in INT_FIELDS:
            if not re.fullmatch(r"[+-]?[0-9]+", p):
                return "bad", None
            row.append(int(p))
        elif f in NUM_FIELDS:
            if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", p):
                return "bad", None
            row.append(round(float(p), 6))
        else:
            if p.lower() not in ("true", "false"):
                return "bad", None
            row.append(p.lower() == "true")
    return "ok", tuple(row)


def _expected(rows, fmt):
    by_file = {}
    for f, no, line in rows:
        if not f.endswith("." + fmt):
            continue
        status, row = _json_line(line) if fmt == "json" else _csv_line(line, no)
        by_file.setdefault(f, []).append((status, row, no))
    loaded, report = Counter(), {}
    for f, items in by_file.items():
        bad = [no for s, _, no in items if s == "bad"]
        report[f] = (len(items), len(bad), min(bad) if bad else None, not bad)
        if not bad:
            loaded.update(r for s, r, _ in items if s == "ok")
    return loaded, report


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_feed_load_matches_python_rules(spark, data_root, folder, fmt):
    d = f"{data_root}/{folder}"
    rows = [tuple(r) for r in spark.read.parquet(f"{d}/weather_feed.parquet").collect()]
    want, report = _expected(rows, fmt)
    job = FJ.weather_ndjson_load if fmt == "json" else FJ.weather_csv_load
    assert spark_bag(job(spark, d)) == want
    got_report = {r["feed_file"]: (r["n_lines"], r["n_bad"], r["first_bad_line"], r["accepted"])
                  for r in FJ.weather_feed_file_report(spark, d).collect() if r["format"] == fmt}
    assert got_report == report


def test_json_rules_on_made_up_lines(spark):
    # Made-up delivered lines covering each rule.
    lines = [
        '{"station_number":"7042","year":"1987","month":6,"day":9,"max_temperature":71.6,"rain":true}',
        '{"station_number":7042,"year":1987,"month":6,"day":9,"source_note":"x"}',
        '{"station_number":1000,"year":"20x0"}',
        '{"max_temperature":"71.6"}',
        '{"rain":"true"}',
        '{"year":2020.0}',
        '   ',
        '{"station_number":1000',
        '[1]',
    ]
    df = spark.createDataFrame([("f.json", i + 1, t) for i, t in enumerate(lines)],
                               "feed_file string, line_no bigint, line string")
    got = [(r["skip"], r["bad"]) for r in FD.parse_json_lines(df).orderBy("line_no").collect()]
    assert got == [(False, False), (False, True), (False, True), (False, True), (False, True),
                   (False, True), (True, False), (False, True), (False, True)]
    first = FD.parse_json_lines(df).orderBy("line_no").first()
    assert (first["station_number"], first["year"], first["min_temperature"], first["rain"]) == (7042, 1987, None, True)
