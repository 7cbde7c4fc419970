"""Operational reports checked against DuckDB SQL."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from tessera.operators.profile import column_profile
from tessera.plans import report_jobs as R

from .compare import assert_same_bag
from .conftest import duck

SQL_JOBS = [n[:-4].lower() for n in dir(R) if n.endswith("_SQL") and not n.startswith("_")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SQL_JOBS)
def test_report_matches_sql(spark, data_root, folder, name):
    d = f"{data_root}/{folder}"
    assert_same_bag(getattr(R, name)(spark, d), duck(d), getattr(R, name.upper() + "_SQL"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profile_counts_what_the_columns_hold(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    con, want = duck(d), set()
    for table in R.PROFILED_TABLES:
        for (column,) in con.execute(f"SELECT column_name FROM (DESCRIBE {table})").fetchall():
            want.add((table, column, *con.execute(
                f"SELECT coalesce(sum(n), 0)::BIGINT, coalesce(sum(n) FILTER (WHERE v IS NULL), 0)::BIGINT, count(v),"
                f" coalesce(max(n) FILTER (WHERE v IS NOT NULL), 0)"
                f" FROM (SELECT {column} AS v, count(*) AS n FROM {table} GROUP BY 1)").fetchone()))
    assert {tuple(r) for r in R.table_column_profile(spark, d).collect()} == want


def test_profile_of_values_that_only_look_alike_or_different(spark):
    rows = spark.sql("""SELECT * FROM VALUES
        (0.0D, timestamp'2024-10-27 00:30:00Z', named_struct('a', array(1, null), 'b', -0.0D), 'a'),
        (-0.0D, timestamp'2024-10-27 01:30:00Z', named_struct('a', array(1, null), 'b', 0.0D), 'a '),
        (double('nan'), null, named_struct('a', null, 'b', null), ''),
        (double('nan'), null, null, null) AS t(d, t, s, x)""")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        got = {r[0]: tuple(r)[1:] for r in column_profile(rows).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {"d": (4, 0, 2, 2), "t": (4, 2, 2, 1), "s": (4, 1, 2, 2), "x": (4, 1, 3, 1)}


def test_gap_days_come_from_the_readings_without_a_shuffled_calendar(spark, tmp_path):
    """A full leap year but for two days, repeated and impossible dates, and readings without a station."""
    year = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(366)]
    missing = {dt.date(2024, 3, 4), dt.date(2024, 12, 31)}
    rows = [(1, d.year, d.month, d.day) for d in year if d not in missing] + [(1, 2024, 1, 1), (2, 2023, 2, 29), (None, 2024, 5, 5)]
    spark.createDataFrame(rows, "station_number long, year long, month long, day long").write.parquet(str(tmp_path / "weather_daily.parquet"))
    gaps = R.weather_station_gap_days(spark, str(tmp_path))
    want = [(1, 2024, d) for d in missing] + [(None, 2024, d) for d in year]
    want += [(2, 2023, dt.date(2023, 1, 1) + dt.timedelta(days=i)) for i in range(365)]
    assert Counter(map(tuple, gaps.collect())) == Counter(want)
    plan = gaps._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.index("Generate") < plan.index("Aggregate")
