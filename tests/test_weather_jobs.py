"""Weather jobs and table operations: DuckDB SQL, brute-force quantiles and
the copy / move rules on small tables built here."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tessera.operators import keyed as K
from tessera.operators import weather as W
from tessera.plans import weather_jobs as M
from tessera.session import new_workspace
from tessera.sources import tables as TB

from .compare import assert_same_bag, spark_bag
from .conftest import duck

SQL_JOBS = [n[:-4].lower() for n in dir(M) if n.endswith("_SQL") and not n.startswith("_")]
SAME_AS_INPUT = ["weather_copy_table", "weather_move_table"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SQL_JOBS + SAME_AS_INPUT)
def test_weather_job_matches_sql(spark, data_root, folder, name):
    d = f"{data_root}/{folder}"
    sql = M.WEATHER_ROWS_APPEND_SQL if name in SAME_AS_INPUT else getattr(M, name.upper() + "_SQL")
    assert_same_bag(getattr(M, name)(spark, d), duck(d), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_station_quantiles_within_rank_tolerance(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r["station_number"]: (r["p50"], r["p90"]) for r in M.approx_station_temp_quantiles(spark, d).collect()}
    values = {}
    for r in spark.read.parquet(f"{d}/weather_daily.parquet").where("max_temperature IS NOT NULL").collect():
        values.setdefault(r["station_number"], []).append(r["max_temperature"])
    assert got.keys() == values.keys()
    for station, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, v in zip((0.5, 0.9), got[station]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (station, q)


def test_preview_is_a_sub_bag(spark, sf001):
    preview = spark_bag(M.table_preview(spark, sf001))
    full = spark_bag(spark.read.parquet(f"{sf001}/weather_daily.parquet"))
    assert sum(preview.values()) == 10 and all(full[k] >= v for k, v in preview.items())


def test_sequence_number_is_consecutive(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") % 97).alias("k"), "id")
    out = K.sequence_number(df.repartition(5), [F.col("k"), F.col("id")]).orderBy("seq").collect()
    assert [r["seq"] for r in out] == list(range(1, 5001))
    assert [(r["k"], r["id"]) for r in out] == sorted((r["k"], r["id"]) for r in out)


def _tiny(spark):
    # Made-up weather readings for the copy rules.
    rows = [(7042, 1987, 6, 9, 71.6, 48.2, True, False, None),
            (7042, 1987, 6, 9, 71.6, 48.2, True, False, (["192.0.2.7"], "Oakley", 55501))]
    return spark.createDataFrame(rows, M.WEATHER_WITH_ADDRESS_SCHEMA)


def test_copy_rules(spark):
    ws = new_workspace(spark, "copy_rules")
    src, dst = ws.table("src"), ws.table("dst")
    TB.append_rows(spark, src, _tiny(spark), schema=M.WEATHER_WITH_ADDRESS_SCHEMA)
    with pytest.raises(ValueError):
        TB.copy_tables(spark, [src], src)
    with pytest.raises(ValueError):
        TB.copy_tables(spark, [ws.table("missing")], dst)
    assert TB.copy_tables(spark, [ws.table("missing")], dst, missing_ok=True) is None
    assert TB.copy_tables(spark, [src], dst).count() == 2
    with pytest.raises(ValueError):
        TB.copy_tables(spark, [src], dst)
    assert TB.copy_tables(spark, [src], dst, mode="append").count() == 4
    assert TB.copy_tables(spark, [src], dst, mode="overwrite").count() == 2
    moved = TB.move_tables(spark, [src], ws.table("moved"))
    assert moved.count() == 2 and not spark.catalog.tableExists(src)


def test_copy_keeps_layout(spark):
    ws = new_workspace(spark, "copy_layout")
    people = spark.createDataFrame([("a", 5), ("b", 50), ("c", None)], "name string, age bigint")
    src = ws.table("src")
    TB.create_table(spark, src, people.schema, TB.Layout(range=TB.RangeSpec("age"), cluster_by=("age",)))
    TB.insert_rows(spark, src, people)
    TB.copy_tables(spark, [src], ws.table("dst"))
    assert TB.table_layout(spark, ws.table("dst")) == TB.table_layout(spark, src)
    assert sorted(r["age_range"] for r in spark.table(ws.table("dst")).collect()) == ["0", "50", "__NULL__"]


def test_append_keeps_existing_rows(spark):
    ws = new_workspace(spark, "append_twice")
    name = ws.table("w")
    TB.append_rows(spark, name, _tiny(spark), schema=M.WEATHER_WITH_ADDRESS_SCHEMA)
    assert TB.append_rows(spark, name, _tiny(spark), schema=M.WEATHER_WITH_ADDRESS_SCHEMA).count() == 4


def test_concat_refuses_different_columns(spark):
    ws = new_workspace(spark, "concat_bad")
    a, b = ws.table("a"), ws.table("b")
    TB.append_rows(spark, a, spark.createDataFrame([(1,)], "x bigint"))
    TB.append_rows(spark, b, spark.createDataFrame([("1",)], "x string"))
    with pytest.raises(ValueError):
        TB.copy_tables(spark, [a, b], ws.table("c"))
    assert not spark.catalog.tableExists(ws.table("c"))


def test_strict_part_failure_is_spark_error(spark):
    with pytest.raises(PySparkException):
        spark.range(1).select(F.raise_error(F.lit("x"))).collect()


def test_sequence_number_splits_equal_keys(spark):
    # Many identical rows: numbering stays consecutive and work spreads over tasks.
    df = spark.range(0, 20000, numPartitions=8).select(F.lit(1).alias("k"))
    numbered = K.sequence_number(df, [F.col("k")])
    per_task = numbered.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) > 1
    assert sorted(r["seq"] for r in numbered.collect()) == list(range(1, 20001))


def test_trend_equals_plain_regression(spark):
    """Made-up readings with seasons and a drift, against least squares over all columns."""
    rng = np.random.default_rng(4)
    rows = [(s, int(y), int(m), 1, float(50 + 20 * math.sin(m) + s * 0.03 * (y - 1950) + rng.normal()))
            for s in (1, 2, 3) for y, m in zip(rng.integers(1940, 2020, 400), rng.integers(1, 13, 400))]
    rows += [(4, 2000, m, 1, 50.0 + m) for m in range(1, 13)]  # a single year has no trend
    rows += [(5, 2000, 1, 1, None), (6, 2000, 13, 1, 40.0)]
    df = spark.createDataFrame(rows, "station_number long, year long, month long, day long, max_temperature double")
    found = {r["station_number"]: r for r in W.warming_trend(df).collect()}
    assert set(found) == {1, 2, 3, 4} and found[4]["trend"] is None
    for s in (1, 2, 3):
        own = np.array([r for r in rows if r[0] == s])
        columns = np.column_stack([own[:, 1], *(own[:, 2] == m for m in range(1, 13))])
        slope = np.linalg.lstsq(columns, own[:, 4], rcond=None)[0][0]
        assert found[s]["trend"] == pytest.approx(10 * slope, abs=1e-6)
        assert (found[s]["n_rows"], found[s]["first_year"], found[s]["last_year"]) == (400, own[:, 1].min(), own[:, 1].max())
