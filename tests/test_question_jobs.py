"""Question jobs: DuckDB SQL, brute-force quantile ranks, and parameters
that look like SQL staying plain values."""

from __future__ import annotations

import math

import pytest

from tessera.plans import question_jobs as M

from .compare import assert_same_bag
from .conftest import duck

SQL_JOBS = [n[:-4].lower() for n in dir(M) if n.endswith("_SQL") and not n.startswith("_")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SQL_JOBS)
def test_question_job_matches_sql(spark, data_root, folder, name):
    d = f"{data_root}/{folder}"
    assert_same_bag(getattr(M, name)(spark, d), duck(d), getattr(M, name.upper() + "_SQL"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_view_quantiles_within_rank_tolerance(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r["year"]: (r["p50"], r["p99"]) for r in M.approx_view_quantiles_per_year(spark, d).collect()}
    values = {}
    for r in spark.read.parquet(f"{d}/questions.parquet").where("view_count IS NOT NULL").collect():
        values.setdefault(r["created_at"].year, []).append(r["view_count"])
    assert got.keys() == values.keys()
    for year, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, v in zip((0.5, 0.99), got[year]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.001 * n, (year, q)


def _small(spark, tmp_path):
    rows = [(1, "t1", "a,b", 5), (2, "t2", "b", 5), (3, "t3", "c", 9), (4, "t4", "x'y%_z OR 1=1", 7),
            (5, "t5", None, 100)]
    df = spark.createDataFrame(rows, "id bigint, title string, tags string, view_count bigint") \
        .selectExpr("*", "TIMESTAMP'2020-01-01 00:00:00' AS created_at")
    df.write.parquet(str(tmp_path / "questions.parquet"))
    return str(tmp_path)


def test_top_question_small(spark, tmp_path):
    folder = _small(spark, tmp_path)
    assert [tuple(r) for r in M.top_question_by_tag(spark, folder, "b").collect()] == [
        ("https://stackoverflow.com/questions/1", 5)]
    assert M.top_question_by_tag(spark, folder, "nothing").count() == 0


def test_parameters_are_values(spark, tmp_path):
    folder = _small(spark, tmp_path)
    assert [r["id"] for r in M.questions_param_query(spark, folder, "x'y%_z OR 1=1", 0).collect()] == [4]
    assert [r["id"] for r in M.questions_param_query(spark, folder, "%", 0).collect()] == [4]
    assert M.questions_param_query(spark, folder, "a%", 0).count() == 0
    assert M.questions_param_query(spark, folder, "' OR '1'='1", 0).count() == 0
    assert sorted(r["id"] for r in M.questions_param_query(spark, folder, "b", 5).collect()) == [1, 2]


def test_positional_parameters(spark, tmp_path):
    folder = _small(spark, tmp_path)
    df = M.run_sql(spark, "SELECT id FROM {q} WHERE contains(tags, ?) AND view_count >= ?", ["b", 5],
                   q=spark.read.parquet(f"{folder}/questions.parquet"))
    assert sorted(r["id"] for r in df.collect()) == [1, 2]


def test_registered_views(spark, tmp_path):
    from tessera.session import register_tables

    folder = _small(spark, tmp_path)
    register_tables(spark, folder, ["questions"])
    df = M.run_sql(spark, "SELECT id FROM questions WHERE contains(tags, :tag) AND view_count >= :v",
                   {"tag": "b", "v": 5})
    assert sorted(r["id"] for r in df.collect()) == [1, 2]
