"""User-function extension points agree with their built-in twins and do not
depend on how rows are split into partitions."""

from __future__ import annotations

import pytest

from tessera.operators import extend as X
from tessera.operators import keyed as K
from tessera.plans import extend_jobs as E
from tessera.plans import marks_jobs, text_jobs

from .compare import assert_same_bag, spark_bag
from .conftest import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_python_routing_matches_builtin(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same_bag(E.udtf_flat_map(spark, d), duck(d), text_jobs.WORD_ROUTING_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_python_map_filter(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same_bag(E.udf_map_filter(spark, d), duck(d), E.UDF_MAP_FILTER_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_python_combiner_matches_builtin_mean(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same_bag(E.udaf_combine(spark, d), duck(d), marks_jobs.MARKS_MEAN_PER_STUDENT_SQL)
    assert_same_bag(E.udaf_combine_global(spark, d), duck(d), marks_jobs.MARKS_OVERALL_MEAN_SQL)


def test_combiner_independent_of_partitioning(spark, sf001):
    marks = spark.read.parquet(f"{sf001}/student_marks.parquet")
    results = [spark_bag(X.combine_per_key(marks.repartition(n), ["name"], X.PandasMean("mark", "m")))
               for n in (1, 3, 11)]
    assert results[0] == results[1] == results[2]
    assert results[0] == spark_bag(K.mean_per_key(marks, "name", "mark", "m"))


def test_combiner_has_partial_phase(spark, sf001):
    marks = spark.read.parquet(f"{sf001}/student_marks.parquet")
    plan = X.combine_per_key(marks, ["name"], X.PandasMean("mark"))._jdf.queryExecution().executedPlan().toString()
    # Printed top-down: the partial pass sits below the shuffle, the merge above it.
    exchange = plan.index("Exchange")
    assert plan.find("MapInPandas", exchange) > exchange and plan.index("MapInPandas") < exchange


def test_global_combiner_on_empty_input(spark):
    empty = spark.createDataFrame([], "mark bigint")
    assert X.combine_globally(empty, X.PandasMean("mark", "m")).collect()[0]["m"] == 0.0
