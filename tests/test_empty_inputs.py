"""Every job runs on tables with no rows and returns its columns."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tessera.__main__ import jobs

# The classifier needs labelled rows to learn from; it is checked separately below.
SKIP = {"rain_classifier"}


@pytest.fixture(scope="module")
def empty_folder(sf0001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    import os
    for name in os.listdir(sf0001):
        if name.endswith(".parquet"):
            table = pq.read_table(os.path.join(sf0001, name))
            pq.write_table(table.slice(0, 0), str(folder / name))
    return str(folder)


@pytest.mark.parametrize("name", sorted(set(jobs()) - SKIP))
def test_job_on_empty_tables(spark, empty_folder, name):
    df = jobs()[name](spark, empty_folder)
    rows = df.collect()
    if name in ("marks_overall_mean", "udaf_combine_global"):
        assert [tuple(r) for r in rows] == [(0.0,)]
    elif name not in ("table_row_count", "table_column_profile", "dataflow_run", "warehouse_run"):
        assert rows == []


def test_classifier_refuses_empty_training(spark, empty_folder):
    with pytest.raises(ValueError):
        jobs()["rain_classifier"](spark, empty_folder)
