"""Upkeep of hourly tables: merged files and removed copies, on small made-up tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.session import new_workspace
from tessera.sources import tables as TB
from tessera.sources import upkeep as U

SCHEMA = "id bigint, batch bigint, name string, at timestamp"
ROWS = [(1, 1, "a", "2024-03-31 00:10:00"), (2, 1, None, "2024-03-31 00:20:00"), (3, 1, "c", "2024-03-31 01:30:00"),
        (1, 2, "a", "2024-03-31 00:40:00"), (2, 2, None, "2024-03-31 02:00:00"), (1, 3, "a", "2024-03-31 00:10:00"),
        (None, 3, "x", "2024-03-31 02:30:00"), (None, 3, "x", "2024-03-31 02:30:00"), (3, 4, "c", "2024-03-31 05:00:00"),
        (3, 4, "c", "2024-03-31 05:00:00"), (4, 4, "no time", None)]


@pytest.fixture()
def table(spark):
    """A table that grew by one small append after another."""
    ws = new_workspace(spark, "upkeep_test")
    rows = spark.createDataFrame(ROWS, "id bigint, batch bigint, name string, at string").withColumn("at", F.to_timestamp("at"))
    for batch in range(1, 5):
        TB.append_rows(spark, ws.table("t"), rows.where(F.col("batch") == batch), layout=TB.Layout(hourly="at"), path=ws.path("t"))
    return ws.table("t")


def _hours(df):
    return {r[0] and r[0].hour: tuple(r)[1:] for r in df.collect()}


def test_merging_leaves_one_file_an_hour_and_every_row(spark, table):
    rows = Counter(spark.table(table).collect())
    assert _hours(U.merge_small_files(spark, table)) == {0: (4, 3, 1), 1: (1, 1, 1), 2: (3, 2, 1), 5: (2, 1, 1), None: (1, 1, 1)}
    files = set(spark.table(table).inputFiles())
    assert Counter(spark.table(table).collect()) == rows
    assert _hours(U.merge_small_files(spark, table))[0] == (4, 1, 1)
    assert set(spark.table(table).inputFiles()) == files


def test_hours_over_the_limit_keep_their_files(spark, table):
    files = set(spark.table(table).inputFiles())
    U.merge_small_files(spark, table, small=1)
    assert set(spark.table(table).inputFiles()) == files


def test_merged_hours_take_further_rows(spark, table):
    U.merge_small_files(spark, table)
    TB.insert_rows(spark, table, spark.table(table).where("id = 1").drop(U.HOUR))
    assert spark.table(table).count() == len(ROWS) + 3
    assert _hours(U.merge_small_files(spark, table))[0] == (7, 2, 1)


def test_copies_go_and_first_arrivals_stay(spark, table):
    untouched = {f for f in spark.table(table).inputFiles() if "-01/" in f}
    report = _hours(U.remove_resent_rows(spark, table, "id", ["at", "batch"]))
    assert report == {0: (4, 2, 2), 1: (1, 0, 1), 2: (3, 1, 2), 5: (2, 2, 0), None: (1, 0, 1)}
    left = Counter((r["id"], r["batch"]) for r in spark.table(table).collect())
    assert left == {(1, 1): 1, (2, 1): 1, (3, 1): 1, (None, 3): 2, (4, 4): 1}
    assert untouched and untouched <= set(spark.table(table).inputFiles())
    again = U.remove_resent_rows(spark, table, "id", ["at", "batch"]).agg(F.sum("n_removed")).first()
    assert again[0] == 0


def test_empty_table_and_tables_without_hours(spark):
    ws = new_workspace(spark, "upkeep_test")
    none = spark.createDataFrame([], SCHEMA)
    TB.create_table(spark, ws.table("e"), none.schema, TB.Layout(hourly="at"), ws.path("e"))
    assert U.merge_small_files(spark, ws.table("e")).count() == 0
    assert U.remove_resent_rows(spark, ws.table("e"), "id", ["at"]).count() == 0
    TB.create_table(spark, ws.table("plain"), none.schema, path=ws.path("plain"))
    with pytest.raises(ValueError):
        U.merge_small_files(spark, ws.table("plain"))
