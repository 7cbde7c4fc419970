"""People jobs: DuckDB SQL on the stored tables, and the time-filter
cases on three made-up rows ingested at 09:15, 10:15 and 11:15 UTC."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions import temporal as TM
from tessera.plans import people_jobs as M
from tessera.session import new_workspace
from tessera.sources import tables as TB
from tessera.sources.partitions import TimeFilter, ZoneFilter, read_hourly

from .compare import assert_same_bag
from .conftest import duck

SQL_JOBS = [n[:-4].lower() for n in dir(M) if n.endswith("_SQL") and not n.startswith("_")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SQL_JOBS)
def test_people_job_matches_sql(spark, data_root, folder, name):
    d = f"{data_root}/{folder}"
    assert_same_bag(getattr(M, name)(spark, d), duck(d), getattr(M, name.upper() + "_SQL"))


UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def hourly(spark):
    # Made-up people rows received at 09:15, 10:15 and 11:15 UTC.
    rows = [(1, 1, "John", 30, dt.date(1994, 4, 1), dt.datetime(2024, 1, 15, h, 15, tzinfo=UTC),
             dt.datetime(2024, 1, 15, h, 15, tzinfo=UTC)) for h in (9, 10, 11)]
    df = spark.createDataFrame(rows, "row_id bigint, batch_id bigint, name string, age bigint, dob date, "
                                     "recorded_at timestamp, received_at timestamp")
    ws = new_workspace(spark, "hourly_cases")
    table = ws.table("people")
    M.ingest_hourly(spark, df, table)
    return table


def _hours(df):
    return sorted(r["_PARTITIONTIME"].astimezone(UTC).hour for r in df.collect())


@pytest.mark.parametrize("flt,hours", [
    (TimeFilter(exact="2024-01-15T10:00:00+00:00"), [10]),
    (TimeFilter(exact="2024-01-15T10:00:00Z", lower="2024-01-15T00:00:00Z"), [10]),
    (TimeFilter(exact="2024-01-15T10:30:00Z"), []),
    (TimeFilter(lower="2024-01-15T10:00:00Z"), [10, 11]),
    (TimeFilter(lower="2024-01-15T10:30:00Z"), [11]),
    (TimeFilter(upper="2024-01-15T10:00:00Z"), [9, 10]),
    (TimeFilter(lower="2024-01-15T10:00:00Z", upper="2024-01-15T11:00:00Z"), [10, 11]),
    (TimeFilter(lower="2024-01-15T11:00:00Z", upper="2024-01-15T10:00:00Z"), []),
])
def test_time_filters(spark, hourly, flt, hours):
    assert _hours(read_hourly(spark, hourly, flt)) == hours


def test_zone_filters(spark, hourly):
    shift = ZoneFilter(mode="shift", exact="2024-01-15T11:00:00+01:00")
    assert _hours(read_hourly(spark, hourly, zone_filter=shift)) == [9]
    zone = ZoneFilter(mode="zone", exact="2024-01-15T11:00:00")
    assert _hours(read_hourly(spark, hourly, zone_filter=zone)) == [10]
    both = read_hourly(spark, hourly, TimeFilter(lower="2024-01-15T10:00:00Z"),
                       ZoneFilter(mode="zone", upper="2024-01-15T11:00:00"))
    assert _hours(both) == [10]


def test_guard_refuses_empty_filter(spark, hourly):
    with pytest.raises(ValueError):
        read_hourly(spark, hourly)
    with pytest.raises(ValueError):
        read_hourly(spark, hourly, TimeFilter())
    assert _hours(read_hourly(spark, hourly, require_filter=False)) == [9, 10, 11]


def test_partition_pruning_in_plan(spark, hourly):
    df = read_hourly(spark, hourly, TimeFilter(exact="2024-01-15T10:00:00Z"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "_pt_hour" in plan


def test_hourly_table_keeps_caller_schema(spark):
    before = M.PEOPLE_SCHEMA.json()
    ws = new_workspace(spark, "schema_kept")
    TB.create_table(spark, ws.table("p"), M.PEOPLE_SCHEMA, M.HOURLY_LAYOUT)
    assert M.PEOPLE_SCHEMA.json() == before
    assert {"_PARTITIONTIME", "ZONE_PARTITIONTIME"} <= set(spark.table(ws.table("p")).columns)


def test_paris_conversion(spark):
    cases = [(dt.datetime(2024, 1, 15, 10, 0, tzinfo=UTC), "2024-01-15 11:00:00 CET+0100"),
             (dt.datetime(2024, 7, 15, 10, 0, tzinfo=UTC), "2024-07-15 12:00:00 CEST+0200"),
             (dt.datetime(2024, 10, 27, 0, 30, tzinfo=UTC), "2024-10-27 02:30:00 CEST+0200"),
             (dt.datetime(2024, 10, 27, 1, 30, tzinfo=UTC), "2024-10-27 02:30:00 CET+0100")]
    df = spark.createDataFrame([(t,) for t, _ in cases], "ts timestamp")
    got = [r[0] for r in df.select(TM.render_local("ts")).collect()]
    assert got == [want for _, want in cases]


def test_session_zone_does_not_shift_hours(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 1, 30, tzinfo=UTC),)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = df.select(TM.hour_key("ts").alias("k"), TM.utc_year("ts").alias("y"),
                        TM.utc_wall_clock("ts").alias("w")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row["k"] == "2024-03-31-01" and row["y"] == 2024 and row["w"] == dt.datetime(2024, 3, 31, 1, 30)


def test_idempotent_append_replay_adds_nothing(spark, sf001):
    ws = new_workspace(spark, "replay")
    rows = spark.read.parquet(f"{sf001}/person_rows.parquet")
    target = ws.table("people")
    TB.create_table(spark, target, rows.schema)
    TB.idempotent_append(spark, target, rows, "row_id", ["received_at", "batch_id"])
    first = sorted(map(tuple, spark.table(target).collect()))
    TB.idempotent_append(spark, target, rows.where("batch_id % 2 = 0"), "row_id", ["received_at", "batch_id"])
    TB.idempotent_append(spark, target, rows, "row_id", ["received_at", "batch_id"])
    assert sorted(map(tuple, spark.table(target).collect())) == first


def test_range_buckets(spark):
    df = spark.createDataFrame([(a,) for a in (0, 9, 10, 99, -1, 100, None)], "age bigint")
    got = [r[0] for r in df.select(TB.RangeSpec("age").label()).collect()]
    assert got == ["0", "0", "10", "90", "__UNPARTITIONED__", "__UNPARTITIONED__", "__NULL__"]


def test_clustered_files_are_sorted(spark, sf001):
    out = M.people_clustered_table(spark, sf001)
    import pyarrow.parquet as pq
    files = {r[0] for r in out.selectExpr("input_file_name()").collect()}
    for f in files:
        t = pq.read_table(f.replace("file://", "")).to_pandas()
        keys = [(-10**9 if a != a or a is None else a, "" if d is None else str(d))
                for a, d in zip(t["age"], t["dob"])]
        assert keys == sorted(keys)


def test_zone_filter_prunes_partitions(spark, hourly):
    df = read_hourly(spark, hourly, zone_filter=ZoneFilter(mode="zone", exact="2024-01-15T11:00:00"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "_pt_hour" in plan.split("PartitionFilters")[1][:400]


def test_existing_hourly_table_is_read_as_it_is(spark, tmp_path):
    rows = spark.createDataFrame([("a", dt.datetime(2024, 2, 1, 10, 5, tzinfo=UTC)), ("b", dt.datetime(2024, 2, 1, 12, 5, tzinfo=UTC))],
                                 "name string, received_at timestamp").selectExpr(
        "name", "cast(30 as bigint) age", "date'1990-01-01' dob", "received_at")
    table = new_workspace(spark, "existing").table("people_hourly")
    M.ingest_hourly(spark, rows, table, str(tmp_path / "hourly"))
    nowhere = str(tmp_path / "no-such-folder")  # no table is ingested from here
    found = M.people_partition_between(spark, nowhere, table=table).collect()
    assert [r["name"] for r in found] == ["a"]


def test_empty_filter_fails_before_anything_is_read(spark, tmp_path):
    with pytest.raises(ValueError, match="filter"):
        M.people_guarded_scan(spark, str(tmp_path / "no-such-folder"), time_filter=TimeFilter())


def test_small_batch_does_not_shuffle_stored_ids(spark, tmp_path):
    stored = spark.range(200_000).withColumnRenamed("id", "row_id")
    stored.write.parquet(str(tmp_path / "stored"))
    batch = spark.createDataFrame([(5,), (200_001,), (200_002,)], "row_id long").cache()
    batch.count()
    new = TB.absent_rows(batch, spark.read.parquet(str(tmp_path / "stored")), ["row_id"])
    assert sorted(r[0] for r in new.collect()) == [200_001, 200_002]
    plan = new._jdf.queryExecution().executedPlan()
    scan = plan.toString().split("Exchange hashpartitioning")
    # The scan of the stored ids meets the batch before anything is dealt out anew.
    assert "BroadcastHashJoin" in plan.toString() and all("Scan parquet" not in s.split("BroadcastHashJoin")[0] for s in scan[1:])


def test_scattered_rows_are_written_by_several_tasks(spark):
    """Made-up late rows over many hours, with half of them in one."""
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = spark.createDataFrame([(i, start + dt.timedelta(hours=i % 300 if i % 2 else 0)) for i in range(3000)], "age long, at timestamp")
    table = new_workspace(spark, "scattered").table("people")
    TB.create_table(spark, table, rows.schema, TB.Layout(hourly="at"))
    layout = TB.table_layout(spark, table)
    spread = TB.distribute_scattered(rows.withColumn(TB.HOUR_PARTITION_COLUMN, TM.hour_key("at")), layout)
    held = spread.groupBy(F.spark_partition_id()).agg(F.countDistinct(TB.HOUR_PARTITION_COLUMN), F.count("*")).collect()
    assert len(held) >= 4 and max(r[2] for r in held) < 1500
    TB.insert_rows(spark, table, rows, scattered=True)
    assert sorted(r["age"] for r in spark.table(table).collect()) == list(range(3000))
    TB.insert_rows(spark, table, rows.limit(0), scattered=True)
    assert spark.table(table).count() == 3000
