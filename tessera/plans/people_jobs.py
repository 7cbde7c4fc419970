"""Jobs over person rows sent to a warehouse in batches (the ``person_rows``
table: row_id, batch_id, name, age, dob, recorded_at, received_at).

The hourly people table is partitioned by ingestion hour: each row is
stamped with ``_PARTITIONTIME`` (the start of the UTC hour it was received
in; ``received_at`` stands in for the clock) and ``ZONE_PARTITIONTIME``
(the same UTC value), and readers must give a partition time filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, LongType, StringType, StructField, StructType,
                               TimestampType)

from ..functions import temporal as TM
from ..session import Workspace, new_workspace, read_table
from ..sources import tables as TB
from ..sources.partitions import TimeFilter, ZoneFilter, read_hourly, refuse_empty_filter

# Columns of a person row as the warehouse table declares them.
PEOPLE_SCHEMA = StructType([
    StructField("name", StringType()),
    StructField("age", LongType()),
    StructField("dob", DateType()),
])

HOURLY_LAYOUT = TB.Layout(hourly="ingestion", require_partition_filter=True)


def _people(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "person_rows")


def ingest_hourly(spark: SparkSession, rows: DataFrame, table: str, path: str | None = None) -> DataFrame:
    """Create the hourly table if absent (the caller's schema is not changed),
    stamp each row with its ingestion hour from ``received_at``, append."""
    TB.create_table(spark, table, PEOPLE_SCHEMA, HOURLY_LAYOUT, path)
    TB.insert_rows(spark, table, rows, ingest_ts=F.col("received_at"))
    return spark.table(table)


def _hourly_table(spark: SparkSession, folder: str, ws: Workspace) -> str:
    table = ws.table("people_hourly")
    ingest_hourly(spark, _people(spark, folder), table, ws.path("people_hourly"))
    return table


def people_hourly_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Whole ingest job: stamp every person row with its hour and append it."""
    ws = new_workspace(spark, "people_hourly_ingest")
    table = _hourly_table(spark, folder, ws)
    return spark.table(table).select("name", "age", "dob", "_PARTITIONTIME", "ZONE_PARTITIONTIME")


PEOPLE_HOURLY_INGEST_SQL = """
SELECT name, age, dob, date_trunc('hour', received_at) AS _PARTITIONTIME,
       date_trunc('hour', received_at) AS ZONE_PARTITIONTIME FROM person_rows
"""


def _select_pt(df: DataFrame) -> DataFrame:
    return df.select(F.col("_PARTITIONTIME").alias("pt"), "name", "age", "dob")


def _filtered(spark: SparkSession, folder: str, job: str, time_filter: TimeFilter | None,
              zone_filter: ZoneFilter | None = None, require_filter: bool | None = None,
              table: str | None = None) -> DataFrame:
    """Read ``table``, or by default an hourly table made from the stored person rows."""
    if require_filter:
        refuse_empty_filter(time_filter, zone_filter)
    table = table or _hourly_table(spark, folder, new_workspace(spark, job))
    return _select_pt(read_hourly(spark, table, time_filter, zone_filter, require_filter))


def people_partition_time_select(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Every row of the hourly table with its partition hour as ``pt`` (explicit full read)."""
    return _filtered(spark, folder, "people_pt_select", None, require_filter=False, table=table)


_PT_SQL = "SELECT date_trunc('hour', received_at) AS pt, name, age, dob FROM person_rows"
PEOPLE_PARTITION_TIME_SELECT_SQL = _PT_SQL


def people_partition_exact(spark: SparkSession, folder: str, exact: str = "2024-02-10T10:00:00+00:00",
                           lower: str | None = None, upper: str | None = None, table: str | None = None) -> DataFrame:
    """One hour of the hourly table; ``exact`` overrides any bounds."""
    return _filtered(spark, folder, "people_pt_exact", TimeFilter(exact, lower, upper), table=table)


PEOPLE_PARTITION_EXACT_SQL = f"SELECT * FROM ({_PT_SQL}) WHERE pt = TIMESTAMPTZ '2024-02-10 10:00:00+00'"


def people_partition_from(spark: SparkSession, folder: str, lower: str = "2024-03-30T00:00:00+00:00",
                          table: str | None = None) -> DataFrame:
    """Hours from ``lower`` on (compared with the hour start)."""
    return _filtered(spark, folder, "people_pt_from", TimeFilter(lower=lower), table=table)


PEOPLE_PARTITION_FROM_SQL = f"SELECT * FROM ({_PT_SQL}) WHERE pt >= TIMESTAMPTZ '2024-03-30 00:00:00+00'"


def people_partition_until(spark: SparkSession, folder: str, upper: str = "2024-01-02T12:00:00+00:00",
                           table: str | None = None) -> DataFrame:
    """Hours up to ``upper``, inclusive."""
    return _filtered(spark, folder, "people_pt_until", TimeFilter(upper=upper), table=table)


PEOPLE_PARTITION_UNTIL_SQL = f"SELECT * FROM ({_PT_SQL}) WHERE pt <= TIMESTAMPTZ '2024-01-02 12:00:00+00'"


def people_partition_between(spark: SparkSession, folder: str, lower: str = "2024-02-01T10:00:00+00:00",
                             upper: str = "2024-02-01T11:00:00+00:00", table: str | None = None) -> DataFrame:
    """Hours between ``lower`` and ``upper``, both inclusive."""
    return _filtered(spark, folder, "people_pt_between", TimeFilter(lower=lower, upper=upper), table=table)


PEOPLE_PARTITION_BETWEEN_SQL = f"""SELECT * FROM ({_PT_SQL})
WHERE pt BETWEEN TIMESTAMPTZ '2024-02-01 10:00:00+00' AND TIMESTAMPTZ '2024-02-01 11:00:00+00'"""


def people_guarded_scan(spark: SparkSession, folder: str,
                        time_filter: TimeFilter = TimeFilter(lower="2024-03-30T00:00:00+00:00"),
                        table: str | None = None) -> DataFrame:
    """Read through the guarded reader: an empty filter raises before any scan."""
    return _filtered(spark, folder, "people_guarded", time_filter, require_filter=True, table=table)


PEOPLE_GUARDED_SCAN_SQL = PEOPLE_PARTITION_FROM_SQL


def people_zone_time_filter(spark: SparkSession, folder: str,
                            zone_filter: ZoneFilter = ZoneFilter(mode="zone", lower="2024-03-30T01:00:00"),
                            time_filter: TimeFilter | None = None, table: str | None = None) -> DataFrame:
    """Filter on the zone partition column: a fixed shift against instants, or a
    named zone's wall clock (default: Paris wall clock from 01:00 on 2024-03-30)."""
    return _filtered(spark, folder, "people_zone_filter", time_filter, zone_filter, table=table)


PEOPLE_ZONE_TIME_FILTER_SQL = f"""SELECT * FROM ({_PT_SQL})
WHERE timezone('Europe/Paris', pt) >= TIMESTAMP '2024-03-30 01:00:00'"""


def people_idempotent_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append person rows keyed by ``row_id``; re-sent rows add nothing.

    The target starts empty; per row id the first arrival (earliest
    ``received_at``, then smaller ``batch_id``) is kept.
    """
    ws = new_workspace(spark, "people_idempotent")
    rows = _people(spark, folder)
    target = ws.table("people")
    TB.create_table(spark, target, rows.schema, path=ws.path("people"))
    TB.idempotent_append(spark, target, rows, "row_id", ["received_at", "batch_id"])
    return spark.table(target)


PEOPLE_IDEMPOTENT_APPEND_SQL = """
SELECT row_id, batch_id, name, age, dob, recorded_at, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY received_at, batch_id) AS k FROM person_rows)
WHERE k = 1
"""


def people_sql_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Insert all person rows in one statement into an existing table whose
    columns are stored in another order, matching columns by name."""
    ws = new_workspace(spark, "people_sql_insert")
    target = ws.table("people")
    stored_order = StructType([PEOPLE_SCHEMA["dob"], PEOPLE_SCHEMA["name"], PEOPLE_SCHEMA["age"]])
    TB.create_table(spark, target, stored_order, path=ws.path("people"))
    TB.sql_insert(spark, target, _people(spark, folder).select("name", "age", "dob"))
    return spark.table(target).select("name", "age", "dob")


PEOPLE_SQL_INSERT_SQL = "SELECT name, age, dob FROM person_rows"


def people_clustered_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store person rows clustered by age, then date of birth."""
    ws = new_workspace(spark, "people_clustered")
    target = ws.table("people")
    TB.create_table(spark, target, PEOPLE_SCHEMA, TB.Layout(cluster_by=("age", "dob")), ws.path("people"))
    TB.insert_rows(spark, target, _people(spark, folder))
    return spark.table(target)


PEOPLE_CLUSTERED_TABLE_SQL = PEOPLE_SQL_INSERT_SQL


def people_range_partitioned_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store person rows partitioned by age ranges 0..100 in steps of 10."""
    ws = new_workspace(spark, "people_range")
    target = ws.table("people")
    TB.create_table(spark, target, PEOPLE_SCHEMA, TB.Layout(range=TB.RangeSpec("age", 0, 100, 10)),
                    ws.path("people"))
    TB.insert_rows(spark, target, _people(spark, folder))
    return spark.table(target).select("name", "age", "dob", "age_range")


PEOPLE_RANGE_PARTITIONED_TABLE_SQL = """
SELECT name, age, dob, CASE WHEN age IS NULL THEN '__NULL__'
  WHEN age < 0 OR age >= 100 THEN '__UNPARTITIONED__'
  ELSE CAST(CAST(floor(age / 10) * 10 AS BIGINT) AS VARCHAR) END AS age_range
FROM person_rows
"""


def people_birth_date_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Fill a missing date of birth from the age: April 1st of the ingestion year minus age."""
    rows = _people(spark, folder)
    fill = F.col("dob").isNull() & F.col("age").isNotNull()
    derived = TM.birth_date(TM.utc_year("received_at"), F.col("age"))
    return rows.select("row_id", "name", "age", F.when(fill, derived).otherwise(F.col("dob")).alias("dob"),
                       fill.alias("dob_derived"))


PEOPLE_BIRTH_DATE_FILL_SQL = """
SELECT row_id, name, age,
  CASE WHEN dob IS NULL AND age IS NOT NULL
       THEN make_date(CAST(year(received_at) - age AS BIGINT), 4, 1) ELSE dob END AS dob,
  dob IS NULL AND age IS NOT NULL AS dob_derived
FROM person_rows
"""


def people_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct row ids received per UTC hour."""
    rows = _people(spark, folder)
    return rows.groupBy(TM.hour_start("received_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("row_id").alias("n_ids"))


PEOPLE_HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', received_at) AS hour, count(*) AS n_rows, count(DISTINCT row_id) AS n_ids
FROM person_rows GROUP BY 1
"""


def people_hourly_by_recorded_time(spark: SparkSession, folder: str) -> DataFrame:
    """Partition person rows by the hour of ``recorded_at``; late rows are
    appended afterwards into the hours they belong to, adding files to
    partitions already written without rewriting them."""
    ws = new_workspace(spark, "people_by_recorded")
    target = ws.table("people")
    schema = StructType([*PEOPLE_SCHEMA.fields, StructField("recorded_at", TimestampType()),
                         StructField("pt", TimestampType()), StructField("late", BooleanType())])
    TB.create_table(spark, target, schema, TB.Layout(hourly="recorded_at"), ws.path("people"))
    rows = _people(spark, folder).withColumns({
        "pt": TM.hour_start("recorded_at"),
        "late": F.timestamp_diff("MICROSECOND", F.col("recorded_at"), F.col("received_at"))
        > F.lit(TM.MICROS_PER_HOUR),
    })
    TB.insert_rows(spark, target, rows.where(~F.col("late")))
    TB.insert_rows(spark, target, rows.where(F.col("late")), scattered=True)
    return spark.table(target).select("name", "age", "dob", "recorded_at", "pt", "late")


PEOPLE_HOURLY_BY_RECORDED_TIME_SQL = """
SELECT name, age, dob, recorded_at, date_trunc('hour', recorded_at) AS pt,
       received_at - recorded_at > INTERVAL 1 HOUR AS late
FROM person_rows
"""


def people_local_time_render(spark: SparkSession, folder: str, zone: str = TM.DEFAULT_ZONE) -> DataFrame:
    """Each ingestion instant as Paris wall-clock time, its hour, and a text
    rendering with zone abbreviation and offset."""
    rows = _people(spark, folder)
    local = TM.local_wall_clock("received_at", zone)
    return rows.select("row_id", "received_at", local.alias("local_time"),
                       TM.wall_clock_hour(local).alias("local_hour"),
                       TM.render_local("received_at", zone).alias("local_text"))


PEOPLE_LOCAL_TIME_RENDER_SQL = """
SELECT row_id, received_at, timezone('Europe/Paris', received_at) AS local_time,
  date_trunc('hour', timezone('Europe/Paris', received_at)) AS local_hour,
  strftime(timezone('Europe/Paris', received_at), '%Y-%m-%d %H:%M:%S') || ' ' ||
  CASE WHEN timezone('Europe/Paris', received_at) - timezone('UTC', received_at) = INTERVAL 2 HOUR
       THEN 'CEST+0200' ELSE 'CET+0100' END AS local_text
FROM person_rows
"""
