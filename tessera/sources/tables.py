"""Tables: typed creation, layouts, appends, idempotent appends, copies.

A table is a Parquet table in the session catalog. Its layout (hourly
partitions, integer-range partitions, clustering columns, and whether
readers must give a partition filter) is kept in table properties, so a
copy can recreate it and writers can honour it.

Writes go through :func:`insert_rows`, which conforms rows to the table's
columns, derives the partition values, and distributes the rows so that
each partition is written by as few tasks as its size needs (a hot
partition is split, small ones are coalesced by adaptive execution).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from ..functions.temporal import hour_key, hour_start

LAYOUT_PROPERTY = "tessera.layout"
HOUR_PARTITION_COLUMN = "_pt_hour"
INGEST_TIME_COLUMNS = ("_PARTITIONTIME", "ZONE_PARTITIONTIME")

# A task that writes into many partitions gets so many of them, or so many rows, before another one helps.
PARTITIONS_PER_TASK = 32
ROWS_PER_TASK = 4_000_000

# Range partition labels for values outside the range and for NULL.
OUT_OF_RANGE_LABEL = "__UNPARTITIONED__"
NULL_LABEL = "__NULL__"


@dataclass(frozen=True)
class RangeSpec:
    """Half-open integer buckets ``[start + i*interval, start + (i+1)*interval)``."""

    column: str
    start: int = 0
    end: int = 100
    interval: int = 10

    @property
    def partition_column(self) -> str:
        return f"{self.column}_range"

    def label(self) -> Column:
        """Decimal start of the bucket, or the overflow / NULL label."""
        v = F.col(self.column)
        bucket = F.lit(self.start) + F.floor((v - F.lit(self.start)) / F.lit(self.interval)) * F.lit(self.interval)
        return (F.when(v.isNull(), F.lit(NULL_LABEL))
                .when((v < self.start) | (v >= self.end), F.lit(OUT_OF_RANGE_LABEL))
                .otherwise(bucket.cast("bigint").cast("string")))


@dataclass(frozen=True)
class Layout:
    """How a table is partitioned and clustered.

    ``hourly``: hourly partitions by ingestion time (``"ingestion"``) or by
    the named timestamp column. ``range``: integer-range partitions.
    ``cluster_by``: columns files are range-distributed and sorted by.
    """

    hourly: str | None = None
    range: RangeSpec | None = None
    cluster_by: tuple[str, ...] = ()
    require_partition_filter: bool = False

    def partition_columns(self) -> list[str]:
        cols = []
        if self.hourly:
            cols.append(HOUR_PARTITION_COLUMN)
        if self.range:
            cols.append(self.range.partition_column)
        return cols

    def hour_source(self) -> str | None:
        if self.hourly is None:
            return None
        return "_PARTITIONTIME" if self.hourly == "ingestion" else self.hourly

    def to_property(self) -> str:
        """``key=value`` pairs joined by ``;``.

        Kept free of quotes for SQL, and of the text "url": Spark redacts
        property values that match its redaction pattern.
        """
        items = []
        if self.hourly:
            items.append(f"by_hour={self.hourly}")
        if self.range:
            r = self.range
            items.append(f"range={r.column},{r.start},{r.end},{r.interval}")
        if self.cluster_by:
            items.append("cluster_by=" + ",".join(self.cluster_by))
        if self.require_partition_filter:
            items.append("require_partition_filter=true")
        return ";".join(items)

    @staticmethod
    def from_property(text: str | None) -> "Layout":
        if not text:
            return Layout()
        raw = dict(item.split("=", 1) for item in text.split(";") if item)
        rng = None
        if raw.get("range"):
            col, start, end, interval = raw["range"].split(",")
            rng = RangeSpec(col, int(start), int(end), int(interval))
        cluster = tuple(c for c in raw.get("cluster_by", "").split(",") if c)
        return Layout(hourly=raw.get("by_hour"), range=rng, cluster_by=cluster,
                      require_partition_filter=raw.get("require_partition_filter") == "true")


def table_schema(schema: StructType, layout: Layout) -> StructType:
    """The stored schema: the caller's columns plus the layout's columns.

    The caller's schema is never changed; a new one is returned.
    """
    fields = list(schema.fields)
    names = {f.name for f in fields}
    if layout.hourly == "ingestion":
        fields += [StructField(c, TimestampType(), True) for c in INGEST_TIME_COLUMNS if c not in names]
    if layout.hourly:
        fields.append(StructField(HOUR_PARTITION_COLUMN, StringType(), True))
    if layout.range:
        fields.append(StructField(layout.range.partition_column, StringType(), True))
    return StructType(fields)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def schema_ddl(schema: StructType) -> str:
    return ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def create_table(spark: SparkSession, name: str, schema: StructType, layout: Layout = Layout(),
                 path: str | None = None) -> StructType:
    """Create the table if absent (an existing one is kept) and return its schema."""
    stored = table_schema(schema, layout)
    if not table_exists(spark, name):
        parts = layout.partition_columns()
        ddl = [f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl(stored)}) USING parquet"]
        if parts:
            ddl.append("PARTITIONED BY (" + ", ".join(_quote(c) for c in parts) + ")")
        if path:
            ddl.append(f"LOCATION '{path}'")
        ddl.append(f"TBLPROPERTIES ('{LAYOUT_PROPERTY}' = '{layout.to_property()}')")
        spark.sql(" ".join(ddl))
    return spark.table(name).schema


def table_layout(spark: SparkSession, name: str) -> Layout:
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return Layout.from_property(props.get(LAYOUT_PROPERTY))


def _with_layout_columns(df: DataFrame, layout: Layout, ingest_ts: Column | None) -> DataFrame:
    if layout.hourly == "ingestion":
        if ingest_ts is None and "_PARTITIONTIME" not in df.columns:
            ingest_ts = F.current_timestamp()
        if ingest_ts is not None:
            hour = hour_start(ingest_ts)
            df = df.withColumns({"_PARTITIONTIME": hour, "ZONE_PARTITIONTIME": hour})
    if layout.hourly:
        df = df.withColumn(HOUR_PARTITION_COLUMN, hour_key(layout.hour_source()))
    if layout.range:
        df = df.withColumn(layout.range.partition_column, layout.range.label())
    return df


def distribute_for_write(df: DataFrame, layout: Layout) -> DataFrame:
    """Spread rows over write tasks by partition, then cluster and sort.

    Partitioned writes use a rebalance hint: adaptive execution splits a
    hot partition over several tasks and merges small ones. Clustered writes
    range-partition on the partition and cluster columns (plus a row hash
    as the last key, so one frequent value can still span tasks) and sort
    each task's rows, giving files with narrow, mostly disjoint ranges. The
    session's number of shuffle partitions is raised for a table so large that
    a task would have to sort more than ``ROWS_PER_TASK`` rows.
    """
    parts = layout.partition_columns()
    if layout.cluster_by:
        keys = [*parts, *layout.cluster_by]
        by = [*[F.col(c) for c in keys], F.xxhash64(*[F.col(c) for c in df.columns])]
        tasks = -(-df.count() // ROWS_PER_TASK)
        enough = tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ranges = df.repartitionByRange(*by) if enough else df.repartitionByRange(tasks, *by)
        return ranges.sortWithinPartitions(*keys)
    if parts:
        return df.hint("rebalance", *parts)
    return df


def distribute_scattered(df: DataFrame, layout: Layout) -> DataFrame:
    """Spread a few rows for each of many partitions over write tasks by the number of partitions.

    By their size alone such rows would go to a single task, which then writes
    one small file after another. Ranges of partitions go to one task each, and
    a partition with very many rows is split by a hash of its rows.
    """
    parts = layout.partition_columns()
    n, rows = df.groupBy(*parts).count().agg(F.count(F.lit(1)), F.coalesce(F.sum("count"), F.lit(0))).first()
    tasks = 1 + max(n // PARTITIONS_PER_TASK, rows // ROWS_PER_TASK)
    return df.repartitionByRange(tasks, *parts, F.xxhash64(*df.columns)).sortWithinPartitions(*parts)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast ``df``'s columns, by name, into ``schema``'s order and types."""
    return df.select(*[F.col(_quote(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])


def insert_rows(spark: SparkSession, name: str, df: DataFrame, overwrite: bool = False,
                ingest_ts: Column | None = None, scattered: bool = False) -> None:
    """Append (or overwrite) ``df`` into the table, matching columns by name.

    ``ingest_ts`` stamps hourly ingestion-time tables; one value per write,
    the current time by default. ``scattered`` rows are few in each of many
    partitions, as those that arrive late are.
    """
    layout = table_layout(spark, name)
    target = spark.table(name).schema
    rows = conform(_with_layout_columns(df, layout, ingest_ts), target)
    distribute = distribute_scattered if scattered and layout.partition_columns() else distribute_for_write
    distribute(rows, layout).write.insertInto(name, overwrite=overwrite)
    spark.catalog.refreshTable(name)


def append_rows(spark: SparkSession, name: str, df: DataFrame, schema: StructType | None = None,
                layout: Layout = Layout(), create: bool = True, path: str | None = None,
                ingest_ts: Column | None = None) -> DataFrame:
    """Create the table with ``schema`` if absent, then append ``df``; existing rows stay."""
    if create:
        create_table(spark, name, schema if schema is not None else df.schema, layout, path)
    insert_rows(spark, name, df, ingest_ts=ingest_ts)
    return spark.table(name)


def first_arrivals(df: DataFrame, id_col: str, order_cols: Sequence[str]) -> DataFrame:
    """One row per id: the row that sorts first on ``order_cols``.

    ``min_by`` over a struct is a partial aggregate, so repeated ids are
    reduced map-side before the shuffle.
    """
    cols = [c for c in df.columns if c != id_col]
    first = F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order_cols]))
    return df.groupBy(id_col).agg(first.alias("_first")).select(id_col, *[F.col("_first")[c].alias(c) for c in cols])


def absent_rows(rows: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose ``keys`` no stored row has.

    The stored keys are first reduced to those that ``rows`` have as well. If
    Spark knows ``rows`` to be small, because they are cached or lie in files,
    it sends them to the tasks that scan the keys, so that a small batch
    doesn't shuffle all keys of a large table.
    """
    keys = list(keys)
    known = stored.select(*keys).join(rows.select(*keys), keys, "left_semi")
    return rows.join(known, keys, "left_anti")


def idempotent_append(spark: SparkSession, name: str, df: DataFrame, id_col: str,
                      order_cols: Sequence[str], ingest_ts: Column | None = None) -> None:
    """Append rows whose id is not yet in the table; re-sent ids add nothing.

    Within the incoming rows the first arrival per id (by ``order_cols``)
    wins. Existing rows are never rewritten. Assumes one writer at a time.
    """
    incoming = first_arrivals(df, id_col, order_cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows, ids = incoming.agg(F.count(F.lit(1)), F.count(id_col)).first()
        if rows > ids:
            raise ValueError(f"idempotent_append needs a non-NULL {id_col} in every row")
        insert_rows(spark, name, absent_rows(incoming, spark.table(name), [id_col]), ingest_ts=ingest_ts)
    finally:
        incoming.unpersist()


def sql_insert(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Insert all rows in one ``INSERT INTO … BY NAME`` statement.

    Values are passed as a DataFrame, never rendered into the SQL text, so
    quotes, NULLs and non-ASCII text are stored unchanged.
    """
    view = f"_insert_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT INTO {name} BY NAME SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def save_table(df: DataFrame, name: str, path: str | None = None, layout: Layout = Layout()) -> DataFrame:
    """Create ``name`` with ``df``'s schema and layout, write ``df``, read it back."""
    spark = df.sparkSession
    create_table(spark, name, df.schema, layout, path)
    insert_rows(spark, name, df, overwrite=True)
    return spark.table(name)


def _same_columns(a: StructType, b: StructType) -> bool:
    return [(f.name, f.dataType.simpleString()) for f in a.fields] == \
        [(f.name, f.dataType.simpleString()) for f in b.fields]


def _identity(spark: SparkSession, name: str) -> set[str]:
    """What tells a stored table from others, however it is written: its full name and its location."""
    if not table_exists(spark, name):
        return set()
    found = spark.catalog.getTable(name)
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").select("data_type").collect()
    return {".".join([found.catalog or "", *(found.namespace or []), found.name]).lower(),
            *(r[0].rstrip("/") for r in described)}


def copy_tables(spark: SparkSession, sources: Sequence[str], destination: str, mode: str | None = None,
                missing_ok: bool = False, path: str | None = None) -> DataFrame | None:
    """Copy one or more same-schema tables into ``destination`` in one write.

    A missing destination is created with the first source's schema and
    layout. A non-empty destination needs ``mode="append"`` or
    ``mode="overwrite"``. A destination that is also a source is refused.
    Missing sources fail unless ``missing_ok``; if none is left, nothing
    happens and ``None`` is returned.
    """
    if mode not in (None, "append", "overwrite"):
        raise ValueError(f"unknown copy mode {mode!r}")
    place = _identity(spark, destination)
    if destination in sources or any(place & _identity(spark, s) for s in sources):
        raise ValueError(f"destination {destination} is also a source")
    present = [s for s in sources if table_exists(spark, s)]
    missing = [s for s in sources if s not in present]
    if missing and not missing_ok:
        raise ValueError(f"source tables not found: {missing}")
    if not present:
        return None
    frames = [spark.table(s) for s in present]
    first = frames[0].schema
    for s, f in zip(present[1:], frames[1:]):
        if not _same_columns(first, f.schema):
            raise ValueError(f"source {s} does not share the columns of {present[0]}")
    if table_exists(spark, destination):
        if not _same_columns(first, spark.table(destination).schema):
            raise ValueError(f"destination {destination} has different columns")
        if mode is None and not spark.table(destination).isEmpty():
            raise ValueError(f"destination {destination} is not empty; pass mode='append' or 'overwrite'")
    else:
        layout = table_layout(spark, present[0])
        parts = set(layout.partition_columns())
        base = StructType([f for f in first.fields if f.name not in parts])
        create_table(spark, destination, base, layout, path)
    union = reduce(lambda a, b: a.unionByName(b), frames)
    rows = conform(union, spark.table(destination).schema)
    distribute_for_write(rows, table_layout(spark, destination)).write.insertInto(
        destination, overwrite=(mode == "overwrite"))
    spark.catalog.refreshTable(destination)
    return spark.table(destination)


def move_tables(spark: SparkSession, sources: Sequence[str], destination: str, mode: str | None = None,
                path: str | None = None) -> DataFrame:
    """Copy, then drop each source only after the copy succeeded."""
    result = copy_tables(spark, sources, destination, mode=mode, path=path)
    for s in sources:
        spark.sql(f"DROP TABLE IF EXISTS {s}")
    return result


def flatten_addresses(df: DataFrame, keep: Sequence[str], record: str = "addresses",
                      array_field: str = "ips", out_col: str = "ip") -> DataFrame:
    """One row per element of ``record.array_field``; a NULL record or a NULL
    or empty array gives one row with NULL."""
    rec = F.col(record)
    return df.select(*keep, rec["city"].alias("city"), rec["postal_code"].alias("postal_code"),
                     F.explode_outer(rec[array_field]).alias(out_col))
