"""Upkeep of stored hourly tables: merging small files, removing re-sent rows.

Both jobs write the new files of the hours they change below the table's own
folder and then point those partitions at them, hour by hour. A reader sees an
hour either as it was or as it is afterwards, and a job that was interrupted
can be run again. Other hours keep their files. Files that a partition no
longer points at stay on disk, where Spark's readers of the table don't look
for them, until the owner of the table clears them away.

While a job runs, nothing else may write into the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.temporal import hour_start
from ..session import reliable_checkpoint
from .tables import HOUR_PARTITION_COLUMN as HOUR
from .tables import PARTITIONS_PER_TASK, distribute_for_write, table_layout

SMALL_HOUR_BYTES = 128 * 1024 * 1024


def _hour_source(spark: SparkSession, name: str) -> str:
    layout = table_layout(spark, name)
    if layout.partition_columns() != [HOUR]:
        raise ValueError(f"{name} isn't partitioned by hour alone")
    return layout.hour_source()


def _new_folder(spark: SparkSession, name: str) -> str:
    """A folder below the table's own that readers of the whole folder pass over."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    return f"{described['data_type'].rstrip('/')}/_upkeep-{uuid.uuid4().hex[:12]}"


def hour_files(spark: SparkSession, name: str) -> DataFrame:
    """``_pt_hour``, ``pt`` (the start of the hour), ``n_rows``, ``files`` and ``bytes`` of each stored hour."""
    source = _hour_source(spark, name)
    files = spark.table(name).groupBy(HOUR, F.col("_metadata.file_path"), F.col("_metadata.file_size").alias("size")) \
        .agg(F.min(source).alias("first"), F.count(F.lit(1)).alias("n"))
    return files.groupBy(HOUR).agg(hour_start(F.min("first")).alias("pt"), F.sum("n").alias("n_rows"),
                                   F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))


def _replace_hours(spark: SparkSession, name: str, rows: DataFrame, hours: Sequence[str]) -> None:
    """Let each of ``hours`` consist of its ``rows``; one without any becomes empty."""
    folder = _new_folder(spark, name)
    rows.write.partitionBy(HOUR).parquet(folder)
    written = {r[0] for r in spark.read.schema(f"{HOUR} string").parquet(folder).groupBy(HOUR).count().collect()}
    if set(hours) - written:
        spark.table(name).drop(HOUR).limit(0).write.parquet(f"{folder}/_no_rows")
    for hour in hours:
        place = f"{folder}/{HOUR}={hour}" if hour in written else f"{folder}/_no_rows"
        location = place.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} PARTITION ({HOUR} = '{hour}') SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)


def merge_small_files(spark: SparkSession, name: str, small: int = SMALL_HOUR_BYTES) -> DataFrame:
    """Merge the files of every hour that holds fewer than ``small`` bytes into one.

    Returns ``pt``, ``n_rows``, ``files_before`` and ``files_after`` of each
    hour. Larger hours, hours of one file, and rows without an hour stay as they
    are, so a second run changes nothing.
    """
    before = reliable_checkpoint(hour_files(spark, name))
    # One short row for each hour to merge: the partitions that the catalog is told about.
    scattered = {r[HOUR]: r["bytes"] for r in before.where(
        (F.col("files") > 1) & (F.col("bytes") < small) & F.col("pt").isNotNull()).collect()}
    if scattered:
        tasks = 1 + max(len(scattered) // PARTITIONS_PER_TASK, sum(scattered.values()) // small)
        order = [HOUR, *table_layout(spark, name).cluster_by]
        rows = spark.table(name).where(F.col(HOUR).isin(list(scattered)))
        _replace_hours(spark, name, rows.repartition(tasks, HOUR).sortWithinPartitions(*order), list(scattered))
    after = hour_files(spark, name).select(HOUR, "n_rows", F.col("files").alias("files_after"))
    return before.select(HOUR, "pt", F.col("files").alias("files_before")).join(after, after[HOUR].eqNullSafe(before[HOUR])) \
        .select("pt", "n_rows", "files_before", "files_after")


def remove_resent_rows(spark: SparkSession, name: str, id_col: str, order_cols: Sequence[str]) -> DataFrame:
    """Keep the first row of each id, by ``order_cols``, and remove its later copies.

    Only hours that hold such copies are written anew. Rows without an id, and
    rows without an hour, stay. Of rows that tie, the one stored first in the
    file whose name sorts first is kept. Returns ``pt``, ``n_before``,
    ``n_removed`` and ``n_after`` of each hour that the table held.
    """
    before = reliable_checkpoint(hour_files(spark, name))
    place = F.struct(*order_cols, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    rows = spark.table(name).where(F.col(id_col).isNotNull() & F.col(HOUR).isNotNull()) \
        .select(id_col, HOUR, place.alias("place"))
    first = rows.groupBy(id_col).agg(F.min("place").alias("kept"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    resent = reliable_checkpoint(rows.join(first, id_col).where(F.col("place") != F.col("kept"))
                                 .select(HOUR, "place.file", "place.row"))
    removed = resent.groupBy(HOUR).agg(F.count(F.lit(1)).alias("n_removed"))
    hours = [r[HOUR] for r in removed.collect()]
    if hours:
        stored = spark.table(name)
        kept = stored.where(F.col(HOUR).isin(hours)) \
            .select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")) \
            .join(resent.select(F.col("file").alias("_file"), F.col("row").alias("_row")), ["_file", "_row"], "left_anti")
        _replace_hours(spark, name, distribute_for_write(kept.select(*stored.columns), table_layout(spark, name)), hours)
    after = spark.table(name).groupBy(F.col(HOUR).alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    return before.join(removed, HOUR, "left").join(after, F.col("hour").eqNullSafe(F.col(HOUR)), "left").select(
        "pt", F.col("n_rows").alias("n_before"), F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n", F.lit(0)).alias("n_after"))
