"""Shared pieces of the streaming jobs.

Exactly-once output is built from two parts: the checkpoint records which
input files each micro-batch read, and every sink write is keyed by the
micro-batch id and overwrites only that batch's partition. A batch that is
replayed after a failure therefore rewrites the same partition with the
same rows instead of adding them again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                 schema=None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder`` as they arrive.

    The table may be one file ``{name}.parquet`` or a folder of that name;
    the glob form of the path covers both (a plain single-file path is not
    accepted by the file stream source).
    """
    path = f"{folder.rstrip('/')}/{name}.parque[t]"
    if schema is None:
        schema = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_batch_partition(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of ``path``,
    replacing that partition only (idempotent on replay)."""
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH_COLUMN).parquet(path))


def run_available(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
                  output_mode: str = "update", name: str | None = None) -> StreamingQuery:
    """Process everything available now through ``sink`` and stop.

    Progress lives in ``checkpoint``; a later call with the same checkpoint
    resumes with the files that arrived since.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint) \
        .foreachBatch(sink).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query


def read_log(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows of a batch-keyed log; a log no batch has written yet reads as empty."""
    from pyspark.sql.types import LongType, StructField, StructType

    full = StructType([*[f for f in schema.fields if f.name != BATCH_COLUMN], StructField(BATCH_COLUMN, LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], full)


def latest_per_key(spark: SparkSession, path: str, keys: list[str], values: list[str], schema) -> DataFrame:
    """The newest value of each key over all batch partitions of an update log."""
    log = read_log(spark, path, schema)
    newest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(BATCH_COLUMN))
    return log.groupBy(*keys).agg(newest.alias("_v")).select(*keys, *[F.col("_v")[v].alias(v) for v in values])
