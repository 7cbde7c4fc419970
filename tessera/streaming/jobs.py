"""Streaming jobs: word counts, per-student means, idempotent people ingest
and the watched-folder weather load, each correct after stop and restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import keyed as K
from ..operators import text as T
from ..plans.people_jobs import HOURLY_LAYOUT, PEOPLE_IDEMPOTENT_APPEND_SQL, PEOPLE_SCHEMA
from ..plans.weather_jobs import WEATHER_SCHEMA
from ..session import Workspace, new_workspace
from ..sources import feed as FD
from ..sources import tables as TB
from .common import BATCH_COLUMN, latest_per_key, read_log, run_available, table_stream, write_batch_partition


def word_count_stream(spark: SparkSession, folder: str, ws: Workspace,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the running lower-cased word count over the arriving ``book_lines``
    files and return the current counts.

    The counts are streaming state (kept in the checkpoint); each micro-batch
    emits the words it changed, stored under its batch id.
    """
    lines = table_stream(spark, folder, "book_lines", max_files_per_trigger)
    counts = T.word_count(lines, lower=True)
    updates = ws.path("updates")
    run_available(counts, ws.path("checkpoint"), lambda df, b: write_batch_partition(df, b, updates))
    return latest_per_key(spark, updates, ["word"], ["n"], counts.schema)


def streaming_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased word counts maintained over a stream of text lines."""
    return word_count_stream(spark, folder, new_workspace(spark, "streaming_word_count"))


def marks_mean_stream(spark: SparkSession, folder: str, ws: Workspace,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-name sum and count of marks; the mean is taken on read."""
    marks = table_stream(spark, folder, "student_marks", max_files_per_trigger)
    sums = marks.groupBy("name").agg(*K.MeanCombiner("mark").accumulators())
    updates = ws.path("updates")
    run_available(sums, ws.path("checkpoint"), lambda df, b: write_batch_partition(df, b, updates))
    latest = latest_per_key(spark, updates, ["name"], ["_sum", "_count"], sums.schema)
    return latest.select("name", K.MeanCombiner.extract().alias("mean_mark"))


def streaming_marks_mean_per_student(spark: SparkSession, folder: str) -> DataFrame:
    """Mean mark per name maintained over a stream of marks."""
    return marks_mean_stream(spark, folder, new_workspace(spark, "streaming_marks_mean"))


def people_ingest_stream(spark: SparkSession, folder: str, ws: Workspace, table: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Append arriving person rows to the hourly table, each row id once.

    Every micro-batch keeps its first arrival per row id and anti-joins
    against the ids already stored, so replayed batches and re-sent rows
    add nothing; the stored table is what remembers the ids across restarts.
    """
    table = table or ws.table("people_hourly")
    from pyspark.sql.types import LongType, StructField, StructType
    schema = StructType([StructField("row_id", LongType()), *PEOPLE_SCHEMA.fields])
    TB.create_table(spark, table, schema, HOURLY_LAYOUT, ws.path("people_hourly"))
    rows = table_stream(spark, folder, "person_rows", max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        TB.idempotent_append(batch.sparkSession, table, batch, "row_id", ["received_at", "batch_id"],
                             ingest_ts=F.col("received_at"))

    run_available(rows, ws.path("checkpoint"), sink, output_mode="append")
    spark.catalog.refreshTable(table)
    return spark.table(table).select("row_id", "name", "age", "dob", "_PARTITIONTIME")


def streaming_people_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Idempotent streaming ingest of person rows into the hourly table."""
    return people_ingest_stream(spark, folder, new_workspace(spark, "streaming_people_ingest"))


# What the hourly table holds once every person row has arrived.
STREAMING_PEOPLE_INGEST_SQL = f"""
SELECT row_id, name, age, dob, date_trunc('hour', received_at) AS _PARTITIONTIME
FROM ({PEOPLE_IDEMPOTENT_APPEND_SQL})
"""


def feed_load_stream(spark: SparkSession, folder: str, ws: Workspace,
                     max_files_per_trigger: int | None = None, lines: DataFrame | None = None) -> DataFrame:
    """Load delivered weather files as they arrive, each line once.

    Every micro-batch stores its checked lines under its own batch id.
    Whether a file is accepted is decided when the result is read, over all of
    its lines so far, so it doesn't matter how a file's lines fall into
    batches: a file counts as soon as it is there, and a bad line that comes
    later rejects it as a whole.
    ``lines`` may be any stream of ``feed_file, line_no, line`` rows, such
    as :func:`tessera.sources.feed.delivered_files_stream` over a landing
    folder; by default the stored ``weather_feed`` table is streamed.
    """
    if lines is None:
        lines = table_stream(spark, folder, "weather_feed", max_files_per_trigger)
    lines = lines.select("feed_file", "line_no", "line")
    stored = ws.path("lines")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(FD.parse_feed_lines(batch.distinct()), batch_id, stored)

    run_available(lines, ws.path("checkpoint"), sink, output_mode="append")
    schema = FD.parse_feed_lines(spark.createDataFrame([], lines.schema)).schema
    # Files that were delivered again repeat their lines.
    parsed = read_log(spark, stored, schema).dropDuplicates(["feed_file", "line_no", "line"])
    return TB.conform(FD.accepted_rows(parsed), WEATHER_SCHEMA)


def weather_feed_streaming_load(spark: SparkSession, folder: str) -> DataFrame:
    """Watched-folder load of delivered weather files, both JSON and CSV."""
    return feed_load_stream(spark, folder, new_workspace(spark, "weather_feed_stream"))
