"""Load jobs for delivered weather files (the ``weather_feed`` table: one row
per delivered line, ``feed_file, line_no, line``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.weather import STATION_DAY
from ..session import new_workspace, read_table
from ..sources import feed as FD
from ..sources import tables as TB
from ..sources.files import write_named_csv
from .weather_jobs import WEATHER_SCHEMA, WEATHER_WITH_ADDRESS_SCHEMA


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines."""
    return read_table(spark, folder, "weather_feed")


def _checked(spark: SparkSession, lines: DataFrame, report_path: str) -> DataFrame:
    """Parse delivered lines once, store them next to the report, and write the report from them."""
    parsed_path = report_path.rstrip("/") + "_parsed_lines"
    FD.parse_feed_lines(lines).write.mode("errorifexists").parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    FD.file_report(parsed).write.mode("errorifexists").parquet(report_path)
    return parsed


def load_feed(spark: SparkSession, lines: DataFrame, target: str, report_path: str,
              target_path: str | None = None) -> DataFrame:
    """Validate delivered lines, store the per-file report, append accepted rows.

    ``report_path`` must not exist yet. The lines are parsed once and
    stored next to the report; the report
    (every file with its acceptance, rejected files by path) is written from
    them, then the target table is created with the declared weather schema
    if absent and only rows of accepted files are appended.
    """
    parsed = _checked(spark, lines, report_path)
    TB.append_rows(spark, target, FD.accepted_rows(parsed), schema=WEATHER_SCHEMA, path=target_path)
    return spark.table(target)


def rejected_files(spark: SparkSession, report_path: str) -> DataFrame:
    """Paths of the rejected files of a stored report, with their first bad line."""
    return spark.read.parquet(report_path).where(~F.col("accepted")).select("feed_file", "first_bad_line")


def _load(spark: SparkSession, folder: str, fmt: str, job: str) -> DataFrame:
    ws = new_workspace(spark, job)
    lines = _feed(spark, folder).where(FD.feed_format() == fmt)
    return load_feed(spark, lines, ws.table("weather"), ws.path("report"), ws.path("weather"))


def weather_ndjson_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered newline-delimited JSON files; a file with a bad line loads nothing."""
    return _load(spark, folder, "json", "weather_ndjson_load")


def weather_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered CSV files (header skipped); a file with a bad line loads nothing."""
    return _load(spark, folder, "csv", "weather_csv_load")


def weather_feed_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: format, lines, bad lines, first bad line, accepted; stored as a table."""
    ws = new_workspace(spark, "weather_feed_report")
    report = FD.file_report(FD.parse_feed_lines(_feed(spark, folder)))
    return TB.save_table(report, ws.table("report"), path=ws.path("report"))


def load_files(spark: SparkSession, path: str, target: str, target_path: str | None = None) -> DataFrame:
    """Load a weather file, or all below a folder, into the table ``target`` and report on every file.

    Names ending in ``.json`` and ``.csv`` tell the format. The table is
    created with the declared weather schema if absent; rows it holds stay. A
    file with a bad line adds nothing and doesn't stop the others: the
    returned report names it, with its first bad line.
    """
    report = new_workspace(spark, "load_files").path("report")
    load_feed(spark, FD.read_delivered_files(spark, path), target, report, target_path)
    return spark.read.parquet(report)


def fill_gaps(spark: SparkSession, lines: DataFrame, target: str, report_path: str) -> DataFrame:
    """Append the delivered readings of station-days that the table ``target`` lacks, and return them.

    Readings count once however often they were delivered; different ones of a
    missing day are all added. Stored rows stay as they are, so the same
    delivery adds nothing a second time. ``report_path`` is as in
    :func:`load_feed`.
    """
    delivered = FD.accepted_rows(_checked(spark, lines, report_path)).dropna(subset=list(STATION_DAY)).distinct()
    added = new_workspace(spark, "fill_gaps").path("added")
    # Stored before the table changes, and small enough for a broadcast if it was a usual delivery.
    delivered.write.parquet(added + "_candidates")
    TB.absent_rows(spark.read.parquet(added + "_candidates"), spark.table(target), STATION_DAY).write.parquet(added)
    rows = spark.read.parquet(added)
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in spark.table(target).schema if f.name not in rows.columns]
    TB.insert_rows(spark, target, rows.select("*", *missing))
    return rows


def weather_feed_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Complete the stored weather table from delivered files; ``added`` marks what they brought."""
    ws = new_workspace(spark, "weather_gap_fill")
    target = ws.table("weather")
    TB.append_rows(spark, target, read_table(spark, folder, "weather_daily"), WEATHER_WITH_ADDRESS_SCHEMA, path=ws.path("weather"))
    added = fill_gaps(spark, _feed(spark, folder), target, ws.path("report"))
    # The table had no row of these days before, so all it has now were added.
    days = added.select(*STATION_DAY).distinct().withColumn("_new", F.lit(True))
    return spark.table(target).join(days, list(STATION_DAY), "left").select(
        *WEATHER_WITH_ADDRESS_SCHEMA.names, F.col("_new").isNotNull().alias("added"))


def export_years(weather: DataFrame, path: str) -> None:
    """Write the readings below the new folder ``path``, one file ``weather_YEAR.csv`` a year, as the loads accept them."""
    write_named_csv(weather.select(*WEATHER_SCHEMA.names), path,
                    F.concat(F.lit("weather_"), F.coalesce(F.col("year").cast("string"), F.lit("undated")), F.lit(".csv")))


def weather_year_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export the weather table as one CSV file a year, and read the files back with their names."""
    ws = new_workspace(spark, "weather_year_files")
    export_years(read_table(spark, folder, "weather_daily"), ws.path("years"))
    return spark.read.schema(WEATHER_SCHEMA).option("header", True).option("mode", "FAILFAST").csv(ws.path("years")) \
        .select(F.col("_metadata.file_name").alias("file_name"), *WEATHER_SCHEMA.names)


WEATHER_YEAR_FILES_SQL = """
SELECT 'weather_' || year || '.csv' AS file_name, station_number, year, month, day, max_temperature, min_temperature, rain, snow
FROM weather_daily
"""
