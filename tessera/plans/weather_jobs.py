"""Jobs over daily weather readings (the ``weather_daily`` table) and the
table operations demonstrated on them: typed appends, nested records,
copies, concatenations and moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, LongType, StringType, StructField,
                               StructType)

from ..operators import keyed as K
from ..operators import weather as W
from ..session import new_workspace, read_table
from ..sources import tables as TB

# The declared weather table schema, in column order.
WEATHER_SCHEMA = StructType([
    StructField("station_number", LongType()),
    StructField("year", LongType()),
    StructField("month", LongType()),
    StructField("day", LongType()),
    StructField("max_temperature", DoubleType()),
    StructField("min_temperature", DoubleType()),
    StructField("rain", BooleanType()),
    StructField("snow", BooleanType()),
])

# The same with the nullable address record holding a repeated field.
ADDRESS_TYPE = StructType([
    StructField("ips", ArrayType(StringType())),
    StructField("city", StringType()),
    StructField("postal_code", LongType()),
])
WEATHER_WITH_ADDRESS_SCHEMA = StructType([*WEATHER_SCHEMA.fields, StructField("addresses", ADDRESS_TYPE)])

WEATHER_COLUMNS = ", ".join(f.name for f in WEATHER_WITH_ADDRESS_SCHEMA.fields)


def _weather(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_daily")


def weather_station_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per station and year."""
    return W.station_year_counts(_weather(spark, folder))


WEATHER_STATION_YEAR_COUNTS_SQL = """
SELECT station_number, year, count(*) AS n FROM weather_daily GROUP BY station_number, year
"""


def weather_station_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly climate summary per station."""
    return W.monthly_summary(_weather(spark, folder))


WEATHER_STATION_MONTHLY_SUMMARY_SQL = """
SELECT station_number, year, month, count(*) AS n_rows,
       avg(max_temperature) AS mean_max, avg(min_temperature) AS mean_min,
       count(*) FILTER (WHERE rain) AS rain_days, count(*) FILTER (WHERE snow) AS snow_days
FROM weather_daily GROUP BY station_number, year, month
"""


def weather_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct readings with a conflict flag, stored as a table and read back."""
    ws = new_workspace(spark, "weather_dedup")
    return TB.save_table(W.dedup_with_conflicts(_weather(spark, folder)), ws.table("readings"),
                         path=ws.path("readings"))


WEATHER_DEDUP_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY station_number, year, month, day) > 1 AS conflict
FROM (SELECT DISTINCT {WEATHER_COLUMNS} FROM weather_daily)
"""


def split_valid_dates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows with a ``date`` column, quarantined rows with impossible dates)."""
    valid = W.is_valid_date()
    return df.where(valid).withColumn("date", W.reading_date()), df.where(~valid)


def weather_invalid_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine readings whose date does not exist; valid rows go to the clean table, ``checked/valid=true``.

    Both outputs come from one pass: rows are tagged, written once
    partitioned by the tag, and each table is a folder of that write.
    """
    ws = new_workspace(spark, "weather_dates")
    tagged = _weather(spark, folder).withColumn("date", W.reading_date()) \
        .withColumn("valid", W.is_valid_date())
    tagged.write.mode("overwrite").partitionBy("valid").parquet(ws.path("checked"))
    checked = spark.read.schema(tagged.schema).parquet(ws.path("checked"))
    quarantine = checked.where(~F.col("valid")).drop("date", "valid")
    return quarantine.select(*[f.name for f in WEATHER_WITH_ADDRESS_SCHEMA.fields])


WEATHER_INVALID_DATES_SQL = f"""
SELECT {WEATHER_COLUMNS} FROM weather_daily
WHERE NOT coalesce(month BETWEEN 1 AND 12 AND day >= 1 AND day <= CASE
  WHEN month = 2 THEN CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 29 ELSE 28 END
  WHEN month IN (4, 6, 9, 11) THEN 30 ELSE 31 END, false)
"""


def weather_warming_trend(spark: SparkSession, folder: str) -> DataFrame:
    """How fast each station warms or cools, in degrees per decade, without the seasons."""
    return W.warming_trend(_weather(spark, folder))


WEATHER_WARMING_TREND_SQL = """
SELECT station_number, CAST(sum(n) AS BIGINT) AS n_rows, min(first) AS first_year, max(last) AS last_year,
       CASE WHEN bool_or(last > first) THEN round(10 * sum(products) / sum(squares), 6) END AS trend
FROM (SELECT station_number, count(*) AS n, min(year) AS first, max(year) AS last,
             regr_sxx(max_temperature, year) AS squares, regr_sxy(max_temperature, year) AS products
      FROM weather_daily WHERE month BETWEEN 1 AND 12 AND max_temperature IS NOT NULL
      GROUP BY station_number, month)
GROUP BY station_number
"""


def weather_monthly_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """How much warmer or colder each month was than the station's normal of 1991 to 2020."""
    return W.monthly_anomalies(_weather(spark, folder))


WEATHER_MONTHLY_ANOMALIES_SQL = """
WITH means AS (
  SELECT station_number, year, month, avg(max_temperature) AS mean_max FROM weather_daily
  WHERE month BETWEEN 1 AND 12 AND max_temperature IS NOT NULL GROUP BY ALL),
normals AS (
  SELECT station_number, month, avg(mean_max) AS normal, count(*) AS n_years FROM means
  WHERE year BETWEEN 1991 AND 2020 GROUP BY ALL)
SELECT station_number, year, month, mean_max, normal, coalesce(n_years, 0) AS n_years, mean_max - normal AS anomaly
FROM means LEFT JOIN normals USING (station_number, month)
"""


def approx_station_temp_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of the daily high per station."""
    return W.temperature_quantiles(_weather(spark, folder))


def weather_hot_station_history(spark: SparkSession, folder: str, station: int = 990001) -> DataFrame:
    """All readings of one station in date order, numbered 1..n across many tasks."""
    rows = _weather(spark, folder).where(F.col("station_number") == station).select(
        "year", "month", "day", "max_temperature", "min_temperature", "rain", "snow")
    order = [F.col("year").asc(), F.col("month").asc(), F.col("day").asc(),
             F.col("max_temperature").asc_nulls_first(), F.col("min_temperature").asc_nulls_first(),
             F.col("rain").asc_nulls_first(), F.col("snow").asc_nulls_first()]
    numbered = K.sequence_number(rows, order)
    return numbered.select("seq", "year", "month", "day", "max_temperature", "min_temperature", "rain", "snow")


WEATHER_HOT_STATION_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY year, month, day, max_temperature NULLS FIRST, min_temperature NULLS FIRST,
                          rain NULLS FIRST, snow NULLS FIRST) AS seq,
       year, month, day, max_temperature, min_temperature, rain, snow
FROM weather_daily WHERE station_number = 990001
"""


def weather_rows_append(spark: SparkSession, folder: str) -> DataFrame:
    """Insert job: create the typed weather table if absent, then append the rows."""
    ws = new_workspace(spark, "weather_append")
    return TB.append_rows(spark, ws.table("weather"), _weather(spark, folder),
                          schema=WEATHER_WITH_ADDRESS_SCHEMA, path=ws.path("weather"))


WEATHER_ROWS_APPEND_SQL = f"SELECT {WEATHER_COLUMNS} FROM weather_daily"


def weather_nested_records(spark: SparkSession, folder: str) -> DataFrame:
    """Store readings with the nested address record, read back one row per address."""
    ws = new_workspace(spark, "weather_nested")
    name = ws.table("weather")
    TB.create_table(spark, name, WEATHER_WITH_ADDRESS_SCHEMA, path=ws.path("weather"))
    TB.insert_rows(spark, name, _weather(spark, folder))
    return TB.flatten_addresses(spark.table(name), keep=["station_number", "year", "month", "day"])


WEATHER_NESTED_RECORDS_SQL = """
SELECT station_number, year, month, day, addresses.city AS city, addresses.postal_code AS postal_code,
       unnest(CASE WHEN len(coalesce(addresses.ips, [])) = 0 THEN [NULL::VARCHAR] ELSE addresses.ips END) AS ip
FROM weather_daily
"""


def _stored_weather(spark: SparkSession, folder: str, ws, name: str) -> str:
    table = ws.table(name)
    TB.append_rows(spark, table, _weather(spark, folder), schema=WEATHER_WITH_ADDRESS_SCHEMA,
                   path=ws.path(name))
    return table


def weather_copy_table(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the stored weather table into a new destination with its schema and layout."""
    ws = new_workspace(spark, "weather_copy")
    source = _stored_weather(spark, folder, ws, "source")
    return TB.copy_tables(spark, [source], ws.table("copy"), path=ws.path("copy"))


def weather_concat_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the weather rows to two sources, then both into one destination in one write."""
    ws = new_workspace(spark, "weather_concat")
    first = _stored_weather(spark, folder, ws, "first")
    second = ws.table("second")
    TB.copy_tables(spark, [first], second, path=ws.path("second"))
    return TB.copy_tables(spark, [first, second], ws.table("all"), path=ws.path("all"))


WEATHER_CONCAT_TABLES_SQL = f"SELECT {WEATHER_COLUMNS} FROM weather_daily UNION ALL " \
                            f"SELECT {WEATHER_COLUMNS} FROM weather_daily"


def weather_move_table(spark: SparkSession, folder: str) -> DataFrame:
    """Move the stored weather table: copy to the destination, then drop the source."""
    ws = new_workspace(spark, "weather_move")
    source = _stored_weather(spark, folder, ws, "source")
    moved = TB.move_tables(spark, [source], ws.table("moved"), path=ws.path("moved"))
    if spark.catalog.tableExists(source):
        raise RuntimeError(f"{source} still exists after the move")
    return moved


def table_preview(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """At most ``limit`` rows of the weather table, in no stated order."""
    return _weather(spark, folder).limit(limit)


# The stored tables counted by table_row_count, in listing order.
COUNTED_TABLES = ("book_lines", "weather_daily", "weather_feed", "student_marks", "makeup_marks",
                  "contact_emails", "contact_phones", "person_rows", "questions")


def table_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in each stored table, counted by the cluster (no data reaches the driver)."""
    counts = [K.row_count(read_table(spark, folder, name)).select(F.lit(name).alias("table_name"), "n")
              for name in COUNTED_TABLES]
    return K.union_all(counts)


TABLE_ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n FROM {name}" for name in COUNTED_TABLES)
