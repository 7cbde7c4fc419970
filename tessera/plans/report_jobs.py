"""Operational reports over the same tables: late person rows, redelivered
feed files and monthly tag activity. Each is one or two partial
aggregations, so hot keys are combined map-side."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import temporal as TM
from ..operators.profile import column_profile
from ..operators.questions import normalised_tags
from ..operators.weather import reading_date
from ..session import read_table
from .question_jobs import _TAGS_SQL


def people_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour of ``recorded_at``: rows, rows received more than an hour
    later, and the longest delay in seconds."""
    rows = read_table(spark, folder, "person_rows")
    delay = F.timestamp_diff("MICROSECOND", F.col("recorded_at"), F.col("received_at"))
    return rows.groupBy(TM.hour_start("recorded_at").alias("recorded_hour")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(delay > TM.MICROS_PER_HOUR, True)).alias("n_late"),
        F.floor(F.max(delay) / 1_000_000).cast("bigint").alias("max_delay_seconds"),
    )


PEOPLE_LATE_ARRIVALS_SQL = """
SELECT date_trunc('hour', recorded_at) AS recorded_hour, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(recorded_at) > 3600000000) AS n_late,
       CAST(floor(max(epoch_us(received_at) - epoch_us(recorded_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM person_rows GROUP BY 1
"""


def weather_feed_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: rows, distinct lines, and how many times its most
    repeated line was delivered (2 or more means the file came again)."""
    lines = read_table(spark, folder, "weather_feed")
    per_line = lines.groupBy("feed_file", "line_no", "line").agg(F.count(F.lit(1)).alias("_copies"))
    return per_line.groupBy("feed_file").agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_lines"),
        F.max("_copies").alias("max_copies"),
    )


WEATHER_FEED_REDELIVERIES_SQL = """
SELECT feed_file, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_distinct_lines, max(c) AS max_copies
FROM (SELECT feed_file, line_no, line, count(*) AS c FROM weather_feed GROUP BY ALL) GROUP BY feed_file
"""


def tag_monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Questions per normalised tag and UTC month of creation."""
    q = read_table(spark, folder, "questions")
    month = F.date_trunc("month", TM.utc_wall_clock("created_at")).cast("date")
    return q.select(F.explode(normalised_tags()).alias("tag"), month.alias("month")) \
        .groupBy("tag", "month").agg(F.count(F.lit(1)).alias("n"))


TAG_MONTHLY_COUNTS_SQL = r"""
SELECT tag, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS n
FROM (SELECT unnest(list_distinct(list_filter(list_transform(string_split(tags, '|'),
        lambda p: lower(regexp_replace(p, '^[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+|[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+$', '', 'g'))),
        lambda p: length(p) > 0))) AS tag, created_at FROM questions)
GROUP BY 1, 2
"""


def weather_station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: first and last year, readings, distinct real calendar days
    with a reading, and readings whose date does not exist.

    Days are de-duplicated per station in a first partial aggregation, so a
    station holding a large share of the rows is combined map-side.
    """
    from ..operators.weather import is_valid_date

    w = read_table(spark, folder, "weather_daily").withColumn("_valid", is_valid_date())
    per_day = w.groupBy("station_number", "year", "month", "day", "_valid").agg(F.count(F.lit(1)).alias("_n"))
    return per_day.groupBy("station_number").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.sum("_n").cast("bigint").alias("n_readings"),
        F.count(F.when(F.col("_valid"), True)).alias("n_days"),
        F.coalesce(F.sum(F.when(~F.col("_valid"), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_invalid"),
    )


_VALID_DATE_SQL = """coalesce(month BETWEEN 1 AND 12 AND day >= 1 AND day <= CASE
  WHEN month = 2 THEN CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 29 ELSE 28 END
  WHEN month IN (4, 6, 9, 11) THEN 30 ELSE 31 END, false)"""

WEATHER_STATION_COVERAGE_SQL = f"""
SELECT station_number, min(year) AS first_year, max(year) AS last_year, count(*) AS n_readings,
       count(DISTINCT (year, month, day)) FILTER (WHERE {_VALID_DATE_SQL}) AS n_days,
       count(*) FILTER (WHERE NOT {_VALID_DATE_SQL}) AS n_invalid
FROM weather_daily GROUP BY station_number
"""


def people_batch_resend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per insert batch: rows, rows whose row id had already arrived in an
    earlier request (a re-send), and when the batch arrived.

    The first arrival of each id is a partial ``min`` over (received_at,
    batch_id); rows are compared with it after one join on the id.
    """
    rows = read_table(spark, folder, "person_rows")
    first = rows.groupBy("row_id").agg(F.min(F.struct("received_at", "batch_id")).alias("_first"))
    arrival = F.struct("received_at", "batch_id")
    flagged = rows.join(first, "row_id").withColumn("_resent", arrival > F.col("_first"))
    return flagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_resent"), True)).alias("n_resent"),
        F.min("received_at").alias("first_received_at"),
    )


PEOPLE_BATCH_RESEND_REPORT_SQL = """
WITH f AS (SELECT row_id, min((received_at, batch_id)) AS first FROM person_rows GROUP BY row_id)
SELECT batch_id, count(*) AS n_rows, count(*) FILTER (WHERE (p.received_at, p.batch_id) > f.first) AS n_resent,
       min(received_at) AS first_received_at
FROM person_rows p JOIN f USING (row_id) GROUP BY batch_id
"""


def weather_station_gap_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and year with readings: each calendar day without a valid reading.

    Readings are reduced to one row per station and year, with a bit for each
    day that has one. Each such row then gives its own missing days, so the
    calendar, which can be far larger than the readings, is never shuffled.
    """
    day = F.dayofyear(F.when(F.col("station_number").isNotNull(), reading_date()))  # without a station, no day is filled
    rows = read_table(spark, folder, "weather_daily").where(F.col("year").between(1, 9999)) \
        .select("station_number", "year", day.alias("_day"))
    bit = F.expr("shiftleft(1L, _day & 63)")
    read = [F.coalesce(F.bit_or(F.when(F.shiftright("_day", 6) == i, bit)), F.lit(0)).alias(f"_read{i}") for i in range(6)]
    years = rows.groupBy("station_number", "year").agg(*read)
    start, end = (F.make_date(F.col("year").cast("int"), F.lit(m), F.lit(d)) for m, d in ((1, 1), (12, 31)))
    calendar = years.select("station_number", "year", start.alias("_start"), F.array(*[f"_read{i}" for i in range(6)]).alias("_read"),
                            F.explode(F.sequence(F.lit(1), F.dayofyear(end))).alias("_day"))
    missing = calendar.where(F.getbit(F.expr("_read[shiftright(_day, 6)]"), F.expr("_day & 63")) == 0)
    return missing.select("station_number", "year", F.date_add("_start", F.col("_day") - 1).alias("date"))


WEATHER_STATION_GAP_DAYS_SQL = f"""
WITH seen AS (
  SELECT DISTINCT station_number, date FROM (
    SELECT station_number,
           CASE WHEN {_VALID_DATE_SQL} AND year BETWEEN 1 AND 9999 THEN make_date(year, month, day) END AS date
    FROM weather_daily)
  WHERE date IS NOT NULL),
years AS (SELECT DISTINCT station_number, year FROM weather_daily WHERE year BETWEEN 1 AND 9999),
calendar AS (
  SELECT station_number, year, CAST(unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31),
                                                         INTERVAL 1 DAY)) AS DATE) AS date
  FROM years)
SELECT c.station_number, c.year, c.date FROM calendar c
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.station_number = c.station_number AND s.date = c.date)
"""


def people_age_dob_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Person rows whose age isn't the whole years between their date of birth
    and the UTC day they were received. Rows without an age or a date of
    birth can't disagree."""
    rows = read_table(spark, folder, "person_rows")
    day, born = TM.utc_date("received_at"), F.col("dob")
    before_birthday = F.struct(F.month(day), F.dayofmonth(day)) < F.struct(F.month(born), F.dayofmonth(born))
    expected = (F.year(day) - F.year(born) - before_birthday.cast("int")).cast("bigint")
    return rows.select("row_id", "batch_id", "name", "age", "dob", "received_at", expected.alias("expected_age")) \
        .where(F.col("age") != F.col("expected_age"))


PEOPLE_AGE_DOB_CONSISTENCY_SQL = """
SELECT row_id, batch_id, name, age, dob, received_at, expected_age FROM (
  SELECT *, year(d) - year(dob) - CASE WHEN month(d) * 100 + day(d) < month(dob) * 100 + day(dob) THEN 1 ELSE 0 END
         AS expected_age
  FROM (SELECT *, CAST(timezone('UTC', received_at) AS DATE) AS d FROM person_rows))
WHERE age <> expected_age
"""


def tag_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often two normalised tags stand on the same question, and the share
    of the questions with either tag that have both.

    Pairs are made within each question's own short list of tags.
    """
    tagged = read_table(spark, folder, "questions").select(F.sort_array(normalised_tags()).alias("tags"))
    single = tagged.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    pairs = F.flatten(F.transform("tags", lambda a, i: F.transform(
        F.slice("tags", i + 2, F.size("tags")), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))
    both = tagged.select(F.inline(pairs)).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_both"))
    return both.join(single.select(F.col("tag").alias("tag_a"), F.col("n").alias("n_a")), "tag_a") \
        .join(single.select(F.col("tag").alias("tag_b"), F.col("n").alias("n_b")), "tag_b") \
        .select("tag_a", "tag_b", "n_both", "n_a", "n_b",
                (F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))).alias("overlap"))


TAG_PAIR_COUNTS_SQL = f"""
WITH tags AS (SELECT DISTINCT id, unnest({_TAGS_SQL}) AS tag FROM questions),
single AS (SELECT tag, count(*) AS n FROM tags GROUP BY tag),
both_tags AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both
              FROM tags a JOIN tags b ON a.id = b.id AND a.tag < b.tag GROUP BY 1, 2)
SELECT tag_a, tag_b, n_both, a.n AS n_a, b.n AS n_b, n_both / (a.n + b.n - n_both) AS overlap
FROM both_tags JOIN single a ON a.tag = tag_a JOIN single b ON b.tag = tag_b
"""


def weather_dry_spells(spark: SparkSession, folder: str) -> DataFrame:
    """The longest run of consecutive dry days of each station, the earliest on a tie.

    A day is dry when a reading says so and none reports rain. Readings are
    reduced to days first, so a station's window holds its days, not its rows.
    """
    rows = read_table(spark, folder, "weather_daily").select("station_number", reading_date().alias("date"), "rain")
    dry = rows.where(F.col("date").isNotNull()).groupBy("station_number", "date") \
        .agg(F.max("rain").alias("rained")).where(~F.col("rained"))
    place = F.row_number().over(Window.partitionBy("station_number").orderBy("date"))
    spells = dry.withColumn("_run", F.date_sub("date", place)).groupBy("station_number", "_run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("n_days"))
    longest = spells.groupBy("station_number").agg(F.min(F.struct(
        (-F.col("n_days")).alias("order"), "start_date", "end_date", "n_days")).alias("best"))
    return longest.select("station_number", "best.start_date", "best.end_date", "best.n_days")


WEATHER_DRY_SPELLS_SQL = f"""
WITH days AS (
  SELECT station_number, make_date(year, month, day) AS date
  FROM (SELECT * FROM weather_daily WHERE {_VALID_DATE_SQL})
  GROUP BY ALL HAVING bool_or(rain) = false),
runs AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY station_number ORDER BY date) AS INTEGER) AS run FROM days),
spells AS (SELECT station_number, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days
           FROM runs GROUP BY station_number, run)
SELECT station_number, start_date, end_date, n_days FROM spells
QUALIFY row_number() OVER (PARTITION BY station_number ORDER BY n_days DESC, start_date) = 1
"""


PROFILED_TABLES = ("book_lines", "weather_daily", "weather_feed", "student_marks", "makeup_marks",
                   "contact_emails", "contact_phones", "person_rows", "questions")


def table_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values, distinct values and the weight of the most frequent one, for every column of all tables."""
    return reduce(DataFrame.unionByName, [
        column_profile(read_table(spark, folder, name)).select(F.lit(name).alias("table_name"), "*") for name in PROFILED_TABLES])
