"""Operators on daily weather readings (station, year, month, day, temperatures,
rain, snow, and an optional address record)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATION_DAY = ("station_number", "year", "month", "day")


def days_in_month(year: Column, month: Column) -> Column:
    """Length of the month in the proleptic Gregorian calendar; NULL for a bad month."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (F.when(month == 2, F.when(leap, 29).otherwise(28))
            .when(month.isin(4, 6, 9, 11), 30)
            .when(month.between(1, 12), 31))


def is_valid_date(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """True when year, month and day form a real calendar date (never NULL)."""
    y, m, d = F.col(year), F.col(month), F.col(day)
    dim = days_in_month(y, m)
    return F.coalesce(dim.isNotNull() & (d >= 1) & (d <= dim), F.lit(False))


def reading_date(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """The reading's date when valid, else NULL (never raises)."""
    ok = is_valid_date(year, month, day) & F.col(year).between(1, 9999)
    return F.when(ok, F.make_date(F.col(year).cast("int"), F.col(month).cast("int"), F.col(day).cast("int")))


def dedup_with_conflicts(df: DataFrame) -> DataFrame:
    """Distinct rows (all columns, NULL equal to NULL) with ``conflict``: another
    distinct row exists for the same station and day.

    Copies are removed by an aggregate whose partial phase runs before the
    shuffle, so even a group of identical rows holding a large share of the
    input collapses map-side. The conflict count then runs over distinct
    rows only, where a station-day holds a handful of rows.
    """
    distinct = df.dropDuplicates()
    w = Window.partitionBy(*STATION_DAY)
    return distinct.withColumn("conflict", F.count(F.lit(1)).over(w) > 1)


def monthly_summary(df: DataFrame) -> DataFrame:
    """Per station and month: rows, mean high and low, rainy and snowy days."""
    return df.groupBy("station_number", "year", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("max_temperature").alias("mean_max"),
        F.avg("min_temperature").alias("mean_min"),
        F.count(F.when(F.col("rain"), True)).alias("rain_days"),
        F.count(F.when(F.col("snow"), True)).alias("snow_days"),
    )


def station_year_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("station_number", "year").agg(F.count(F.lit(1)).alias("n"))


def warming_trend(df: DataFrame) -> DataFrame:
    """``station_number, n_rows, first_year, last_year, trend``: degrees per decade of the daily high.

    Least squares with a constant for each calendar month and one slope over
    the years for all of them. Such a slope is the sum of the months' own
    sums of products over that of their squares, each around the month's
    means, and those merge: rows are reduced to one per station and month
    before they are shuffled. The trend is NULL where no month has two years.
    """
    used = df.where(F.col("month").between(1, 12) & F.col("max_temperature").isNotNull())
    monthly = used.groupBy("station_number", "month").agg(
        F.count(F.lit(1)).alias("n"), F.min("year").alias("first"), F.max("year").alias("last"),
        F.regr_sxx("max_temperature", "year").alias("squares"), F.regr_sxy("max_temperature", "year").alias("products"))
    slope = F.sum("products") / F.sum("squares")
    return monthly.groupBy("station_number").agg(
        F.sum("n").alias("n_rows"), F.min("first").alias("first_year"), F.max("last").alias("last_year"),
        F.when(F.max(F.col("last") > F.col("first")), F.round(10 * slope, 6)).alias("trend"))


def monthly_anomalies(df: DataFrame, first: int = 1991, last: int = 2020) -> DataFrame:
    """``station_number, year, month, mean_max, normal, n_years, anomaly``.

    A month's normal is the mean over the years ``first`` to ``last`` of the
    station's means for that calendar month, NULL if there are none. The
    window runs over monthly means, so it holds a row for each year at most.
    """
    used = df.where(F.col("month").between(1, 12) & F.col("max_temperature").isNotNull())
    means = used.groupBy("station_number", "year", "month").agg(F.avg("max_temperature").alias("mean_max"))
    reference = F.when(F.col("year").between(first, last), F.col("mean_max"))
    years = Window.partitionBy("station_number", "month")
    return means.select("*", F.avg(reference).over(years).alias("normal"), F.count(reference).over(years).alias("n_years")) \
        .withColumn("anomaly", F.col("mean_max") - F.col("normal"))


def temperature_quantiles(df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of the daily high per station.

    ``percentile_approx`` keeps a bounded sketch per station and merges
    partial sketches, with rank error about 1/accuracy of the count.
    """
    q = F.percentile_approx("max_temperature", [0.5, 0.9], accuracy)
    return df.where(F.col("max_temperature").isNotNull()).groupBy("station_number").agg(q.alias("_q")) \
        .select("station_number", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
