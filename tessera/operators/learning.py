"""Models on weather readings, trained and applied with Spark MLlib.

Training is distributed (MLlib's optimisers aggregate gradients across
partitions); features are built with column expressions and small
per-station aggregates joined back by key.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint
from .weather import is_valid_date

TEMPERATURES = ("max_temperature", "min_temperature")


def _season(df: DataFrame) -> DataFrame:
    """Month as a point on a circle, so December and January are neighbours."""
    angle = F.col("month").cast("double") * F.lit(2 * math.pi / 12)
    return df.withColumns({"month_sin": F.sin(angle), "month_cos": F.cos(angle)})


RAIN_FEATURES = ["max_temperature", "min_temperature", "spread", "month_sin", "month_cos", "day_of_month"]


def rain_features(df: DataFrame) -> DataFrame:
    return _season(df).withColumn("spread", F.col("max_temperature") - F.col("min_temperature")) \
        .withColumn("day_of_month", F.col("day").cast("double"))


def fit_rain_model(train: DataFrame) -> PipelineModel:
    """Logistic regression of ``rain`` on temperatures, their spread and the season."""
    if train.isEmpty():
        raise ValueError("no training rows: need readings with rain and both temperatures")
    stages = [VectorAssembler(inputCols=RAIN_FEATURES, outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", maxIter=50)]
    rows = rain_features(train).withColumn("label", F.col("rain").cast("double"))
    return Pipeline(stages=stages).fit(rows)


def score_rain(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``p_rain``: the model's probability of rain for each row."""
    scored = model.transform(rain_features(rows))
    return scored.withColumn("p_rain", vector_to_array("probability")[1])


def station_spreads(df: DataFrame, known: DataFrame) -> DataFrame:
    """``df`` with the mean daily spread (high minus low) and mean low of each
    row's station and month, and of its station; null where nothing is known."""
    spread = F.col("max_temperature") - F.col("min_temperature")
    per_month = known.groupBy("station_number", "month").agg(F.avg(spread).alias("month_spread"),
                                                             F.avg("min_temperature").alias("month_min"))
    per_station = known.groupBy("station_number").agg(F.avg(spread).alias("station_spread"),
                                                      F.avg("min_temperature").alias("station_min"))
    return df.join(per_month, ["station_number", "month"], "left").join(per_station, "station_number", "left")


IMPUTE_FEATURES = ["max_temperature", "month_spread", "station_spread", "month_sin", "month_cos"]


def impute_min_temperature(df: DataFrame) -> tuple[DataFrame, PipelineModel]:
    """Fill NULL ``min_temperature`` from the other readings.

    A linear model of the low on the high, the station's usual spread for
    the month and the season is fitted on rows with both temperatures. Rows
    without a high, or whose station-month has no known spread, take the mean
    low of the station-month, else of the station, else of all readings. No
    filled low lies above the day's high. Returns the filled rows (with
    ``min_imputed``) and the model.
    """
    known = df.where(F.col("max_temperature").isNotNull() & F.col("min_temperature").isNotNull())
    overall = known.agg(F.avg("min_temperature")).first()[0]
    usual = F.coalesce("month_min", "station_min", F.lit(overall).cast("double"))
    with_stats = _season(station_spreads(df, known)).withColumn(
        "_can_predict", F.col("max_temperature").isNotNull() & F.col("month_spread").isNotNull())
    train = with_stats.where(F.col("min_temperature").isNotNull() & F.col("max_temperature").isNotNull()
                             & F.col("month_spread").isNotNull())
    if train.isEmpty():
        # Nothing to learn from: only means (if any) can fill gaps.
        missing = F.col("min_temperature").isNull()
        guess = F.least(usual, "max_temperature")
        out = with_stats.select(*[c for c in df.columns if c != "min_temperature"],
                                F.when(missing, guess).otherwise(F.col("min_temperature")).alias("min_temperature"),
                                (missing & guess.isNotNull()).alias("min_imputed"))
        return out.select(*df.columns, "min_imputed"), None
    model = Pipeline(stages=[
        VectorAssembler(inputCols=IMPUTE_FEATURES, outputCol="features", handleInvalid="keep"),
        LinearRegression(featuresCol="features", labelCol="min_temperature", predictionCol="_pred"),
    ]).fit(train)
    predicted = model.transform(with_stats.fillna(0.0, subset=IMPUTE_FEATURES[1:]))
    guess = F.least(F.when(F.col("_can_predict"), F.col("_pred")).otherwise(usual), "max_temperature")
    missing = F.col("min_temperature").isNull()
    out = predicted.select(*[c for c in df.columns if c != "min_temperature"],
                           F.when(missing, guess).otherwise(F.col("min_temperature")).alias("min_temperature"),
                           (missing & guess.isNotNull()).alias("min_imputed"))
    return out.select(*df.columns, "min_imputed"), model


PROFILE_MEASURES = ("mean_max", "mean_min", "rain_share", "snow_share")


def monthly_profiles(df: DataFrame) -> DataFrame:
    """One row per station: 12 months x (mean high, mean low, rainy share, snowy share)."""
    valid = df.where(is_valid_date())
    per_month = valid.groupBy("station_number", "month").agg(
        F.avg("max_temperature").alias("mean_max"), F.avg("min_temperature").alias("mean_min"),
        F.avg(F.col("rain").cast("double")).alias("rain_share"),
        F.avg(F.col("snow").cast("double")).alias("snow_share"))
    wide = per_month.groupBy("station_number").pivot("month", list(range(1, 13))).agg(
        *[F.first(m).alias(m) for m in PROFILE_MEASURES])
    return wide


def climate_clusters(df: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """``station_number, cluster``: k-means over standardised monthly profiles.

    Gaps (months without readings) take the column mean. k-means refines
    the centres iteratively (k-means|| start, Lloyd iterations).
    """
    profiles = reliable_checkpoint(monthly_profiles(df))  # one row per station, read by every fit
    if profiles.isEmpty():
        return profiles.select("station_number", F.lit(None).cast("int").alias("cluster")).limit(0)
    cols = [c for c in profiles.columns if c != "station_number"]
    filled = [f"{c}_f" for c in cols]
    stages = [
        Imputer(inputCols=cols, outputCols=filled, strategy="mean"),
        VectorAssembler(inputCols=filled, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=50),
    ]
    model = Pipeline(stages=stages).fit(profiles)
    return model.transform(profiles).select("station_number", F.col("cluster").cast("int").alias("cluster"))
