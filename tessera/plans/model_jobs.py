"""Learning jobs over daily weather readings: a rain classifier whose fitted
model is stored for later scoring, low-temperature imputation and climate
clusters of stations."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import learning as L
from ..session import new_workspace, read_table


def _weather(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_daily")


def rain_classifier(spark: SparkSession, folder: str, last_train_year: int = 2015) -> DataFrame:
    """Train on years up to ``last_train_year``, store the model, load it back
    and score every later reading with both temperatures."""
    ws = new_workspace(spark, "rain_classifier")
    w = _weather(spark, folder)
    both = F.col("max_temperature").isNotNull() & F.col("min_temperature").isNotNull()
    train = w.where((F.col("year") <= last_train_year) & F.col("rain").isNotNull() & both)
    L.fit_rain_model(train).write().overwrite().save(ws.path("model"))
    model = PipelineModel.load(ws.path("model"))
    later = w.where((F.col("year") > last_train_year) & both)
    return L.score_rain(model, later).select("station_number", "year", "month", "day", "p_rain")


def min_temperature_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with missing lows estimated from the other readings."""
    filled, _ = L.impute_min_temperature(_weather(spark, folder).drop("addresses"))
    return filled


def station_climate_clusters(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Climate cluster of each station from its monthly profile."""
    return L.climate_clusters(_weather(spark, folder), k=k)
