"""Learning jobs: held-out quality and output shape."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tessera.operators import learning as L
from tessera.plans import model_jobs as M


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rain_classifier_auc(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    scored = M.rain_classifier(spark, d)
    w = spark.read.parquet(f"{d}/weather_daily.parquet")
    later = w.where("year >= 2016 AND max_temperature IS NOT NULL AND min_temperature IS NOT NULL")
    assert scored.count() == later.count()
    assert scored.where("p_rain < 0 OR p_rain > 1 OR p_rain IS NULL").count() == 0
    labelled = L.score_rain(
        L.fit_rain_model(w.where("year <= 2015 AND rain IS NOT NULL AND max_temperature IS NOT NULL "
                                 "AND min_temperature IS NOT NULL")),
        later.where("rain IS NOT NULL")).withColumn("label", F.col("rain").cast("double"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="p_rain").evaluate(labelled)
    assert auc >= 0.75


def test_imputation_beats_the_mean(spark, sf001):
    w = spark.read.parquet(f"{sf001}/weather_daily.parquet").drop("addresses")
    known = w.where("min_temperature IS NOT NULL AND max_temperature IS NOT NULL").withColumn("k", F.rand(3))
    hidden = known.withColumn("min_temperature", F.when(F.col("k") < 0.2, F.lit(None)).otherwise(
        F.col("min_temperature"))).drop("k")
    filled, _ = L.impute_min_temperature(hidden)
    truth = known.where("k < 0.2").select(*[c for c in w.columns], F.col("min_temperature").alias("truth")).drop("min_temperature")
    joined = filled.where("min_imputed").join(truth.dropDuplicates(), [c for c in w.columns if c != "min_temperature"])
    err = joined.agg(F.avg(F.abs(F.col("min_temperature") - F.col("truth")))).first()[0]
    mean_min = known.agg(F.avg("min_temperature")).first()[0]
    base = truth.agg(F.avg(F.abs(F.col("truth") - F.lit(mean_min)))).first()[0]
    assert err < 0.7 * base
    assert M.min_temperature_imputation(spark, sf001).count() == w.count()


def test_clusters_cover_every_station(spark, sf001):
    out = M.station_climate_clusters(spark, sf001)
    stations = spark.read.parquet(f"{sf001}/weather_daily.parquet").select("station_number").distinct().count()
    assert out.count() == stations and out.select("cluster").distinct().count() > 1


def test_clusters_tighter_than_random(spark, sf001):
    import numpy as np

    w = spark.read.parquet(f"{sf001}/weather_daily.parquet")
    profiles = L.monthly_profiles(w).toPandas().set_index("station_number")
    x = profiles.fillna(profiles.mean()).fillna(0.0)
    x = (x - x.mean()) / x.std(ddof=0).replace(0, 1)
    labels = {r["station_number"]: r["cluster"] for r in L.climate_clusters(w, k=5).collect()}
    assign = np.array([labels[s] for s in x.index])

    def spread(a):
        return sum(((x[a == c] - x[a == c].mean()) ** 2).to_numpy().sum() for c in np.unique(a))

    rng = np.random.default_rng(5)
    random_spreads = [spread(rng.permutation(assign)) for _ in range(20)]
    assert spread(assign) < 0.8 * min(random_spreads)
