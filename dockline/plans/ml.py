"""Learned reports: service areas, next-snapshot forecasts and empty-risk scores.

Features are built with DataFrame operations (previous observations and
running station statistics through ``operators.sequence``) and models come
from Spark MLlib, so training and scoring are distributed like any other job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.functions.geo import haversine_m
from dockline.operators.observations import bikes
from dockline.operators.sequence import day_bucket, with_neighbour, with_running_sums
from dockline.plans.common import written_observations
from dockline.plans.geo import current_positions
from dockline.sources.tables import staged

KEY = "bike_point_id"
TS = "extract_timestamp"


def station_location_clusters(spark: SparkSession, folder: str, k: int = 8,
                              seed: int = 7) -> DataFrame:
    """Partition stations into ``k`` service areas by position with k-means.

    Positions are clustered as points on the unit sphere, so distances are
    not distorted by longitude. Output: each station's cluster, the cluster
    centre as latitude/longitude, and the station's distance to it.
    """
    pos = current_positions(spark, folder)
    p, l = F.radians("lat"), F.radians("lon")
    pts = pos.select(F.col("id").alias(KEY), "lat", "lon",
                     (F.cos(p) * F.cos(l)).alias("x"), (F.cos(p) * F.sin(l)).alias("y"),
                     F.sin(p).alias("z")).cache()
    n = pts.count()
    if n == 0:
        return pts.select(KEY, F.lit(0).alias("cluster"), F.col("lat").alias("center_lat"),
                          F.col("lon").alias("center_lon"), F.lit(0.0).alias("distance_m"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=["x", "y", "z"], outputCol="features"),
        KMeans(k=min(k, n), seed=seed, featuresCol="features", predictionCol="cluster"),
    ]).fit(pts)
    centres = [(i, float(c[0]), float(c[1]), float(c[2]))
               for i, c in enumerate(model.stages[-1].clusterCenters())]
    cdf = spark.createDataFrame(centres, "cluster int, cx double, cy double, cz double")
    cdf = cdf.select("cluster",
                     F.degrees(F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("center_lat"),
                     F.degrees(F.atan2("cy", "cx")).alias("center_lon"))
    out = model.transform(pts).select(KEY, "lat", "lon", F.col("cluster").cast("int"))
    out = out.join(F.broadcast(cdf), "cluster")
    return out.select(KEY, "cluster", "center_lat", "center_lon",
                      haversine_m("lat", "lon", "center_lat", "center_lon").alias("distance_m"))


def forecast_features(obs: DataFrame) -> DataFrame:
    """Per observation: its bikes and features known before it was taken.

    Features: previous two bike counts and the time since the previous
    observation, the station's mean of all earlier counts, its capacity then
    (0 if unknown), hour
    and weekday. Each step reads its input twice, so it starts from the files
    that the one before it wrote.
    """
    o = obs.withColumn("bikes", bikes()).select(KEY, TS, "bikes", "nb_docks")
    seq = staged(with_neighbour(o, KEY, [TS], [TS, "bikes", "nb_docks"], bucket=day_bucket(F.col(TS))), "previous")
    seq = staged(with_neighbour(seq, KEY, [TS], ["prev_bikes"], bucket=day_bucket(F.col(TS)),
                                prefix="p2_"), "previous-two")
    known = F.col("bikes").isNotNull()
    seq = with_running_sums(seq, KEY, [TS], {"_sum": F.when(known, F.col("bikes")).otherwise(0),
                                             "_cnt": F.when(known, 1).otherwise(0)},
                            bucket=day_bucket(F.col(TS)))
    before_sum = F.col("_sum") - F.coalesce(F.col("bikes"), F.lit(0))
    before_cnt = F.col("_cnt") - F.when(known, 1).otherwise(0)
    return seq.select(
        KEY, TS, "bikes", "prev_exists", "prev_bikes",
        F.coalesce(F.col("p2_prev_bikes"), F.col("prev_bikes")).cast("double").alias("prev2_bikes"),
        (F.timestamp_diff("MINUTE", F.col(f"prev_{TS}"), F.col(TS))).cast("double").alias("gap_min"),
        F.when(before_cnt > 0, before_sum / before_cnt).otherwise(F.col("prev_bikes")).alias("hist_mean"),
        F.coalesce(F.col("prev_nb_docks"), F.lit(0)).cast("double").alias("docks"),
        F.hour(TS).cast("double").alias("hour"),
        F.weekday(TS).cast("double").alias("dow"),
    )


_FEATURES = ["prev_bikes_d", "prev2_bikes", "gap_min", "hist_mean", "docks", "hour", "dow",
             "rev"]


def _mae(df: DataFrame, pred: str) -> float:
    return df.agg(F.avg(F.abs(F.col(pred) - F.col("bikes")))).first()[0] or 0.0


def availability_forecast(spark: SparkSession, folder: str,
                          split: str = "2024-03-10 00:00:00", seed: int = 7) -> DataFrame:
    """Predict each station's bikes at its next snapshot.

    A gradient-boosted model (absolute loss) learns the change from the
    previous count. Its correction is shrunk by a factor chosen on the last
    part of the training period, where 0 means the previous count itself;
    so the forecast falls back to the last value unless learning helps.
    """
    feats = forecast_features(written_observations(spark, folder))
    feats = feats.where(F.col("prev_exists") & F.col("bikes").isNotNull()
                        & F.col("prev_bikes").isNotNull())
    feats = feats.withColumn("prev_bikes_d", F.col("prev_bikes").cast("double")).withColumn(
        "rev", F.col("hist_mean") - F.col("prev_bikes")).withColumn(
        "label", (F.col("bikes") - F.col("prev_bikes")).cast("double")).fillna(
        0.0, subset=["gap_min", "hist_mean", "docks", "rev"])
    feats = staged(feats, "features")
    cut = F.lit(split).cast("timestamp_ntz")
    train = feats.where(F.col(TS) < cut).cache()
    test = feats.where(F.col(TS) >= cut)
    bounds = train.agg(F.min(TS), F.max(TS)).first()
    asm = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    gbt = GBTRegressor(lossType="absolute", maxIter=30, maxDepth=4, seed=seed,
                       featuresCol="features", labelCol="label")
    alpha = 0.0
    if bounds[0] is not None:
        val_cut = bounds[0] + (bounds[1] - bounds[0]) * 0.8
        fit_part = train.where(F.col(TS) < F.lit(val_cut))
        val_part = train.where(F.col(TS) >= F.lit(val_cut))
        if fit_part.limit(1).count() and val_part.limit(1).count():
            model = Pipeline(stages=[asm, gbt]).fit(fit_part)
            scored = model.transform(val_part).cache()
            best = _mae(scored.withColumn("p", F.col("prev_bikes")), "p")
            for a in (0.25, 0.5, 0.75, 1.0):
                m = _mae(scored.withColumn("p", F.col("prev_bikes") + a * F.col("prediction")), "p")
                if m < best - 1e-9:
                    best, alpha = m, a
    if alpha > 0:
        model = Pipeline(stages=[asm, gbt]).fit(train)
        out = model.transform(test).withColumn(
            "predicted", F.col("prev_bikes") + F.lit(alpha) * F.col("prediction"))
    else:
        out = test.withColumn("predicted", F.col("prev_bikes").cast("double"))
    return out.select(KEY, TS, F.col("predicted").cast("double").alias("predicted"),
                      F.col("bikes").alias("actual"))


def empty_risk_classifier(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """Score each station's risk of having no bike at its next snapshot.

    A logistic regression learns, from every observation followed by
    another, whether the next one was empty; each station is then scored at
    its latest observation. Output: the station, the time scored, its bikes
    then, the risk, and the share of its past observations that were empty.
    """
    obs = written_observations(spark, folder)
    feats = staged(forecast_features(obs).where(F.col("bikes").isNotNull()), "features")
    data = with_neighbour(feats, KEY, [TS], ["bikes"], bucket=day_bucket(F.col(TS)), direction="next").withColumn(
        "empty_now", (F.col("bikes") == 0).cast("double")).withColumn(
        "bikes_d", F.col("bikes").cast("double")).withColumn(
        "fill", F.when(F.col("docks") > 0, F.col("bikes") / F.col("docks")).otherwise(0.0)
    ).fillna(0.0, subset=["gap_min", "hist_mean", "docks", "prev2_bikes"])
    data = staged(data, "risk-features")
    cols = ["bikes_d", "fill", "empty_now", "hist_mean", "docks", "hour", "dow"]
    asm = VectorAssembler(inputCols=cols, outputCol="features")
    labelled = data.where(F.col("next_exists") & F.col("next_bikes").isNotNull()).withColumn(
        "label", (F.col("next_bikes") == 0).cast("double"))
    model = Pipeline(stages=[asm, LogisticRegression(maxIter=50, regParam=0.01,
                                                     featuresCol="features", labelCol="label")]
                     ).fit(labelled)
    latest = data.where(~F.col("next_exists"))
    scored = model.transform(latest)
    share = obs.withColumn("bikes", bikes()).where(F.col("bikes").isNotNull()).groupBy(KEY).agg(
        F.avg((F.col("bikes") == 0).cast("double")).alias("empty_share"))
    out = scored.select(KEY, TS, "bikes",
                        vector_to_array("probability").getItem(1).alias("risk"))
    return out.join(share, KEY, "left")

