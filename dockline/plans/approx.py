"""Approximate and streaming-friendly summaries for very large feeds.

All of them are single aggregations whose partial results merge map-side:
HyperLogLog++ for distinct counts, a quantile summary for percentiles, and
per-station counts for the heaviest stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.functions.parsing import snapshot_time
from dockline.operators.base import parse_document
from dockline.operators.observations import bikes
from dockline.plans.common import observations_of
from dockline.sources.tables import read_raw

KEY = "bike_point_id"
QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_distinct_stations_per_day(spark: SparkSession, folder: str,
                                     rsd: float = 0.01) -> DataFrame:
    """Estimated distinct station ids reporting each day (HyperLogLog++)."""
    raw = read_raw(spark, folder)
    ids = raw.select(parse_document(F.col("json")).getField("id").alias("id"),
                     F.to_date(snapshot_time(F.col("filename"))).alias("day"))
    return ids.where(F.col("id").isNotNull()).groupBy("day").agg(
        F.approx_count_distinct("id", rsd).alias("stations_approx"))


def approx_bike_quantiles(spark: SparkSession, folder: str,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate network-wide quantiles of bikes per observation."""
    obs = observations_of(spark, folder).select(bikes().alias("bikes")).where(
        F.col("bikes").isNotNull())
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    vals = obs.agg(F.percentile_approx("bikes", qs, accuracy).alias("v"))
    return vals.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))).alias("z")) \
        .select(F.col("z.q").cast("double").alias("q"), F.col("z.value").cast("bigint").alias("value"))


def heavy_hitter_stations(spark: SparkSession, folder: str,
                          share: float = 0.05) -> DataFrame:
    """Stations producing more than ``share`` of all raw documents.

    Counts are combined map-side per partition before the shuffle, so a hot
    station costs one row per partition; the result is exact.
    """
    raw = read_raw(spark, folder)
    ids = raw.select(parse_document(F.col("json")).getField("id").alias(KEY)).where(
        F.col(KEY).isNotNull())
    counts = ids.groupBy(KEY).agg(F.count(F.lit(1)).alias("docs_approx"))
    total = counts.agg(F.sum("docs_approx")).scalar()
    return counts.where(F.col("docs_approx") > total * F.lit(share))


HEAVY_HITTER_STATIONS_SQL = """
WITH c AS (SELECT json_extract_string(json, '$.id') AS bike_point_id, count(*) AS docs_approx
           FROM station_raw WHERE json_extract_string(json, '$.id') IS NOT NULL GROUP BY 1)
SELECT * FROM c WHERE docs_approx > 0.05 * (SELECT sum(docs_approx) FROM c)"""
