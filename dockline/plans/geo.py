"""Station geometry: neighbours, proximity clusters and grid density.

Positions come from each station's open dimension row. Neighbour searches
use the exact grid join of ``operators.spatial``; no job compares all pairs
of stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.operators.observations import bikes, collapse_observations
from dockline.operators.spatial import connected_components, k_nearest, pairs_within
from dockline.plans.analytics import latest_full_snapshot
from dockline.plans.common import base_from, dimension_of, stations_of
from dockline.plans.sql_common import DIM_CTE, with_ctes
from dockline.session import checkpoint_root
from dockline.sources.tables import staged

KEY = "bike_point_id"

_HAVERSINE_SQL = """(2 * 6371008.8 * asin(sqrt(least(1.0, greatest(0.0,
    pow(sin((radians({b}.lat) - radians({a}.lat)) / 2), 2)
    + cos(radians({a}.lat)) * cos(radians({b}.lat))
      * pow(sin((radians({b}.lon) - radians({a}.lon)) / 2), 2))))))"""


def current_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's open-row position and capacity, known positions only."""
    dim = dimension_of(spark, folder).where(F.col("valid_to").isNull())
    return dim.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        F.col(KEY).alias("id"), "lat", "lon", "nb_docks")


def nearest_stations(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` nearest other stations of every station, by great-circle distance."""
    checkpoint_root(spark)
    pos = current_positions(spark, folder).cache()
    nn = k_nearest(pos, pos, k=k, exclude_self=True)
    return nn.select(F.col("id").alias(KEY), "rank", "neighbour", "distance_m")


NEAREST_STATIONS_SQL = with_ctes(DIM_CTE + """,
p AS (SELECT bike_point_id AS id, lat, lon FROM dim
      WHERE valid_to IS NULL AND lat IS NOT NULL AND lon IS NOT NULL)""", f"""
SELECT bike_point_id, rank, neighbour, distance_m FROM (
  SELECT a.id AS bike_point_id, b.id AS neighbour, {_HAVERSINE_SQL.format(a='a', b='b')} AS distance_m,
         CAST(row_number() OVER (PARTITION BY a.id ORDER BY
              {_HAVERSINE_SQL.format(a='a', b='b')}, b.id) AS INTEGER) AS rank
  FROM p a JOIN p b ON a.id <> b.id)
WHERE rank <= 3""")


def nearest_bike_for_empty(spark: SparkSession, folder: str) -> DataFrame:
    """For each station empty in the latest full snapshot, the nearest one with a bike."""
    checkpoint_root(spark)
    docs = stations_of(spark, folder)
    latest = latest_full_snapshot(docs)
    obs = collapse_observations(base_from(docs.where(F.col("extract_timestamp") == latest)))
    obs = obs.withColumn("bikes", bikes()).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    obs = obs.select(F.col(KEY).alias("id"), "lat", "lon", "bikes").cache()
    empty = obs.where(F.col("bikes") == 0)
    cands = obs.where(F.col("bikes") > 0)
    nn = k_nearest(empty, cands, k=1, exclude_self=True)
    out = empty.select("id").join(nn, "id", "left").join(
        cands.select(F.col("id").alias("neighbour"), "bikes"), "neighbour", "left")
    return out.select(F.col("id").alias(KEY), F.col("neighbour").alias("nearest"),
                      "distance_m", "bikes")


NEAREST_BIKE_FOR_EMPTY_SQL = with_ctes(DIM_CTE + """,
lf AS (SELECT max(t) AS t FROM (
        SELECT filename, max(extract_timestamp) AS t, count(DISTINCT bike_point_id) AS n
        FROM docs GROUP BY filename) WHERE n > 1),
o AS (SELECT bike_point_id AS id, lat, lon, nb_standard_bikes + nb_e_bikes AS bikes FROM obs
      WHERE extract_timestamp = (SELECT t FROM lf) AND lat IS NOT NULL AND lon IS NOT NULL)""", f"""
SELECT e.id AS bike_point_id, n.neighbour AS nearest, n.distance_m, n.bikes
FROM (SELECT id FROM o WHERE bikes = 0) e
LEFT JOIN (
  SELECT * FROM (
    SELECT a.id, b.id AS neighbour, b.bikes, {_HAVERSINE_SQL.format(a='a', b='b')} AS distance_m,
           row_number() OVER (PARTITION BY a.id ORDER BY {_HAVERSINE_SQL.format(a='a', b='b')}, b.id) AS r
    FROM o a JOIN o b ON a.id <> b.id AND b.bikes > 0 WHERE a.bikes = 0)
  WHERE r = 1) n ON n.id = e.id""")


def station_proximity_components(spark: SparkSession, folder: str,
                                 metres: float = 300.0) -> DataFrame:
    """Clusters of stations linked by chains of neighbours closer than ``metres``."""
    pos = staged(current_positions(spark, folder), "positions")
    edges = pairs_within(pos, metres)
    labels = connected_components(pos.select("id"), edges.select("a", "b"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias(KEY), F.col("label").alias("component"), "size")


def station_grid_density(spark: SparkSession, folder: str) -> DataFrame:
    """Stations and docks per 0.01-degree grid cell, from current positions."""
    pos = current_positions(spark, folder)
    return pos.groupBy(F.floor(F.col("lat") * 100).alias("cell_lat"),
                       F.floor(F.col("lon") * 100).alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("stations"),
        F.coalesce(F.sum("nb_docks"), F.lit(0)).cast("bigint").alias("docks"))


STATION_GRID_DENSITY_SQL = with_ctes(DIM_CTE, """
SELECT CAST(floor(lat * 100) AS BIGINT) AS cell_lat, CAST(floor(lon * 100) AS BIGINT) AS cell_lon,
       count(*) AS stations, coalesce(sum(nb_docks), 0) AS docks
FROM dim WHERE valid_to IS NULL AND lat IS NOT NULL AND lon IS NOT NULL
GROUP BY 1, 2""")


STATION_PROXIMITY_COMPONENTS_SQL = "WITH RECURSIVE" + with_ctes(DIM_CTE + f""",
p AS (SELECT bike_point_id AS id, lat, lon FROM dim
      WHERE valid_to IS NULL AND lat IS NOT NULL AND lon IS NOT NULL),
e AS (SELECT a.id AS x, b.id AS y FROM p a JOIN p b ON a.id <> b.id
      WHERE {_HAVERSINE_SQL.format(a='a', b='b')} < 300),
reach(src, dst) AS (
  SELECT id, id FROM p
  UNION
  SELECT r.src, e.y FROM reach r JOIN e ON r.dst = e.x
)""", """
SELECT src AS bike_point_id, min(dst) AS component, count(*) AS size FROM reach GROUP BY src""")[4:]
