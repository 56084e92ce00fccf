"""Observations: one row per station and snapshot.

A snapshot can carry a station in several base rows: properties with
different modification times split a document into sparse rows, and a
station can be listed twice or loaded twice. Collapsing keeps, per
``(bike_point_id, extract_timestamp)``, the greatest non-NULL value of every
column, so that gaps in sparse rows never look like changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline import spec

VALUE_COLUMNS = tuple(c for c in spec.BASE_COLUMNS
                      if c not in ("bike_point_id", "extract_timestamp"))


def collapse_observations(base: DataFrame) -> DataFrame:
    """Base rows with a station id, one row per station and snapshot.

    Adds ``ord = coalesce(modified, extract_timestamp)``, the time by which a
    station's observations are ordered (ties broken by extract_timestamp).
    Rows with a NULL id are left out; ``null_key_rows`` counts them.
    """
    # A filter on the id itself would move down to the raw documents and parse each once more.
    obs = (base.groupBy("bike_point_id", "extract_timestamp")
           .agg(*[F.max(c).alias(c) for c in VALUE_COLUMNS], F.count("bike_point_id").alias("_ids"))
           .where(F.col("_ids") > 0))
    return obs.select(*spec.BASE_COLUMNS).withColumn(
        "ord", F.coalesce(F.col("modified"), F.col("extract_timestamp")))


def null_key_rows(base: DataFrame) -> DataFrame:
    """One-row count of base rows left out of observations for a NULL id."""
    return base.where(F.col("bike_point_id").isNull()).agg(
        F.count(F.lit(1)).alias("null_key_rows"))


def bikes() -> Column:
    """Available bikes: standard plus e-bikes, NULL if either is NULL."""
    return F.col("nb_standard_bikes") + F.col("nb_e_bikes")
