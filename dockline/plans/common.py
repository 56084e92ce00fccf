"""Shared inputs of the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockline.operators.base import (
    build_base,
    cast_base,
    dealt_out,
    flatten_properties,
    pivot_properties,
    project_station,
)
from dockline.operators.observations import collapse_observations
from dockline.operators.scd2 import scd2_rebuild
from dockline.sources.tables import read_raw


def base_of(spark: SparkSession, folder: str) -> DataFrame:
    """The base table built from the folder's raw table."""
    return build_base(dealt_out(read_raw(spark, folder)))


def stations_of(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed raw documents with their file's name, written once for jobs that use them repeatedly."""
    return publish(spark, project_station(read_raw(spark, folder), keep=("filename",)), "stations")


def base_from(stations: DataFrame) -> DataFrame:
    """The base table built from parsed documents."""
    return cast_base(pivot_properties(flatten_properties(stations)))


def observations_of(spark: SparkSession, folder: str) -> DataFrame:
    """Observations (one per station and snapshot) of the folder's feed."""
    return collapse_observations(base_of(spark, folder))


def written_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's observations, written once for jobs that use them repeatedly."""
    return publish(spark, observations_of(spark, folder), "observations")


def dimension_of(spark: SparkSession, folder: str) -> DataFrame:
    """The type-2 dimension rebuilt from all of the folder's observations."""
    return scd2_rebuild(observations_of(spark, folder))


def publish(spark: SparkSession, df: DataFrame, name: str,
            metrics: DataFrame | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` in a new work folder and return it read back.

    ``metrics`` (a small DataFrame of counts) is stored beside the table as
    ``_metrics``, for example the rows an incremental load skipped.
    """
    from dockline.operators.tables import replace
    from dockline.session import work_dir
    root = work_dir(spark, name)
    replace(df, f"{root}/{name}")
    if metrics is not None:
        replace(metrics, f"{root}/_metrics")
    return spark.read.schema(df.schema).parquet(f"{root}/{name}")
