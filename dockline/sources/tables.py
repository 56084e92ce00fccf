"""Readers for the Parquet tables of the feed.

Each reader takes the folder that holds the tables and selects the columns
by name, so the scan reads only what a job projects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockline import spec
from dockline.session import apply_conf, work_dir


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; pins the session settings the jobs depend on."""
    apply_conf(spark)
    return spark.read.parquet(table_path(folder, name))


def read_raw(spark: SparkSession, folder: str) -> DataFrame:
    """station_raw: one row per station document per loaded file."""
    return read_table(spark, folder, "station_raw").select(
        "json", "filename", "landed_at")


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """feed_files: one row per object written into the landing area."""
    return read_table(spark, folder, "feed_files").select(
        "file_id", "path", "body", "size_bytes", "landed_at")


def read_dim_history(spark: SparkSession, folder: str) -> DataFrame:
    """The station dimension as an earlier system left it."""
    return read_table(spark, folder, "dim_history").select(*spec.DIM_COLUMNS)


def read_dim_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """The station dimension of a still older system, in the same columns."""
    return read_table(spark, folder, "dim_legacy").select(*spec.DIM_COLUMNS)


def read_fact_history(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot fact table as an earlier system left it."""
    return read_table(spark, folder, "fact_history").select(*spec.FACT_COLUMNS)


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "events")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the session's shared work area and read it back.

    What follows starts from files: its plan stays short, and a lost executor
    does not repeat the steps before.
    """
    path = f"{work_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
