"""Tables that follow their feed files when a file is written again with corrected content.

Raw, base and fact are partitioned by the day of the snapshot, which a file's
name tells. A base row only depends on raw rows of its own snapshot. So a
corrected file means: build the days of its snapshots again, and the dimension
rows of the stations found in those days before or after.

    load_files      the first load: all four tables from files
    reload_files    replace what files of the same names gave before

Running a correction again changes nothing, also after a crash at any point: the
days are built from the files and from raw, and the stations to look at again
are written down before the first change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline import spec
from dockline.functions.parsing import path_snapshot_time
from dockline.operators.base import build_base, build_fact, dealt_out
from dockline.operators.observations import collapse_observations
from dockline.operators.scd2 import scd2_rebuild
from dockline.operators.tables import read_version, write_version
from dockline.sources.landing import body_documents
from dockline.sources.tables import staged
from dockline.streaming.refresh import latest_version

KEY = "bike_point_id"
DAY = "snapshot_day"
_TABLES = {"raw": spec.RAW_DDL, "base": spec.BASE_DDL, "fact": spec.FACT_DDL}


def read_days(spark: SparkSession, root: str, table: str, days: list | None = None) -> DataFrame:
    """The raw, base or fact table under ``root``, or some days of it."""
    rows = spark.read.schema(f"{_TABLES[table]}, {DAY} DATE").parquet(f"{root}/{table}")
    return rows if days is None else rows.where(F.col(DAY).isin(days))


def read_dimension(spark: SparkSession, root: str) -> DataFrame:
    return read_version(spark, f"{root}/dimension")


def _documents(files: DataFrame) -> DataFrame:
    """Raw rows of the files with their day; content that is not valid JSON gives none."""
    return files.select("filename", "landed_at", F.explode(body_documents(F.col("body"))).alias("json")) \
        .select("json", "filename", "landed_at", _day())


def _day():
    return F.to_date(path_snapshot_time(F.col("filename"))).alias(DAY)


def _write_days(rows: DataFrame, root: str, table: str, days: list | None = None) -> None:
    """Replace whole days of a table; ``days`` without a row become empty."""
    path = f"{root}/{table}"
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(path)
    if days:
        kept = {r[0] for r in rows.select(DAY).distinct().collect()}
        nothing = rows.drop(DAY).limit(0).coalesce(1)
        for day in set(days) - kept:
            nothing.write.mode("overwrite").parquet(f"{path}/{DAY}={day}")


def _write_base_and_fact(spark: SparkSession, root: str, days: list | None = None) -> None:
    base = build_base(dealt_out(read_days(spark, root, "raw", days))).withColumn(DAY, F.to_date("extract_timestamp"))
    _write_days(staged(base, "base-days"), root, "base", days)
    base = read_days(spark, root, "base", days)
    _write_days(build_fact(base).withColumn(DAY, F.to_date("extract_timestamp")), root, "fact", days)


def load_files(files: DataFrame, root: str) -> None:
    """Build raw, base, fact and dimension under ``root`` from ``files``.

    ``files`` has ``filename``, ``body`` and ``landed_at``. Files that are not
    valid JSON are ignored.
    """
    spark = files.sparkSession
    _write_days(_documents(files), root, "raw")
    _write_base_and_fact(spark, root)
    write_version(scd2_rebuild(collapse_observations(read_days(spark, root, "base"))), f"{root}/dimension", 0)


def reload_files(files: DataFrame, root: str) -> None:
    """Replace all that files of these names gave before, in all four tables.

    Takes one row a name, as ``load_files`` does. ``[]`` leaves nothing of a
    file; one that is not valid JSON leaves what was there.
    """
    spark = files.sparkSession
    valid = staged(files.where(body_documents(F.col("body")).isNotNull()).select("filename", "body", "landed_at", _day()), "corrections")
    days = [r[0] for r in valid.select(DAY).distinct().collect()]  # as many as the calendar has
    if not days:
        return
    version = latest_version(spark, f"{root}/dimension")

    def note_stations() -> None:
        stations = read_days(spark, root, "base", days).select(KEY).dropna().distinct()
        stations.write.mode("append").parquet(f"{root}/touched/v={version + 1}")

    note_stations()
    others = read_days(spark, root, "raw", days).join(valid.select("filename"), "filename", "left_anti")
    raw = others.select("json", "filename", "landed_at", DAY).unionByName(_documents(valid))
    _write_days(staged(raw, "raw-days"), root, "raw", days)
    _write_base_and_fact(spark, root, days)
    note_stations()

    touched = spark.read.parquet(f"{root}/touched/v={version + 1}").distinct()
    history = read_days(spark, root, "base").join(touched, KEY, "left_semi")
    others = read_version(spark, f"{root}/dimension", version).join(touched, KEY, "left_anti")
    write_version(others.unionByName(scd2_rebuild(collapse_observations(history))), f"{root}/dimension", version + 1)
