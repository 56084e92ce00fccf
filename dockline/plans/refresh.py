"""Jobs that run the streaming refresh over a folder's raw table.

The raw table is read as a stream; the fact table starts as the existing
fact_history and the dimension as dim_history. Each job works in a fresh
folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline import spec
from dockline.operators.base import build_base, dealt_out
from dockline.operators.sequence import day_bucket, with_running_sum
from dockline.plans.sql_common import APPLIED_CTE, BASE_CTE, LOADS_CTE, with_ctes
from dockline.session import work_dir
from dockline.sources.tables import read_dim_history, read_fact_history, read_raw, table_path
from dockline.streaming.refresh import (
    Silver,
    init_silver,
    read_fact,
    read_or_empty,
    refresh_call,
    run_once,
)

KEY = "bike_point_id"


def _run_stream(spark: SparkSession, folder: str, name: str, **options) -> Silver:
    silver = Silver(work_dir(spark, name))
    init_silver(spark, silver, fact=read_fact_history(spark, folder),
                dimension=read_dim_history(spark, folder))
    run_once(spark, table_path(folder, "station_raw"), silver.root, **options)
    return silver


def raw_to_silver_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table after streaming every raw row through the refresh.

    Each load (distinct ``landed_at``) is its own batch, so a file landing
    after a newer snapshot reaches base and the dimension but not the fact.
    """
    silver = _run_stream(spark, folder, "silver")
    return read_fact(spark, silver).select(*spec.FACT_COLUMNS)


def late_snapshot_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose base rows never reached the fact table, and the mark that
    kept them out."""
    silver = _run_stream(spark, folder, "late")
    skipped = read_or_empty(spark, silver.skipped, "filename string, extract_timestamp timestamp_ntz, "
                            "skipped_rows bigint, mark timestamp_ntz")
    return skipped.groupBy("filename").agg(
        F.max("extract_timestamp").alias("extract_timestamp"),
        F.sum("skipped_rows").alias("skipped_rows"),
        F.max("mark").alias("mark"))


def refresh_procedure_call(spark: SparkSession, folder: str) -> DataFrame:
    """One refresh over all pending raw rows as a single batch, with row counts per step."""
    silver = Silver(work_dir(spark, "procedure"))
    init_silver(spark, silver, fact=read_fact_history(spark, folder), dimension=read_dim_history(spark, folder))
    return refresh_call(spark, table_path(folder, "station_raw"), silver.root, split_loads=False)


def half_landed_cutoff(raw: DataFrame):
    """Scalar column: the least landed_at by which at least half the rows landed.

    Rows are counted per landed_at first, and those counts are summed up a day at a time.
    """
    per = raw.groupBy("landed_at").agg(F.count(F.lit(1)).alias("_n")).withColumn("_all", F.lit(0))
    cum = with_running_sum(per, "_all", ["landed_at"], F.col("_n"), day_bucket(F.col("landed_at")), "_cum")
    total = raw.agg(F.count(F.lit(1))).scalar()
    return cum.where(F.col("_cum") * 2 >= total).agg(F.min("landed_at")).scalar()


def append_base(spark: SparkSession, folder: str, cutoff: str | None = None) -> DataFrame:
    """Base built from rows landed by ``cutoff``, then the later rows appended
    as their own batch (twice: the replay adds nothing)."""
    raw = read_raw(spark, folder)
    cut = F.lit(cutoff).cast("timestamp_ntz") if cutoff else half_landed_cutoff(raw)
    path = f"{work_dir(spark, 'append-base')}/base"
    batches = [(0, raw.where(F.col("landed_at") <= cut)),
               (1, raw.where(F.col("landed_at") > cut)),
               (1, raw.where(F.col("landed_at") > cut))]
    for batch_id, rows in batches:
        append_base_batch(rows, path, batch_id)
    return spark.read.parquet(path).select(*spec.BASE_COLUMNS)


def append_base_batch(raw_batch: DataFrame, base_path: str, batch_id: int) -> None:
    """Append ``build_base`` of one batch to the base table at ``base_path``.

    The batch owns partition ``batch_id``; writing it again replaces it, so
    a replayed batch adds no rows.
    """
    (build_base(dealt_out(raw_batch)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(base_path))


RAW_TO_SILVER_STREAM_SQL = with_ctes(LOADS_CTE, """
SELECT bike_point_id, extract_timestamp, nb_empty_docks, nb_e_bikes, nb_standard_bikes
FROM fact_history
UNION ALL
SELECT bike_point_id, extract_timestamp, nb_empty_docks, nb_e_bikes, nb_standard_bikes
FROM lfact WHERE passed""")

LATE_SNAPSHOT_REPORT_SQL = with_ctes(LOADS_CTE, """
SELECT filename, max(extract_timestamp) AS extract_timestamp, count(*) AS skipped_rows,
       max(mark) AS mark
FROM lfact WHERE NOT passed GROUP BY filename""")

REFRESH_PROCEDURE_CALL_SQL = with_ctes(APPLIED_CTE + """,
h AS (SELECT coalesce(max(extract_timestamp), TIMESTAMP '1900-01-01 00:00:00') AS m
      FROM fact_history),
gone AS (SELECT * FROM dd EXCEPT SELECT * FROM applied),
added AS (SELECT * FROM applied EXCEPT SELECT * FROM dd),
closed AS (SELECT * FROM gone g WHERE g.valid_to IS NULL AND EXISTS (
  SELECT 1 FROM added a WHERE a.valid_to IS NOT NULL
    AND a.bike_point_id IS NOT DISTINCT FROM g.bike_point_id AND a.lat IS NOT DISTINCT FROM g.lat
    AND a.lon IS NOT DISTINCT FROM g.lon AND a.common_name IS NOT DISTINCT FROM g.common_name
    AND a.nb_docks IS NOT DISTINCT FROM g.nb_docks AND a.installed IS NOT DISTINCT FROM g.installed
    AND a.locked IS NOT DISTINCT FROM g.locked AND a.install_date IS NOT DISTINCT FROM g.install_date
    AND a.removal_date IS NOT DISTINCT FROM g.removal_date
    AND a.valid_from IS NOT DISTINCT FROM g.valid_from))""", """
SELECT 'base_rows' AS step, (SELECT count(*) FROM base) AS rows
UNION ALL SELECT 'fact_rows', (SELECT count(*) FROM base WHERE extract_timestamp > (SELECT m FROM h))
UNION ALL SELECT 'fact_skipped', (SELECT count(*) FROM base
                                  WHERE NOT coalesce(extract_timestamp > (SELECT m FROM h), false))
UNION ALL SELECT 'dim_closed', (SELECT count(*) FROM closed)
UNION ALL SELECT 'dim_opened', (SELECT count(*) FROM added) - (SELECT count(*) FROM closed)""")

APPEND_BASE_SQL = with_ctes(BASE_CTE.replace("FROM station_raw", """FROM station_raw
  WHERE landed_at <= (SELECT min(landed_at) FROM (
          SELECT landed_at, sum(count(*)) OVER (ORDER BY landed_at) AS c,
                 sum(count(*)) OVER () AS t FROM station_raw GROUP BY landed_at) WHERE c * 2 >= t)""")
    + """,
""" + BASE_CTE.replace("docs AS", "docs2 AS").replace("FROM docs d", "FROM docs2 d").replace(
        "entries AS", "entries2 AS").replace("FROM entries", "FROM entries2").replace(
        "props AS", "props2 AS").replace("FROM props", "FROM props2").replace(
        "pivoted AS", "pivoted2 AS").replace("FROM pivoted", "FROM pivoted2").replace(
        "base AS", "base2 AS").replace("FROM station_raw", """FROM station_raw
  WHERE landed_at > (SELECT min(landed_at) FROM (
          SELECT landed_at, sum(count(*)) OVER (ORDER BY landed_at) AS c,
                 sum(count(*)) OVER () AS t FROM station_raw GROUP BY landed_at) WHERE c * 2 >= t)"""),
    "SELECT * FROM base UNION ALL SELECT * FROM base2")
