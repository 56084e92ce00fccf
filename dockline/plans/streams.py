"""Jobs that run the streaming summaries over a folder's raw table.

Each job streams the raw table through its query until nothing is pending
(``availableNow``) in a fresh folder under the checkpoint root, and returns
the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockline.plans.sql_common import BASE_CTE, OBS_CTE, with_ctes
from dockline.session import work_dir
from dockline.sources.tables import table_path
from dockline.streaming import aggregates as agg
from dockline.streaming import status
from dockline.streaming.refresh import read_or_empty


def _await(q) -> None:
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def stream_network_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Network totals of bikes, e-bikes and empty docks per snapshot."""
    root = work_dir(spark, "totals")
    _await(agg.start_network_totals(spark, table_path(folder, "station_raw"), root))
    return agg.read_totals(spark, root)


STREAM_NETWORK_TOTALS_SQL = with_ctes(BASE_CTE + """,
o AS (SELECT bike_point_id, extract_timestamp, max(nb_standard_bikes) AS s,
             max(nb_e_bikes) AS e, max(nb_empty_docks) AS d
      FROM base GROUP BY 1, 2)""", """
SELECT extract_timestamp, count(bike_point_id) AS stations,
       coalesce(sum(s) FILTER (WHERE bike_point_id IS NOT NULL), 0) AS standard_bikes,
       coalesce(sum(e) FILTER (WHERE bike_point_id IS NOT NULL), 0) AS e_bikes,
       coalesce(sum(d) FILTER (WHERE bike_point_id IS NOT NULL), 0) AS empty_docks
FROM o GROUP BY 1""")


def stream_dedup_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows without repeats of a document already ingested from the same file."""
    root = work_dir(spark, "dedup")
    _await(agg.start_dedup(spark, table_path(folder, "station_raw"), root))
    return agg.read_dedup(spark, root)


STREAM_DEDUP_RAW_SQL = """
SELECT filename, json, min(landed_at) AS landed_at FROM station_raw GROUP BY filename, json"""


def stream_late_file_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose snapshot label is older than one received before them."""
    root = work_dir(spark, "late-files")
    _await(agg.start_late_file_alerts(spark, table_path(folder, "station_raw"), root))
    alerts = read_or_empty(spark, f"{root}/alerts", "filename string, snapshot_time timestamp_ntz, "
                           "landed_at timestamp_ntz, lag_seconds bigint")
    return alerts.select("filename", "snapshot_time", "landed_at", "lag_seconds")


STREAM_LATE_FILE_ALERTS_SQL = """
WITH r AS (SELECT filename, landed_at,
                  strptime(replace(filename, '.json', ''), '%Y-%m-%d_%H-%M-%S') AS t
           FROM station_raw),
f AS (SELECT filename, min(landed_at) AS landed_at, max(t) AS t FROM r GROUP BY filename),
e AS (SELECT f.*, (SELECT max(t) FROM r WHERE r.landed_at < f.landed_at) AS m FROM f)
SELECT filename, t AS snapshot_time, landed_at,
       CAST((epoch_us(m) - epoch_us(t)) // 1000000 AS BIGINT) AS lag_seconds
FROM e WHERE t < m"""


def stream_windowed_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly windows of mean bikes per station, closed by the watermark."""
    root = work_dir(spark, "windows")
    _await(agg.start_windowed_availability(spark, table_path(folder, "station_raw"),
                                           f"{root}/out", f"{root}/_checkpoints/windows"))
    return read_or_empty(spark, f"{root}/out", "window_start timestamp_ntz, window_end timestamp_ntz, "
                         "bike_point_id string, observations bigint, avg_bikes double")


def live_station_status(spark: SparkSession, folder: str) -> DataFrame:
    """The newest known availability of every station after streaming all raw rows."""
    root = work_dir(spark, "status")
    _await(status.start_status(spark, table_path(folder, "station_raw"), root))
    return status.read_status(spark, root)


LIVE_STATION_STATUS_SQL = with_ctes(OBS_CTE, """
SELECT bike_point_id, extract_timestamp AS observed_at, common_name, lat, lon, installed, locked,
       nb_docks, nb_standard_bikes, nb_e_bikes, nb_empty_docks
FROM obs QUALIFY row_number() OVER (PARTITION BY bike_point_id ORDER BY extract_timestamp DESC) = 1""")
