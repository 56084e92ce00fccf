"""The newest known state of every station, kept up to date as raw rows arrive.

The state holds the base rows of each station's newest snapshot, with their
properties as text. A batch's rows are combined with it as if all had been
loaded at once, so any split and any order of batches gives the same table, and
a snapshot that lands late changes nothing. Every batch writes a whole new
version; readers take the newest committed one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockline import spec
from dockline.operators.base import PIVOT_GROUP, cast_base, dealt_out, flatten_properties, pivot_properties, project_station
from dockline.operators.observations import collapse_observations
from dockline.streaming.refresh import latest_version, raw_stream

KEY, TS = "bike_point_id", "extract_timestamp"
_VALUES = tuple(name for _, name, _ in spec.PIVOT_KEYS)


def merge_status_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Write version ``batch_id`` of the state from the version before it and a batch of raw rows."""
    rows = pivot_properties(flatten_properties(project_station(dealt_out(batch)))).where(F.col(KEY).isNotNull())
    before = latest_version(spark, f"{root}/status", before=batch_id)
    if before is not None:
        rows = rows.unionByName(spark.read.parquet(f"{root}/status/v={before}"))
    newest = rows.groupBy(KEY).agg(F.max(TS).alias(TS))
    state = rows.join(newest, [KEY, TS], "left_semi").groupBy(*PIVOT_GROUP).agg(*(F.max(c).alias(c) for c in _VALUES))
    state.write.mode("overwrite").parquet(f"{root}/status/v={batch_id}")


def start_status(spark: SparkSession, raw_path: str, root: str, available_now: bool = True,
                 interval: str = "1 minute", max_files: int | None = None) -> StreamingQuery:
    """Keep the station status under ``root`` from the raw table at ``raw_path``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_status_batch(batch.sparkSession, root, batch, batch_id)

    w = raw_stream(spark, raw_path, max_files).writeStream.foreachBatch(handle) \
        .option("checkpointLocation", f"{root}/_checkpoints/status")
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)).start()


def read_status(spark: SparkSession, root: str) -> DataFrame:
    """One row per station: its newest observation."""
    state = spark.read.parquet(f"{root}/status/v={latest_version(spark, f'{root}/status')}")
    return collapse_observations(cast_base(state)).select(
        KEY, F.col(TS).alias("observed_at"), "common_name", "lat", "lon", "installed", "locked",
        "nb_docks", "nb_standard_bikes", "nb_e_bikes", "nb_empty_docks")
