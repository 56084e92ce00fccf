"""Streaming summaries of the raw table.

* ``start_network_totals``: per-snapshot network totals kept current by a
  per-batch merge into a day-partitioned state table (late rows update
  their own snapshot; nothing is dropped for lateness).
* ``start_dedup``: drops raw rows repeating a document already ingested
  from the same file, with a keyed state table whose entries stop counting
  after a retention period of landing time.
* ``start_late_file_alerts``: flags files whose snapshot label is older
  than one already received.
* ``start_windowed_availability``: hourly event-time windows of mean bikes
  per station, with a watermark that drops very late rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


from dockline.functions.parsing import snapshot_time, strict_cast
from dockline.operators.base import (
    PIVOT_GROUP,
    dealt_out,
    flatten_properties,
    parse_document,
    pivot_properties,
    project_station,
    property_bag,
)
from dockline.streaming.refresh import _exists, raw_stream, read_or_empty

KEY = "bike_point_id"
TS = "extract_timestamp"


def _start(df: DataFrame, handle, checkpoint: str, available_now: bool,
           interval: str) -> StreamingQuery:
    w = df.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def _write_days(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


# -- network totals -------------------------------------------------------

COUNTERS = ("nb_standard_bikes", "nb_e_bikes", "nb_empty_docks")
STATE_DDL = ("bike_point_id string, lat double, lon double, common_name string, "
             "extract_timestamp timestamp_ntz, modified timestamp_ntz, nb_standard_bikes string, "
             "nb_e_bikes string, nb_empty_docks string, day date")


def merge_totals_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Add one batch of raw rows to the counter state and total its days again.

    The state has the grain of the base table and keeps the counters as text,
    where the greatest string wins, as when all rows are loaded at once. Each
    batch only writes its own part of the state, and totals come from the state
    alone, so a batch that is replayed after a crash loses and changes nothing.
    """
    state_path, totals_path = f"{root}/observations", f"{root}/totals"
    part = pivot_properties(flatten_properties(project_station(dealt_out(batch)))).select(
        *PIVOT_GROUP, *COUNTERS, F.to_date(TS).alias("day"), F.lit(batch_id).cast("bigint").alias("batch_id"))
    (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(state_path))
    state = spark.read.schema(STATE_DDL + ", batch_id bigint").parquet(state_path)
    days = state.where(F.col("batch_id") == batch_id).select("day").distinct()
    merged = state.join(days, "day", "left_semi").groupBy(*PIVOT_GROUP, "day").agg(*(F.max(c).alias(c) for c in COUNTERS))
    seen = merged.groupBy(KEY, TS, "day").agg(*(F.max(strict_cast(F.col(c), "bigint", c)).alias(c) for c in COUNTERS))
    keyed = F.col(KEY).isNotNull()
    totals = seen.groupBy(TS, "day").agg(
        F.count(KEY).alias("stations"),
        F.coalesce(F.sum(F.when(keyed, F.col("nb_standard_bikes"))), F.lit(0)).alias("standard_bikes"),
        F.coalesce(F.sum(F.when(keyed, F.col("nb_e_bikes"))), F.lit(0)).alias("e_bikes"),
        F.coalesce(F.sum(F.when(keyed, F.col("nb_empty_docks"))), F.lit(0)).alias("empty_docks"))
    _write_days(totals, totals_path)


def start_network_totals(spark: SparkSession, raw_path: str, root: str,
                         available_now: bool = True, interval: str = "1 minute",
                         max_files: int | None = None) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_totals_batch(batch.sparkSession, root, batch, batch_id)
    return _start(raw_stream(spark, raw_path, max_files), handle,
                  f"{root}/_checkpoints/totals", available_now, interval)


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    return read_or_empty(spark, f"{root}/totals", (
        "extract_timestamp timestamp_ntz, stations bigint, standard_bikes bigint, "
        "e_bikes bigint, empty_docks bigint")).select(
        TS, "stations", "standard_bikes", "e_bikes", "empty_docks")


# -- de-duplication -------------------------------------------------------

def dedup_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int,
                retention: str = "30 days") -> None:
    """Keep the first arrival of each (filename, json) pair in one batch.

    Copies are reduced to their first arrival per key with a map-side
    combined aggregate, so a document repeated many times costs one row per
    partition. Keys already seen in earlier batches are dropped with an
    anti-join against the keyed state table; state older than ``retention``
    (by landing time, behind the newest arrival so far) is ignored, which
    bounds it. Output and state are written per batch partition, so a
    replayed batch writes the same rows again.
    """
    out_path, state_path = f"{root}/out", f"{root}/_state"
    keyed = batch.select("filename", "json", "landed_at",
                         F.sha2(F.col("json"), 256).alias("_key"))
    firsts = keyed.groupBy("filename", "_key").agg(
        F.min_by(F.struct("json", "landed_at"), F.col("landed_at")).alias("_f"))
    firsts = firsts.select("filename", "_key", "_f.json", "_f.landed_at")
    state_ddl = "filename string, _key string, landed_at timestamp_ntz, batch_id bigint"
    state = read_or_empty(spark, state_path, state_ddl).where(F.col("batch_id") < batch_id)
    horizon = state.agg(F.max("landed_at")).scalar() - F.expr(f"INTERVAL {retention}")
    live = state.where(F.col("landed_at") >= horizon).select("filename", "_key")
    new = firsts.join(live, ["filename", "_key"], "left_anti").persist()
    tag = F.lit(batch_id).cast("bigint").alias("batch_id")
    for df, path in ((new.select("filename", "json", "landed_at", tag), out_path),
                     (new.select("filename", "_key", "landed_at", tag), state_path)):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))
    new.unpersist()


def start_dedup(spark: SparkSession, raw_path: str, root: str, retention: str = "30 days",
                available_now: bool = True, interval: str = "1 minute",
                max_files: int | None = None) -> StreamingQuery:
    """Stream the raw table, keeping the first arrival of each (filename, json)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        dedup_batch(batch.sparkSession, root, batch, batch_id, retention)
    return _start(raw_stream(spark, raw_path, max_files), handle,
                  f"{root}/_checkpoints/dedup", available_now, interval)


def read_dedup(spark: SparkSession, root: str) -> DataFrame:
    return read_or_empty(spark, f"{root}/out", "filename string, json string, "
                         "landed_at timestamp_ntz").select("filename", "json", "landed_at")


# -- late file alerts ------------------------------------------------------

def late_files_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Flag files of one batch whose label is older than any label received
    in an earlier load. Each load (distinct landed_at) counts on its own;
    state (newest label so far, files seen) comes from earlier batches."""
    log_path, seen_path, alerts_path = f"{root}/_log", f"{root}/_seen", f"{root}/alerts"
    rows = batch.select("filename", "landed_at",
                        snapshot_time(F.col("filename")).alias("snapshot_time"))
    prior = None
    if _exists(spark, log_path):
        prior = spark.read.parquet(log_path).where(F.col("batch_id") < batch_id).agg(
            F.max("max_label")).scalar()
    loads = rows.groupBy("landed_at").agg(F.max("snapshot_time").alias("_m"))
    w = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    earlier = loads.select("landed_at", F.max("_m").over(w).alias("_e"))
    if prior is not None:
        earlier = earlier.withColumn("_e", F.greatest(F.col("_e"), prior))
    files = rows.groupBy("filename").agg(F.min("landed_at").alias("landed_at"),
                                         F.max("snapshot_time").alias("snapshot_time"))
    if _exists(spark, seen_path):
        seen = spark.read.parquet(seen_path).where(F.col("batch_id") < batch_id)
        files = files.join(seen.select("filename"), "filename", "left_anti")
    files = files.persist()
    alerts = files.join(earlier, "landed_at").where(F.col("snapshot_time") < F.col("_e")).select(
        "filename", "snapshot_time", "landed_at",
        F.timestamp_diff("SECOND", F.col("snapshot_time"), F.col("_e")).alias("lag_seconds"))
    tag = F.lit(batch_id).cast("bigint").alias("batch_id")
    for df, path in ((alerts.select("*", tag), alerts_path),
                     (files.select("filename", tag), seen_path)):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))
    newest = rows.agg(F.max("snapshot_time").alias("m")).select(
        (F.greatest(F.col("m"), prior) if prior is not None else F.col("m")).alias("max_label"), tag)
    newest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "batch_id").parquet(log_path)
    files.unpersist()


def start_late_file_alerts(spark: SparkSession, raw_path: str, root: str,
                           available_now: bool = True, interval: str = "1 minute",
                           max_files: int | None = None) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        late_files_batch(batch.sparkSession, root, batch, batch_id)
    return _start(raw_stream(spark, raw_path, max_files), handle,
                  f"{root}/_checkpoints/alerts", available_now, interval)


# -- windowed availability -------------------------------------------------

def document_value(bag: Column, key: str) -> Column:
    """The greatest value string of ``key`` in one document's property bag."""
    vals = F.transform(F.filter(bag, lambda e: e.getField("key") == key),
                       lambda e: e.getField("value"))
    return F.array_max(vals)


def start_windowed_availability(spark: SparkSession, raw_path: str, out_path: str,
                                checkpoint: str, window: str = "1 hour",
                                lateness: str = "6 hours", available_now: bool = True,
                                interval: str = "1 minute",
                                max_files: int | None = None) -> StreamingQuery:
    """Hourly event-time windows of mean bikes per station.

    Each document gives its bikes (standard plus e-bikes) at its snapshot
    time; rows arriving more than ``lateness`` behind the newest snapshot
    seen are dropped, and a window is written once the watermark passes it.
    """
    doc = parse_document(F.col("json"))
    bag = property_bag(F.col("json"), doc)
    bikes = (document_value(bag, "NbStandardBikes").try_cast("bigint")
             + document_value(bag, "NbEBikes").try_cast("bigint"))
    docs = raw_stream(spark, raw_path, max_files).select(
        doc.getField("id").alias(KEY),
        snapshot_time(F.col("filename")).cast("timestamp").alias("event"),
        bikes.alias("bikes"))
    agg = (docs.where(F.col(KEY).isNotNull()).withWatermark("event", lateness)
           .groupBy(F.window("event", window), KEY)
           .agg(F.count("bikes").alias("observations"), F.avg("bikes").alias("avg_bikes")))
    out = agg.select(F.col("window.start").cast("timestamp_ntz").alias("window_start"),
                     F.col("window.end").cast("timestamp_ntz").alias("window_end"),
                     KEY, "observations", "avg_bikes")
    w = (out.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start(out_path)



