"""Landing folder to raw table, as a checkpointed file stream.

The file source's log records every path it has read, so each file is
loaded once: a restart resumes where it stopped, and a file rewritten
under a name already read is ignored. Run with ``availableNow`` for a
one-off bulk load or with a processing-time trigger to keep ingesting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockline.sources.landing import FEED_GLOB, explode_documents, raw_rows, read_bodies, read_paths


def landing_stream(spark: SparkSession, landing: str, glob: str = FEED_GLOB,
                   clean_source: str | None = None,
                   max_files: int | None = None) -> DataFrame:
    """Streaming raw rows (``json``, ``filename``, ``landed_at``) from a landing folder."""
    files = read_bodies(spark, landing, glob=glob, streaming=True,
                        clean_source=clean_source, max_files=max_files)
    return raw_rows(explode_documents(files))


def start_ingest(spark: SparkSession, landing: str, raw_path: str, checkpoint: str,
                 available_now: bool = True, interval: str = "1 minute",
                 **options) -> StreamingQuery:
    """Start appending landed documents to the raw table at ``raw_path``."""
    writer = (landing_stream(spark, landing, **options).writeStream
              .format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=interval))
    return writer.start(raw_path)


def bulk_load(spark: SparkSession, landing: str, raw_path: str, checkpoint: str,
              **options) -> None:
    """Load every file not loaded before, then stop."""
    q = start_ingest(spark, landing, raw_path, checkpoint, available_now=True, **options)
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def read_raw_table(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw table the stream wrote (committed files only)."""
    return spark.read.schema("json string, filename string, landed_at timestamp_ntz").parquet(raw_path)


def start_inbox(spark: SparkSession, inbox: str, log_path: str, checkpoint: str,
                cleanup: bool = False, glob: str = FEED_GLOB) -> StreamingQuery:
    """Take files matching ``glob`` from an inbox as a stream.

    Each taken file is recorded once in the log at ``log_path`` with its
    modification time. A file of no bytes gives no record: Spark's file
    sources consume such files without reading them. With ``cleanup`` the file source removes each file
    after the batch that read it commits; other objects are never touched.
    """
    taken = read_paths(spark, inbox, glob=glob, clean_source="delete" if cleanup else None)

    def record(batch: DataFrame, batch_id: int) -> None:
        (batch.select("filename", "file_modified", F.lit(batch_id).alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(log_path))

    return (taken.writeStream.foreachBatch(record).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
