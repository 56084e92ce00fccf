"""Raw rows to base, fact and dimension, one micro-batch at a time.

``start_refresh`` reads the raw table as a stream and hands each micro-batch
to ``refresh_batch`` through ``foreachBatch``. A batch runs, in order:

1. **base**: ``build_base`` over the batch, each load (distinct
   ``landed_at``) pivoted on its own; written to partition ``batch_id=N``.
2. **fact**: base rows strictly newer than the mark, the newest snapshot in
   the fact table before that load; written to partition ``batch_id=N``. The
   batch's rows are first counted by load, file and snapshot (``snapshots/v=N``);
   marks, skipped rows and the log come from these counts.
   Marks come from earlier batches' log entries (and, within a batch, from
   earlier loads), never from this batch's own output, so a replay selects
   the same rows.
3. **dimension**: the previous complete version with the batch's
   observations merged (``scd2_apply``), written as version ``v=N``.
   Stations whose new observations are not all later than anything seen
   before are rebuilt from the initial dimension and all of base.
4. **log**: row counts of every load, written to ``_log/batch_id=N``. Changes to
   the dimension are counted once a batch, in the row of its last load.

Every write replaces only what batch ``N`` owns (dynamic partition
overwrite, or a version folder of its own), so a batch replayed after a
crash leaves the same tables as a clean run. Streaming checkpoints and all
tables live under one root and are reset together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockline import spec
from dockline.operators.incremental import FLOOR
from dockline.operators.observations import collapse_observations
from dockline.operators.scd2 import current_rows, scd2_apply
from dockline.operators.sequence import with_earlier_max

KEY = "bike_point_id"
TS = "extract_timestamp"
INITIAL = -1
# A task of the refresh sorts what it reads from a shuffle, which takes up to ten times the compressed size.
SHUFFLE_PART = "8m"


class Silver:
    """Paths of the tables the refresh maintains under one root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.base = f"{self.root}/base"
        self.fact = f"{self.root}/fact"
        self.dimension = f"{self.root}/dimension"
        self.seen = f"{self.root}/seen"
        self.snapshots = f"{self.root}/snapshots"
        self.log = f"{self.root}/_log"
        self.skipped = f"{self.root}/_skipped"
        self.checkpoint = f"{self.root}/_checkpoints/refresh"

    def version(self, kind: str, n: int) -> str:
        return f"{getattr(self, kind)}/v={n}"


# -- storage helpers ------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, folder: str) -> list[int]:
    """Versions under ``folder`` whose write committed (``_SUCCESS`` present)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    vs = [v for v in committed_versions(spark, folder) if before is None or v < before]
    return vs[-1] if vs else None


def _write_partition(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def read_base(spark: SparkSession, silver: Silver, upto: int | None = None) -> DataFrame:
    df = read_or_empty(spark, silver.base, spec.BASE_DDL + ", landed_at TIMESTAMP_NTZ, "
                                           "filename STRING, batch_id BIGINT")
    return df if upto is None else df.where(F.col("batch_id") <= upto)


def read_fact(spark: SparkSession, silver: Silver) -> DataFrame:
    return read_or_empty(spark, silver.fact, spec.FACT_DDL + ", batch_id BIGINT")


def read_dimension(spark: SparkSession, silver: Silver, version: int | None = None) -> DataFrame:
    v = version if version is not None else latest_version(spark, silver.dimension)
    return spark.read.schema(spec.DIM_DDL).parquet(silver.version("dimension", v))


def read_seen(spark: SparkSession, silver: Silver, version: int) -> DataFrame:
    """The newest times seen for each station up to a batch, and whether it was late in that batch."""
    ddl = f"{KEY} STRING, last_ord TIMESTAMP_NTZ, last_ts TIMESTAMP_NTZ, late BOOLEAN"
    return spark.read.schema(ddl).parquet(silver.version("seen", version))


def read_snapshots(spark: SparkSession, silver: Silver, version: int) -> DataFrame:
    """How many base rows each load, file and snapshot of a batch gave, and how many of them lack a station."""
    ddl = f"landed_at TIMESTAMP_NTZ, filename STRING, {TS} TIMESTAMP_NTZ, rows BIGINT, null_key_rows BIGINT"
    return spark.read.schema(ddl).parquet(silver.version("snapshots", version))


def read_log(spark: SparkSession, silver: Silver) -> DataFrame:
    return spark.read.parquet(silver.log)


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def read_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The Parquet table at ``path`` with schema ``ddl``; empty if there is no such path yet.

    Any other trouble with reading it fails the job."""
    if _exists(spark, path):
        return spark.read.schema(ddl).parquet(path)
    return spark.createDataFrame([], ddl)


def init_silver(spark: SparkSession, silver: Silver, fact: DataFrame | None = None,
                dimension: DataFrame | None = None) -> None:
    """Start the tables: fact and dimension from existing ones (or empty),
    base empty. Writes nothing if the root was initialised before."""
    if latest_version(spark, silver.dimension) is not None:
        return
    fact = fact if fact is not None else spark.createDataFrame([], spec.FACT_DDL)
    dimension = dimension if dimension is not None else spark.createDataFrame([], spec.DIM_DDL)
    _write_partition(fact.select(*spec.FACT_COLUMNS).withColumn("batch_id", F.lit(INITIAL)),
                     silver.fact)
    mark = fact.agg(F.max(TS).alias("mark_after"), F.count(F.lit(1)).alias("fact_rows"))
    log = mark.select(F.lit(INITIAL).cast("bigint").alias("batch_id"),
                      F.lit(None).cast("timestamp_ntz").alias("landed_at"),
                      F.lit(0).cast("bigint").alias("base_rows"),
                      "fact_rows",
                      F.lit(0).cast("bigint").alias("fact_skipped"),
                      F.lit(None).cast("timestamp_ntz").alias("mark_before"),
                      "mark_after",
                      F.lit(0).cast("bigint").alias("dim_closed"),
                      F.lit(0).cast("bigint").alias("dim_opened"),
                      F.lit(0).cast("bigint").alias("null_key_rows"))
    _write_partition(log, silver.log)
    # A current row counts as an observation at its start, as it does in scd2_apply.
    current_rows(dimension).select(
        KEY, F.col("valid_from").alias("last_ord"),
        F.lit(None).cast("timestamp_ntz").alias("last_ts")).write.mode("overwrite").parquet(
        silver.version("seen", INITIAL))
    dimension.select(*spec.DIM_COLUMNS).distinct().write.mode("overwrite").parquet(
        silver.version("dimension", INITIAL))


# -- one batch ------------------------------------------------------------

def refresh_batch(spark: SparkSession, silver: Silver, batch: DataFrame, batch_id: int,
                  split_loads: bool = True, floor: str | None = FLOOR,
                  after_step: Callable[[str, int], None] | None = None) -> None:
    """Apply one micro-batch of raw rows to base, fact and dimension.

    With ``split_loads`` each distinct ``landed_at`` of the batch is its own
    load, exactly as if it had arrived alone; otherwise the whole batch is
    one load. ``after_step`` is called after each write (for metrics).
    """
    hook = after_step or (lambda step, n: None)
    if batch.isEmpty():
        return
    n = batch_id
    raw = batch.select("json", "filename", "landed_at")
    if not split_loads:
        raw = raw.withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))
    _write_partition(_base_with_lineage(raw).withColumn("batch_id", F.lit(n).cast("bigint")), silver.base)
    base = read_base(spark, silver).where(F.col("batch_id") == n).drop("batch_id")
    hook("base", n)

    base.groupBy("landed_at", "filename", TS).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col(KEY).isNull(), 1)).alias("null_key_rows")
    ).write.mode("overwrite").parquet(silver.version("snapshots", n))
    snapshots = read_snapshots(spark, silver, n)

    # Fact: the mark before each load is the newest snapshot in fact before
    # this batch, or before an earlier load of this batch that passed it.
    log = read_log(spark, silver).where(F.col("batch_id") < n)
    prior = log.agg(F.max("mark_after")).scalar()
    start_mark = F.coalesce(prior, F.lit(floor).cast("timestamp_ntz")) if floor else prior
    loads = snapshots.groupBy("landed_at").agg(F.max(TS).alias("_load_max"))
    marks = with_earlier_max(loads, "landed_at", "_load_max", "_earlier").select(
        F.col("landed_at").alias("_load"), F.greatest(start_mark, F.col("_earlier")).alias("mark"))
    of_load = F.col("landed_at").eqNullSafe(F.col("_load"))
    passed = F.coalesce(F.col(TS) > F.col("mark"), F.lit(False))
    fact = base.join(marks, of_load).where(passed).select(*spec.FACT_COLUMNS)
    _write_partition(fact.withColumn("batch_id", F.lit(n).cast("bigint")), silver.fact)
    marked = snapshots.join(marks, of_load)
    skipped = marked.where(~passed).groupBy("filename", TS).agg(
        F.sum("rows").alias("skipped_rows"), F.max("mark").alias("mark"))
    _write_partition(skipped.withColumn("batch_id", F.lit(n).cast("bigint")), silver.skipped)
    hook("fact", n)

    # Dimension.
    dim_closed, dim_opened = _refresh_dimension(spark, silver, base, n)
    hook("dimension", n)

    # One row a load, also for one without base rows.
    counts = marked.groupBy("landed_at").agg(
        F.sum("rows").alias("base_rows"),
        F.sum(F.when(passed, F.col("rows"))).alias("fact_rows"),
        F.sum("null_key_rows").alias("null_key_rows"),
        F.max(TS).alias("_newest"), F.max("mark").alias("_mark"))
    every = raw.select(F.col("landed_at").alias("_landed")).distinct()
    logged = every.join(counts, F.col("_landed").eqNullSafe(F.col("landed_at")), "left")
    is_last = F.col("_landed").eqNullSafe(every.agg(F.max("_landed")).scalar())

    def rows(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0).cast("bigint"))

    entry = logged.select(
        F.lit(n).cast("bigint").alias("batch_id"), F.col("_landed").alias("landed_at"),
        rows("base_rows").alias("base_rows"), rows("fact_rows").alias("fact_rows"),
        (rows("base_rows") - rows("fact_rows")).alias("fact_skipped"),
        F.col("_mark").cast("timestamp_ntz").alias("mark_before"),
        F.greatest(start_mark, F.col("_mark"), F.col("_newest")).cast("timestamp_ntz").alias("mark_after"),
        F.when(is_last, F.lit(dim_closed)).otherwise(0).cast("bigint").alias("dim_closed"),
        F.when(is_last, F.lit(dim_opened)).otherwise(0).cast("bigint").alias("dim_opened"),
        rows("null_key_rows").alias("null_key_rows"))
    _write_partition(entry, silver.log)
    hook("log", n)


def _base_with_lineage(raw: DataFrame) -> DataFrame:
    """Base rows of a batch, each load on its own, with the load and the (first) file of each row."""
    from dockline.operators.base import (
        PIVOT_GROUP,
        cast_base,
        dealt_out,
        flatten_properties,
        pivot_properties,
        project_station,
    )
    keep = ("landed_at", "filename")
    st = project_station(dealt_out(raw), keep=keep)
    props = flatten_properties(st, keep=keep)
    pivoted = pivot_properties(props, group=("landed_at", *PIVOT_GROUP), carry=("filename",))
    return cast_base(pivoted, keep=keep)


def _refresh_dimension(spark: SparkSession, silver: Silver, base: DataFrame,
                       n: int) -> tuple[int, int]:
    obs = collapse_observations(base.select(*spec.BASE_COLUMNS)).persist()
    seen = read_seen(spark, silver, latest_version(spark, silver.seen, before=n))
    _now_seen(seen, obs).write.mode("overwrite").parquet(silver.version("seen", n))
    stations = read_seen(spark, silver, n).select(KEY, "late")
    late = stations.where("late").select(KEY)

    prev = read_dimension(spark, silver, latest_version(spark, silver.dimension, before=n))
    marked = prev.join(stations, KEY, "left").persist()
    untouched, before = marked.where("late IS NULL").drop("late"), marked.where("late IS NOT NULL").drop("late")
    dim, news = before, obs
    if not late.isEmpty():
        initial = read_dimension(spark, silver, INITIAL).join(late, KEY, "left_semi")
        history = read_base(spark, silver, upto=n).select(*spec.BASE_COLUMNS).join(
            late, KEY, "left_semi")
        dim = marked.where("NOT late").drop("late").unionByName(initial)
        # scd2_apply reads this several times; it grows with the table, so it stays out of memory.
        news = obs.join(late, KEY, "left_anti").unionByName(
            collapse_observations(history)).persist(StorageLevel.DISK_ONLY)
    new_dim = untouched.unionByName(scd2_apply(dim, news))
    new_dim.write.mode("overwrite").parquet(silver.version("dimension", n))
    news.unpersist()
    obs.unpersist()

    # Only touched stations can change; compare their rows alone.
    after = read_dimension(spark, silver, n).join(stations.where("late IS NOT NULL"), KEY, "left_semi")
    counts = _changes(before, after).first()
    marked.unpersist()
    return counts.closed, counts.opened


def _now_seen(seen: DataFrame, obs: DataFrame) -> DataFrame:
    """``seen`` after the observations of a batch.

    A station is late when a new observation is not after everything already
    seen for it. Of two with the same time, the newer snapshot comes later.
    ``late`` is NULL for stations that the batch does not have.
    """
    rows = seen.drop("late").unionByName(obs.select(KEY, "ord", TS, F.lit(True).alias("_new")), allowMissingColumns=True)
    late = (F.min(TS) <= F.max("last_ts")) | (F.min("ord") < F.max("last_ord"))
    return rows.groupBy(KEY).agg(
        F.greatest(F.max("last_ord"), F.max("ord")).alias("last_ord"), F.greatest(F.max("last_ts"), F.max(TS)).alias("last_ts"),
        F.when(F.some("_new"), F.coalesce(late, F.lit(False))).alias("late"))


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: how many versions only lost their open end (``closed``), and how many other rows are new (``opened``)."""
    rows = before.withColumn("_new", F.lit(False)).unionByName(after.withColumn("_new", F.lit(True)))
    sides = rows.groupBy(*spec.DIM_COLUMNS).agg(F.every("_new").alias("_added"), (~F.some("_new")).alias("_gone"))
    is_open = F.col("valid_to").isNull()
    versions = sides.groupBy(*(c for c in spec.DIM_COLUMNS if c != "valid_to")).agg(
        F.count_if("_added").alias("_added"),
        (F.some(F.col("_gone") & is_open) & F.some(F.col("_added") & ~is_open)).cast("int").alias("_closed"))
    added, closed = (F.coalesce(F.sum(c), F.lit(0)) for c in ("_added", "_closed"))
    return versions.agg(closed.alias("closed"), (added - closed).alias("opened"))


# -- the stream -----------------------------------------------------------

def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file
    as a one-file glob (the source needs a folder or a pattern)."""
    fs, p = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def raw_stream(spark: SparkSession, raw_path: str, max_files: int | None = None) -> DataFrame:
    """The raw table (a folder of Parquet files, or one file) read as a stream
    of newly added files."""
    r = spark.readStream.schema(spec.RAW_DDL)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    return r.parquet(stream_path(spark, raw_path))


def start_refresh(spark: SparkSession, raw_path: str, root: str, available_now: bool = True,
                  interval: str = "1 minute", split_loads: bool = True,
                  max_files: int | None = None,
                  after_step: Callable[[str, int], None] | None = None) -> StreamingQuery:
    """Refresh the tables under ``root`` from the raw table at ``raw_path``.

    With ``available_now`` it processes what is pending and stops (a run
    with nothing new runs no batch); otherwise it checks every ``interval``
    and runs a batch only when new raw rows have arrived.
    """
    silver = Silver(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The stream has a session of its own, so this reaches no other job.
        batch.sparkSession.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", SHUFFLE_PART)
        refresh_batch(batch.sparkSession, silver, batch, batch_id,
                      split_loads=split_loads, after_step=after_step)

    w = (raw_stream(spark, raw_path, max_files).writeStream.foreachBatch(handle)
         .option("checkpointLocation", silver.checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def run_once(spark: SparkSession, raw_path: str, root: str, **options) -> None:
    """Process every pending raw row, then stop."""
    q = start_refresh(spark, raw_path, root, available_now=True, **options)
    q.awaitTermination()
    if q.exception():
        raise q.exception()


STEPS = ("base_rows", "fact_rows", "fact_skipped", "dim_closed", "dim_opened")


def refresh_call(spark: SparkSession, raw_path: str, root: str, **options) -> DataFrame:
    """Process every pending raw row and report this call's row counts.

    Returns one row (``step``, ``rows``) for each of STEPS; all are zero when
    nothing was pending.
    """
    silver = Silver(root)

    def last_batch() -> int:
        return read_log(spark, silver).agg(F.max("batch_id")).first()[0]

    before = last_batch()
    run_once(spark, raw_path, root, **options)
    own = read_log(spark, silver).where(F.col("batch_id").between(before + 1, last_batch()))
    sums = own.agg(*(F.coalesce(F.sum(s), F.lit(0)).cast("bigint").alias(s) for s in STEPS))
    return sums.select(F.explode(F.array(*(
        F.struct(F.lit(s).alias("step"), F.col(s).alias("rows")) for s in STEPS))).alias("s")).select("s.*")
