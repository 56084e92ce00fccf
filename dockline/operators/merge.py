"""Relational steps of the dimension refresh: configurations and merges.

These keep the original refresh's exact relational meaning (including its
quirks) and are reports in their own right; ``scd2.scd2_apply`` is the
merge the pipeline uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline import spec
from dockline.operators.scd2 import any_differs

KEY = "bike_point_id"
CONFIG = list(spec.CONFIG_COLUMNS)
TRACKED = list(spec.TRACKED)


def config_first_seen(base: DataFrame) -> DataFrame:
    """Earliest modification time per distinct nine-column configuration."""
    return base.groupBy(*CONFIG).agg(F.min("modified").alias("first_modified"))


def config_last_seen(base: DataFrame) -> DataFrame:
    """Latest modification time per distinct configuration (not per station)."""
    return base.groupBy(*CONFIG).agg(F.max("modified").alias("last_modified"))


def build_dim_initial(base: DataFrame) -> DataFrame:
    """One open row per distinct configuration, dated by its first sighting."""
    return config_first_seen(base).select(
        *CONFIG, F.col("first_modified").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"))


def source_versions(base: DataFrame) -> DataFrame:
    """Merge source: each configuration as an open row at its last sighting."""
    return config_last_seen(base).select(
        *CONFIG, F.col("last_modified").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"))


def _tracked_counts(dim: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Dimension rows counted per station and per (station, tracked values)."""
    keyed = dim.where(F.col(KEY).isNotNull())
    per_station = keyed.groupBy(KEY).agg(F.count(F.lit(1)).alias("_rows"))
    per_tracked = keyed.groupBy(KEY, *TRACKED).agg(F.count(F.lit(1)).alias("_same"))
    return per_station, per_tracked


def changed_versions_join(dim: DataFrame, source: DataFrame) -> DataFrame:
    """Source rows repeated once per dimension row of the same station that
    differs in a tracked column (NULL-safe), open or closed.

    Rather than joining every source row with every dimension row of its
    station, the dimension is first counted per station and per tracked
    values; each source row then learns how many rows differ from it and
    is repeated that many times.
    """
    per_station, per_tracked = _tracked_counts(dim)
    s = source.where(F.col(KEY).isNotNull())
    s = s.join(per_station, on=KEY, how="inner")
    t = per_tracked.select(*[F.col(c).alias(f"_t_{c}") for c in [KEY] + TRACKED], "_same")
    cond = [s[KEY] == t[f"_t_{KEY}"]] + [s[c].eqNullSafe(t[f"_t_{c}"]) for c in TRACKED]
    s = s.join(t, on=cond, how="left")
    differing = F.col("_rows") - F.coalesce(F.col("_same"), F.lit(0))
    out = s.where(differing > 0).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), differing.cast("int"))))
    return out.select(*spec.DIM_COLUMNS)


def merge_insert_unmatched(dim: DataFrame, source: DataFrame) -> DataFrame:
    """The dimension unchanged, plus source rows whose station it lacks."""
    known = dim.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    new = source.join(known, on=KEY, how="left_anti")
    return dim.select(*spec.DIM_COLUMNS).unionByName(new.select(*spec.DIM_COLUMNS))


def merge_update_matched(dim: DataFrame, source: DataFrame) -> DataFrame:
    """Close dimension rows that some source row of the station differs from.

    A matched row whose station has a source configuration differing in a
    tracked column gets ``valid_to`` = the earliest ``valid_from`` among
    those source rows; ``candidates`` counts them, so rows that several
    source rows would update are visible instead of silently multiplied.
    Other rows are unchanged (``candidates`` = 0). Repeated rows stay
    repeated.

    Identical dimension rows are handled once (keyed by a struct of all
    their columns, in which NULLs compare equal) and repeated at the end.
    """
    src = (source.where(F.col(KEY).isNotNull())
           .groupBy(KEY, *TRACKED)
           .agg(F.min("valid_from").alias("_from"),
                F.count(F.lit(1)).alias("_n")))
    src = src.select(*[F.col(c).alias(f"_s_{c}") for c in [KEY] + TRACKED],
                     "_from", "_n")
    rows = (dim.select(F.struct(*spec.DIM_COLUMNS).alias("_row"))
            .groupBy("_row").agg(F.count(F.lit(1)).alias("_mult")))
    flat = rows.select("_row", "_mult", *[F.col(f"_row.{c}").alias(c) for c in [KEY] + TRACKED])
    pairs = flat.join(src, flat[KEY] == src[f"_s_{KEY}"], "inner").where(
        any_differs(TRACKED, prefix="_s_"))
    per_row = pairs.groupBy("_row").agg(F.min("_from").alias("_close"),
                                        F.sum("_n").alias("candidates"))
    out = rows.join(per_row, "_row", "left").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_mult").cast("int"))))
    return out.select(
        *[F.col(f"_row.{c}").alias(c) for c in CONFIG], F.col("_row.valid_from").alias("valid_from"),
        F.coalesce(F.col("_close"), F.col("_row.valid_to")).alias("valid_to"),
        F.coalesce(F.col("candidates"), F.lit(0)).cast("bigint").alias("candidates"),
    )


def change_log(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` not in ``before`` (inserted) and the reverse (removed).

    Rows compare on every dimension column with NULLs equal.
    """
    cols = list(spec.DIM_COLUMNS)
    b = before.select(*cols)
    a = after.select(*cols)
    inserted = a.subtract(b).select(F.lit("inserted").alias("event"), *cols)
    removed = b.subtract(a).select(F.lit("removed").alias("event"), *cols)
    return inserted.unionByName(removed).select(
        "event", KEY, "valid_from", "valid_to")


def asof_enrich(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Each fact row with the version of its station valid at its snapshot.

    A range join on time is turned into an equi-join on (station, day): each
    version is listed once per calendar day it covers (open versions up to
    the last fact day), and the exact half-open interval check runs after
    the join. A fact row matches at most the few versions covering its day,
    so a station with many rows or many versions never makes a pair
    explosion. Fact rows without a version keep NULL dimension columns.
    """
    last_day = fact.agg(F.max(F.to_date("extract_timestamp"))).scalar()
    versions = dim.where(F.col(KEY).isNotNull() & F.col("valid_from").isNotNull()).select(
        F.col(KEY).alias("_d_id"),
        F.col("valid_from").alias("version_from"),
        F.col("valid_to").alias("_d_to"),
        "common_name", "nb_docks", "locked", "removal_date",
    )
    end_day = F.coalesce(F.to_date(F.col("_d_to")), last_day)
    versions = versions.where(F.to_date("version_from") <= end_day).withColumn(
        "_day", F.explode(F.sequence(F.to_date("version_from"), end_day)))
    f = fact.select(*spec.FACT_COLUMNS).withColumn(
        "_day", F.to_date("extract_timestamp"))
    joined = f.join(
        versions,
        on=(f[KEY] == versions["_d_id"]) & (f["_day"] == versions["_day"])
        & (versions["version_from"] <= f["extract_timestamp"])
        & (versions["_d_to"].isNull() | (f["extract_timestamp"] < versions["_d_to"])),
        how="left",
    )
    return joined.select(*spec.FACT_COLUMNS, "common_name", "nb_docks",
                         "locked", "removal_date", "version_from")
