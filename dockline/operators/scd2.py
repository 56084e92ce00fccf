"""Type-2 station dimension: versions, merges and checks.

A version starts at a station's first observation and wherever a tracked
column (by default ``locked``, ``nb_docks``, ``removal_date``) differs,
NULL-safely, from the previous observation. ``valid_from`` is the starting
observation's ordering time and ``valid_to`` the next version's
``valid_from``; intervals are half-open and the last one is open (NULL).
Other attributes come from the version's first observation, so a rename or
move alone opens nothing.

All per-station sequencing goes through ``operators.sequence``, which
windows per station and day, so a hub station does not land in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline import spec
from dockline.operators.sequence import day_bucket, with_neighbour

KEY = "bike_point_id"
ATTRS = tuple(c for c in spec.CONFIG_COLUMNS if c != KEY)


def any_differs(tracked: Sequence[str], prefix: str = "prev_") -> Column:
    """True when any tracked column differs NULL-safely from its prefixed twin."""
    cond = F.lit(False)
    for c in tracked:
        cond = cond | ~F.col(c).eqNullSafe(F.col(prefix + c))
    return cond


def _versions(seq: DataFrame, tracked: Sequence[str]) -> DataFrame:
    """Versions of a sequence with columns KEY, ATTRS, ord, extract_timestamp.

    Rows are ordered by (ord, extract_timestamp) within a key; the caller
    makes that order total.
    """
    order = ["ord", "extract_timestamp"]
    withprev = with_neighbour(seq, KEY, order, list(tracked),
                              bucket=day_bucket(F.col("ord")))
    starts = withprev.where(~F.col("prev_exists") | any_differs(tracked))
    starts = starts.select(KEY, *ATTRS, "ord", "extract_timestamp")
    withnext = with_neighbour(starts, KEY, order, ["ord"],
                              bucket=day_bucket(F.col("ord")),
                              direction="next")
    return withnext.select(
        KEY, *ATTRS,
        F.col("ord").alias("valid_from"),
        F.col("next_ord").cast("timestamp_ntz").alias("valid_to"),
    )


def scd2_rebuild(obs: DataFrame, tracked: Sequence[str] = spec.TRACKED) -> DataFrame:
    """Type-2 history from all observations (see the module docstring)."""
    seq = obs.select(KEY, *ATTRS, "ord", "extract_timestamp")
    return _versions(seq, tracked)


def current_rows(dim: DataFrame) -> DataFrame:
    """Per station, its open row with the greatest valid_from.

    Ties between open rows go to the greatest row in column order, so the
    choice is repeatable. Runs as an aggregate, not a window, so a station
    with many rows does not need one task.
    """
    cols = list(spec.DIM_COLUMNS)
    picked = (dim.where(F.col(KEY).isNotNull() & F.col("valid_to").isNull())
              .groupBy(KEY)
              .agg(F.max_by(F.struct(*cols),
                            F.struct("valid_from", *ATTRS)).alias("_cur")))
    return picked.select("_cur.*")


def scd2_apply(dim: DataFrame, obs: DataFrame,
               tracked: Sequence[str] = spec.TRACKED) -> DataFrame:
    """Merge observations into an existing dimension.

    Exact repeated rows count once. Each station's current row acts as an
    observation at its ``valid_from`` carrying its own attributes, and the
    version rule runs over it and the station's observations; the version
    starting at it keeps its attributes and is closed if a later tracked
    change occurs. Every other dimension row is kept unchanged. Stations
    without history get versions as in ``scd2_rebuild``; stations absent
    from the observations keep their rows.
    """
    dim = dim.select(*spec.DIM_COLUMNS).distinct()
    current = current_rows(dim)
    kept = dim.join(current, on=[dim[c].eqNullSafe(current[c])
                                 for c in spec.DIM_COLUMNS], how="left_anti")
    pseudo = current.select(
        KEY, *ATTRS, F.col("valid_from").alias("ord"),
        F.lit(None).cast("timestamp_ntz").alias("extract_timestamp"))
    seq = obs.select(KEY, *ATTRS, "ord", "extract_timestamp").unionByName(pseudo)
    return kept.unionByName(_versions(seq, tracked))


def clean_versions(dim: DataFrame) -> DataFrame:
    """One row per station and ``valid_from``, without rows that lack one or end at or before their start.

    Of several rows, each column's greatest value counts, but the version is
    open if any of them is.
    """
    valid = dim.where(F.col(KEY).isNotNull() & F.col("valid_from").isNotNull()
                      & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))
    is_open = F.max(F.col("valid_to").isNull())
    return valid.groupBy(KEY, "valid_from").agg(
        *(F.max(c).alias(c) for c in ATTRS), F.when(~is_open, F.max("valid_to")).alias("valid_to")).select(*spec.DIM_COLUMNS)


def merge_histories(dim: DataFrame, older: DataFrame) -> DataFrame:
    """One history of both dimensions, in which ``dim`` wins wherever both speak.

    A station's versions from ``older`` count if they start before its first one
    in ``dim``. Every version ends where the next one starts, if not before, so
    intervals never overlap; gaps stay. Merging ``older`` again changes nothing.
    """
    dim, older = clean_versions(dim), clean_versions(older)
    begins = dim.groupBy(KEY).agg(F.min("valid_from").alias("_begins"))
    earlier = older.join(begins, KEY, "left").where(F.col("_begins").isNull() | (F.col("valid_from") < F.col("_begins")))
    merged = with_neighbour(dim.unionByName(earlier.drop("_begins")), KEY, ["valid_from"], ["valid_from"],
                            bucket=day_bucket(F.col("valid_from")), direction="next")
    return merged.withColumn("valid_to", F.least("valid_to", F.col("next_valid_from").cast("timestamp_ntz"))) \
        .select(*spec.DIM_COLUMNS)


def dim_current(dim: DataFrame) -> DataFrame:
    """One row per station: attributes and valid_from of its open row with
    the greatest valid_from. A station whose rows are all closed, or with
    two different open rows sharing that greatest valid_from, is absent."""
    open_rows = dim.where(F.col(KEY).isNotNull() & F.col("valid_to").isNull()) \
        .select(*spec.CONFIG_COLUMNS, "valid_from").distinct()
    agg = open_rows.groupBy(KEY).agg(
        F.max("valid_from").alias("_top"))
    top = open_rows.join(agg, on=KEY).where(
        F.col("valid_from").eqNullSafe(F.col("_top")))
    counted = top.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.first(F.struct(*ATTRS, "valid_from")).alias("_row"))
    return counted.where(F.col("_n") == 1).select(KEY, "_row.*")


def dim_as_of(dim: DataFrame, as_of: Column) -> DataFrame:
    """The version valid at ``as_of`` for each station (half-open)."""
    return dim.where(
        F.col(KEY).isNotNull()
        & (F.col("valid_from") <= as_of)
        & (F.col("valid_to").isNull() | (as_of < F.col("valid_to")))
    ).select(*spec.DIM_COLUMNS)
