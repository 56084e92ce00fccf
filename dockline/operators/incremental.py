"""Incremental loads: the fact table's high-water mark and appends.

The mark is global and strict: a base row enters the fact table only if its
snapshot is newer than every snapshot already there. A late or equal-time
snapshot reaches base but never the fact table; ``skipped_by_mark`` counts
such rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline import spec
from dockline.operators.base import build_fact

FLOOR = "1900-01-01 00:00:00"


def mark_of(fact: DataFrame, floor: str | None = FLOOR) -> Column:
    """The newest snapshot time in ``fact`` as a scalar-subquery column.

    With ``floor=None`` an empty fact table gives NULL, so nothing passes
    the mark; otherwise the floor stands in.
    """
    newest = F.max("extract_timestamp")
    if floor is not None:
        newest = F.coalesce(newest, F.lit(floor).cast("timestamp_ntz"))
    return fact.agg(newest.alias("mark")).scalar()


def high_water_mark(fact: DataFrame, floor: str | None = FLOOR) -> DataFrame:
    """One row: the mark and the number of fact rows."""
    newest = F.max("extract_timestamp")
    if floor is not None:
        newest = F.coalesce(newest, F.lit(floor).cast("timestamp_ntz"))
    return fact.agg(newest.alias("mark"),
                    F.count(F.lit(1)).alias("fact_rows"))


def past_mark(base: DataFrame, fact: DataFrame, floor: str | None = FLOOR) -> DataFrame:
    """Base rows, as fact rows, strictly newer than the fact table's mark."""
    return build_fact(base).where(F.col("extract_timestamp") > mark_of(fact, floor))


def append_fact(fact: DataFrame, base: DataFrame, floor: str | None = FLOOR) -> DataFrame:
    """The fact table unchanged (repeats kept) plus base rows past its mark."""
    return fact.select(*spec.FACT_COLUMNS).unionByName(past_mark(base, fact, floor))


def skipped_by_mark(base: DataFrame, fact: DataFrame, floor: str | None = FLOOR) -> DataFrame:
    """One row: base rows kept out of the fact table by the mark."""
    mark = mark_of(fact, floor)
    entered = F.coalesce(F.col("extract_timestamp") > mark, F.lit(False))
    return base.agg(F.count(F.when(~entered, 1)).alias("skipped_rows"))


COUNTS = tuple(c for c in spec.FACT_COLUMNS if c not in ("bike_point_id", "extract_timestamp"))


def repair_fact(fact: DataFrame, base: DataFrame) -> DataFrame:
    """The fact table with one row per station and snapshot, late snapshots included.

    Every station snapshot of ``fact`` or ``base`` gives one row. Each count is
    the greatest that base has for it; where base has none, the greatest in
    ``fact``. Rows without a station or time are left out. Repairing the result
    again changes nothing. Both sides go through one aggregation, so a station
    with very many rows is reduced before the shuffle.
    """
    sides = [df.select("bike_point_id", "extract_timestamp", *(F.col(c).alias(f"{side}_{c}") for c in COUNTS))
             for side, df in (("base", base), ("fact", fact))]
    rows = sides[0].unionByName(sides[1], allowMissingColumns=True).dropna(subset=["bike_point_id", "extract_timestamp"])
    return rows.groupBy("bike_point_id", "extract_timestamp").agg(
        *(F.coalesce(F.max(f"base_{c}"), F.max(f"fact_{c}")).alias(c) for c in COUNTS))
