"""Per-key sequence operations that hold up when one key is huge.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task. A
feed hub that is polled between snapshots can carry a large share of all
rows, so these helpers window over ``(key, bucket)`` instead, where the
bucket is a coarse, order-preserving slice of the ordering (by default the
day), and stitch the buckets together with a small per-bucket summary.

Each helper needs ``bucket`` to be non-decreasing in the ordering within a
key, so that all rows of an earlier bucket come before any row of a later
one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BKT = "_seq_bucket"


def _as_cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


_KEY = "_seq_key"


def _keyed(df: DataFrame, key: str, bucket: Column) -> DataFrame:
    """Add the internal key and bucket columns.

    The key is wrapped in a one-field struct: a struct holding NULL is not
    NULL and equals another such struct, so rows with a NULL key form one
    sequence and still join back on plain equality, which keeps the join
    co-partitioned with the window that precedes it.
    """
    return df.withColumn(_KEY, F.struct(F.col(key).alias("k"))).withColumn(_BKT, bucket)


def with_neighbour(df: DataFrame, key: str, order: Sequence[str],
                   cols: Sequence[str], bucket: Column,
                   direction: str = "previous",
                   prefix: str | None = None) -> DataFrame:
    """Add the values of ``cols`` from the adjacent row of the same key.

    ``direction`` is ``previous`` (the row before in ``order``) or ``next``.
    New columns are named ``prefix + col``; ``prefix + "exists"`` is true
    when there is such a row. ``order`` must be a total order within a key.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    prefix = prefix if prefix is not None else (
        "prev_" if direction == "previous" else "next_")
    ordering = _as_cols(order)
    carried = list(cols) + ["_seq_exists"]
    d = _keyed(df, key, bucket).withColumn("_seq_exists", F.lit(True))
    w = Window.partitionBy(_KEY, _BKT).orderBy(*ordering)
    shift = F.lag if direction == "previous" else F.lead
    for c in carried:
        d = d.withColumn(f"_seq_in_{c}", shift(F.col(c)).over(w))

    # The row at the far edge of each bucket, and for each bucket the edge
    # row of the nearest non-empty bucket before (or after) it.
    edge = F.max_by if direction == "previous" else F.min_by
    summary = (
        d.groupBy(_KEY, _BKT)
        .agg(edge(F.struct(*[F.col(c) for c in carried]),
                  F.struct(*ordering)).alias("_seq_edge"))
    )
    wb = Window.partitionBy(_KEY).orderBy(F.col(_BKT))
    summary = summary.select(
        _KEY, _BKT, shift(F.col("_seq_edge")).over(wb).alias("_seq_carry"))
    d = d.join(summary, on=[_KEY, _BKT], how="left")

    out = d
    for c in carried:
        name = prefix + ("exists" if c == "_seq_exists" else c)
        out = out.withColumn(
            name,
            F.when(F.col("_seq_in__seq_exists").isNull(),
                   F.col("_seq_carry").getField(c))
            .otherwise(F.col(f"_seq_in_{c}")),
        )
    out = out.withColumn(prefix + "exists",
                         F.coalesce(F.col(prefix + "exists"), F.lit(False)))
    drop = [_KEY, _BKT, "_seq_exists", "_seq_carry"] + [f"_seq_in_{c}" for c in carried]
    return out.drop(*drop)


def with_running_sum(df: DataFrame, key: str, order: Sequence[str],
                     value: Column, bucket: Column, name: str) -> DataFrame:
    """Add the running sum of ``value`` per key in ``order``, inclusive."""
    return with_running_sums(df, key, order, {name: value}, bucket)


def with_running_sums(df: DataFrame, key: str, order: Sequence[str],
                      values: dict[str, Column], bucket: Column) -> DataFrame:
    """Add a running sum of each of ``values``, under its name, in one pass."""
    ordering = _as_cols(order)
    d = _keyed(df, key, bucket).withColumns({f"_seq_v_{n}": v for n, v in values.items()})
    w = (Window.partitionBy(_KEY, _BKT).orderBy(*ordering)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumns({f"_seq_local_{n}": F.sum(f"_seq_v_{n}").over(w) for n in values})
    totals = d.groupBy(_KEY, _BKT).agg(*(F.sum(f"_seq_v_{n}").alias(f"_seq_total_{n}") for n in values))
    wb = (Window.partitionBy(_KEY).orderBy(F.col(_BKT))
          .rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select(
        _KEY, _BKT,
        *(F.coalesce(F.sum(f"_seq_total_{n}").over(wb), F.lit(0)).alias(f"_seq_before_{n}") for n in values))
    d = d.join(totals, on=[_KEY, _BKT], how="left")
    d = d.withColumns({n: F.col(f"_seq_before_{n}") + F.coalesce(F.col(f"_seq_local_{n}"), F.lit(0)) for n in values})
    return d.drop(_KEY, _BKT, *(f"_seq_{part}_{n}" for part in ("v", "local", "before") for n in values))


def with_earlier_max(df: DataFrame, time: str, value: str, name: str) -> DataFrame:
    """Add the greatest ``value`` of all rows before each one in order of ``time``, which is unique.

    All rows form one sequence, which is ordered a day at a time.
    """
    d = df.withColumn(_BKT, day_bucket(F.col(time)))
    w = Window.partitionBy(_BKT).orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    wb = Window.orderBy(_BKT).rowsBetween(Window.unboundedPreceding, -1)
    days = d.groupBy(_BKT).agg(F.max(value).alias("_seq_max")).select(_BKT, F.max("_seq_max").over(wb).alias("_seq_before"))
    return d.withColumn(name, F.max(value).over(w)).join(days, _BKT).withColumn(
        name, F.greatest(name, "_seq_before")).drop(_BKT, "_seq_before")


def day_bucket(ts: Column) -> Column:
    """Default bucket: the calendar day of a timestamp.

    Rows without a time come first in every order, so they share the first day.
    """
    return F.coalesce(F.to_date(ts), F.date_from_unix_date(F.lit(-719162)))
