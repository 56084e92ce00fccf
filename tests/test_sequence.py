"""Skew-tolerant per-key sequencing against plain windows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from dockline.operators.sequence import (
    day_bucket,
    with_earlier_max,
    with_neighbour,
    with_running_sum,
    with_running_sums,
)
from dockline.plans.refresh import half_landed_cutoff


def _data(spark):
    rnd = random.Random(3)
    rows = []
    # One hot key with most rows, a few small ones, and a NULL key.
    for key, n in (("hot", 400), ("a", 5), ("b", 1), (None, 3)):
        for i in range(n):
            rows.append((key, i, rnd.randint(0, 200) * 3600, rnd.choice([None, 1, 2, 3])))
    df = spark.createDataFrame(rows, "k string, i int, secs int, v int")
    return df.withColumn("ts", F.timestamp_seconds("secs").cast("timestamp_ntz"))


def test_neighbours_match_lag_and_lead(spark):
    df = _data(spark)
    w = Window.partitionBy("k").orderBy("ts", "i")
    want = {(r.k, r.i): (r.p, r.n) for r in df.select(
        "k", "i", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n")).collect()}
    prev = with_neighbour(df, "k", ["ts", "i"], ["v"], bucket=day_bucket(F.col("ts")))
    both = with_neighbour(prev, "k", ["ts", "i"], ["v"], bucket=day_bucket(F.col("ts")),
                          direction="next")
    got = {(r.k, r.i): (r.prev_v, r.next_v) for r in both.collect()}
    assert got == want
    firsts = both.where(~F.col("prev_exists")).groupBy("k").count().collect()
    assert all(r["count"] == 1 for r in firsts)


def test_running_sum_matches_window(spark):
    df = _data(spark)
    w = Window.partitionBy("k").orderBy("ts", "i").rowsBetween(Window.unboundedPreceding, 0)
    want = {(r.k, r.i): r.s for r in df.select(
        "k", "i", F.coalesce(F.sum("v").over(w), F.lit(0)).alias("s")).collect()}
    got = with_running_sum(df, "k", ["ts", "i"], F.coalesce("v", F.lit(0)),
                           bucket=day_bucket(F.col("ts")), name="s")
    assert {(r.k, r.i): r.s for r in got.collect()} == want


def test_several_running_sums_in_one_pass(spark):
    df = _data(spark)
    known = F.coalesce("v", F.lit(0))
    w = Window.partitionBy("k").orderBy("ts", "i").rowsBetween(Window.unboundedPreceding, 0)
    want = {(r.k, r.i): (r.s, r.c) for r in df.select(
        "k", "i", F.sum(known).over(w).alias("s"), F.count("v").over(w).alias("c")).collect()}
    got = with_running_sums(df, "k", ["ts", "i"], {"s": known, "c": F.col("v").isNotNull().cast("int")},
                            bucket=day_bucket(F.col("ts")))
    assert {(r.k, r.i): (r.s, r.c) for r in got.collect()} == want


def test_type2_plan_never_windows_by_station_alone(spark):
    """Row-level windows of the dimension build partition by station and day;
    only the per-day summaries (one row per station and day) are windowed
    by station."""
    import re
    from dockline import spec
    from dockline.operators.observations import collapse_observations
    from dockline.operators.scd2 import scd2_rebuild
    base = spark.createDataFrame([], spec.BASE_DDL)
    plan = scd2_rebuild(collapse_observations(base))._jdf.queryExecution().executedPlan().toString()
    windows = [ln for ln in plan.splitlines() if "Window [" in ln]
    row_level = [ln for ln in windows if "AS _seq_in_" in ln]
    summaries = [ln for ln in windows if "AS _seq_carry" in ln]
    assert row_level and summaries and len(row_level) + len(summaries) == len(windows)
    for ln in row_level:
        assert re.search(r"windowspecdefinition\(_seq_key#\d+, _seq_bucket#\d+, ", ln), ln


def test_loads_of_many_days_are_ordered_a_day_at_a_time(spark):
    times = [None, "2024-01-01 05:00:00", "2024-01-01 06:00:00", "2024-01-02 01:00:00", "2024-01-04 00:00:00"]
    df = spark.createDataFrame(list(zip(times, [3, None, 7, 5, 1])), "t string, v int").withColumn(
        "landed_at", F.col("t").cast("timestamp_ntz"))
    got = with_earlier_max(df, "landed_at", "v", "earlier")
    assert {r.t: r.earlier for r in got.collect()} == dict(zip(times, [None, 3, 3, 7, 7]))
    cut = spark.range(1).select(half_landed_cutoff(df).cast("string").alias("cut"))
    assert cut.first().cut == times[2]
    for frame in (got, cut):
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        assert "windowspecdefinition(_seq_" in plan and "windowspecdefinition(landed_at" not in plan
