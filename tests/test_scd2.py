"""Type-2 history: the version rule, merges into an existing dimension, and
batch-order independence of the streaming refresh."""

import datetime as dt
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockline import spec
from dockline.operators.observations import collapse_observations
from dockline.operators.scd2 import dim_as_of, dim_current, scd2_apply, scd2_rebuild

T0 = dt.datetime(2024, 1, 1)
DOCKS = {"A": 20, "B": 25, "C": 30}


def t(i):
    return T0 + dt.timedelta(hours=i)


def base_rows(spark, seq, station="S1", locked=None, removal=None):
    """Base rows for observations like [("A", 1), ("B", 2)]: state, time."""
    rows = []
    for k, (state, i) in enumerate(seq):
        rows.append((station, 51.0, 0.1, f"name{k}", t(i), t(i), True,
                     (locked or {}).get(i, False), None, (removal or {}).get(i), False,
                     1, DOCKS[state], 1, 1))
    return spark.createDataFrame(rows, spec.BASE_DDL)


def versions(df):
    out = []
    for r in df.orderBy("valid_from", "valid_to").collect():
        state = {v: k for k, v in DOCKS.items()}[r.nb_docks]
        end = None if r.valid_to is None else int((r.valid_to - T0).total_seconds() // 3600)
        out.append((state, int((r.valid_from - T0).total_seconds() // 3600), end))
    return out


@pytest.mark.parametrize("seq,expected", [
    ([("A", 1), ("A", 2)], [("A", 1, None)]),
    ([("A", 1), ("A", 2), ("B", 3)], [("A", 1, 3), ("B", 3, None)]),
    ([("A", 1), ("A", 2), ("B", 3), ("B", 4)], [("A", 1, 3), ("B", 3, None)]),
    ([("A", 1), ("A", 2), ("B", 3), ("B", 4), ("B", 5)], [("A", 1, 3), ("B", 3, None)]),
    ([("A", 1), ("B", 2), ("A", 3)], [("A", 1, 2), ("B", 2, 3), ("A", 3, None)]),
    ([("A", 1), ("B", 2), ("C", 3)], [("A", 1, 2), ("B", 2, 3), ("C", 3, None)]),
    ([("A", 1), ("A", 3), ("B", 2)], [("A", 1, 2), ("B", 2, 3), ("A", 3, None)]),
])
def test_rebuild_versions(spark, seq, expected):
    dim = scd2_rebuild(collapse_observations(base_rows(spark, seq)))
    assert versions(dim) == expected


def test_lock_and_removal_open_versions_rename_does_not(spark):
    seq = [("A", 1), ("A", 2), ("A", 3), ("A", 4), ("A", 5)]
    base = base_rows(spark, seq, locked={2: True}, removal={4: dt.date(2024, 2, 1)})
    dim = scd2_rebuild(collapse_observations(base)).orderBy("valid_from").collect()
    assert [(r.locked, r.removal_date) for r in dim] == [
        (False, None), (True, None), (False, None), (False, dt.date(2024, 2, 1)), (False, None)]
    assert dim[0].common_name == "name0"


def test_apply_closes_current_and_adds_new_station(spark):
    dim = scd2_rebuild(collapse_observations(base_rows(spark, [("A", 1)])))
    obs = collapse_observations(base_rows(spark, [("B", 5)]).unionByName(
        base_rows(spark, [("C", 6)], station="S2")))
    applied = scd2_apply(dim, obs)
    assert versions(applied.where("bike_point_id = 'S1'")) == [("A", 1, 5), ("B", 5, None)]
    assert versions(applied.where("bike_point_id = 'S2'")) == [("C", 6, None)]
    cur = {r.bike_point_id: r.nb_docks for r in dim_current(applied).collect()}
    assert cur == {"S1": 25, "S2": 30}
    as_of = dim_as_of(applied, F.lit(t(5)).cast("timestamp_ntz")).collect()
    assert {r.nb_docks for r in as_of if r.bike_point_id == "S1"} == {25}


def test_apply_keeps_stations_absent_from_feed(spark):
    dim = scd2_rebuild(collapse_observations(base_rows(spark, [("A", 1)], station="S9")))
    applied = scd2_apply(dim.unionByName(dim), collapse_observations(base_rows(spark, [("B", 2)])))
    assert versions(applied.where("bike_point_id = 'S9'")) == [("A", 1, None)]


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from("AB"), st.integers(0, 40)), min_size=2, max_size=6,
                unique_by=lambda x: x[1]),
       st.randoms(use_true_random=False))
def test_refresh_is_independent_of_batch_split_and_order(spark, seq, rnd):
    from dockline.streaming.refresh import Silver, init_silver, read_dimension, refresh_batch
    from tests.feed_docs import doc, props
    import json
    rows = []
    for state, i in seq:
        d = doc(station="S1", bag=props(modified=t(i).isoformat() + "Z", NbDocks=str(DOCKS[state])))
        rows.append((json.dumps(d), t(i).strftime("%Y-%m-%d_%H-%M-%S") + ".json", t(i)))
    rnd.shuffle(rows)
    cut = rnd.randint(1, len(rows) - 1)
    silver = Silver(tempfile.mkdtemp(prefix="dockline-scd2-"))
    init_silver(spark, silver)
    for n, part in enumerate((rows[:cut], rows[cut:])):
        batch = spark.createDataFrame(part, spec.RAW_DDL)
        refresh_batch(spark, silver, batch, n)
    got = versions(read_dimension(spark, silver))
    from dockline.operators.base import build_base
    whole = build_base(spark.createDataFrame(rows, spec.RAW_DDL))
    assert got == versions(scd2_rebuild(collapse_observations(whole)))
