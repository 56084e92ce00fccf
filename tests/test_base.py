"""Base and fact from hand-built documents, including the odd cases."""

import datetime as dt

import pytest

from dockline.operators.base import build_base, build_fact
from dockline.operators.observations import collapse_observations
from dockline.plans.common import base_of
from tests.feed_docs import RAW_DDL, doc, props, raw_rows

FILE = "2024-03-05_13-00-00.json"


def _base(spark, docs_by_file):
    raw = spark.createDataFrame(raw_rows(docs_by_file), RAW_DDL)
    return build_base(raw)


def test_one_well_formed_snapshot(spark):
    base = _base(spark, {FILE: [doc()]}).collect()
    assert len(base) == 1
    r = base[0]
    assert (r.bike_point_id, r.lat, r.lon, r.common_name) == ("Station_1", 51.5, -0.125, "Mill Lane")
    assert r.extract_timestamp == dt.datetime(2024, 3, 5, 13)
    assert r.modified == dt.datetime(2024, 3, 5, 12, 58, 1, 250000)
    assert (r.installed, r.locked, r.temporary) == (True, False, False)
    assert (r.install_date, r.removal_date) == (dt.date(2010, 7, 12), None)
    assert (r.nb_empty_docks, r.nb_docks, r.nb_standard_bikes, r.nb_e_bikes) == (8, 20, 9, 3)
    fact = build_fact(_base(spark, {FILE: [doc()]})).collect()
    assert tuple(fact[0]) == ("Station_1", dt.datetime(2024, 3, 5, 13), 8, 3, 9)


@pytest.mark.parametrize("bag", [[], None])
def test_documents_without_properties_never_reach_base(spark, bag):
    d = doc()
    d["additionalProperties"] = bag
    assert _base(spark, {FILE: [d]}).count() == 0


def test_missing_bag_and_excluded_only(spark):
    d = doc()
    del d["additionalProperties"]
    only_excluded = doc(bag=[p for p in props() if p["key"] in ("NbBikes", "TerminalName")])
    assert _base(spark, {FILE: [d, only_excluded]}).count() == 0


def test_unknown_key_only_gives_row_of_nulls(spark):
    base = _base(spark, {FILE: [doc(bag=[{"key": "Mystery", "value": "x",
                                           "modified": "2024-03-05T12:00:00Z"}])]}).collect()
    assert len(base) == 1 and base[0].nb_docks is None and base[0].installed is None


def test_separate_modified_splits_rows(spark):
    bag = props()
    for p in bag:
        if p["key"] == "NbDocks":
            p["modified"] = "2024-03-05T12:59:00.000Z"
    assert _base(spark, {FILE: [doc(bag=bag)]}).count() == 2


def test_repeated_key_keeps_greatest_string(spark):
    bag = props(NbDocks="9") + [{"key": "NbDocks", "value": "10",
                                 "modified": "2024-03-05T12:58:01.250Z"}]
    assert _base(spark, {FILE: [doc(bag=bag)]}).first().nb_docks == 9


def test_station_twice_in_file_gives_one_row(spark):
    assert _base(spark, {FILE: [doc(), doc()]}).count() == 1


@pytest.mark.parametrize("key,value", [("NbDocks", "many"), ("Locked", "")])
def test_uncastable_flag_or_counter_fails(spark, key, value):
    with pytest.raises(Exception):
        _base(spark, {FILE: [doc(bag=props(**{key: value}))]}).collect()


def test_epoch_and_junk_dates(spark):
    r = _base(spark, {FILE: [doc(bag=props(InstallDate="1278947280000", RemovalDate="soon"))]}).first()
    assert r.install_date == dt.date(2010, 7, 12) and r.removal_date is None


def test_numeric_string_coordinates_and_odd_names(spark):
    # Made-up station with a padded Unicode name and string coordinates.
    r = _base(spark, {FILE: [doc(name="  Plaça Nova ", lat="51.25", lon=None)]}).first()
    assert r.common_name == "  Plaça Nova " and r.lat == 51.25 and r.lon is None


def test_plan_has_no_python_udf(spark):
    plan = _base(spark, {FILE: [doc()]})._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_one_shuffle_when_input_has_enough_splits(spark):
    rows = raw_rows({FILE: [doc(station=f"S{i}") for i in range(32)]})
    cores = spark.sparkContext.defaultParallelism
    raw = spark.createDataFrame(rows, RAW_DDL).repartition(cores * 2)
    raw = spark.createDataFrame(raw.rdd, raw.schema)
    plan = build_base(raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "RoundRobinPartitioning" not in plan
    assert build_base(raw).count() == 32


def test_documents_of_one_file_are_dealt_out_before_they_are_sorted(spark, tmp_path):
    rows = raw_rows({FILE: [doc(station=f"S{i}") for i in range(8)]})
    spark.createDataFrame(rows, RAW_DDL).coalesce(1).write.parquet(f"{tmp_path}/station_raw.parquet")
    base = base_of(spark, str(tmp_path))
    assert "REBALANCE_PARTITIONS" in base._jdf.queryExecution().executedPlan().toString()
    assert base.count() == 8


def test_observations_parse_each_document_once(spark):
    nameless = doc()
    nameless["id"] = None
    obs = collapse_observations(_base(spark, {FILE: [doc(), nameless]}))
    plan = obs._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]
    assert [r.bike_point_id for r in obs.collect()] == ["Station_1"]
