"""The streaming refresh end to end: pending files, idle runs, late files,
rewritten files and crashes between writes. Documents are made up."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from dockline.streaming import refresh
from dockline.streaming.ingest import bulk_load
from dockline.streaming.refresh import (
    Silver,
    _base_with_lineage,
    init_silver,
    read_base,
    read_dimension,
    read_fact,
    read_log,
    run_once,
)
from tests.feed_docs import RAW_DDL, doc, props, raw_rows


def _land(root, label, docks="20"):
    d = doc(station="S1", bag=props(modified=label.replace("_", "T", 1)[:11] + "00:00:00Z",
                                     NbDocks=docks))
    with open(os.path.join(root, f"{label}.json"), "w") as fh:
        fh.write(json.dumps([d, doc(station="S2")]))


def _counts(spark, silver):
    return (read_base(spark, silver).count(), read_fact(spark, silver).count(),
            read_dimension(spark, silver).count())


def test_refresh_stream_steps(spark):
    work = tempfile.mkdtemp(prefix="dockline-stream-")
    land, raw = os.path.join(work, "land"), os.path.join(work, "raw")
    os.makedirs(land)
    silver = Silver(os.path.join(work, "silver"))
    init_silver(spark, silver)

    def cycle():
        bulk_load(spark, land, raw, os.path.join(work, "ckpt-raw"))
        run_once(spark, raw, silver.root)

    _land(land, "2024-03-05_13-00-00")
    _land(land, "2024-03-05_14-00-00", docks="25")
    cycle()
    assert _counts(spark, silver) == (4, 4, 3)
    batches = read_log(spark, silver).where(F.col("batch_id") >= 0).count()
    cycle()
    assert read_log(spark, silver).where(F.col("batch_id") >= 0).count() == batches
    _land(land, "2024-03-05_15-00-00")
    cycle()
    assert _counts(spark, silver)[1] == 6
    # An older label reaches base and the dimension but not the fact table.
    _land(land, "2024-03-05_12-00-00", docks="30")
    cycle()
    base, fact, dim = _counts(spark, silver)
    assert (base, fact) == (8, 6)
    assert {r.nb_docks for r in read_dimension(spark, silver).where("bike_point_id = 'S1'").collect()} \
        == {30, 20, 25}
    # A rewritten file is not read again.
    _land(land, "2024-03-05_15-00-00", docks="99")
    cycle()
    assert _counts(spark, silver) == (base, fact, dim)


def test_crash_after_each_write_recovers(spark):
    work = tempfile.mkdtemp(prefix="dockline-crash-")
    land, raw = os.path.join(work, "land"), os.path.join(work, "raw")
    os.makedirs(land)
    for i, docks in enumerate(["20", "25", "20"]):
        _land(land, f"2024-03-05_1{i}-00-00", docks=docks)
    bulk_load(spark, land, raw, os.path.join(work, "ckpt-raw"))

    clean = Silver(os.path.join(work, "clean"))
    init_silver(spark, clean)
    run_once(spark, raw, clean.root)

    fired = set()
    for step in ("base", "fact", "dimension"):
        crashed = Silver(os.path.join(work, f"crash-{step}"))
        init_silver(spark, crashed)

        def hook(s, n, step=step):
            if s == step and (step, n) not in fired:
                fired.add((step, n))
                raise RuntimeError("injected failure for the test")
        try:
            run_once(spark, raw, crashed.root, after_step=hook)
        except Exception:
            pass
        run_once(spark, raw, crashed.root)
        for read in (read_base, read_fact):
            cols = ["bike_point_id", "extract_timestamp"]
            a, b = read(spark, clean).select(*cols), read(spark, crashed).select(*cols)
            assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
        a, b = read_dimension(spark, clean), read_dimension(spark, crashed)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert len(fired) == 3


def test_dedup_keeps_first_arrival_across_batches_and_replays(spark):
    import datetime as dt
    from dockline import spec
    from dockline.streaming.aggregates import dedup_batch, read_dedup
    root = tempfile.mkdtemp(prefix="dockline-dedup-")
    t = [dt.datetime(2024, 3, 5, h) for h in range(6)]
    # Made-up documents: the same text arrives in several loads and twice in one.
    b0 = [('{"id":"a"}', "f1.json", t[1]), ('{"id":"a"}', "f1.json", t[0]),
          ('{"id":"b"}', "f1.json", t[1])]
    b1 = [('{"id":"a"}', "f1.json", t[3]), ('{"id":"a"}', "f2.json", t[3]),
          ('{"id":"c"}', "f1.json", t[4])]
    for n, rows in ((0, b0), (1, b1), (1, b1)):
        dedup_batch(spark, root, spark.createDataFrame(rows, spec.RAW_DDL), n)
    got = sorted((r.filename, r.json, r.landed_at.hour) for r in read_dedup(spark, root).collect())
    assert got == [("f1.json", '{"id":"a"}', 0), ("f1.json", '{"id":"b"}', 1),
                   ("f1.json", '{"id":"c"}', 4), ("f2.json", '{"id":"a"}', 3)]


def test_refresh_reads_its_base_rows_from_the_table(spark, tmp_path):
    silver = Silver(f"{tmp_path}/silver")
    init_silver(spark, silver)
    rows = raw_rows({"2024-03-05_13-00-00.json": [doc(station="S1"), doc(station="S2")]})
    spark.createDataFrame(rows, RAW_DDL).coalesce(1).write.parquet(f"{tmp_path}/raw")
    spark.catalog.clearCache()
    held = []
    run_once(spark, f"{tmp_path}/raw", silver.root, after_step=lambda step, n: held.append(
        (step, spark._jsparkSession.sharedState().cacheManager().isEmpty())))
    assert ("base", True) in held and ("fact", True) in held
    assert _counts(spark, silver) == (2, 2, 2)


def test_a_batch_of_one_file_is_dealt_out_before_it_is_sorted(spark):
    rows = raw_rows({"2024-03-05_13-00-00.json": [doc(station="S1"), doc(station="S2")]})
    base = _base_with_lineage(spark.createDataFrame(rows, RAW_DDL).coalesce(1))
    assert "REBALANCE_PARTITIONS" in base._jdf.queryExecution().executedPlan().toString()


def test_a_refresh_shuffles_in_small_parts_and_leaves_the_session_alone(spark, tmp_path, monkeypatch):
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before, seen = spark.conf.get(setting), []
    monkeypatch.setattr(refresh, "refresh_batch", lambda session, *_, **__: seen.append(session.conf.get(setting)))
    rows = raw_rows({"2024-03-05_13-00-00.json": [doc(station="S1")]})
    spark.createDataFrame(rows, RAW_DDL).coalesce(1).write.parquet(f"{tmp_path}/raw")
    run_once(spark, f"{tmp_path}/raw", f"{tmp_path}/silver")
    assert seen == [refresh.SHUFFLE_PART] and spark.conf.get(setting) == before != refresh.SHUFFLE_PART


def test_late_stations_join_the_others_in_one_pass_over_their_observations(spark, tmp_path, monkeypatch):
    silver, passes, apply = Silver(f"{tmp_path}/silver"), [], refresh.scd2_apply
    monkeypatch.setattr(refresh, "scd2_apply", lambda dim, obs: passes.append(obs.storageLevel.useDisk) or apply(dim, obs))
    init_silver(spark, silver)
    # Made-up snapshots: S1 is late in the second batch, S2 is not, S3 appears only in the first.
    first = {"2024-03-05_13-00-00.json": [doc(station="S1"), doc(station="S3")]}
    second = {"2024-03-05_12-00-00.json": [doc(station="S1")], "2024-03-05_14-00-00.json": [doc(station="S2")]}
    for n, files in enumerate((first, second)):
        refresh.refresh_batch(spark, silver, spark.createDataFrame(raw_rows(files), RAW_DDL), n)
    assert passes == [True, True]
    assert sorted(r.bike_point_id for r in read_dimension(spark, silver).collect()) == ["S1", "S2", "S3"]
    assert {r.bike_point_id: r.late for r in refresh.read_seen(spark, silver, 1).collect()} == {"S1": True, "S2": False, "S3": None}


def test_changed_versions_count_as_sets_of_rows(spark):
    from dockline import spec
    from dockline.operators.tables import fitted

    def dim(*rows):
        table = spark.createDataFrame([(k, a, b) for k, a, b in rows], "k string, a string, b string")
        schema = spark.createDataFrame([], spec.DIM_DDL).schema
        named = {"bike_point_id": "k", "valid_from": "cast(a AS timestamp_ntz)", "valid_to": "cast(b AS timestamp_ntz)"}
        return fitted(table.selectExpr(*(named.get(c, "NULL") for c in spec.DIM_COLUMNS)), schema)

    before = dim(("A", "2024-03-01", None), ("A", "2024-03-01", None), ("B", "2024-03-01", None), (None, None, None))
    after = dim(("A", "2024-03-01", "2024-03-02"), ("A", "2024-03-02", None), ("A", "2024-03-02", None),
                ("B", "2024-03-01", None), (None, None, None))
    assert refresh._changes(before, after).collect() == [(1, 1)]
    assert refresh._changes(after, after).collect() == refresh._changes(dim(), dim()).collect() == [(0, 0)]


def test_counts_of_a_batch_come_from_one_pass_over_its_base_rows(spark, tmp_path):
    silver = Silver(f"{tmp_path}/silver")
    init_silver(spark, silver)
    # Made-up loads: the second holds an older snapshot with a station twice and one without an id, the third no base rows.
    new, old = "2024-03-05_13-00-00.json", "2024-03-05_12-00-00.json"
    rows = [*raw_rows({new: [doc(station="S1"), doc(station="S2")]}, "2024-03-05 13:01:00"),
            *raw_rows({old: [doc(station="S1"), doc(station="S1"), doc(station=None)]}, "2024-03-05 13:02:00"),
            *raw_rows({new: [doc(bag=[])]}, "2024-03-05 13:03:00")]
    refresh.refresh_batch(spark, silver, spark.createDataFrame(rows, RAW_DDL), 0)
    assert sorted((r.filename, r.rows, r.null_key_rows) for r in refresh.read_snapshots(spark, silver, 0).collect()) == [
        (old, 2, 1), (new, 2, 0)]
    log = read_log(spark, silver).where("batch_id = 0").orderBy("landed_at").collect()
    assert [(r.base_rows, r.fact_rows, r.fact_skipped, r.null_key_rows) for r in log] == [(2, 2, 0, 0), (2, 0, 2, 1), (0, 0, 0, 0)]
    assert [(r.filename, r.skipped_rows) for r in spark.read.parquet(silver.skipped).collect()] == [(old, 2)]
