"""Corrected files, checked inserts, repaired facts, merged histories and the live status.

All stations and files are made up for the tests.
"""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from dockline import spec
from dockline.operators import corrections, tables
from dockline.operators.base import build_base
from dockline.operators.incremental import repair_fact
from dockline.operators.scd2 import merge_histories
from dockline.streaming.status import merge_status_batch, read_status
from tests.feed_docs import RAW_DDL, doc, props, raw_rows

LANDED = dt.datetime(2024, 3, 5, 20)


def files(spark, **bodies):
    """Rows of files; names are given as zone_day_hour."""
    def name(key):
        zone, day, hour = key.split("_")
        return f"zone_{zone}/2024-03-{day}_{hour}-00-00.json"
    rows = [(name(k), b if isinstance(b, str) else json.dumps(b), LANDED) for k, b in bodies.items()]
    return spark.createDataFrame(rows, "filename string, body string, landed_at timestamp_ntz")


def station(name, docks, day, hour):
    return doc(name, bag=props(f"2024-03-{day}T{hour}:00:00Z", NbDocks=str(docks)))


def contents(spark, root):
    out = {t: sorted(map(str, corrections.read_days(spark, root, t).collect())) for t in ("raw", "base", "fact")}
    return out | {"dimension": sorted(map(str, corrections.read_dimension(spark, root).collect()))}


FIRST = {
    "a_05_10": [station("S1", 10, "05", 10), station("S2", 20, "05", 10)],
    "a_05_11": [station("S1", 12, "05", 11), station("S2", 20, "05", 11)],
    "b_05_11": [station("S3", 5, "05", 11)],
    "b_06_10": [station("S4", 7, "06", 10)],
    "a_07_10": [station("S1", 12, "07", 10)],
}
CORRECTED = {
    "a_05_11": [station("S1", 10, "05", 11)],  # no change of capacity after all, and no S2
    "b_06_10": "[]",  # leaves its day empty and S4 without a trace
    "b_05_11": '[{"id": "S3"',  # cut short on purpose
    "a_08_10": [station("S5", 1, "08", 10)],
}


def test_corrected_files_replace_what_they_gave(spark, tmp_path, monkeypatch):
    fresh, corrected, crashed = (str(tmp_path / n) for n in ("fresh", "corrected", "crashed"))
    last = FIRST | {k: v for k, v in CORRECTED.items() if k != "b_05_11"}
    corrections.load_files(files(spark, **last), fresh)
    want = contents(spark, fresh)
    assert "S4" not in str(want) and "S3" in str(want)

    for root in (corrected, crashed):
        corrections.load_files(files(spark, **FIRST), root)
    for _ in range(2):  # the second time changes nothing
        corrections.reload_files(files(spark, **CORRECTED), corrected)
        assert contents(spark, corrected) == want

    write = corrections._write_days
    for step in ("base", "fact"):
        def fail(rows, root, table, days=None, step=step):
            write(rows, root, table, days)
            if table == step:
                raise RuntimeError("stopped by the test")
        monkeypatch.setattr(corrections, "_write_days", fail)
        with pytest.raises(RuntimeError):
            corrections.reload_files(files(spark, **CORRECTED), crashed)
    monkeypatch.setattr(corrections, "_write_days", write)
    corrections.reload_files(files(spark, **CORRECTED), crashed)
    assert contents(spark, crashed) == want


def test_appended_rows_match_by_position_and_type(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([("a", 1, 1.5)], "name string, n bigint, x double").write.parquet(path)
    tables.append(spark.createDataFrame([("b", 2, None)], "n string, x int, name void"), path)
    for ddl, row in [("a string, b bigint", ("c", 1)), ("a string, b string, c double", ("c", "3", 1.0)),
                     ("a bigint, b bigint, c double", (1, 1, 1.0)), ("a string, b double, c double", ("c", 1.0, 1.0)),
                     ("a string, b bigint, c double, d string", ("c", 1, 1.0, "x"))]:
        with pytest.raises(tables.ColumnMismatch):
            tables.append(spark.createDataFrame([row], ddl), path)
    assert sorted(map(tuple, spark.read.parquet(path).collect()), key=str) == [("a", 1, 1.5), ("b", 2, None)]


def test_repaired_fact(spark):
    t = [dt.datetime(2024, 3, 5, h) for h in range(4)]
    fact = spark.createDataFrame([("S1", t[0], 1, None, 9), ("S1", t[0], 2, None, None), ("S1", t[1], 3, 3, 3), (None, t[1], 1, 1, 1)],
                                 spec.FACT_DDL)
    base = spark.createDataFrame([("S1", t[1], None, 7, 4), ("S1", t[1], 5, 6, None), ("S2", t[2], 0, 0, 0)], spec.FACT_DDL)
    want = {("S1", t[0], 2, None, 9), ("S1", t[1], 5, 7, 4), ("S2", t[2], 0, 0, 0)}
    once = repair_fact(fact, base)
    assert once.count() == 3 and set(map(tuple, once.collect())) == want
    assert set(map(tuple, repair_fact(once, base).collect())) == want


def test_merged_histories_never_overlap(spark):
    rng = random.Random(3)

    def history(first):
        rows = []
        for _ in range(150):
            start = first + rng.randrange(40)
            end = rng.choice([None, start + rng.randrange(-2, 30)])
            times = [None if d is None else dt.datetime(2023, 1, 1) + dt.timedelta(days=d) for d in (start, end)]
            rows.append((rng.choice(["S1", "S2", "S3", "S4", None]), 1.0, 2.0, rng.choice(["x", None]), rng.randrange(9), True, None,
                         None, None, *times))
        return spark.createDataFrame(rows, spec.DIM_DDL)

    dim = history(30).where("bike_point_id != 'S3'").checkpoint()
    older = history(0).where("bike_point_id != 'S4'").checkpoint()
    merged = merge_histories(dim, older).checkpoint()
    versions = {}
    for r in merged.orderBy("bike_point_id", "valid_from").collect():
        versions.setdefault(r.bike_point_id, []).append(r)
    assert set(versions) == {"S1", "S2", "S3", "S4"}
    for rows in versions.values():
        assert all(a.valid_to is not None and a.valid_to <= b.valid_from for a, b in zip(rows, rows[1:], strict=False))
    assert merge_histories(merged, older).exceptAll(merged).isEmpty()


def test_status_does_not_depend_on_batches(spark, tmp_path):
    def at(hour, **values):
        return props(f"2024-03-05T{hour}:00:00Z", **values)
    docs = {"2024-03-05_10-00-00.json": [doc("S1", bag=at(10)), doc("S2", bag=at(10, NbEBikes="1"))],
            "2024-03-05_12-00-00.json": [doc("S1", bag=at(12, NbEBikes="9")), doc("S1", bag=at(12, NbEBikes="10")), doc("S1", bag=at(11, NbDocks="30")),
                                         doc("S3", bag=[])],
            "2024-03-05_11-00-00.json": [doc("S1", bag=at(11, NbEBikes="77")), doc(None, bag=at(11))]}
    rows = raw_rows(docs)
    rng, seen = random.Random(1), set()
    for n in range(4):
        root = str(tmp_path / str(n))
        parts = [[r] for r in rows] if n else [rows]
        rng.shuffle(parts)
        for i, part in enumerate(parts[: n + 3] + ([sum(parts[n + 3:], [])] if parts[n + 3:] else [])):
            for _ in range(1 + i % 2):  # some batches are replayed
                merge_status_batch(spark, root, spark.createDataFrame(part, RAW_DDL), i)
        seen.add(str(sorted(read_status(spark, root).collect())))
    assert len(seen) == 1
    status = {r.bike_point_id: r for r in read_status(spark, root).collect()}
    assert set(status) == {"S1", "S2"}
    assert (status["S1"].observed_at.hour, status["S1"].nb_e_bikes, status["S1"].nb_docks) == (12, 9, 30)


def test_base_of_a_day_needs_only_its_own_rows(spark):
    raw = spark.createDataFrame(raw_rows({"2024-03-05_10-00-00.json": [doc("S1")], "2024-03-06_10-00-00.json": [doc("S1")]}), RAW_DDL)
    whole = build_base(raw)
    parts = [build_base(raw.where(F.col("filename").startswith(f"2024-03-{d}"))) for d in ("05", "06")]
    assert whole.exceptAll(parts[0].unionByName(parts[1])).isEmpty() and whole.count() == 2
