"""Small cases with results worked out by hand. All documents are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from dockline import spec
from dockline.functions.parsing import feed_date
from dockline.operators.base import build_base, flatten_properties, project_station
from dockline.operators.scd2 import scd2_apply
from dockline.plans.quality import quarantine_split
from dockline.sources.tables import read_raw
from dockline.streaming.aggregates import merge_totals_batch, read_totals
from dockline.streaming.refresh import Silver, init_silver, read_dimension, refresh_batch, refresh_call

MODIFIED = "2024-01-05T10:00:00Z"


def raw(spark, *docs):
    rows = [(d, "2024-01-05_13-00-00.json", dt.datetime(2024, 1, 5, 13)) for d in docs]
    return spark.createDataFrame(rows, spec.RAW_DDL)


def station(*entries, lat="51.5"):
    return f'{{"id": "S1", "lat": "{lat}", "lon": "0.1", "commonName": "A", "additionalProperties": [{", ".join(entries)}]}}'


def entry(key, value):
    return f'{{"key": "{key}", "value": "{value}", "modified": "{MODIFIED}"}}'


def test_odd_bag_element_leaves_the_others(spark):
    text = json.dumps(entry("NbDocks", "12"))  # a string that holds an entry is no entry
    docs = raw(spark, station(entry("NbDocks", "9"), "7", '"x"', text))
    assert [(r.key, r.value) for r in flatten_properties(project_station(docs)).collect()] == [("NbDocks", "9")]
    assert [r.nb_docks for r in build_base(docs).collect()] == [9]


def test_trailing_newline_is_no_date(spark):
    texts = spark.createDataFrame([("1278947280000",), ("1278947280000\n",), ("2024-01-05\n",)], "t string")
    assert [r.d for r in texts.select(feed_date(F.col("t")).alias("d")).collect()] == [dt.date(2010, 7, 12), None, None]


def test_quarantine_reasons(spark):
    docs = raw(spark, station(entry("NbDocks", "5\\n")), station(entry("NbDocks", "5"), lat="NaN"),
               station(entry("NbDocks", "5"), lat="1d"), station(entry("NbDocks", "5")))
    clean, bad = quarantine_split(docs)
    assert sorted(r.reasons for r in bad.collect()) == [["bad_coordinates"], ["bad_coordinates"], ["bad_counter"]]
    assert clean.count() == 1


def test_open_row_without_start_is_closed(spark):
    dim = spark.createDataFrame([("S1", 51.5, 0.1, "A", 5, None, None, None, None, None, None)], spec.DIM_DDL)
    seen = dt.datetime(2024, 1, 5, 10)
    obs = dim.drop("valid_from", "valid_to").withColumn("nb_docks", F.lit(9).cast("bigint")).withColumn(
        "ord", F.lit(seen).cast("timestamp_ntz")).withColumn("extract_timestamp", F.lit(seen).cast("timestamp_ntz"))
    rows = {r.nb_docks: (r.valid_from, r.valid_to) for r in scd2_apply(dim, obs).collect()}
    assert rows == {5: (None, seen), 9: (seen, None)}


def test_refresh_call_reports_its_own_counts(spark, tmp_path):
    silver = Silver(str(tmp_path / "silver"))
    init_silver(spark, silver, fact=spark.createDataFrame([], spec.FACT_DDL), dimension=spark.createDataFrame([], spec.DIM_DDL))
    raw(spark, station(entry("NbDocks", "9"))).write.parquet(str(tmp_path / "raw"))

    def call():
        return {r.step: r.rows for r in refresh_call(spark, str(tmp_path / "raw"), silver.root).collect()}

    assert call() == {"base_rows": 1, "fact_rows": 1, "fact_skipped": 0, "dim_closed": 0, "dim_opened": 1}
    assert call() == dict.fromkeys(["base_rows", "fact_rows", "fact_skipped", "dim_closed", "dim_opened"], 0)


def test_refresh_does_not_depend_on_batches_with_an_existing_dimension(spark, tmp_path):
    """A current row that starts after some observations, and one without a start."""
    dim = spark.createDataFrame(
        [("S1", 51.5, 0.1, "A", 5, None, None, None, None, dt.datetime(2024, 1, 5, 12), None),
         ("S2", 51.5, 0.1, "B", 5, None, None, None, None, None, None)], spec.DIM_DDL)
    loads = []
    for hour, docks in ((10, 9), (11, 5), (13, 7)):
        docs = [station(entry("NbDocks", docks).replace("T10", f"T{hour}")).replace("S1", key) for key in ("S1", "S2")]
        loads.append(spark.createDataFrame(
            [(d, f"2024-01-05_{hour}-00-00.json", dt.datetime(2024, 1, 5, hour)) for d in docs], spec.RAW_DDL))

    def refreshed(name, order):
        silver = Silver(str(tmp_path / name))
        init_silver(spark, silver, dimension=dim)
        for batch_id, batch in enumerate(order):
            refresh_batch(spark, silver, batch, batch_id)
        return sorted(((r.bike_point_id, r.nb_docks, r.valid_from, r.valid_to) for r in read_dimension(spark, silver).collect()), key=str)

    def at(hour):
        return dt.datetime(2024, 1, 5, hour)

    want = sorted([("S1", 9, at(10), at(11)), ("S1", 5, at(11), at(13)), ("S1", 7, at(13), None),
                   ("S2", 5, None, at(10)), ("S2", 9, at(10), at(11)), ("S2", 5, at(11), at(13)), ("S2", 7, at(13), None)], key=str)
    assert refreshed("one", [loads[0].union(loads[1]).union(loads[2])]) == want
    assert refreshed("each", loads) == want
    assert refreshed("reversed", loads[::-1]) == want


def test_totals_do_not_depend_on_batches(spark, tmp_path):
    """The greatest text wins between repeated counters, "9" over "10"."""
    docs = [raw(spark, station(entry("NbStandardBikes", n))) for n in ("10", "9")]
    merge_totals_batch(spark, str(tmp_path / "one"), docs[0].union(docs[1]), 0)
    for n, batch in [*enumerate(docs), (1, docs[1])]:  # the last one twice
        merge_totals_batch(spark, str(tmp_path / "two"), batch, n)
    assert [[r.standard_bikes for r in read_totals(spark, str(tmp_path / name)).collect()] for name in ("one", "two")] == [[9], [9]]


def test_quarantine_checks_each_document_once(spark):
    docs = spark.createDataFrame([("{}", "2024-01-05_13-00-00.json", None)], "json string, filename string, landed_at timestamp_ntz")
    clean, bad = quarantine_split(docs)
    assert bad.inputFiles() and clean.inputFiles() == bad.inputFiles()


def test_many_raw_files_are_not_read_by_one_task(spark, tmp_path):
    rows = "'{}' AS json", "'2024-01-05_13-00-00.json' AS filename", "localtimestamp() AS landed_at"
    spark.range(0, 12, 1, 12).selectExpr(*rows).write.parquet(f"{tmp_path}/station_raw.parquet")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert read_raw(spark, str(tmp_path)).rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
