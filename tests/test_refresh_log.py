"""One log row a load, however loads are spread over batches. The stations are made up for the test."""

from dockline.streaming.refresh import Silver, init_silver, read_base, read_fact, read_log, refresh_batch
from tests.feed_docs import RAW_DDL, doc, props, raw_rows


def test_one_row_a_load(spark, tmp_path):
    bag = props("2024-03-05T09:00:00Z")
    loads = [
        raw_rows({"2024-03-05_10-00-00.json": [doc("S1", bag=bag), doc("S2", bag=bag)]}, "2024-03-05 10:01:00"),
        raw_rows({"a/2024-03-05_12-00-00.json": [doc("S1", bag=bag)], "b/2024-03-05_12-00-00.json": [doc("S1", bag=bag)]}, "2024-03-05 12:01:00"),
        raw_rows({"2024-03-05_11-00-00.json": [doc("S1", bag=bag)]}, "2024-03-05 12:30:00"),  # late
        raw_rows({"2024-03-05_13-00-00.json": [doc("S1", bag=[])]}, "2024-03-05 13:01:00"),  # nothing for base
    ]
    logs = []
    for name, batches in [("one", [sum(loads, [])]), ("each", loads)]:
        silver = Silver(str(tmp_path / name))
        init_silver(spark, silver)
        for n, rows in enumerate(batches):
            refresh_batch(spark, silver, spark.createDataFrame(rows, RAW_DDL), n)
        log = read_log(spark, silver).where("batch_id >= 0").orderBy("landed_at").collect()
        logs.append([(r.landed_at.isoformat()[11:16], r.base_rows, r.fact_rows, r.fact_skipped) for r in log])
        # A snapshot of one station counts once, also from two folders.
        assert (read_base(spark, silver).count(), read_fact(spark, silver).count()) == (4, 3)
    assert logs[0] == logs[1] == [("10:01", 2, 2, 0), ("12:01", 1, 1, 0), ("12:30", 1, 0, 1), ("13:01", 0, 0, 0)]
