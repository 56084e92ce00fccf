import datetime as dt

import pytest
from pyspark.sql import functions as F

from dockline.functions.parsing import (
    feed_date,
    path_snapshot_time,
    snapshot_time,
    strict_cast,
    zoneless_timestamp,
)


def _one(spark, expr, value, ddl="s string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("2010-07-12", dt.date(2010, 7, 12)),
    ("1278947280000", dt.date(2010, 7, 12)),
    ("0", dt.date(1970, 1, 1)),
    ("", None),
    ("soon", None),
    ("2024-02-30", None),
    (" 2024-01-05", None),
    ("99999999999999999999999", None),
    (None, None),
])
def test_feed_date(spark, text, expected):
    assert _one(spark, feed_date(F.col("s")), text) == expected


@pytest.mark.parametrize("name,hour", [
    ("2024-03-05_00-00-00.json", 0), ("2024-03-05_12-00-00.json", 12),
    ("2024-03-05_23-59-59.json", 23), ("zone_07/2024-03-05_13-00-00.json", 13),
])
def test_snapshot_time_24_hour_clock(spark, name, hour):
    assert _one(spark, snapshot_time(F.col("s")), name).hour == hour


def test_label_found_in_folder_name(spark):
    got = _one(spark, path_snapshot_time(F.col("s")), "label=2024-03-05_13-00-00/part-0001.json")
    assert got == dt.datetime(2024, 3, 5, 13)


def test_bad_name_fails(spark):
    with pytest.raises(Exception):
        _one(spark, snapshot_time(F.col("s")), "latest.json")


@pytest.mark.parametrize("text,expected", [
    ("2024-03-05T12:58:01.250Z", dt.datetime(2024, 3, 5, 12, 58, 1, 250000)),
    ("2024-03-05T12:58:01.250123Z", dt.datetime(2024, 3, 5, 12, 58, 1, 250123)),
    ("2024-03-05T12:58:01.250+00:00", dt.datetime(2024, 3, 5, 12, 58, 1, 250000)),
    ("2024-03-05T12:58:01.250+02:00", dt.datetime(2024, 3, 5, 12, 58, 1, 250000)),
    (None, None),
])
def test_modified_is_zoneless(spark, text, expected):
    assert _one(spark, zoneless_timestamp(F.col("s")), text) == expected


def test_strict_cast_fails_on_bad_value(spark):
    assert _one(spark, strict_cast(F.col("s"), "bigint", "n"), "42") == 42
    assert _one(spark, strict_cast(F.col("s"), "bigint", "n"), None) is None
    with pytest.raises(Exception):
        _one(spark, strict_cast(F.col("s"), "bigint", "n"), "many")
    with pytest.raises(Exception):
        _one(spark, strict_cast(F.col("s"), "boolean", "flag"), "")
