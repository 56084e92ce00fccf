"""The fact table's global, strict high-water mark."""

import datetime as dt

import pytest

from dockline import spec
from dockline.operators.incremental import append_fact, high_water_mark, past_mark, skipped_by_mark


def _t(h, m=0):
    return dt.datetime(2024, 3, 5, h, m)


def _fact(spark, times, station="S1"):
    return spark.createDataFrame([(station, t, 1, 1, 1) for t in times], spec.FACT_DDL)


def _base(spark, rows):
    data = [(s, 51.0, 0.1, "n", t, t, True, False, None, None, False, 1, 3, 1, 1) for s, t in rows]
    return spark.createDataFrame(data, spec.BASE_DDL)


@pytest.mark.parametrize("fact_times,base_rows,floor,expected", [
    ([_t(11)], [("S1", _t(10)), ("S1", _t(11)), ("S1", _t(12))], "1900-01-01 00:00:00", [_t(12)]),
    ([_t(11)], [("S1", _t(10, 30))], "1900-01-01 00:00:00", []),
    ([_t(11)], [("S2", _t(11))], "1900-01-01 00:00:00", []),
    ([], [("S1", _t(10)), ("S1", _t(11))], "1900-01-01 00:00:00", [_t(10), _t(11)]),
    ([], [("S1", _t(10)), ("S1", _t(11))], None, []),
])
def test_mark_is_global_and_strict(spark, fact_times, base_rows, floor, expected):
    fact, base = _fact(spark, fact_times), _base(spark, base_rows)
    got = sorted(r.extract_timestamp for r in past_mark(base, fact, floor).collect())
    assert got == expected
    assert append_fact(fact, base, floor).count() == len(fact_times) + len(expected)
    assert skipped_by_mark(base, fact, floor).first()[0] == len(base_rows) - len(expected)


def test_mark_row(spark):
    assert tuple(high_water_mark(_fact(spark, [])).first()) == (dt.datetime(1900, 1, 1), 0)
    assert tuple(high_water_mark(_fact(spark, [_t(9), _t(11)])).first()) == (_t(11), 2)
