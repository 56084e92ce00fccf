"""Approximate summaries against exact answers, and the learned reports' laws."""

import math
import os

import pytest
from pyspark.sql import functions as F

from dockline.operators.observations import bikes
from dockline.plans import approx, ml
from dockline.plans.common import observations_of
from tests.compare import duck


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_distinct_stations_within_tolerance(spark, folder):
    got = {r.day: r.stations_approx for r in
           approx.approx_distinct_stations_per_day(spark, folder).collect()}
    exact = dict(duck(folder).execute("""
        SELECT CAST(strptime(replace(filename, '.json', ''), '%Y-%m-%d_%H-%M-%S') AS DATE),
               count(DISTINCT json_extract_string(json, '$.id'))
        FROM station_raw WHERE json_extract_string(json, '$.id') IS NOT NULL GROUP BY 1""").fetchall())
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= (2 if n < 40 else 0.05 * n)


def test_quantile_ranks_within_one_percent(spark, folder):
    vals = sorted(r.b for r in observations_of(spark, folder).select(bikes().alias("b"))
                  .where(F.col("b").isNotNull()).collect())
    n = len(vals)
    for r in approx.approx_bike_quantiles(spark, folder).collect():
        target = math.ceil(r.q * n)
        lo = sum(1 for v in vals if v < r.value) + 1
        hi = sum(1 for v in vals if v <= r.value)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters(spark, folder):
    got = {r.bike_point_id: r.docs_approx for r in approx.heavy_hitter_stations(spark, folder).collect()}
    counts = dict(duck(folder).execute("""
        SELECT json_extract_string(json, '$.id'), count(*) FROM station_raw
        WHERE json_extract_string(json, '$.id') IS NOT NULL GROUP BY 1""").fetchall())
    total = sum(counts.values())
    for k, c in counts.items():
        if c > 0.05 * total:
            assert abs(got[k] - c) <= 0.005 * total
        if c < 0.04 * total:
            assert k not in got


def test_forecast_beats_last_value(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = ml.availability_forecast(spark, folder)
    feats = ml.forecast_features(observations_of(spark, folder)).select(
        "bike_point_id", "extract_timestamp", "prev_bikes")
    j = out.join(feats, ["bike_point_id", "extract_timestamp"]).agg(
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("prev_bikes") - F.col("actual"))).alias("last"),
        F.count(F.lit(1)).alias("n")).first()
    assert j.n > 0 and j.model <= j.last + 1e-9


def test_clusters_cover_every_positioned_station(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = ml.station_location_clusters(spark, folder, k=3).collect()
    assert rows and len({r.bike_point_id for r in rows}) == len(rows)
    assert {r.cluster for r in rows} <= {0, 1, 2}
    assert all(r.distance_m >= 0 for r in rows)
