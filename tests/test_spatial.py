"""Exact neighbour search and proximity clusters against brute force."""

import math
import random

from dockline.functions.geo import EARTH_RADIUS_M
from dockline.operators.spatial import connected_components, k_nearest, pairs_within


def _hav(a, b):
    p1, p2 = math.radians(a[1]), math.radians(b[1])
    dl = math.radians(b[2]) - math.radians(a[2])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))


def _points():
    rnd = random.Random(11)
    pts = [(f"s{i:03d}", 40.4 + rnd.random() * 0.05, -3.7 + rnd.random() * 0.05) for i in range(60)]
    pts += [("dup1", 40.41, -3.69), ("dup2", 40.41, -3.69)]   # same position
    pts += [("far", 10.0, 20.0), ("farther", -30.0, 150.0)]   # isolated
    return pts


def test_k_nearest_is_exact(spark):
    pts = _points()
    df = spark.createDataFrame(pts, "id string, lat double, lon double")
    got = {(r.id, r.rank): (r.neighbour, round(r.distance_m, 3))
           for r in k_nearest(df, df, k=3).collect()}
    want = {}
    for a in pts:
        ranked = sorted((round(_hav(a, b), 3), b[0]) for b in pts if b[0] != a[0])[:3]
        for k, (d, n) in enumerate(ranked, 1):
            want[(a[0], k)] = (n, d)
    assert got.keys() == want.keys()
    for key, (n, d) in want.items():
        assert abs(got[key][1] - d) < 1e-3
    assert got[("dup1", 1)] == ("dup2", 0.0)


def test_few_points_far_apart(spark):
    """Every round widens the search a little; the last ones cover the whole sphere."""
    pts = [("a", 0.0, 0.0), ("b", 0.0, 90.0), ("c", 80.0, 0.0), ("d", -60.0, -170.0)]
    df = spark.createDataFrame(pts, "id string, lat double, lon double")
    got = {(r.id, r.rank): r.neighbour for r in k_nearest(df, df, k=3).collect()}
    assert got == {(a[0], k): b[0] for a in pts
                   for k, b in enumerate(sorted((b for b in pts if b != a), key=lambda b: (round(_hav(a, b), 3), b[0])), 1)}


def test_pairs_and_components_match_union_find(spark):
    pts = _points()
    df = spark.createDataFrame(pts, "id string, lat double, lon double")
    edges = pairs_within(df, 1000.0)
    got_edges = {(r.a, r.b) for r in edges.collect()}
    want_edges = {(a[0], b[0]) for a in pts for b in pts if a[0] < b[0] and _hav(a, b) < 1000.0}
    assert got_edges == want_edges
    parent = {p[0]: p[0] for p in pts}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in want_edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for p in pts:
        groups.setdefault(find(p[0]), []).append(p[0])
    want = {m: min(g) for g in groups.values() for m in g}
    labels = connected_components(df.select("id"), edges.select("a", "b"))
    assert {r.id: r.label for r in labels.collect()} == want


def test_component_plans_do_not_grow_with_the_rounds(spark):
    """A long chain takes several rounds; the labels start from files, not from the joins of all rounds."""
    n = 40
    ids = spark.range(n).selectExpr("format_string('s%03d', id) AS id")
    edges = spark.range(n - 1).selectExpr("format_string('s%03d', id) AS a", "format_string('s%03d', id + 1) AS b")
    labels = connected_components(ids, edges)
    assert {(r.id, r.label) for r in labels.collect()} == {(f"s{i:03d}", "s000") for i in range(n)}
    assert "Join" not in labels._jdf.queryExecution().optimizedPlan().toString()
