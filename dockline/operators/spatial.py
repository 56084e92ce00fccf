"""Exact neighbour search on the sphere without comparing all pairs.

Points are placed on the unit sphere as (x, y, z) and bucketed into cubic
cells of edge ``c`` (a chord length). Any two points whose chord distance is
at most ``c`` lie in the same or adjacent cells, so joining each query with
the 27 cells around it finds every point within that radius. The k-nearest
search starts with small cells and retries only unresolved queries with
cells ``growth`` times larger, so each round touches a bounded neighbourhood and
the number of rounds is logarithmic in the spread of the data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockline.functions.geo import EARTH_RADIUS_M, chord_for_metres, haversine_m, unit_vector
from dockline.sources.tables import staged

_OFFSETS = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]


def with_unit_vector(points: DataFrame) -> DataFrame:
    x, y, z = unit_vector(F.col("lat"), F.col("lon"))
    return points.withColumn("_x", x).withColumn("_y", y).withColumn("_z", z)


def _cell(df: DataFrame, size: float) -> DataFrame:
    return (df.withColumn("_cx", F.floor(F.col("_x") / size))
              .withColumn("_cy", F.floor(F.col("_y") / size))
              .withColumn("_cz", F.floor(F.col("_z") / size)))


def _neighbour_cells(df: DataFrame) -> DataFrame:
    offs = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c"))
                     for a, b, c in _OFFSETS])
    return (df.withColumn("_o", F.explode(offs))
              .withColumn("_cx", F.col("_cx") + F.col("_o.a"))
              .withColumn("_cy", F.col("_cy") + F.col("_o.b"))
              .withColumn("_cz", F.col("_cz") + F.col("_o.c"))
              .drop("_o"))


def pairs_within(points: DataFrame, metres: float) -> DataFrame:
    """Unordered pairs (a < b by id) of points closer than ``metres``.

    ``points`` has columns ``id``, ``lat``, ``lon``; returns ``a``, ``b``,
    ``distance_m``.
    """
    size = chord_for_metres(metres) * 1.000001
    p = _cell(with_unit_vector(points.select("id", "lat", "lon")), size)
    q = _neighbour_cells(p).select(
        F.col("id").alias("a"), F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"),
        "_cx", "_cy", "_cz")
    c = p.select(F.col("id").alias("b"), F.col("lat").alias("b_lat"),
                 F.col("lon").alias("b_lon"), "_cx", "_cy", "_cz")
    j = q.join(c, ["_cx", "_cy", "_cz"]).where(F.col("a") < F.col("b"))
    d = haversine_m(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon"))
    return j.select("a", "b", d.alias("distance_m")).where(F.col("distance_m") < metres)


def k_nearest(queries: DataFrame, candidates: DataFrame, k: int,
              exclude_self: bool = True, start_metres: float = 300.0,
              growth: float = 2.0) -> DataFrame:
    """The ``k`` nearest candidates of every query point, exactly.

    Both inputs have ``id``, ``lat``, ``lon`` (non-NULL). Returns ``id``,
    ``rank`` (1..k), ``neighbour``, ``distance_m``; ties go to the smaller
    neighbour id. A query with fewer than ``k`` candidates in total gets
    fewer rows, and one with none gets no row. Every round starts from the
    files that the one before it wrote.
    """
    q_all = staged(with_unit_vector(queries.select("id", "lat", "lon")), "search-points")
    c_all = staged(with_unit_vector(candidates.select("id", "lat", "lon")), "candidates")
    pending = q_all
    results = []
    metres = start_metres
    while True:
        size = chord_for_metres(metres)
        final = size >= 2.0
        if final:
            size = 4.0
        cq = _neighbour_cells(_cell(pending, size)).select(
            F.col("id").alias("q"), F.col("lat").alias("q_lat"), F.col("lon").alias("q_lon"),
            "_cx", "_cy", "_cz")
        cc = _cell(c_all, size).select(
            F.col("id").alias("neighbour"), F.col("lat").alias("n_lat"),
            F.col("lon").alias("n_lon"), "_cx", "_cy", "_cz")
        j = cq.join(cc, ["_cx", "_cy", "_cz"])
        if exclude_self:
            j = j.where(F.col("q") != F.col("neighbour"))
        j = j.withColumn("distance_m", haversine_m("q_lat", "q_lon", "n_lat", "n_lon"))
        w = Window.partitionBy("q").orderBy("distance_m", "neighbour")
        top = (j.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
               .select("q", "rank", "neighbour", "distance_m"))
        top = staged(top, "neighbours")
        if final:
            results.append(top)
            break
        # Resolved: k candidates found and the k-th is inside the radius
        # that the 27 cells are sure to cover.
        radius = 2 * EARTH_RADIUS_M * math.asin(min(1.0, size / 2)) * 0.999999
        status = top.groupBy("q").agg(F.count(F.lit(1)).alias("_n"),
                                      F.max("distance_m").alias("_far"))
        done = status.where((F.col("_n") == k) & (F.col("_far") <= radius)).select("q")
        results.append(top.join(done, "q", "left_semi"))
        pending = staged(pending.join(done.withColumnRenamed("q", "id"), "id", "left_anti"), "search-points")
        if pending.isEmpty():
            break
        metres *= growth
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(F.col("q").alias("id"), F.col("rank").cast("int").alias("rank"),
                      "neighbour", "distance_m")


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Label every vertex with the least vertex id of its connected component.

    ``vertices`` has ``id``; ``edges`` has ``a``, ``b`` (undirected). Each
    round a vertex takes the least label among itself and its neighbours,
    then the label of its label (pointer jumping), so long chains collapse
    in a number of rounds logarithmic in their length. Labels are always
    ids of the same component and the least one is a fixed point, so the
    rounds end with every vertex labelled by its component's least id.
    Every round starts from the files that the one before it wrote: it reads
    the labels several times, so plans would otherwise multiply by the round.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = staged(both.distinct(), "links")
    labels = staged(vertices.select("id", F.col("id").alias("label")).distinct(), "labels")
    for _ in range(max_rounds):
        offers = both.join(labels.withColumnRenamed("id", "b"), "b").select(
            F.col("a").alias("id"), F.col("label").alias("offer"))
        best = offers.groupBy("id").agg(F.min("offer").alias("offer"))
        step = staged(labels.join(best, "id", "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
            F.col("label").alias("_old")), "offers")
        hop = step.select(F.col("id").alias("_via"), F.col("label").alias("_hop"))
        new = staged(step.join(hop, step["label"] == hop["_via"], "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("_hop"), F.col("label"))).alias("label"),
            "_old"), "labels")
        labels = new.select("id", "label")
        if new.where(F.col("label") != F.col("_old")).isEmpty():
            return labels
    raise RuntimeError("connected components did not converge")
