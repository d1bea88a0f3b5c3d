"""Iterative graph algorithms expressed as DataFrame rounds.

Each round is a join and an aggregate; the state is checkpointed to the
shared checkpoint folder after every round so lineage stays short and a lost
executor only repeats the current round.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timetabler.session import shared_dir

EARTH_RADIUS_M = 6_371_008.8


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of the mean Earth radius."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def near_pairs(points: DataFrame, radius_m: float, cell_rows: int = 20_000) -> DataFrame:
    """Pairs (a, b, distance_m) of points (id, lat, lon) with a < b and a
    distance of at most ``radius_m``.

    Points fall into grid cells at least ``radius_m`` wide; each point is
    matched only against the points of its own and the eight neighbouring
    cells through an equi-join on the cell, never against every point.
    Latitude bands are ``radius_m`` high.  A band's cells are as wide in
    longitude as ``radius_m`` is at the highest latitude of the band and its
    two neighbours, so any two points within ``radius_m`` of each other sit
    in adjacent cells; the width follows from the band number alone, and an
    odd point near a pole widens only its own bands.  A whole number of cells
    goes around each band, and the last one borders on the first.

    A crowded cell (more than ``cell_rows`` points) would put all of its
    candidate pairs into one task, so it is split into S blocks on each side
    (S = points / ``cell_rows``, rounded up): a probe goes to block
    ``hash(a) mod S`` and is copied to every target block, a target goes to
    block ``hash(b) mod S`` and is copied to every probe block.  Each pair of
    points still meets in exactly one (cell, probe block, target block) task.
    The crowded-cell list has at most points / ``cell_rows`` rows, which
    bounds its broadcast."""
    dlat = math.degrees(radius_m / EARTH_RADIUS_M)

    def band_width(band: Column) -> Column:
        highest = F.least(F.greatest(F.abs((band - 1) * dlat), F.abs((band + 2) * dlat)), F.lit(89.0))
        return F.lit(dlat) / F.cos(F.radians(highest))

    def around(band: Column) -> Column:
        return F.greatest(F.floor(F.lit(360.0) / band_width(band)), F.lit(1)).cast("long")

    def cell_x(lon: Column, band: Column, step: int = 0) -> Column:
        return F.pmod(F.floor((lon + 180) / 360 * around(band)).cast("long") + step, around(band))

    cells = (points.withColumn("cy", F.floor(F.col("lat") / dlat).cast("long"))
             .withColumn("cx", cell_x(F.col("lon"), F.col("cy"))))
    crowded = F.broadcast(cells.groupBy("cy", "cx").agg(F.count(F.lit(1)).alias("_n"))
                          .where(F.col("_n") > cell_rows)
                          .select("cy", "cx", F.ceil(F.col("_n") / cell_rows).cast("int").alias("_splits")))
    splits = F.coalesce(F.col("_splits"), F.lit(1))
    every_block = F.explode(F.sequence(F.lit(0), splits - 1))

    nearby = F.array_distinct(F.array(*[
        F.struct((F.col("cy") + dy).alias("cy"), cell_x(F.col("lon"), F.col("cy") + dy, dx).alias("cx"))
        for dy in (-1, 0, 1) for dx in (-1, 0, 1)]))
    probes = (cells.select(F.col("id").alias("a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"),
                           F.explode(nearby).alias("cell"))
              .select("a", "lat_a", "lon_a", "cell.cy", "cell.cx")
              .join(crowded, ["cy", "cx"], "left")
              .select("a", "lat_a", "lon_a", "cy", "cx",
                      F.pmod(F.xxhash64("a"), splits).cast("int").alias("pb"), every_block.alias("tb")))
    targets = (cells.select(F.col("id").alias("b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"),
                            "cy", "cx")
               .join(crowded, ["cy", "cx"], "left")
               .select("b", "lat_b", "lon_b", "cy", "cx",
                       every_block.alias("pb"), F.pmod(F.xxhash64("b"), splits).cast("int").alias("tb")))
    pairs = probes.join(targets, ["cy", "cx", "pb", "tb"]).where(F.col("a") < F.col("b"))
    dist = haversine_m(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return pairs.select("a", "b", dist.alias("distance_m")).where(F.col("distance_m") <= radius_m)


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) with component the smallest id of its connected
    component.  ``vertices`` has ``id``; ``edges`` has ``a`` and ``b``
    (undirected).

    Each pass gives every vertex the first vertex, in a random order of that
    pass, among those at most two edges away, and merges vertices that got the
    same one.  A constant share of the vertices disappears per pass, whatever
    the shape of the graph, so long paths end in a logarithmic number of
    passes.  The loop ends when no edge is left, never earlier."""
    shared_dir(vertices.sparkSession)
    live = edges.select("a", "b").where("a != b")
    live = live.unionByName(live.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    merges, turn = [], 0
    while live.limit(1).count():
        def ranked(column: str, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), F.col(column)).alias("rank"), F.col(column).alias("v"))

        near = live.groupBy("a").agg(F.least(F.min(ranked("b")), F.first(ranked("a"))).alias("near"))
        further = live.join(near.select(F.col("a").alias("b"), "near"), "b").groupBy("a").agg(F.min("near").alias("near"))
        merge = further.select(F.col("a").alias("old"), F.col("near.v").alias("new")).checkpoint()
        merges.append(merge)
        live = (live.join(merge.select(F.col("old").alias("a"), F.col("new").alias("to_a")), "a")
                .join(merge.select(F.col("old").alias("b"), F.col("new").alias("to_b")), "b")
                .where("to_a != to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct().checkpoint())
        turn += 1
    merged = vertices.select("id", F.col("id").alias("label")).distinct()
    for merge in merges:
        merged = (merged.join(merge, merged["label"] == merge["old"], "left")
                  .select("id", F.coalesce("new", "label").alias("label")))
    merged = merged.checkpoint() if merges else merged
    smallest = merged.groupBy("label").agg(F.min("id").alias("component"))
    return merged.join(smallest, "label").select("id", "component")
