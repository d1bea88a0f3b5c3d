"""The nearest other stops of every stop."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timetabler.operators.graph import EARTH_RADIUS_M, haversine_m
from timetabler.session import shared_dir
from timetabler.sources.feed import read_feed

#: Width of the first search ring; each next one is twice as wide.
FIRST_RING_M = 200.0


def on_earth(stops: DataFrame) -> DataFrame:
    """Stops with two usable coordinates, neither zero."""
    return stops.where("stop_lat between -90 and 90 and stop_lon between -180 and 180 and stop_lat != 0 and stop_lon != 0")


def cell(axis: str, width: float) -> Column:
    return F.floor((F.col(axis) + 1) / width).cast("long").alias(f"c{axis}")


def nearest_stops(stops: DataFrame, k: int = 5, first_ring_m: float = FIRST_RING_M) -> DataFrame:
    """(stop_id, rank, near_stop_id, distance_m): the k nearest other stops of
    every located stop, ties by id.

    Stops become points on the unit sphere, filed in cubes of space, where
    neither poles nor the date line need care.  All points within a cube's
    width of a stop lie in its own and the 26 cubes around, found by an
    equi-join.  A stop that has k neighbours within that width is done; the
    others search again with cubes twice as wide, so each looks at about as
    many points as it needs, in towns and in deserts.

    Stops at one position count as one point, which stands for its first k + 1
    ids, as no stop can have more of them among its nearest.

    Both sides of every join grow with the stops, so the joins are merge joins:
    a broadcast would gather all stops on the driver."""
    spark = stops.sparkSession
    shared_dir(spark)
    located = on_earth(stops).select("stop_id", F.col("stop_lat").alias("lat"), F.col("stop_lon").alias("lon"))
    turn = Window.partitionBy("lat", "lon").orderBy("stop_id")
    lat, lon = F.radians("lat"), F.radians("lon")
    sites = (located.withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= k + 1)
             .groupBy("lat", "lon").agg(F.array_sort(F.collect_list("stop_id")).alias("ids"))
             .withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}).checkpoint())
    axes, width, done = ("x", "y", "z"), first_ring_m / EARTH_RADIUS_M, []
    searching = sites.select("lat", "lon", *axes)
    while True:
        last = width > 2
        own = searching.select("lat", "lon", *[cell(a, width) for a in axes])
        for a in axes:
            own = own.withColumn(f"c{a}", F.explode(F.array(*[F.col(f"c{a}") + step for step in (-1, 0, 1)])))
        near = sites.select(F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"), "ids", *[cell(a, width) for a in axes])
        distance = haversine_m(F.col("lat"), F.col("lon"), F.col("near_lat"), F.col("near_lon"))
        # The chord across this width is shorter than the way along the ground.
        reach = None if last else EARTH_RADIUS_M * width * (1 - 1e-9)
        found = own.join(near.hint("merge"), [f"c{a}" for a in axes]).select("lat", "lon", distance.alias("distance_m"), F.explode("ids").alias("near_stop_id"))
        order = Window.partitionBy("lat", "lon").orderBy("distance_m", "near_stop_id")
        found = (found if last else found.where(F.col("distance_m") <= reach)).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
        lists = found.groupBy("lat", "lon").agg(F.array_sort(F.collect_list(F.struct("distance_m", "near_stop_id"))).alias("near")).checkpoint()
        full = lists if last else lists.where(F.size("near") > k)
        done.append(full)
        searching = searching.join(full.hint("merge"), ["lat", "lon"], "left_anti").checkpoint()
        if last or not searching.limit(1).count():
            break
        width *= 2
    # A stop's own id is among the nearest of its position or, in a crowd at one spot, behind k others.
    others = F.slice(F.filter("near", lambda n: n["near_stop_id"] != F.col("stop_id")), 1, k)
    return (located.join(reduce(DataFrame.unionByName, done).hint("merge"), ["lat", "lon"])
            .select("stop_id", F.posexplode(others).alias("at", "n"))
            .select("stop_id", (F.col("at") + 1).alias("rank"), "n.near_stop_id", "n.distance_m"))


def nearest_stops_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return nearest_stops(read_feed(spark, feed_dir).stops)
