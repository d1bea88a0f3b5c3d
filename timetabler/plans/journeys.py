"""Door-to-door journey planning between two places.

Round-based (in the manner of RAPTOR): round k holds, for every stop, the
earliest arrival using exactly k rides, where it improves on every arrival
with fewer rides.  Between rides a rider may walk to a stop within the
transfer radius; every change of vehicle also needs ``change_s``.  The
places are reached on foot from stops within ``max_walk_m``.  The answer is
the Pareto set over arrival time and number of rides, each option with its
walking distance at the destination.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timetabler.functions.times import hms, seconds_literal
from timetabler.operators.graph import haversine_m, near_pairs
from timetabler.plans.boards import DEFAULT_DATE
from timetabler.plans.routing import relax, usable_calls
from timetabler.plans.spatial import located_stops
from timetabler.sources.feed import Feed, read_feed


def _walk_from(stops: DataFrame, lat: float, lon: float, max_walk_m: float, speed: float) -> DataFrame:
    dlat = math.degrees(max_walk_m / 6_371_008.8)
    dlon = dlat / max(math.cos(math.radians(min(abs(lat) + dlat, 89.0))), 1e-6)
    near = stops.where(F.col("stop_lat").between(lat - dlat, lat + dlat)
                       & F.col("stop_lon").between(lon - dlon, lon + dlon))
    dist = haversine_m(F.col("stop_lat"), F.col("stop_lon"), F.lit(lat), F.lit(lon))
    return (near.select("stop_id", dist.alias("walk_m")).where(F.col("walk_m") <= max_walk_m)
            .withColumn("walk_s", F.ceil(F.col("walk_m") / speed).cast("int")))


def plan_journeys(feed: Feed, origin: tuple[float, float], destination: tuple[float, float],
                  service_date=DEFAULT_DATE, depart: str = "08:00:00", max_walk_m: float = 600.0,
                  walk_speed: float = 1.3, change_s: int = 120, transfer_radius_m: float = 300.0) -> DataFrame:
    """Pareto-optimal (rides, arrival) options from ``origin`` to
    ``destination`` (latitude, longitude) leaving at ``depart``."""
    spark = feed.stops.sparkSession
    t0 = seconds_literal(depart)
    stops = located_stops(feed.stops).select("stop_id", "stop_lat", "stop_lon")
    calls = usable_calls(feed, service_date)
    access = _walk_from(stops, *origin, max_walk_m, walk_speed).select(
        "stop_id", (F.lit(t0) + F.col("walk_s")).alias("arrival_s"))
    egress = _walk_from(stops, *destination, max_walk_m, walk_speed)
    pairs = near_pairs(stops.select(F.col("stop_id").alias("id"), F.col("stop_lat").alias("lat"),
                                    F.col("stop_lon").alias("lon")), transfer_radius_m)
    footpaths = (pairs.select(F.col("a").alias("stop_id"), F.col("b").alias("to_stop"), "distance_m")
                 .unionByName(pairs.select(F.col("b").alias("stop_id"), F.col("a").alias("to_stop"), "distance_m"))
                 .withColumn("walk_s", F.ceil(F.col("distance_m") / walk_speed).cast("int"))
                 .select("stop_id", "to_stop", "walk_s").checkpoint())
    best = access.checkpoint()
    frontier = best
    options = []
    direct = haversine_m(F.lit(origin[0]), F.lit(origin[1]), F.lit(destination[0]), F.lit(destination[1]))
    options.append(spark.range(1).select(
        F.lit(0).alias("rides"), (F.lit(t0) + F.ceil(direct / walk_speed)).cast("int").alias("arrival_s"),
        F.lit(None).cast("string").alias("alight_stop_id"), direct.alias("walk_to_destination_m"))
        .where(direct <= max_walk_m))
    for rides in count(1):  # until no arrival improves
        rode = relax(calls, frontier, 0 if rides == 1 else change_s)
        walked = (rode.join(footpaths, "stop_id")
                  .select(F.col("to_stop").alias("stop_id"), (F.col("arrival_s") + F.col("walk_s")).alias("arrival_s")))
        reached = rode.unionByName(walked).groupBy("stop_id").agg(F.min("arrival_s").alias("arrival_s"))
        improved = (reached.join(best.withColumnRenamed("arrival_s", "_best"), "stop_id", "left")
                    .where(F.col("_best").isNull() | (F.col("arrival_s") < F.col("_best")))
                    .select("stop_id", "arrival_s").checkpoint())
        arrivals = (improved.join(egress, "stop_id")
                    .select((F.col("arrival_s") + F.col("walk_s")).alias("total"), "stop_id", "walk_m"))
        options.append(arrivals.agg(F.min_by(F.struct("total", "stop_id", "walk_m"), F.struct("total", "stop_id"))
                                    .alias("o"))
                       .where(F.col("o").isNotNull())
                       .select(F.lit(rides).alias("rides"), F.col("o.total").cast("int").alias("arrival_s"),
                               F.col("o.stop_id").alias("alight_stop_id"),
                               F.col("o.walk_m").alias("walk_to_destination_m")))
        best = best.unionByName(improved).groupBy("stop_id").agg(F.min("arrival_s").alias("arrival_s")).checkpoint()
        frontier = improved
        if frontier.limit(1).count() == 0:
            break
    found = options[0]
    for part in options[1:]:
        found = found.unionByName(part)
    # A handful of rows (one per ride count): keep those that arrive earlier
    # than every option with fewer rides.
    earlier = Window.orderBy("rides").rowsBetween(Window.unboundedPreceding, -1)
    return (found.withColumn("_prev", F.min("arrival_s").over(earlier))
            .where(F.col("_prev").isNull() | (F.col("arrival_s") < F.col("_prev")))
            .select("rides", "arrival_s", hms("arrival_s").alias("arrival_time"), "alight_stop_id",
                    F.round("walk_to_destination_m", 1).alias("walk_to_destination_m")))


def stop_position(feed: Feed, stop_id: str) -> tuple[float, float]:
    row = feed.stops.where(F.col("stop_id") == stop_id).select("stop_lat", "stop_lon").first()
    if row is None:
        raise ValueError(f"unknown stop {stop_id}")
    return float(row[0]), float(row[1])


def journey_planner_job(spark: SparkSession, feed_dir: str, origin_stop: str = "10010",
                        destination_stop: str = "10028") -> DataFrame:
    """Journeys between the positions of two stops of the feed."""
    feed = read_feed(spark, feed_dir)
    return plan_journeys(feed, stop_position(feed, origin_stop), stop_position(feed, destination_stop))
