"""Approximate network statistics in one pass over stop times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timetabler.functions.times import seconds
from timetabler.operators.sketches import (approx_distinct_per_key, approx_quantiles_per_key,
                                           heavy_hitters)
from timetabler.plans.network import by_trip
from timetabler.sources.feed import Feed, read_feed


def approx_trips_per_stop(feed: Feed) -> DataFrame:
    """Estimated distinct trips calling at each stop id."""
    return approx_distinct_per_key(feed.stop_times, "stop_id", "trip_id").withColumnRenamed(
        "estimate", "trips_estimate")


def approx_departure_quantiles(feed: Feed) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile departure seconds per
    route over all stop times of its trips, repeats included."""
    trips = feed.trips.select("trip_id", "route_id").distinct()
    values = (feed.stop_times.select("trip_id", seconds("departure_time").alias("dep_s"))
              .where(F.col("dep_s").isNotNull()).join(by_trip(trips), "trip_id"))
    q = approx_quantiles_per_key(values, "route_id", "dep_s")
    return q.select("route_id", "n", *[F.col("q")[i].cast("int").alias(name)
                                       for i, name in enumerate(("q10_s", "q50_s", "q90_s"))])


def approx_busiest_stops(feed: Feed, share: float = 0.0075) -> DataFrame:
    """Stops holding more than ``share`` of all stop-time rows: every stop
    above 1% is reported and none below 0.5%."""
    return heavy_hitters(feed.stop_times, "stop_id", share)


def approx_trips_per_stop_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return approx_trips_per_stop(read_feed(spark, feed_dir))


def approx_departure_quantiles_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return approx_departure_quantiles(read_feed(spark, feed_dir))


def approx_busiest_stops_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return approx_busiest_stops(read_feed(spark, feed_dir))
