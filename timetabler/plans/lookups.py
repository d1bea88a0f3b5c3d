"""Single-step selections and joins over a feed, each usable on its own:
key lookups, fact-table reductions and attribute attachment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timetabler.operators.joins import (semi, stop_times_at_stops, stop_times_of_trips,
                                        trips_of_routes, trips_with_services, with_route_name,
                                        with_stop_name, with_trip)
from timetabler.operators.selection import (Selector, active_services, routes_named,
                                            stop_ids_by_code, stop_ids_by_name)
from timetabler.plans.boards import (DEFAULT_DATE, DEFAULT_NAME_ROUTES, DEFAULT_ROUTES,
                                     DEFAULT_STOP_CODES, DEFAULT_STOP_NAMES)
from timetabler.sources.feed import Feed, read_feed

DEFAULT_CODE_TEXT = ",".join(DEFAULT_STOP_CODES)


def trips_for_routes(feed: Feed, route_names: Selector) -> DataFrame:
    return trips_of_routes(feed.trips, routes_named(feed.routes, route_names))


def stop_times_for_routes(feed: Feed, route_names: Selector) -> DataFrame:
    return stop_times_of_trips(feed.stop_times, trips_for_routes(feed, route_names))


def stop_times_for_codes(feed: Feed, code_text: str) -> DataFrame:
    return stop_times_at_stops(feed.stop_times, stop_ids_by_code(feed.stops, code_text))


def active_trips(feed: Feed, route_names: Selector, service_date) -> DataFrame:
    return trips_with_services(trips_for_routes(feed, route_names),
                               active_services(feed.calendar, service_date))


def stop_times_for_routes_and_names(feed: Feed, route_names: Selector, stop_names: Selector) -> DataFrame:
    """Stop times of trips of the named routes at stops with the given exact
    names: both semi joins hold at once."""
    return semi(stop_times_for_routes(feed, route_names), stop_ids_by_name(feed.stops, stop_names), "stop_id")


def stop_times_joined_to_trips(feed: Feed, route_names: Selector) -> DataFrame:
    """Every pair of a stop time and a trips row of the named routes."""
    trips = trips_for_routes(feed, route_names).select("trip_id", "route_id", "service_id", "direction_id")
    calls = feed.stop_times.select("trip_id", "stop_sequence", "stop_id", "departure_time")
    return with_trip(calls, trips).select("trip_id", "stop_sequence", "stop_id", "departure_time",
                                          "route_id", "service_id", "direction_id")


def trips_named(feed: Feed) -> DataFrame:
    """Every trip with the short name of its route; trips of unknown routes
    are dropped."""
    trips = feed.trips.select("trip_id", "route_id", "service_id", "direction_id")
    return with_route_name(trips, feed.routes).select("trip_id", "route_id", "route_short_name",
                                                      "service_id", "direction_id")


def stop_times_named(feed: Feed) -> DataFrame:
    """Every stop time with its stop's name, null for an unknown stop."""
    calls = feed.stop_times.select("trip_id", "stop_sequence", "stop_id", "departure_time")
    return with_stop_name(calls, feed.stops).select("trip_id", "stop_sequence", "stop_id",
                                                    "departure_time", "stop_name")


def network_departures(feed: Feed) -> DataFrame:
    """Network-wide departure deduplication over all days: one row per route
    name, departure time and stop id with the lowest non-null direction and
    the number of stop-time and trip pairs merged into it."""
    calls = feed.stop_times.select("trip_id", "stop_id", "departure_time")
    return (with_trip(calls, trips_named(feed).select("trip_id", "route_short_name", "direction_id"))
            .groupBy("route_short_name", "departure_time", "stop_id")
            .agg(F.min("direction_id").alias("direction_id"), F.count(F.lit(1)).alias("candidates")))


def stop_ids_by_code_job(spark: SparkSession, feed_dir: str, code_text: str = DEFAULT_CODE_TEXT) -> DataFrame:
    return stop_ids_by_code(read_feed(spark, feed_dir).stops, code_text)


def stop_ids_by_name_job(spark: SparkSession, feed_dir: str, stop_names=DEFAULT_STOP_NAMES) -> DataFrame:
    return stop_ids_by_name(read_feed(spark, feed_dir).stops, stop_names)


def trips_of_routes_job(spark: SparkSession, feed_dir: str, route_names=DEFAULT_ROUTES) -> DataFrame:
    return trips_for_routes(read_feed(spark, feed_dir), route_names)


def stop_times_of_trips_job(spark: SparkSession, feed_dir: str, route_names=DEFAULT_ROUTES) -> DataFrame:
    return stop_times_for_routes(read_feed(spark, feed_dir), route_names)


def stop_times_at_stops_job(spark: SparkSession, feed_dir: str, code_text: str = DEFAULT_CODE_TEXT) -> DataFrame:
    return stop_times_for_codes(read_feed(spark, feed_dir), code_text)


def trips_with_active_service_job(spark: SparkSession, feed_dir: str, route_names=DEFAULT_ROUTES,
                                  service_date=DEFAULT_DATE) -> DataFrame:
    return active_trips(read_feed(spark, feed_dir), route_names, service_date)


def stop_times_for_trips_and_stops_job(spark: SparkSession, feed_dir: str, route_names=DEFAULT_NAME_ROUTES,
                                       stop_names=DEFAULT_STOP_NAMES) -> DataFrame:
    return stop_times_for_routes_and_names(read_feed(spark, feed_dir), route_names, stop_names)


def stop_times_with_trip_job(spark: SparkSession, feed_dir: str, route_names=DEFAULT_ROUTES) -> DataFrame:
    return stop_times_joined_to_trips(read_feed(spark, feed_dir), route_names)


def trips_with_route_name_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return trips_named(read_feed(spark, feed_dir))


def stop_times_with_stop_name_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return stop_times_named(read_feed(spark, feed_dir))


def departure_dedup_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return network_departures(read_feed(spark, feed_dir))
