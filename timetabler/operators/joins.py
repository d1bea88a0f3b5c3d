"""Semi joins that reduce the fact table and joins that attach attributes.

Every join is an equi-join on one key.  Membership tests are ``left_semi``
joins: a trip listed twice in ``trips`` never doubles its stop times.  No side
is forced to broadcast; adaptive execution turns a join whose side proves
small at run time into a broadcast and splits a skewed key (the busy
terminal) across tasks otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def semi(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` whose ``key`` occurs in ``right``; null never matches.
    Columns keep their order."""
    return left.join(right.select(key), key, "left_semi").select(*left.columns)


def trips_of_routes(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Trips of the given routes, all columns unchanged, repeats kept."""
    return semi(trips, routes, "route_id")


def stop_times_of_trips(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Stop times whose trip is in ``trips``; membership only."""
    return semi(stop_times, trips, "trip_id")


def stop_times_at_stops(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Stop times at the given stop ids; membership only."""
    return semi(stop_times, stops, "stop_id")


def trips_with_services(trips: DataFrame, services: DataFrame) -> DataFrame:
    """Trips whose service id is in ``services``."""
    return semi(trips, services, "service_id")


def with_trip(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Pair every stop time with every trips row of the same trip (inner)."""
    return stop_times.join(trips, "trip_id", "inner")


def with_route_name(rows: DataFrame, routes: DataFrame) -> DataFrame:
    """Attach ``route_short_name`` (inner; routes are unique per route_id)."""
    return rows.join(routes.select("route_id", "route_short_name"), "route_id", "inner")


def with_stop_name(rows: DataFrame, stops: DataFrame) -> DataFrame:
    """Attach ``stop_name`` (left; an unknown stop keeps its row, name null)."""
    return rows.join(stops.select("stop_id", "stop_name"), "stop_id", "left")
