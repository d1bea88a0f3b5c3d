"""Departure boards: which chosen routes leave which chosen stops on a date.

The board by stop code is the flagship: stop times at the chosen stops, of
trips whose service runs on the date's weekday and whose route carries a
chosen short name, kept once per route name, time and stop, in time order.
The board by stop name keeps every pair and sorts by time, then name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timetabler.operators.joins import semi, trips_with_services, with_trip
from timetabler.operators.selection import (Selector, active_services, routes_named,
                                            stops_named, stops_with_codes)
from timetabler.sources.feed import Feed, read_feed

DEFAULT_ROUTES = ("60", "71")
DEFAULT_STOP_CODES = ("20030", "20033", "20036", "20039", "20042", "20048")
DEFAULT_DATE = dt.date(2026, 8, 22)
# Route names and exact stop names of the board by stop name: the terminal
# and a second stop of the sample network.
DEFAULT_NAME_ROUTES = ("20", "20א")
DEFAULT_STOP_NAMES = ("ת. מרכזית טבטש בצ", "שר/סחגאנ")

DEPARTURE_COLUMNS = ("route_short_name", "departure_time", "stop_name", "direction_id")
DEPARTURE_SCHEMA = ("struct<route_short_name:string,departure_time:string,"
                    "stop_name:string,direction_id:int>")


def board_order(*columns: str) -> list[Column]:
    return [F.asc_nulls_last(c) for c in columns]


CODE_BOARD_ORDER = ("departure_time", "route_short_name", "stop_name", "direction_id")
NAME_BOARD_ORDER = ("departure_time", "stop_name", "route_short_name", "direction_id")


def chosen_trips(feed: Feed, route_names: Selector, service_date, check_dates: bool = False) -> DataFrame:
    """Trips rows (trip_id, route_short_name, direction_id) of routes named in
    ``route_names`` whose service runs on ``service_date``; repeats kept."""
    routes = routes_named(feed.routes, route_names).select("route_id", "route_short_name")
    services = active_services(feed.calendar, service_date, check_dates)
    trips = feed.trips.select("trip_id", "route_id", "service_id", "direction_id")
    return (trips_with_services(trips, services)
            .join(routes, "route_id")
            .select("trip_id", "route_short_name", "direction_id"))


def board_candidates(feed: Feed, route_names: Selector, stops: DataFrame, service_date,
                     check_dates: bool = False) -> DataFrame:
    """Every pair of a stop time at ``stops`` (stop_id plus labels) and a
    chosen trips row with the same trip id."""
    calls = feed.stop_times.select("trip_id", "stop_id", "departure_time").join(stops, "stop_id")
    return with_trip(calls, chosen_trips(feed, route_names, service_date, check_dates))


def dedup_departures(candidates: DataFrame, *extra_keys: str) -> DataFrame:
    """One row per route name, time and stop id (null equal to null) with the
    lowest non-null direction.  Labels that depend on the stop id only, such
    as its name, ride along in the grouping key so the aggregate stays a
    hash aggregate."""
    keys = [*extra_keys, "route_short_name", "departure_time", "stop_id", "stop_name"]
    return candidates.groupBy(*keys).agg(F.min("direction_id").alias("direction_id"))


def departure_board_by_code(feed: Feed, route_names: Selector = DEFAULT_ROUTES,
                            stop_codes: Selector = DEFAULT_STOP_CODES,
                            service_date=DEFAULT_DATE, check_dates: bool = False) -> DataFrame:
    """The flagship board: deduplicated departures in time order."""
    stops = stops_with_codes(feed.stops, stop_codes).select("stop_id", "stop_name")
    board = dedup_departures(board_candidates(feed, route_names, stops, service_date, check_dates))
    return board.select(*DEPARTURE_COLUMNS).orderBy(*board_order(*CODE_BOARD_ORDER))


def departure_board_by_name(feed: Feed, route_names: Selector = DEFAULT_NAME_ROUTES,
                            stop_names: Selector = DEFAULT_STOP_NAMES,
                            service_date=DEFAULT_DATE) -> DataFrame:
    """Departures at stops with exactly the given names; duplicates kept,
    ordered by time and then stop name."""
    stops = stops_named(feed.stops, stop_names).select("stop_id", "stop_name")
    rows = board_candidates(feed, route_names, stops, service_date)
    return rows.select(*DEPARTURE_COLUMNS).orderBy(*board_order(*NAME_BOARD_ORDER))


def duplicate_departures(feed: Feed, route_names: Selector = DEFAULT_ROUTES,
                         stop_codes: Selector = DEFAULT_STOP_CODES,
                         service_date=DEFAULT_DATE) -> DataFrame:
    """The groups the flagship board collapsed: candidate count and number of
    distinct directions per route name, time and stop id."""
    stops = stops_with_codes(feed.stops, stop_codes).select("stop_id")
    return (board_candidates(feed, route_names, stops, service_date)
            .groupBy("route_short_name", "departure_time", "stop_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct("direction_id").alias("directions"))
            .where(F.col("copies") > 1))


def match_counts(feed: Feed, route_names: Selector = DEFAULT_ROUTES,
                 stop_codes: Selector = DEFAULT_STOP_CODES,
                 service_date=DEFAULT_DATE) -> DataFrame:
    """Rows surviving each selection stage of the flagship board."""
    routes = routes_named(feed.routes, route_names)
    stop_ids = stops_with_codes(feed.stops, stop_codes).select("stop_id").distinct()
    services = active_services(feed.calendar, service_date)
    calendar_rows = feed.calendar.join(services, "service_id", "left_semi")
    trips = trips_with_services(semi(feed.trips, routes, "route_id"), services)
    stop_times = semi(semi(feed.stop_times, stop_ids, "stop_id"), trips, "trip_id")
    board = departure_board_by_code(feed, route_names, stop_codes, service_date)
    stages = [("routes", routes), ("stops", stop_ids), ("services", calendar_rows),
              ("trips", trips), ("stop_times", stop_times), ("departures", board)]
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("stage"), "row_count")
              for name, df in stages]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def board_for_each_weekday(feed: Feed, route_names: Selector = DEFAULT_ROUTES,
                           stop_codes: Selector = DEFAULT_STOP_CODES) -> DataFrame:
    """The flagship board for all seven weekdays in one plan.

    Trips are expanded to the weekdays their service runs on, so the fact
    table is scanned once and deduplicated per day."""
    from timetabler.plans.timetable import service_days

    routes = routes_named(feed.routes, route_names).select("route_id", "route_short_name")
    days = service_days(feed.calendar).select("service_id", "day_index")
    trips = (feed.trips.select("trip_id", "route_id", "service_id", "direction_id")
             .join(routes, "route_id").join(days, "service_id")
             .select("trip_id", "day_index", "route_short_name", "direction_id"))
    stops = stops_with_codes(feed.stops, stop_codes).select("stop_id", "stop_name")
    calls = feed.stop_times.select("trip_id", "stop_id", "departure_time").join(stops, "stop_id")
    board = dedup_departures(with_trip(calls, trips), "day_index")
    return (board.select("day_index", *DEPARTURE_COLUMNS)
            .orderBy("day_index", *board_order(*CODE_BOARD_ORDER)))


def boards_for_dates(feed: Feed, route_names: Selector, stop_codes: Selector,
                     first_date, last_date) -> DataFrame:
    """The date-checked flagship board for every date of a range.

    Services are expanded to the dates of the range they are valid and
    flagged on, then joined to trips, so the fact table is scanned once for
    the whole range and deduplicated per date."""
    from timetabler.plans.calendar_jobs import dated_services

    services = dated_services(feed.calendar, first_date, last_date)
    routes = routes_named(feed.routes, route_names).select("route_id", "route_short_name")
    trips = (feed.trips.select("trip_id", "route_id", "service_id", "direction_id")
             .join(routes, "route_id").join(services, "service_id")
             .select("trip_id", "service_date", "route_short_name", "direction_id"))
    stops = stops_with_codes(feed.stops, stop_codes).select("stop_id", "stop_name")
    calls = feed.stop_times.select("trip_id", "stop_id", "departure_time").join(stops, "stop_id")
    board = dedup_departures(with_trip(calls, trips), "service_date")
    return (board.select("service_date", *DEPARTURE_COLUMNS)
            .orderBy("service_date", *board_order(*CODE_BOARD_ORDER)))


def boards_for_watchlists(feed: Feed, route_lists: DataFrame,
                          stop_codes: Selector = DEFAULT_STOP_CODES,
                          service_date=DEFAULT_DATE) -> DataFrame:
    """One flagship board per list: ``route_lists`` holds (list_id,
    route_short_name).  Lists are independent; a route in two lists appears
    in both boards."""
    routes = feed.routes.select("route_id", "route_short_name").join(
        route_lists.select("list_id", "route_short_name").distinct(), "route_short_name")
    services = active_services(feed.calendar, service_date)
    trips = (trips_with_services(feed.trips.select("trip_id", "route_id", "service_id", "direction_id"),
                                 services)
             .join(routes, "route_id")
             .select("trip_id", "list_id", "route_short_name", "direction_id"))
    stops = stops_with_codes(feed.stops, stop_codes).select("stop_id", "stop_name")
    calls = feed.stop_times.select("trip_id", "stop_id", "departure_time").join(stops, "stop_id")
    board = dedup_departures(with_trip(calls, trips), "list_id")
    return (board.select("list_id", *DEPARTURE_COLUMNS)
            .orderBy("list_id", *board_order(*CODE_BOARD_ORDER)))


# Jobs over a feed folder, with the standard parameters.

def board_by_code_job(spark: SparkSession, feed_dir: str, route_names=DEFAULT_ROUTES,
                      stop_codes=DEFAULT_STOP_CODES, service_date=DEFAULT_DATE) -> DataFrame:
    return departure_board_by_code(read_feed(spark, feed_dir), route_names, stop_codes, service_date)


def board_in_date_range_job(spark: SparkSession, feed_dir: str, route_names=DEFAULT_ROUTES,
                            stop_codes=DEFAULT_STOP_CODES, service_date=DEFAULT_DATE) -> DataFrame:
    return departure_board_by_code(read_feed(spark, feed_dir), route_names, stop_codes, service_date,
                                   check_dates=True)


def board_by_name_job(spark: SparkSession, feed_dir: str, route_names=DEFAULT_NAME_ROUTES,
                      stop_names=DEFAULT_STOP_NAMES, service_date=DEFAULT_DATE) -> DataFrame:
    return departure_board_by_name(read_feed(spark, feed_dir), route_names, stop_names, service_date)


def duplicate_departures_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return duplicate_departures(read_feed(spark, feed_dir))


def match_counts_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return match_counts(read_feed(spark, feed_dir))


def weekday_boards_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return board_for_each_weekday(read_feed(spark, feed_dir))


def dated_departures_job(spark: SparkSession, feed_dir: str, route_names=DEFAULT_ROUTES,
                         stop_codes=DEFAULT_STOP_CODES, first_date=dt.date(2026, 8, 16),
                         last_date=dt.date(2026, 8, 29)) -> DataFrame:
    return boards_for_dates(read_feed(spark, feed_dir), route_names, stop_codes, first_date, last_date)


def watchlist_boards_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    from timetabler.sources.watchlist import read_watch_lines
    from timetabler.operators.selection import watchlist_route_names

    lists = watchlist_route_names(read_watch_lines(spark, feed_dir))
    return boards_for_watchlists(read_feed(spark, feed_dir), lists)
