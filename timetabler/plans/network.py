"""Network analytics over the whole feed: stop and route activity, spans,
headways, patterns, links and operator sizes.

A *call* is a distinct (trip_id, stop_sequence) pair of stop_times; calls are
deduplicated by grouping on all their keys before counting, so the busy
terminal is spread over many groups and each count is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timetabler.functions.times import hms, hour_of, seconds
from timetabler.operators.selection import active_services
from timetabler.plans.boards import DEFAULT_DATE, dedup_departures
from timetabler.plans.calendar_jobs import service_days
from timetabler.session import new_run_dir
from timetabler.sources.feed import Feed, read_feed
from timetabler.sources.sinks import write_json_folders


def running_trips(feed: Feed, service_date) -> DataFrame:
    """Distinct (trip_id, route_id, direction_id) of trips rows whose service
    runs on the date's weekday (validity dates ignored)."""
    return (feed.trips.join(active_services(feed.calendar, service_date), "service_id", "left_semi")
            .select("trip_id", "route_id", "direction_id").distinct())


def _timed_calls(stop_times: DataFrame) -> DataFrame:
    return (stop_times.select("trip_id", "stop_sequence", "stop_id", "departure_time",
                              seconds("departure_time").alias("dep_s"))
            .where(F.col("dep_s").isNotNull()))


def by_trip(trips: DataFrame) -> DataFrame:
    """Trips as the small side of a join with their calls: each task looks its
    calls up in its own share of the trips, so it neither sorts calls nor holds
    all trips."""
    return trips.hint("shuffle_hash")


def is_repeated(*columns: str, trip: tuple[str, ...] = ("trip_id",)) -> Column:
    """Whether an equal row of the same trip comes before this one.  Trips are
    short, so one sort within them finds repeats with much less memory than a
    table of all distinct rows."""
    row = F.struct(*columns)
    return F.lag(row).over(Window.partitionBy(*trip).orderBy(*columns)).eqNullSafe(row)


def stop_hourly_departures(feed: Feed, service_date=DEFAULT_DATE) -> DataFrame:
    """Calls per stop and service hour of trips running on the date."""
    trips = running_trips(feed, service_date).select("trip_id").distinct()
    calls = (feed.stop_times.select("trip_id", "stop_sequence", "stop_id",
                                    hour_of("departure_time").alias("hour"))
             .where(F.col("hour").isNotNull())
             .join(by_trip(trips), "trip_id", "left_semi")
             .withColumn("repeated", is_repeated("stop_sequence", "stop_id", "hour")).where(~F.col("repeated")))
    return calls.groupBy("stop_id", "hour").agg(F.count(F.lit(1)).alias("departures"))


def route_daily_trip_counts(feed: Feed) -> DataFrame:
    """Distinct running trips per route and weekday (0 Sunday)."""
    days = service_days(feed.calendar).select("service_id", "day_index")
    trips = (feed.trips.select("trip_id", "route_id", "service_id")
             .join(feed.routes.select("route_id", "route_short_name"), "route_id")
             .join(days, "service_id")
             .select("route_id", "route_short_name", "day_index", "trip_id").distinct())
    return trips.groupBy("route_id", "route_short_name", "day_index").agg(F.count(F.lit(1)).alias("trips"))


def stop_calls(stop_times: DataFrame) -> DataFrame:
    """Calls per stop id over the whole feed."""
    return (stop_times.select("stop_id", "trip_id", "stop_sequence").distinct()
            .groupBy("stop_id").agg(F.count(F.lit(1)).alias("calls")))


def busiest_stops(feed: Feed, k: int = 20) -> DataFrame:
    """The k stop ids with the most calls, ties by stop id; a top-k, so only
    k rows per task travel to the final ordering."""
    order = [F.desc("calls"), F.asc("stop_id")]
    top = stop_calls(feed.stop_times).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return (ranked.join(feed.stops.select("stop_id", "stop_name"), "stop_id", "left")
            .select("rank", "stop_id", "stop_name", "calls").orderBy("rank"))


def next_departures(feed: Feed, stop_code: str = "20030", service_date=DEFAULT_DATE,
                    after: str = "08:00:00", n: int = 5) -> DataFrame:
    """The next ``n`` departures of each route from the stops with one code,
    at or after ``after`` on the date; times never roll into the next day."""
    from timetabler.functions.times import seconds_literal
    from timetabler.plans.boards import board_candidates

    named = feed.routes.where(F.col("route_short_name").isNotNull()).select("route_short_name").distinct()
    stops = feed.stops.where(F.col("stop_code") == stop_code).select("stop_id", "stop_name")
    board = dedup_departures(board_candidates(feed, named, stops, service_date))
    qualifying = (board.withColumn("_s", seconds("departure_time"))
                  .where(F.col("_s") >= seconds_literal(after)))
    w = Window.partitionBy("route_short_name").orderBy("_s", "stop_id", F.asc_nulls_last("direction_id"))
    return (qualifying.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("route_short_name", "rank", "departure_time", "stop_id", "stop_name", "direction_id"))


def first_last_departures(feed: Feed, service_date=DEFAULT_DATE) -> DataFrame:
    """First and last readable departure of each route at each stop."""
    trips = running_trips(feed, service_date).select("trip_id", "route_id").distinct()
    calls = (_timed_calls(feed.stop_times).select("trip_id", "stop_sequence", "stop_id", "dep_s")
             .join(by_trip(trips), "trip_id")
             .withColumn("repeated", is_repeated("stop_sequence", "stop_id", trip=("trip_id", "route_id"))))
    return (calls.groupBy("stop_id", "route_id")
            .agg(F.min("dep_s").alias("_first"), F.max("dep_s").alias("_last"),
                 F.count_if(~F.col("repeated") & F.col("stop_sequence").isNotNull()).alias("departures"))
            .select("stop_id", "route_id", hms("_first").alias("first_departure"),
                    hms("_last").alias("last_departure"), "departures"))


def headway_stats(feed: Feed, service_date=DEFAULT_DATE) -> DataFrame:
    """Gaps between successive distinct departure seconds per stop, route
    and direction (a null direction is its own group).

    The distinct step (a map-side combined aggregate) leaves each group at
    most one row per readable second of a service day, so the window that
    pairs each departure with the next one holds a bounded number of rows
    however many calls or copies a busy stop and route has."""
    trips = running_trips(feed, service_date)
    group = ["stop_id", "route_id", "direction_id"]
    times = (_timed_calls(feed.stop_times).select("trip_id", "stop_id", "dep_s")
             .join(trips, "trip_id").select(*group, "dep_s").distinct())
    following = F.lead("dep_s").over(Window.partitionBy(*group).orderBy("dep_s"))
    gaps = times.withColumn("_gap", following - F.col("dep_s"))
    return (gaps.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("departures"), F.min("_gap").cast("int").alias("min_headway_s"),
                 F.max("_gap").cast("int").alias("max_headway_s"),
                 F.avg("_gap").cast("double").alias("avg_headway_s")))


def stop_headway_gaps_by_hour(feed: Feed, service_date=DEFAULT_DATE) -> DataFrame:
    """The longest wait for the next departure at each stop, per service
    hour, over all routes running on the date: holes in a frequent service.

    A wait belongs to the hour of the departure it starts from and runs to
    the next distinct departure second at the stop, which may fall in a later
    hour.  ``gap_starts_at`` is the earliest departure that begins the
    longest wait; the stop's last departure of the day starts no wait, so an
    hour holding only that departure has null waits.

    As in ``headway_stats``, a stop keeps at most one row per readable second
    after the distinct step, which bounds the window over a stop."""
    trips = running_trips(feed, service_date).select("trip_id").distinct()
    times = (_timed_calls(feed.stop_times).select("trip_id", "stop_id", "dep_s")
             .join(trips, "trip_id").select("stop_id", "dep_s").distinct())
    following = F.lead("dep_s").over(Window.partitionBy("stop_id").orderBy("dep_s"))
    waits = times.select("stop_id", "dep_s", F.floor(F.col("dep_s") / 3600).cast("int").alias("hour"),
                         (following - F.col("dep_s")).alias("_gap"))
    longest = F.max_by("dep_s", F.struct(F.col("_gap"), -F.col("dep_s")))
    per_hour = waits.groupBy("stop_id", "hour").agg(
        F.count(F.lit(1)).alias("departures"), F.max("_gap").cast("int").alias("longest_gap_s"),
        longest.alias("_start"))
    return per_hour.select("stop_id", "hour", "departures", "longest_gap_s",
                           F.when(F.col("longest_gap_s").isNotNull(), hms("_start")).alias("gap_starts_at"))


def route_directions_balance(feed: Feed) -> DataFrame:
    """Trips of each route per weekday (0 Sunday) split by direction, to
    spot services that run one way only.  Direction 0 is outbound, 1 is
    inbound; a null or other direction counts as other.  ``one_way`` is true
    when exactly one of the two directions has trips."""
    days = service_days(feed.calendar).select("service_id", "day_index")
    trips = (feed.trips.select("trip_id", "route_id", "service_id", "direction_id")
             .join(days, "service_id")
             .select("route_id", "day_index", "direction_id", "trip_id").distinct())
    direction = F.col("direction_id")
    counts = trips.groupBy("route_id", "day_index").agg(
        F.sum((direction == 0).cast("long")).alias("_out"),
        F.sum((direction == 1).cast("long")).alias("_in"),
        F.sum((direction.isNull() | ~direction.isin(0, 1)).cast("long")).alias("_other"))
    out, inn, other = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("_out", "_in", "_other"))
    return counts.select("route_id", "day_index", out.alias("outbound_trips"), inn.alias("inbound_trips"),
                         other.alias("other_trips"), ((out == 0) != (inn == 0)).alias("one_way"))


def route_service_span(feed: Feed) -> DataFrame:
    """First and last readable departure anywhere on each route, per weekday."""
    days = service_days(feed.calendar).select("service_id", "day_index")
    trips = (feed.trips.select("trip_id", "route_id", "service_id").join(days, "service_id")
             .select("trip_id", "route_id", "day_index").distinct())
    per_trip = _timed_calls(feed.stop_times).groupBy("trip_id").agg(
        F.min("dep_s").alias("_lo"), F.max("dep_s").alias("_hi"))
    spans = (per_trip.join(trips, "trip_id").groupBy("route_id", "day_index")
             .agg(F.min("_lo").alias("_first"), F.max("_hi").alias("_last")))
    return spans.select("route_id", "day_index", hms("_first").alias("first_departure"),
                        hms("_last").alias("last_departure"),
                        F.floor((F.col("_last") - F.col("_first")) / 60).cast("int").alias("span_min"))


def stop_routes_served(feed: Feed) -> DataFrame:
    """Route names and route count of every stop id served by a known route."""
    visits = feed.stop_times.select("stop_id", "trip_id").distinct()
    trip_routes = feed.trips.select("trip_id", "route_id").distinct()
    served = visits.join(trip_routes, "trip_id").select("stop_id", "route_id").distinct()
    named = served.join(feed.routes.select("route_id", "route_short_name"), "route_id")
    return named.groupBy("stop_id").agg(
        F.array_sort(F.collect_set("route_short_name")).alias("route_short_names"),
        F.count(F.lit(1)).alias("routes"))


def trip_durations(feed: Feed) -> DataFrame:
    """Calls and scheduled run time of each trip in stop_times: arrival at
    the last stop sequence minus departure at the first, the earliest
    readable time counting where rows share a sequence."""
    per_seq = (feed.stop_times.select("trip_id", "stop_sequence",
                                      seconds("departure_time").alias("dep_s"),
                                      seconds("arrival_time").alias("arr_s"))
               .groupBy("trip_id", "stop_sequence")
               .agg(F.min("dep_s").alias("dep_s"), F.min("arr_s").alias("arr_s")))
    per_trip = per_seq.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.min_by("dep_s", "stop_sequence").alias("_first_dep"),
        F.max_by("arr_s", "stop_sequence").alias("_last_arr"))
    routes = feed.trips.groupBy("trip_id").agg(F.min("route_id").alias("route_id"))
    return (per_trip.join(routes, "trip_id", "left")
            .select("trip_id", "route_id", "calls",
                    (F.col("_last_arr") - F.col("_first_dep")).cast("int").alias("duration_s")))


def trip_patterns(stop_times: DataFrame) -> DataFrame:
    """(trip_id, stops): the stops of each trip in order, a repeated call once."""
    calls = stop_times.select("trip_id", "stop_sequence", "stop_id").distinct()
    return calls.groupBy("trip_id").agg(F.transform(F.sort_array(F.collect_list(F.struct("stop_sequence", "stop_id"))),
                                                    lambda x: x["stop_id"]).alias("stops"))


def trip_stop_patterns(feed: Feed) -> DataFrame:
    """Distinct ordered stop patterns per route and direction, with the
    number of trips following each.  Repeated rows are dropped within each trip,
    so rows move once."""
    others = [c for c in feed.stop_times.columns if c not in ("trip_id", "stop_sequence", "stop_id")]
    patterns = feed.stop_times.groupBy("trip_id").agg(
        F.transform(F.sort_array(F.collect_set(F.struct("stop_sequence", "stop_id", *others))),
                    lambda x: x["stop_id"]).alias("stops"))
    trips = feed.trips.select("trip_id", "route_id", "direction_id").distinct()
    return (patterns.join(trips, "trip_id")
            .groupBy("route_id", "direction_id", "stops")
            .agg(F.count(F.lit(1)).alias("trips")))


def station_departures(feed: Feed, service_date=DEFAULT_DATE) -> DataFrame:
    """Calls rolled up to parent stations (location_type 1) per route name."""
    stations = feed.stops.where(F.col("location_type") == 1).select(F.col("stop_id").alias("station_id"))
    children = (feed.stops.select("stop_id", F.col("parent_station").alias("station_id"))
                .join(stations, "station_id", "left_semi"))
    members = children.unionByName(stations.select(F.col("station_id").alias("stop_id"), "station_id")).distinct()
    trips = (running_trips(feed, service_date).select("trip_id", "route_id")
             .join(feed.routes.select("route_id", "route_short_name"), "route_id")
             .select("trip_id", "route_short_name").distinct())
    calls = (feed.stop_times.select("trip_id", "stop_sequence", "stop_id").join(members, "stop_id")
             .join(trips, "trip_id").select("station_id", "route_short_name", "trip_id", "stop_sequence")
             .distinct())
    return calls.groupBy("station_id", "route_short_name").agg(F.count(F.lit(1)).alias("departures"))


def stop_pair_segments(feed: Feed) -> DataFrame:
    """Links between consecutive stops of each trip: trips running each link
    and the range of scheduled run times.

    Calls are dealt out by trip once.  Dropping repeated rows, finding the next
    call and reducing each trip to one row for each of its links all happen
    within that partitioning; only the final sums move again."""
    rows = (feed.stop_times.repartition("trip_id").distinct()
            .select("trip_id", "stop_sequence", "stop_id", seconds("arrival_time").alias("arr_s"), seconds("departure_time").alias("dep_s")))
    onwards = Window.partitionBy("trip_id").orderBy("stop_sequence", "stop_id", "arr_s", "dep_s")
    links = (rows.select("trip_id", F.col("stop_id").alias("from_stop_id"), F.lead("stop_id").over(onwards).alias("to_stop_id"),
                         (F.lead("arr_s").over(onwards) - F.col("dep_s")).alias("run_s"))
             .where(F.col("to_stop_id").isNotNull())
             .groupBy("trip_id", "from_stop_id", "to_stop_id").agg(F.min("run_s").alias("least"), F.max("run_s").alias("most")))
    return links.groupBy("from_stop_id", "to_stop_id").agg(
        F.count(F.lit(1)).alias("trips"), F.min("least").cast("int").alias("min_run_s"), F.max("most").cast("int").alias("max_run_s"))


def agency_route_counts(feed: Feed) -> DataFrame:
    """Routes, distinct trips and distinct calls of each agency (a null
    agency is its own group); agencies without trips get zeros."""
    routes = feed.routes.select("route_id", "agency_id")
    trips = (feed.trips.select("trip_id", "route_id").distinct().join(routes, "route_id")
             .select("agency_id", "trip_id").distinct())
    # A trip's calls are one small set, not a row each in a table of all calls.
    sequences = F.size(F.collect_set("stop_sequence")) + F.max(F.col("stop_sequence").isNull().cast("int"))
    calls = feed.stop_times.groupBy("trip_id").agg(sequences.alias("calls")).join(trips, "trip_id")
    per_routes = routes.groupBy("agency_id").agg(F.count(F.lit(1)).alias("routes"))
    per_trips = trips.groupBy("agency_id").agg(F.count(F.lit(1)).alias("trips"))
    per_calls = calls.groupBy("agency_id").agg(F.sum("calls").alias("calls"))
    out = per_routes
    for part in (per_trips, per_calls):
        part = part.withColumnRenamed("agency_id", "_agency")
        out = out.join(part, out["agency_id"].eqNullSafe(part["_agency"]), "left").drop("_agency")
    return out.select("agency_id", "routes", F.coalesce("trips", F.lit(0)).alias("trips"),
                      F.coalesce("calls", F.lit(0)).alias("calls"))


def all_stop_boards(feed: Feed, service_date=DEFAULT_DATE) -> DataFrame:
    """The deduplicated board of every coded stop for all routes.  Calls meet
    the running trips first, so that only theirs move on."""
    stops = feed.stops.where(F.col("stop_code").isNotNull()).select("stop_id", "stop_code", "stop_name")
    trips = (feed.trips.select("trip_id", "route_id", "service_id", "direction_id")
             .join(active_services(feed.calendar, service_date), "service_id", "left_semi")
             .join(feed.routes.select("route_id", "route_short_name"), "route_id")
             .select("trip_id", "route_short_name", "direction_id"))
    calls = feed.stop_times.select("trip_id", "stop_id", "departure_time").join(by_trip(trips), "trip_id")
    board = dedup_departures(calls.join(stops, "stop_id"), "stop_code")
    return board.select("stop_code", "route_short_name", "departure_time", "stop_name", "direction_id")


def write_all_stop_boards(boards: DataFrame, path: str) -> None:
    """JSON lines in one folder per stop code, each code's rows in time
    order, replacing all earlier output."""
    write_json_folders(boards, "stop_code", "departure_time", path)


def stop_hourly_departures_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return stop_hourly_departures(read_feed(spark, feed_dir))


def route_daily_trip_counts_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return route_daily_trip_counts(read_feed(spark, feed_dir))


def busiest_stops_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return busiest_stops(read_feed(spark, feed_dir))


def next_departures_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return next_departures(read_feed(spark, feed_dir))


def first_last_departures_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return first_last_departures(read_feed(spark, feed_dir))


def headway_stats_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return headway_stats(read_feed(spark, feed_dir))


def stop_headway_gaps_by_hour_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return stop_headway_gaps_by_hour(read_feed(spark, feed_dir))


def route_directions_balance_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return route_directions_balance(read_feed(spark, feed_dir))


def route_service_span_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return route_service_span(read_feed(spark, feed_dir))


def stop_routes_served_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return stop_routes_served(read_feed(spark, feed_dir))


def trip_durations_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return trip_durations(read_feed(spark, feed_dir))


def trip_stop_patterns_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return trip_stop_patterns(read_feed(spark, feed_dir))


def station_departures_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return station_departures(read_feed(spark, feed_dir))


def stop_pair_segments_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return stop_pair_segments(read_feed(spark, feed_dir))


def agency_route_counts_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return agency_route_counts(read_feed(spark, feed_dir))


def read_all_stop_boards(spark: SparkSession, path: str) -> DataFrame:
    """The written boards back as rows; the stop code comes from the folder.
    Boards have no null code, so the folder without a value holds the empty one."""
    schema = ("route_short_name string, departure_time string, stop_name string, direction_id int, "
              "stop_code string")
    return (spark.read.schema(schema).json(path)
            .select(F.coalesce("stop_code", F.lit("")).alias("stop_code"), "route_short_name", "departure_time", "stop_name", "direction_id"))


def all_stop_boards_job(spark: SparkSession, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every coded stop's board and return the boards.  They are worked
    out once, for both the files and the returned rows; reading the files back
    (``read_all_stop_boards``) would list one folder per stop code."""
    path = out_dir or new_run_dir(spark, "all_stop_boards")
    boards = all_stop_boards(read_feed(spark, feed_dir)).checkpoint()
    write_all_stop_boards(boards, path)
    return boards
