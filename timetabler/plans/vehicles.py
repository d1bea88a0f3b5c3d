"""Vehicles needed on a day: how many are under way at once, and how trips can
be chained so that few vehicles run them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timetabler.functions.times import hms, seconds
from timetabler.plans.boards import DEFAULT_DATE
from timetabler.plans.network import running_trips
from timetabler.plans.spatial import transfer_clusters
from timetabler.session import shared_dir
from timetabler.sources.feed import Feed, read_feed


def agency_trips(feed: Feed, service_date) -> DataFrame:
    """Distinct (agency_id, trip_id) that run on the date's weekday."""
    return (running_trips(feed, service_date).select("trip_id", "route_id").join(feed.routes.select("route_id", "agency_id"), "route_id")
            .select("agency_id", "trip_id").distinct())


def _calls(feed: Feed, trips: DataFrame) -> DataFrame:
    return (feed.stop_times.join(trips.select("trip_id"), "trip_id", "left_semi")
            .select("trip_id", "stop_sequence", "stop_id", seconds("departure_time").alias("dep_s"), seconds("arrival_time").alias("arr_s")))


def peak_vehicles(feed: Feed, service_date=DEFAULT_DATE) -> DataFrame:
    """Per agency: its timed trips on the date, the most that are under way at
    one moment, and the first such moment.

    Starts and ends are added up for each second first, so an agency's running
    sum passes over the seconds of one service day at most, however many
    trips it has."""
    trips = agency_trips(feed, service_date)
    times = (_calls(feed, trips).groupBy("trip_id").agg(F.min("dep_s").alias("start_s"), F.max("arr_s").alias("end_s"))
             .where("end_s > start_s"))
    moments = F.array(F.struct(F.col("start_s").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
                      F.struct(F.col("end_s").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))
    changes = (trips.join(times, "trip_id").select("agency_id", F.inline(moments))
               .groupBy("agency_id", "at").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends")))
    running = F.sum(F.col("starts") - F.col("ends")).over(Window.partitionBy("agency_id").orderBy("at"))
    peak = F.max(F.struct("under_way", (-F.col("at")).alias("early")))
    return (changes.withColumn("under_way", running).groupBy("agency_id").agg(F.sum("starts").alias("trips"), peak.alias("peak"))
            .select("agency_id", "trips", F.col("peak.under_way").alias("peak_trips"), hms(-F.col("peak.early")).alias("peak_time")))


def placed_trips(feed: Feed, service_date) -> DataFrame:
    """Timed trips of each agency with the stops and places where they start
    and end; stops within walking distance of each other are one place."""
    trips = agency_trips(feed, service_date)
    first = F.min(F.when(F.col("dep_s").isNotNull(), F.struct("dep_s", "stop_sequence", "stop_id")))
    last = F.min(F.when(F.col("arr_s").isNotNull(), F.struct((-F.col("arr_s")).alias("late"), (-F.col("stop_sequence")).alias("far"), "stop_id")))
    ends = (_calls(feed, trips).groupBy("trip_id").agg(first.alias("first"), last.alias("last"))
            .select("trip_id", F.col("first.dep_s").alias("start_s"), F.col("first.stop_id").alias("start_stop_id"),
                    (-F.col("last.late")).alias("end_s"), F.col("last.stop_id").alias("end_stop_id")).where("end_s > start_s"))
    places = transfer_clusters(feed.stops).distinct()
    for end in ("start", "end"):
        near = places.select(F.col("stop_id").alias(f"{end}_stop_id"), F.col("cluster_id").alias(f"{end}_place"))
        ends = (ends.join(near, f"{end}_stop_id", "left")
                .withColumn(f"{end}_place", F.coalesce(f"{end}_place", f"{end}_stop_id")))
    return trips.join(ends, "trip_id")


def follow_ons(trips: DataFrame) -> DataFrame:
    """(id, before): trips that take over the vehicle of another, as many as
    can be.  ``trips`` has id, spot and at of both ends (start_spot, start_s,
    end_spot, end_s).

    Only trips at one spot can take over from each other, and any waiting
    vehicle is as good as another, so a spot's longest-waiting vehicle always
    leaves first.  With arrivals and departures counted for each second, the
    departures that find no vehicle are the running maximum of departures less
    arrivals; the m-th of the others takes the vehicle of the m-th arrival.
    A busy spot costs a window over the seconds of one day, not over trips."""
    def within_second(name: str) -> Column:
        return F.row_number().over(Window.partitionBy("spot", "at").orderBy("id")).alias(name)

    arrivals = trips.select(F.col("end_spot").alias("spot"), F.col("end_s").alias("at"), "id")
    departures = trips.select(F.col("start_spot").alias("spot"), F.col("start_s").alias("at"), "id")
    counts = (arrivals.select("spot", "at", F.lit(1).alias("a"), F.lit(0).alias("d"))
              .unionByName(departures.select("spot", "at", F.lit(0).alias("a"), F.lit(1).alias("d")))
              .groupBy("spot", "at").agg(F.sum("a").alias("a"), F.sum("d").alias("d")))
    so_far = Window.partitionBy("spot").orderBy("at")
    served = (counts.withColumns({"arrived": F.sum("a").over(so_far), "left": F.sum("d").over(so_far)})
              .withColumn("served", F.col("left") - F.greatest(F.lit(0), F.max(F.col("left") - F.col("arrived")).over(so_far)))
              .select("spot", "at", (F.col("arrived") - F.col("a")).alias("arrived_before"), "served",
                      F.lag("served", 1, 0).over(so_far).alias("served_before")).checkpoint())
    waiting = (arrivals.select("spot", "at", "id", within_second("turn")).join(served, ["spot", "at"])
               .select("spot", F.col("id").alias("before"), (F.col("arrived_before") + F.col("turn")).alias("number")))
    leaving = (departures.select("spot", "at", "id", within_second("turn")).join(served, ["spot", "at"])
               .withColumn("number", F.col("served_before") + F.col("turn")).where("number <= served").select("spot", "id", "number"))
    return leaving.join(waiting, ["spot", "number"]).select("id", "before")


def chained(ids: DataFrame, links: DataFrame) -> DataFrame:
    """(id, head, steps): the first member of each id's chain and how far the
    id is from it.  ``links`` gives an id the one before it.  Every round
    doubles the distance looked back, so long chains take few rounds."""
    state = (ids.join(links, "id", "left").select("id", F.coalesce("before", "id").alias("head"), F.col("before").isNotNull().cast("int").alias("steps"))
             .checkpoint())
    while True:
        heads = state.select(F.col("id").alias("head"), F.col("head").alias("further"), F.col("steps").alias("more"))
        state = (state.select("id", "head", "steps").join(heads, "head").select("id", F.col("further").alias("head"), (F.col("steps") + F.col("more")).alias("steps"), "more")
                 .checkpoint())
        if not state.where("more > 0").limit(1).count():
            return state.drop("more")


def vehicle_blocks(feed: Feed, service_date=DEFAULT_DATE) -> DataFrame:
    """Every timed trip of each agency in the block of one vehicle, with its
    place in it and the agency's number of vehicles, the fewest possible
    without empty runs.  A block is named by its agency and first trip."""
    shared_dir(feed.trips.sparkSession)
    trips = placed_trips(feed, service_date).withColumns({
        "id": F.struct("agency_id", "trip_id"), "start_spot": F.struct("agency_id", F.col("start_place").alias("place")),
        "end_spot": F.struct("agency_id", F.col("end_place").alias("place"))}).checkpoint()
    blocks = chained(trips.select("id"), follow_ons(trips)).checkpoint()
    vehicles = blocks.where("steps = 0").groupBy(F.col("id.agency_id").alias("_agency")).agg(F.count(F.lit(1)).alias("vehicles"))
    rows = trips.join(blocks, "id")
    return (rows.join(vehicles, rows["agency_id"].eqNullSafe(vehicles["_agency"]))
            .select("agency_id", "trip_id", "start_stop_id", hms("start_s").alias("start_time"), "end_stop_id", hms("end_s").alias("end_time"),
                    F.concat_ws("/", "head.agency_id", "head.trip_id").alias("block_id"), (F.col("steps") + 1).alias("position"), "vehicles"))


def peak_vehicle_requirement_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return peak_vehicles(read_feed(spark, feed_dir))


def vehicle_blocks_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return vehicle_blocks(read_feed(spark, feed_dir))
