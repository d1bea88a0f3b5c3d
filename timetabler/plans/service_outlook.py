"""How much service runs on each calendar date: per agency over the whole
timetable, and per route on special days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timetabler.functions.calendar import gtfs_date
from timetabler.functions.times import hms, seconds
from timetabler.plans.calendar_jobs import service_dates
from timetabler.sources.feed import Feed, read_feed


def agency_service_by_date(feed: Feed) -> DataFrame:
    """Distinct trips of every agency on every date from the first to the last
    on which any agency runs, and the agency's trips a week earlier.

    Trips are first counted per agency and set of services; only those counts
    are spread over the dates of the set.  A trip listed under two services
    that share a date thus counts once, and the work grows with calendars
    instead of with trips times dates."""
    agencies = feed.routes.select("agency_id").distinct()
    trips = (feed.trips.select("trip_id", "route_id", "service_id").join(feed.routes.select("route_id", "agency_id"), "route_id")
             .groupBy("agency_id", "trip_id").agg(F.array_sort(F.collect_set("service_id")).alias("services")))
    counts = trips.groupBy("agency_id", "services").agg(F.count(F.lit(1)).alias("trips"))
    dates = (counts.select("services").distinct().select("services", F.explode("services").alias("service_id"))
             .join(service_dates(feed.calendar), "service_id").select("services", "service_date").distinct())
    found = counts.join(dates, "services").groupBy("agency_id", "service_date").agg(F.sum("trips").alias("trips"))
    span = found.agg(F.min("service_date").alias("first"), F.max("service_date").alias("last")).where("first is not null")
    axis = agencies.join(F.broadcast(span)).select("agency_id", F.explode(F.sequence("first", "last")).alias("service_date"), F.lit(0).cast("long").alias("trips"))
    week = Window.partitionBy("agency_id").orderBy("service_date")
    return (axis.unionByName(found).groupBy("agency_id", "service_date").agg(F.sum("trips").alias("trips"))
            .withColumn("trips_week_before", F.lag("trips", 7, 0).over(week)))


def special_day_service(feed: Feed, calendar_dates: DataFrame) -> DataFrame:
    """Per date and route for which ``calendar_dates`` takes trips out (type 2)
    or puts trips on (type 1): the usual, cancelled and added trips, and the
    first and last departure of those that do run.

    Only exceptions that change something lead to a route and date, and only
    those routes' trips are looked at on those dates."""
    exceptions = (calendar_dates.select("service_id", gtfs_date("date").alias("service_date"), "exception_type")
                  .where("service_date is not null and exception_type in (1, 2)").distinct())
    usual = (service_dates(feed.calendar).join(exceptions.select("service_date").distinct(), "service_date", "left_semi")
             .distinct().withColumn("usual", F.lit(True)))
    keys = ["service_id", "service_date"]
    states = (usual.join(exceptions, keys, "full")
              .select(*keys, F.coalesce("usual", F.lit(False)).alias("usual"), F.coalesce(F.col("exception_type") == 1, F.lit(True)).alias("runs")))
    trips = feed.trips.select("route_id", "trip_id", "service_id").distinct()
    touched = (trips.select("route_id", "service_id").distinct().join(states.where("usual != runs"), "service_id").select("route_id", "service_date").distinct())
    found = (trips.join(states, "service_id").join(touched, ["route_id", "service_date"], "left_semi")
             .groupBy("service_date", "route_id", "trip_id").agg(F.max("usual").alias("usual"), F.max("runs").alias("runs")))
    times = (feed.stop_times.join(found.where("runs").select("trip_id"), "trip_id", "left_semi").select("trip_id", seconds("departure_time").alias("at"))
             .groupBy("trip_id").agg(F.min("at").alias("first"), F.max("at").alias("last")))

    def number(condition: str) -> Column:
        return F.count(F.when(F.expr(condition), 1))

    per_route = (found.join(times, "trip_id", "left").groupBy("service_date", "route_id")
                 .agg(number("usual").alias("trips_usual"), number("usual and not runs").alias("trips_cancelled"), number("runs and not usual").alias("trips_added"),
                      F.min(F.when(F.col("runs"), F.col("first"))).alias("first"), F.max(F.when(F.col("runs"), F.col("last"))).alias("last"))
                 .where("trips_cancelled + trips_added > 0"))
    return (per_route.join(feed.routes.select("route_id", "route_short_name"), "route_id", "left")
            .select("service_date", "route_id", "route_short_name", "trips_usual", "trips_cancelled", "trips_added",
                    hms("first").alias("first_departure"), hms("last").alias("last_departure")))


def agency_service_by_date_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return agency_service_by_date(read_feed(spark, feed_dir))


def special_day_service_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return special_day_service(read_feed(spark, feed_dir), spark.read.parquet(f"{feed_dir}/calendar_dates.parquet"))
