"""How long riders wait when they change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timetabler.functions.times import seconds
from timetabler.plans.boards import DEFAULT_DATE
from timetabler.plans.network import by_trip, is_repeated, running_trips
from timetabler.sources.feed import Feed, read_feed


def departure_slots(departures: DataFrame) -> DataFrame:
    """(to_stop_id, at, route, other_at) from rows (to_stop_id, at, route_id):
    one row for each second with a departure.  ``route`` is the only route that
    leaves then, null if there are several, and ``other_at`` the next second at
    which another route leaves."""
    slots = (departures.groupBy("to_stop_id", "at").agg(F.min("route_id").alias("route"), F.max("route_id").alias("last"))
             .withColumn("route", F.when(F.col("route") == F.col("last"), F.col("route"))).drop("last"))
    onwards = Window.partitionBy("to_stop_id").orderBy("at")
    backwards = Window.partitionBy("to_stop_id").orderBy(F.desc("at"))
    # A slot opens a run if the slot before it is of another route, or of several.
    opens = F.when(~F.coalesce(F.col("route") == F.lag("route").over(onwards), F.lit(False)), F.col("at"))
    return (slots.withColumn("opens", opens)
            .withColumn("other_at", F.last("opens", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1))).drop("opens"))


def connection_waits(feed: Feed, transfers: DataFrame, service_date=DEFAULT_DATE) -> DataFrame:
    """Per change between two stops on a date: the arrivals, those with an
    onward departure of another route once the change time is over, their
    waits, and arrivals whose riders see such a departure leave while they
    change.

    Arrivals are looked up in the onward stop's departures by time with a
    running window over both, not by joining every arrival to every departure.
    Equal arrivals of one route are looked up once."""
    changes = (transfers.where("coalesce(transfer_type, 0) != 3")
               .select("from_stop_id", "to_stop_id", F.greatest(F.coalesce("min_transfer_time", F.lit(0)), F.lit(0)).alias("c")).distinct())
    trips = running_trips(feed, service_date).groupBy("trip_id").agg(F.min("route_id").alias("route_id"))
    calls = feed.stop_times.join(by_trip(trips), "trip_id")
    arrivals = (calls.where("coalesce(drop_off_type, 0) != 1")
                .select(F.col("stop_id").alias("from_stop_id"), "trip_id", "route_id", seconds("arrival_time").alias("arrival")).where("arrival is not null")
                .withColumn("repeated", is_repeated("from_stop_id", "arrival")).where("not repeated")
                .groupBy("from_stop_id", "route_id", "arrival").agg(F.count(F.lit(1)).alias("n")).join(changes, "from_stop_id"))
    departures = (calls.where("coalesce(pickup_type, 0) != 1").join(changes.select(F.col("to_stop_id").alias("stop_id")), "stop_id", "left_semi")
                  .select(F.col("stop_id").alias("to_stop_id"), "route_id", seconds("departure_time").alias("at")).where("at is not null"))
    slot = F.struct("at", "route", "other_at")
    asked = arrivals.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("changed")).withColumn("at", F.col("arrival") + F.when(F.col("changed"), F.col("c")).otherwise(0))
    both = asked.unionByName(departure_slots(departures).select("to_stop_id", "at", slot.alias("slot")), allowMissingColumns=True)
    # From the end of the day backwards; at one second departures come before the arrivals that can take them.
    backwards = Window.partitionBy("to_stop_id").orderBy(F.desc("at"), F.col("slot").isNull())
    found = both.withColumn("next", F.last("slot", ignorenulls=True).over(backwards)).where("n is not null")
    leaves = F.when(F.col("next.route") == F.col("route_id"), F.col("next.other_at")).otherwise(F.col("next.at"))
    looked_up = (found.withColumn("leaves", leaves).groupBy("from_stop_id", "to_stop_id", "c", "route_id", "arrival", "n")
                 .agg(F.max(F.when(F.col("changed"), F.col("leaves"))).alias("connection"), F.max(F.when(~F.col("changed"), F.col("leaves"))).alias("seen")))
    wait = F.col("connection") - F.col("arrival")
    keys = ["from_stop_id", "to_stop_id"]
    waits = looked_up.groupBy(*keys).agg(
        F.sum("n").alias("arrivals"), F.sum(F.when(wait.isNotNull(), F.col("n"))).alias("connected"), F.sum(wait * F.col("n")).alias("waited"),
        F.max(wait).cast("int").alias("max_wait_s"), F.sum(F.when(F.col("seen") < F.col("arrival") + F.col("c"), F.col("n"))).alias("just_missed"))
    none = F.lit(0).cast("long")
    return (changes.select(*keys).distinct().join(waits, keys, "left")
            .select(*keys, F.coalesce("arrivals", none).alias("arrivals"), F.coalesce("connected", none).alias("connected"),
                    (F.col("waited") / F.col("connected")).alias("avg_wait_s"), "max_wait_s", F.coalesce("just_missed", none).alias("just_missed")))


def connection_waits_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return connection_waits(read_feed(spark, feed_dir), spark.read.parquet(f"{feed_dir}/transfers.parquet"))
