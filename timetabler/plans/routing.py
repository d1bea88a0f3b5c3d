"""Earliest arrival over scheduled trips, by rounds of relaxation.

Round k knows the earliest arrival at every stop reachable with at most k
rides.  A trip can be boarded at any of its rows whose stop is reached by
the row's departure; boarding at the lowest such stop sequence dominates, so
each round keeps one boarding point per trip and offers the trip's later
arrivals to their stops.  Rounds stop when no label improves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timetabler.functions.times import seconds, seconds_literal
from timetabler.plans.boards import DEFAULT_DATE
from timetabler.plans.network import running_trips
from timetabler.session import shared_dir
from timetabler.sources.feed import Feed, read_feed


def usable_calls(feed: Feed, service_date) -> DataFrame:
    """Distinct calls of trips running on the date with their times in
    seconds; checkpointed because every round reads them."""
    shared_dir(feed.stop_times.sparkSession)
    trips = running_trips(feed, service_date).select("trip_id").distinct()
    return (feed.stop_times.select("trip_id", "stop_sequence", "stop_id",
                                   seconds("departure_time").alias("dep_s"),
                                   seconds("arrival_time").alias("arr_s"))
            .join(trips, "trip_id", "left_semi").distinct().checkpoint())


def relax(calls: DataFrame, labels: DataFrame, change_s: int = 0) -> DataFrame:
    """Arrivals reachable with one more ride from ``labels`` (stop_id,
    arrival_s); ``change_s`` is added before boarding."""
    boardings = (calls.where(F.col("dep_s").isNotNull())
                 .join(labels, "stop_id")
                 .where(F.col("dep_s") >= F.col("arrival_s") + change_s)
                 .groupBy("trip_id").agg(F.min("stop_sequence").alias("board_seq")))
    return (calls.where(F.col("arr_s").isNotNull()).join(boardings, "trip_id")
            .where(F.col("stop_sequence") > F.col("board_seq"))
            .groupBy("stop_id").agg(F.min("arr_s").alias("arrival_s")))


def earliest_arrival(feed: Feed, origin: str = "10010", service_date=DEFAULT_DATE,
                     start: str = "08:00:00") -> DataFrame:
    """Earliest arrival in seconds at every stop reachable from ``origin``
    leaving at ``start``; transfers are at the same stop and take no time.

    Each round rides only from the stops whose arrival improved in the round
    before: a stop whose label did not change offers the same boardings it
    offered then, and their arrivals are already in the labels."""
    spark = feed.stop_times.sparkSession
    t0 = seconds_literal(start)
    calls = usable_calls(feed, service_date)
    # (stop_id, arrival_s, improved): improved marks the frontier.
    labels = spark.createDataFrame([(origin, t0, True)], "stop_id string, arrival_s int, improved boolean")
    while True:
        frontier = labels.where("improved").select("stop_id", "arrival_s")
        offered = (relax(calls, frontier).where(F.col("stop_id") != origin)
                   .select("stop_id", F.lit(None).cast("int").alias("old"), F.col("arrival_s").alias("new")))
        kept = labels.select("stop_id", F.col("arrival_s").alias("old"), F.lit(None).cast("int").alias("new"))
        old, new = F.col("old"), F.col("new")
        merged = (kept.unionByName(offered).groupBy("stop_id").agg(F.min("old").alias("old"), F.min("new").alias("new"))
                  .select("stop_id", F.least(old, new).cast("int").alias("arrival_s"),
                          (new.isNotNull() & (old.isNull() | (new < old))).alias("improved"))
                  .checkpoint())
        labels = merged
        if merged.where("improved").limit(1).count() == 0:
            break
    return labels.select("stop_id", "arrival_s")


def earliest_arrival_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return earliest_arrival(read_feed(spark, feed_dir))
