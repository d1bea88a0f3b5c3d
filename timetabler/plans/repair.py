"""Fill in missing departure times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timetabler.functions.times import hms, is_readable, seconds
from timetabler.sources.feed import read_feed


def filled_times(stop_times: DataFrame) -> DataFrame:
    """Every call with the best departure time its trip allows, and its source.

    A readable departure is kept (``given``), else a readable arrival takes
    its place (``arrival``).  Other calls lie between the nearest known calls
    before and after them in proportion to stop_sequence (``estimated``), or
    stay without a time (``unknown``).

    Both neighbours come from running aggregates over one shuffle by trip: the
    greatest known (sequence, earliest time) so far, and the same from the end."""
    departure, arrival = F.coalesce(is_readable("departure_time"), F.lit(False)), F.coalesce(is_readable("arrival_time"), F.lit(False))
    calls = stop_times.select(
        "trip_id", "stop_sequence", "stop_id",
        F.when(departure, F.col("departure_time")).when(arrival, F.col("arrival_time")).alias("known"),
        F.when(departure, F.lit("given")).when(arrival, F.lit("arrival")).alias("source"))
    calls = calls.withColumn("at", seconds("known"))
    trip = Window.partitionBy("trip_id")
    upwards, downwards = trip.orderBy("stop_sequence"), trip.orderBy(F.desc("stop_sequence"))
    known = F.col("at").isNotNull()
    before = F.max(F.when(known, F.struct(F.col("stop_sequence").alias("seq"), (-F.col("at")).alias("early")))).over(upwards)
    after = F.min(F.when(known, F.struct(F.col("stop_sequence").alias("seq"), F.col("at").alias("at")))).over(downwards)
    calls = calls.withColumn("before", before).withColumn("after", after)
    start, first, last = -F.col("before.early"), F.col("before.seq"), F.col("after.seq")
    share = F.when(last == first, F.lit(0.0)).otherwise(
        (F.col("after.at") - start) * (F.col("stop_sequence").cast("long") - first) / (last.cast("long") - first))
    estimate = hms((start + F.floor(share)).cast("int"))
    return calls.select("trip_id", "stop_sequence", "stop_id", F.coalesce("known", estimate).alias("departure_time"),
                        F.coalesce("source", F.when(estimate.isNotNull(), F.lit("estimated")), F.lit("unknown")).alias("source"))


def missing_times_filled_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return filled_times(read_feed(spark, feed_dir).stop_times)
