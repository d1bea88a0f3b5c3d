"""The flagship board and hourly stop departures over a stream of stop
times, with routes, trips, stops and calendar static.

Both keep their state in Spark's checkpointed state store: the board as a
``min(direction_id)`` per route name, time and stop (repeats change
nothing), hourly departures as the distinct calls seen so far and their
counts.  After each micro-batch the whole current result is published,
replacing the previous snapshot.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from timetabler.functions.times import hour_of
from timetabler.operators.selection import Selector, stops_with_codes
from timetabler.plans.boards import (CODE_BOARD_ORDER, DEFAULT_DATE, DEFAULT_ROUTES,
                                     DEFAULT_STOP_CODES, DEPARTURE_COLUMNS, board_order,
                                     chosen_trips)
from timetabler.plans.network import running_trips
from timetabler.sources.feed import Feed
from timetabler.sources.sinks import board_document, write_json_value

STOP_TIMES_SCHEMA = ("trip_id string, arrival_time string, departure_time string, stop_id string, "
                     "stop_sequence int, pickup_type int, drop_off_type int, shape_dist_traveled int")

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stop_times_stream(spark: SparkSession, landing_dir: str, bytes_per_batch: int = 256 << 20) -> DataFrame:
    """Landed files as a stream.  A batch takes files up to a total size, or one
    larger file: every batch publishes the whole result again, so their number
    follows the amount of data and not the number of files."""
    return (spark.readStream.schema(STOP_TIMES_SCHEMA).option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(landing_dir).select(*[f.split()[0] for f in STOP_TIMES_SCHEMA.split(", ")]))


def streaming_board(stream: DataFrame, feed: Feed, route_names: Selector = DEFAULT_ROUTES,
                    stop_codes: Selector = DEFAULT_STOP_CODES, service_date=DEFAULT_DATE) -> DataFrame:
    """Running aggregate of the flagship board over streamed stop times."""
    stops = stops_with_codes(feed.stops, stop_codes).select("stop_id", "stop_name")
    trips = chosen_trips(feed, route_names, service_date)
    calls = stream.select("trip_id", "stop_id", "departure_time").join(stops, "stop_id").join(trips, "trip_id")
    return (calls.groupBy("route_short_name", "departure_time", "stop_id", "stop_name")
            .agg(F.min("direction_id").alias("direction_id")))


def publish_board(snapshot: DataFrame, out_dir: str) -> None:
    board = snapshot.select(*DEPARTURE_COLUMNS)
    board.write.mode("overwrite").parquet(f"{out_dir}/board")
    write_json_value(board_document(board, CODE_BOARD_ORDER), None, f"{out_dir}/document")


def start_streaming_board(running: DataFrame, out_dir: str, checkpoint_dir: str,
                          available_now: bool = True) -> StreamingQuery:
    writer = (running.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, batch_id: publish_board(df, out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def published_board(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/board").orderBy(*board_order(*CODE_BOARD_ORDER))


def streaming_hourly_departures(stream: DataFrame, feed: Feed, service_date=DEFAULT_DATE) -> DataFrame:
    """Running count of distinct calls per stop and hour of trips running
    on the date; a call seen again in a later batch is dropped by the
    deduplication state."""
    trips = running_trips(feed, service_date).select("trip_id").distinct()
    calls = (stream.select("trip_id", "stop_sequence", "stop_id", hour_of("departure_time").alias("hour"))
             .where(F.col("hour").isNotNull())
             .join(trips, "trip_id", "left_semi")
             .dropDuplicates(["stop_id", "hour", "trip_id", "stop_sequence"]))
    return calls.groupBy("stop_id", "hour").agg(F.count(F.lit(1)).alias("departures"))


@contextmanager
def state_settings(spark: SparkSession):
    """Settings for a stream that starts within: its state is kept outside the
    JVM's heap and in no more parts than there are cores, since every batch
    writes several small files for each part.  A restarted stream keeps the
    settings in its checkpoint."""
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    settings = {"spark.sql.shuffle.partitions": str(parts), "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
                "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start_snapshot(running: DataFrame, path: str, checkpoint_dir: str,
                   available_now: bool = True) -> StreamingQuery:
    """Publish a complete-mode aggregate as a Parquet snapshot per batch."""
    writer = (running.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, batch_id: df.write.mode("overwrite").parquet(path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_settings(running.sparkSession):
        return writer.start()
