"""How jobs move their rows: what grows with the feed is never gathered in one place."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from timetabler.functions.times import seconds
from timetabler.plans import approximate, connections, nearest, network, quality, spatial
from timetabler.sources.feed import read_csv_table, read_feed, write_table
from timetabler.sources.roundtrip import matching_rows
from timetabler.streaming import boards


@pytest.fixture()
def landed_plans(spark, monkeypatch):
    """The plans of all tables that a job checkpoints on its way."""
    kind, plans = type(spark.range(1)), []
    checkpoint = kind.checkpoint

    def noted(self, *args, **kwargs):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return checkpoint(self, *args, **kwargs)

    monkeypatch.setattr(kind, "checkpoint", noted)
    return plans


def test_nearest_stops_are_not_broadcast(spark, landed_plans):
    stops = spark.range(50).select(F.concat(F.lit("s"), "id").alias("stop_id"), (50 + F.col("id") / 1000).alias("stop_lat"), F.lit(8.0).alias("stop_lon"))
    found = nearest.nearest_stops(stops, 3)
    assert found.count() == 150
    landed_plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert any("SortMergeJoin" in p for p in landed_plans) and not any("BroadcastExchange" in p for p in landed_plans)


def test_small_files_share_a_batch(spark, scratch_dir):
    schema = boards.STOP_TIMES_SCHEMA
    spark.createDataFrame([(f"t{i}", "8:00:00", "8:00:00", "s", i, 0, 0, 0) for i in range(12)], schema).repartition(12).write.parquet(f"{scratch_dir}/landing")
    counts = boards.stop_times_stream(spark, f"{scratch_dir}/landing").groupBy("stop_id").count()
    query = boards.start_snapshot(counts, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    query.awaitTermination()
    assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [12]


def test_hourly_departures_publish_once_for_many_small_files(spark, scratch_dir):
    feed = read_feed(spark, data_dir("sf0.001"))
    feed.stop_times.repartition(6).write.parquet(f"{scratch_dir}/landing")
    running = boards.streaming_hourly_departures(boards.stop_times_stream(spark, f"{scratch_dir}/landing"), feed)
    query = boards.start_snapshot(running, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p.numInputRows]) == 1
    assert sorted(spark.read.parquet(f"{scratch_dir}/out").collect()) == sorted(network.stop_hourly_departures(feed).collect())


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_distinct_sketches_grow_with_what_they_hold(spark):
    found = approximate.approx_trips_per_stop(read_feed(spark, data_dir("sf0.001")))
    assert "hll_sketch_agg" in plan_of(found) and "approx_count_distinct" not in plan_of(found)


def test_routes_of_stops_are_worked_out_once(spark):
    assert "route_id#" not in plan_of(spatial.stop_area_clusters(read_feed(spark, data_dir("sf0.001")), k=2))


def test_flagged_stop_times_are_kept_in_columns(spark, scratch_dir, landed_plans):
    assert quality.write_quarantine(read_feed(spark, data_dir("sf0.001")), scratch_dir).columns[-1] == "rules"
    assert not landed_plans


def test_only_unlike_rows_are_compared_by_value(spark):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("a"), F.when(F.col("id") % 3 > 0, F.col("id")).alias("b"))
    same = matching_rows(rows, rows.repartition(3))
    assert same.collect() == [(1000, 1000, 1000)]
    assert "hashpartitioning(_row" not in plan_of(same).split("Initial Plan")[0]


def test_copies_and_nulls_are_told_apart(spark):
    kind = "a int, b int"
    left = spark.createDataFrame([(1, None), (2, 2), (2, 2), (3, 3)], kind)
    right = spark.createDataFrame([(None, 1), (2, 2), (3, 3), (3, 3), (4, 4)], kind)
    assert matching_rows(left, right).collect() == [(4, 5, 2)]
    assert matching_rows(left, right.limit(0)).collect() == [(4, 0, 0)]


def test_rows_of_trips_move_once(spark):
    feed = read_feed(spark, data_dir("sf0.001"))
    for found in (network.trip_stop_patterns(feed), network.agency_route_counts(feed)):
        assert not [line for line in plan_of(found).splitlines() if "hashpartitioning" in line and "stop_sequence" in line]


def test_stream_state_has_no_more_parts_than_cores(spark, scratch_dir):
    cores, before = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    feed = read_feed(spark, data_dir("sf0.001"))
    feed.stop_times.write.parquet(f"{scratch_dir}/landing")
    running = boards.streaming_hourly_departures(boards.stop_times_stream(spark, f"{scratch_dir}/landing"), feed)
    spark.conf.set("spark.sql.shuffle.partitions", str(cores + 5))
    try:
        boards.start_snapshot(running, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(cores + 5)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([d for d in os.listdir(f"{scratch_dir}/checkpoint/state/0") if d.isdigit()]) == cores


def test_compressed_csv_reads_back(spark, scratch_dir):
    stops = read_feed(spark, data_dir("odd")).stops
    write_table(stops, f"{scratch_dir}/stops", compression="gzip")
    assert all(name.endswith(".csv.gz") for name in os.listdir(f"{scratch_dir}/stops") if name.startswith("part-"))
    n = stops.count()
    assert matching_rows(stops, read_csv_table(spark, f"{scratch_dir}/stops", "stops")).collect() == [(n, n, n)]


def test_repeated_calls_are_found_without_a_table_of_all_calls(spark):
    feed = read_feed(spark, data_dir("sf0.001"))
    for found in (network.stop_hourly_departures(feed), network.first_last_departures(feed)):
        assert not [line for line in plan_of(found).splitlines() if "HashAggregate(keys=[" in line and "stop_sequence" in line.split("functions=")[0]]


def test_trips_are_not_broadcast_to_their_calls(spark):
    found = plan_of(approximate.approx_departure_quantiles(read_feed(spark, data_dir("sf0.001"))))
    assert "ShuffledHashJoin [trip_id" in found and "BroadcastHashJoin [trip_id" not in found


def test_repeated_arrivals_are_found_without_a_table_of_all_arrivals(spark):
    found = plan_of(connections.connection_waits_job(spark, data_dir("sf0.001")))
    assert not [line for line in found.splitlines() if "Aggregate(keys=[" in line and "trip_id" in line and "arrival" in line.split("functions=")[0]]


def test_times_are_read_without_splitting_them(spark):
    times = read_feed(spark, data_dir("sf0.001")).stop_times.select(seconds("arrival_time"))
    assert "split" not in times._jdf.queryExecution().executedPlan().toString().lower()
