"""Line breaks in text and times that are not quite right."""

from pyspark.sql import functions as F

from timetabler.functions.times import clock_number, clock_text, hhmm
from timetabler.operators.graph import connected_components
from timetabler.sources.feed import CSV_READ_OPTIONS, write_table


def test_minutes_stay_as_written(spark):
    times = spark.createDataFrame([("08:75:00",), ("9:05:00",), ("9:05:00\n",), ("25:10:59",)], "t string")
    found = times.select(hhmm("t"), clock_text(clock_number("t"))).collect()
    assert [tuple(r) for r in found] == [("08:75", "08:75"), ("09:05", "09:05"), (None, None), ("25:10", "25:10")]


def test_line_breaks_survive_csv(spark, scratch_dir):
    stops = spark.createDataFrame([("1", 'Main St\nNorth "A"'), ("2", " b\r\nc "), ("3", "plain")], "stop_id string, stop_name string")
    write_table(stops, f"{scratch_dir}/stops")
    back = spark.read.options(**CSV_READ_OPTIONS).csv(f"{scratch_dir}/stops")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, stops.collect()))


def test_long_path_is_one_component(spark):
    order = [0, *range(2, 1000), 1]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    found = connected_components(spark.range(1000), edges)
    assert found.agg(F.countDistinct("component"), F.max("component"), F.count("*")).first() == (1, 0, 1000)
