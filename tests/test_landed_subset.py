"""Subsets cut straight from archives, and the watch list file behind them.
The archives are made up for these tests."""

from pyspark.sql import functions as F
from tests.test_landed_boards import archives
from timetabler.operators.selection import stops_with_codes
from timetabler.plans.boards import departure_board_by_code


def watchlist(spark, path, lines):
    spark.createDataFrame([(x,) for x in lines], "value string").repartition(3).write.text(path)
    return path


def test_numeric_codes_match_text(spark):
    stops = spark.createDataFrame([(1, "a"), (20, "b"), (None, "c")], "stop_code int, stop_id string")
    codes = spark.createDataFrame([("20",), ("x",)], "code string")
    assert [r.stop_id for r in stops_with_codes(stops, ["20", "x"]).collect()] == ["b"] == [r.stop_id for r in stops_with_codes(stops, codes).collect()]
    assert stops_with_codes(stops.withColumn("stop_code", F.col("stop_code").cast("string")), codes).columns == stops.columns
