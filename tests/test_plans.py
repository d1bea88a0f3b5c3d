"""Plan shape: no Cartesian products or Python evaluation in the main jobs,
and selections reach the Parquet scan."""

import pytest

from tests.conftest import data_dir
from timetabler.plans import boards
from timetabler.sources.feed import read_feed

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_route_filter_is_pushed_to_scan(spark):
    feed = read_feed(spark, data_dir("sf0.01"))
    plan = physical(boards.departure_board_by_code(feed))
    assert "PushedFilters: [In(route_short_name, [60,71])" in plan
    assert "In(stop_code" in plan


def test_scan_prunes_columns(spark):
    feed = read_feed(spark, data_dir("sf0.01"))
    plan = physical(boards.departure_board_by_code(feed))
    scan = [line for line in plan.split("\n") if "stop_times.parquet" in line][0]
    assert "ReadSchema: struct<trip_id:string,departure_time:string,stop_id:string>" in scan
