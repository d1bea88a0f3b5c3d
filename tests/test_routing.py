"""Earliest arrival and journeys on a tiny made-up network, and earliest
arrival against a brute-force search on the regular tables."""

import datetime as dt
import os

import pandas as pd

from tests import brute
from tests.conftest import data_dir
from timetabler.plans.journeys import plan_journeys
from timetabler.plans.routing import earliest_arrival
from timetabler.sources.feed import Feed, read_feed

SAT = dt.date(2026, 8, 22)


def tiny_feed(spark):
    # Made-up network: trip x runs A -> B -> C, trip y runs C -> D after a short wait, trip z runs A -> D late.
    stop_times = spark.createDataFrame([
        ("x", "08:00:00", "08:00:00", "A", 1), ("x", "08:10:00", "08:11:00", "B", 2), ("x", "08:20:00", "08:20:00", "C", 3),
        ("y", "08:21:00", "08:21:00", "C", 1), ("y", "08:30:00", "08:30:00", "D", 2),
        ("z", "09:00:00", "09:00:00", "A", 1), ("z", "09:05:00", "09:05:00", "D", 2),
        ("w", "07:00:00", "07:00:00", "A", 1), ("w", "07:30:00", "07:30:00", "E", 2)],
        "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence int")
    trips = spark.createDataFrame([("x", "r", "s", 0), ("y", "r", "s", 0), ("z", "r", "s", 1), ("w", "r", "s", 1)],
                                  "trip_id string, route_id string, service_id string, direction_id int")
    calendar = spark.createDataFrame([("s", 0, 0, 0, 0, 0, 0, 1, "20260101", "20261231")],
                                     "service_id string, sunday int, monday int, tuesday int, wednesday int, "
                                     "thursday int, friday int, saturday int, start_date string, end_date string")
    step = 0.0009  # about 100 m of latitude
    stops = spark.createDataFrame([("A", "A", 32.0, 34.8), ("B", "B", 32.1, 34.8), ("C", "C", 32.2, 34.8),
                                   ("D", "D", 32.3, 34.8), ("E", "E", 32.0 + step, 34.8)],
                                  "stop_id string, stop_name string, stop_lat double, stop_lon double")
    routes = spark.createDataFrame([("r", "1")], "route_id string, route_short_name string")
    return Feed(routes=routes, trips=trips, stop_times=stop_times, stops=stops, calendar=calendar)


def test_earliest_arrival_tiny(spark):
    got = {r.stop_id: r.arrival_s for r in earliest_arrival(tiny_feed(spark), "A", SAT, "08:00:00").collect()}
    assert got == {"A": 28800, "B": 29400, "C": 30000, "D": 30600}


def test_journeys_tiny(spark):
    feed = tiny_feed(spark)
    options = [tuple(r) for r in plan_journeys(feed, (32.0, 34.8), (32.3, 34.8), SAT, "07:55:00",
                                               change_s=0).collect()]
    assert [(rides, t) for rides, _, t, *_ in options] == [(1, "09:05:00"), (2, "08:30:00")]
    strict = [tuple(r) for r in plan_journeys(feed, (32.0, 34.8), (32.3, 34.8), SAT, "07:55:00",
                                              change_s=120).collect()]
    assert [(rides, t) for rides, _, t, *_ in strict] == [(1, "09:05:00")]


def test_earliest_arrival_matches_search(spark):
    folder = data_dir("odd")
    got = {r.stop_id: r.arrival_s for r in earliest_arrival(read_feed(spark, folder), "10010", SAT).collect()}
    read = lambda t: pd.read_parquet(os.path.join(folder, f"{t}.parquet"))
    want = brute.earliest(read("stop_times"), read("trips"), read("calendar"), "10010", "saturday", 28800)
    assert got == want
