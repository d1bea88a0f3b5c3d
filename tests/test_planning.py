"""Time repair, map lines, service outlook, nearest stops and stop importance
against plain Python."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from timetabler.plans import nearest, repair, route_maps, service_outlook

from tests.conftest import data_dir
from tests.plain_feed import agencies, hms, rows, seconds, service_dates


def expected_times(calls):
    known = defaultdict(dict)
    for c in calls:
        s = seconds(c["departure_time"])
        s = seconds(c["arrival_time"]) if s is None else s
        if s is not None:
            at = known[c["trip_id"]]
            at[c["stop_sequence"]] = min(s, at.get(c["stop_sequence"], s))
    for c in calls:
        q, own = c["stop_sequence"], known[c["trip_id"]]
        text, source = c["departure_time"], "given"
        if seconds(text) is None:
            text, source = c["arrival_time"], "arrival"
        if seconds(text) is None:
            low, high = max((x for x in own if x <= q), default=None), min((x for x in own if x >= q), default=None)
            text, source = None, "unknown"
            if low is not None and high is not None:
                text, source = hms(own[low] + (0 if low == high else (own[high] - own[low]) * (q - low) // (high - low))), "estimated"
        yield c["trip_id"], q, c["stop_id"], text, source


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_filled_times(spark, folder):
    found = repair.missing_times_filled_job(spark, data_dir(folder))
    assert Counter(map(tuple, found.collect())) == Counter(expected_times(rows(folder, "stop_times")))


def test_filled_times_of_odd_trips(spark):
    calls = [("a", 1, "s", "8:00:00", None), ("a", 4, "s", None, None), ("a", 9, "s", "x", "9:00:01"), ("a", 9, "s", "7:59:00", None), ("a", 9, "t", None, ""),
             ("a", 10, "s", None, None), ("b", 5, "s", None, "25:10:10"), ("b", 7, "s", None, None), ("b", 8, "s", "25:10:00", None), ("c", 1, "s", None, None)]
    names = ("trip_id", "stop_sequence", "stop_id", "departure_time", "arrival_time")
    df = spark.createDataFrame(calls * 2, "trip_id string, stop_sequence int, stop_id string, departure_time string, arrival_time string")
    once = repair.filled_times(df)
    assert Counter(map(tuple, once.collect())) == Counter(expected_times([dict(zip(names, c)) for c in calls * 2]))
    again = repair.filled_times(once.drop("source").withColumn("arrival_time", F.lit(None).cast("string")))
    assert Counter(map(tuple, again.drop("source").collect())) == Counter(map(tuple, once.drop("source").collect()))


def distance(a, b):
    (lat1, lon1), (lat2, lon2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_map_lines(spark, folder, scratch_dir):
    calls, trips = defaultdict(set), defaultdict(set)
    for s in rows(folder, "stop_times"):
        calls[s["trip_id"]].add((s["stop_sequence"], s["stop_id"]))
    for t in rows(folder, "trips"):
        if t["trip_id"] in calls:
            trips[t["route_id"], t["direction_id"]].add(t["trip_id"])
    names = {r["route_id"]: r["route_short_name"] for r in rows(folder, "routes")}
    at = {s["stop_id"]: (s["stop_lat"], s["stop_lon"]) for s in rows(folder, "stops") if s["stop_lat"] and s["stop_lon"]}
    found = {(r.route_id, r.direction_id): r for r in route_maps.route_map_lines_job(spark, data_dir(folder), scratch_dir).collect()}
    assert found.keys() == trips.keys()
    for line, ids in trips.items():
        patterns = Counter(tuple(stop for _, stop in sorted(calls[t])) for t in ids)
        best = min(patterns, key=lambda p: (-patterns[p], -len(p), p))
        points = [at[s] for s in best if s in at]
        r = found[line]
        assert (r.trips, r.route_short_name, [(p.lat, p.lon) for p in r.points]) == (patterns[best], names.get(line[0]), points)
        assert math.isclose(r.length_m, sum(map(distance, points, points[1:])), rel_tol=1e-9, abs_tol=1e-6)
    features = [json.loads(r.value) for r in spark.read.text(f"{scratch_dir}/features").collect()]
    assert len(features) == len(found)
    for f in features:
        r = found[f["properties"]["route_id"], f["properties"]["direction_id"]]
        assert f["type"] == "Feature" and (f["geometry"] is None) == (len(r.points) < 2)
        assert not f["geometry"] or f["geometry"] == {"type": "LineString", "coordinates": [[p.lon, p.lat] for p in r.points]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_service_outlook(spark, folder):
    owners, dates, running = agencies(folder), service_dates(folder), defaultdict(set)
    for t in rows(folder, "trips"):
        for agency in owners.get(t["route_id"], ()):
            for day in dates.get(t["service_id"], ()):
                running[agency, day].add(t["trip_id"])
    days = [day for _, day in running]
    axis = [min(days) + dt.timedelta(n) for n in range((max(days) - min(days)).days + 1)]
    want = {(a, day, len(running.get((a, day), ())), len(running.get((a, day - dt.timedelta(7)), ())))
            for a in {r["agency_id"] for r in rows(folder, "routes")} for day in axis}
    found = service_outlook.agency_service_by_date_job(spark, data_dir(folder)).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def check_nearest(found, stops, k):
    at = {i: (lat, lon) for i, lat, lon in stops if lat and lon and abs(lat) <= 90 and abs(lon) <= 180}
    own = defaultdict(list)
    for r in found:
        own[r.stop_id].append(r)
    assert own.keys() == (at.keys() if len(at) > 1 else set())
    for i, near in own.items():
        near.sort(key=lambda r: r.rank)
        want = sorted((distance(at[i], at[j]), j) for j in at if j != i)[:k]
        assert [r.rank for r in near] == list(range(1, len(want) + 1)) and len({r.near_stop_id for r in near} | {i}) == len(near) + 1
        for r, (d, j) in zip(near, want):
            assert abs(r.distance_m - d) < 1e-3 and abs(distance(at[i], at[r.near_stop_id]) - d) < 1e-3
            assert d or r.near_stop_id == j


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nearest_stops(spark, folder):
    stops = [(s["stop_id"], s["stop_lat"], s["stop_lon"]) for s in rows(folder, "stops")]
    check_nearest(nearest.nearest_stops_job(spark, data_dir(folder)).collect(), stops, 5)


def test_nearest_stops_in_odd_places(spark):
    places = [(50.0, 8.0)] * 9 + [(50.0, 8.001)] * 2 + [(10.0, 179.9999), (10.0, -179.9999), (10.0, 180.0), (89.99, 10.0), (89.99, -170.0), (90.0, 1.0),
              (-90.0, 5.0), (-33.0, 151.0), (0.0, 5.0), (None, 5.0), (95.0, 5.0), (5.0, 190.0)]
    stops = [(f"s{i}", *p) for i, p in enumerate(places)]
    schema = "stop_id string, stop_lat double, stop_lon double"
    for k in (1, 5, 40):
        check_nearest(nearest.nearest_stops(spark.createDataFrame(stops, schema), k).collect(), stops, k)
    assert nearest.nearest_stops(spark.createDataFrame(stops[:1], schema)).count() == 0
    assert nearest.nearest_stops(spark.createDataFrame([], schema)).count() == 0
