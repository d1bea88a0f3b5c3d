"""Parallel routes, special days and connections against plain Python."""

from bisect import bisect_left
from collections import defaultdict

import pytest

from timetabler.plans import connections, service_outlook

from tests.conftest import data_dir
from tests.plain_feed import gtfs_date, hms, rows, seconds, service_dates


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_special_days(spark, folder):
    usual = service_dates(folder)
    actual = defaultdict(set, {s: set(days) for s, days in usual.items()})
    special = set()
    for e in rows(folder, "calendar_dates"):
        day = gtfs_date(e["date"])
        if day and e["exception_type"] in (1, 2):
            special.add(day)
            (actual[e["service_id"]].add if e["exception_type"] == 1 else actual[e["service_id"]].discard)(day)
    at, before, after = defaultdict(list), defaultdict(set), defaultdict(set)
    for s in rows(folder, "stop_times"):
        if seconds(s["departure_time"]) is not None:
            at[s["trip_id"]].append(seconds(s["departure_time"]))
    for t in rows(folder, "trips"):
        for days, out in ((usual, before), (actual, after)):
            for day in special & days.get(t["service_id"], set()):
                out[day, t["route_id"]].add(t["trip_id"])
    names, want = {r["route_id"]: r["route_short_name"] for r in rows(folder, "routes")}, set()
    for key in before.keys() | after.keys():
        was, now = before[key], after[key]
        if was != now:
            times = [x for t in now for x in at[t]]
            want.add((*key, names.get(key[1]), len(was), len(was - now), len(now - was), hms(min(times, default=None)), hms(max(times, default=None))))
    found = service_outlook.special_day_service_job(spark, data_dir(folder)).collect()
    assert want and len(found) == len(want) and {tuple(r) for r in found} == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_connections(spark, folder):
    running = {c["service_id"] for c in rows(folder, "calendar") if c["saturday"] == 1}
    route = {}
    for t in rows(folder, "trips"):
        if t["service_id"] in running:
            route[t["trip_id"]] = min(t["route_id"], route.get(t["trip_id"], t["route_id"]))
    arrivals, departures = defaultdict(set), defaultdict(set)
    for s in rows(folder, "stop_times"):
        if s["trip_id"] in route:
            if s["drop_off_type"] != 1 and seconds(s["arrival_time"]) is not None:
                arrivals[s["stop_id"]].add((s["trip_id"], seconds(s["arrival_time"])))
            if s["pickup_type"] != 1 and seconds(s["departure_time"]) is not None:
                departures[s["stop_id"]].add((seconds(s["departure_time"]), route[s["trip_id"]]))
    departures = {stop: sorted(d) for stop, d in departures.items()}
    changes = {(t["from_stop_id"], t["to_stop_id"]): max(0, t["min_transfer_time"] or 0) for t in rows(folder, "transfers") if t["transfer_type"] != 3}
    found = connections.connection_waits_job(spark, data_dir(folder)).collect()
    assert len(found) == len(changes) and any(r.just_missed for r in found)
    for r in found:
        onward, c = departures.get(r.to_stop_id, []), changes[r.from_stop_id, r.to_stop_id]

        def leaves(trip, after):
            return next((at for at, other in onward[bisect_left(onward, (after, "")):] if other != route[trip]), None)

        own = arrivals.get(r.from_stop_id, set())
        waits = [leaves(t, a + c) - a for t, a in own if leaves(t, a + c) is not None]
        missed = sum((leaves(t, a) or a + c) < a + c for t, a in own)
        assert (r.arrivals, r.connected, r.max_wait_s, r.just_missed) == (len(own), len(waits), max(waits, default=None), missed)
        assert r.avg_wait_s is None if not waits else abs(r.avg_wait_s - sum(waits) / len(waits)) < 1e-6
