"""Boards, subset and timetable on the hand-written edge feed."""

import datetime as dt
import json
import os

import pytest
from tests.edge_feed import TABLES, write_edge_feed
from timetabler.plans.boards import (departure_board_by_code, departure_board_by_name,
                                     match_counts)
from timetabler.plans.exports import (board_document_job, route_watch_run_job, write_board_array, write_board_document,
                                      write_board_json_lines)
from timetabler.plans.lookups import stop_times_named
from timetabler.sources.feed import read_feed

SAT = dt.date(2026, 8, 22)
FRI = dt.date(2026, 8, 21)
ROUTES = ["60", "71"]


@pytest.fixture()
def feed(spark, scratch_dir):
    return read_feed(spark, write_edge_feed(os.path.join(scratch_dir, "feed")), fmt="csv")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_board_by_code_rows_and_order(feed):
    got = rows(departure_board_by_code(feed, ROUTES, ["100"], SAT))
    assert got == [("60", "20:30:00", "Central", 0), ("60", "20:30:00", "Central", 1),
                   ("71", "20:30:00", "Central", 1), ("60", "24:30:00", "Central", 1),
                   ("71", "9:05:00", "Central", None)]


def test_board_with_date_range_drops_expired(feed):
    got = rows(departure_board_by_code(feed, ROUTES, ["100"], SAT, check_dates=True))
    assert got == rows(departure_board_by_code(feed, ROUTES, ["100"], SAT))[:4]


def test_friday_board_is_empty_document(feed, scratch_dir):
    out = os.path.join(scratch_dir, "doc")
    doc = write_board_document(feed, out, ROUTES, ["100"], FRI, dt.datetime(2026, 8, 21, 7, 0, 0))
    assert doc.first()["results"] == []
    (part,) = [f for f in os.listdir(out) if f.startswith("part-")]
    with open(os.path.join(out, part), encoding="utf-8") as handle:
        parsed = json.loads(handle.read())
    assert parsed == {"update_time": "2026-08-21T07:00:00.000000", "results": []}


def test_document_keeps_order_nulls_and_hebrew(spark, scratch_dir):
    tables = dict(TABLES)
    tables["stops"] = TABLES["stops"].replace("s1,100,Central", "s1,100,מרכז")
    feed = read_feed(spark, write_edge_feed(os.path.join(scratch_dir, "feed"), tables), fmt="csv")
    out = os.path.join(scratch_dir, "doc")
    write_board_document(feed, out, ROUTES, ["100"], SAT, dt.datetime(2026, 8, 22, 2, 11, 49, 450664))
    (part,) = [f for f in os.listdir(out) if f.startswith("part-")]
    text = open(os.path.join(out, part), encoding="utf-8").read()
    assert "מרכז" in text and "\\u" not in text and '"direction_id":null' in text
    parsed = json.loads(text)
    assert parsed["update_time"] == "2026-08-22T02:11:49.450664"
    assert list(parsed["results"][0]) == ["route_short_name", "departure_time", "stop_name", "direction_id"]
    assert [(r["route_short_name"], r["departure_time"]) for r in parsed["results"]] == [
        ("60", "20:30:00"), ("60", "20:30:00"), ("71", "20:30:00"), ("60", "24:30:00"), ("71", "9:05:00")]


def test_json_lines_follow_board_order(feed, scratch_dir):
    out = os.path.join(scratch_dir, "lines")
    numbered = write_board_json_lines(feed, out, ROUTES, ["100"], SAT)
    assert [r["position"] for r in numbered.orderBy("position").collect()] == [1, 2, 3, 4, 5]
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    lines = [json.loads(line) for p in parts for line in open(os.path.join(out, p), encoding="utf-8")]
    assert [(r["route_short_name"], r["departure_time"], r["direction_id"]) for r in lines] == [
        ("60", "20:30:00", 0), ("60", "20:30:00", 1), ("71", "20:30:00", 1), ("60", "24:30:00", 1),
        ("71", "9:05:00", None)]


def test_board_by_name_keeps_duplicates(feed, scratch_dir):
    board = departure_board_by_name(feed, ROUTES, ["Central"], SAT)
    assert board.count() == 6
    out = os.path.join(scratch_dir, "array")
    write_board_array(feed, out, ["none"], ["Central"], SAT)
    (part,) = [f for f in os.listdir(out) if f.startswith("part-")]
    assert open(os.path.join(out, part), encoding="utf-8").read().strip() == "[]"


def test_stop_name_join_keeps_unknown_stop(feed):
    named = stop_times_named(feed)
    assert named.count() == 12
    assert [r.stop_id for r in named.where("stop_name IS NULL").collect()] == ["s9"]


def test_match_counts(feed):
    got = dict(rows(match_counts(feed, ROUTES, ["100"], SAT)))
    assert got == {"routes": 3, "stops": 2, "services": 2, "trips": 5, "stop_times": 6, "departures": 5}


def test_headway_gaps_by_hour(spark, scratch_dir):
    from timetabler.plans.network import stop_headway_gaps_by_hour

    # Three evenly spaced departures at s4 tie on their waits; the earliest
    # wait start is reported and the last departure starts no wait.
    tables = dict(TABLES, stop_times=TABLES["stop_times"] + "t6,07:00:00,s4,2\nt7,07:10:00,s4,2\nt1,07:20:00,s4,4\n")
    feed = read_feed(spark, write_edge_feed(os.path.join(scratch_dir, "gaps"), tables), fmt="csv")
    got = set(rows(stop_headway_gaps_by_hour(feed, SAT)))
    assert got == {("s1", 8, 2, 3300, "08:10:00"), ("s1", 9, 1, 41100, "09:05:00"),
                   ("s1", 20, 1, 14400, "20:30:00"), ("s1", 24, 1, None, None),
                   ("s2", 20, 1, None, None), ("s3", 20, 1, None, None), ("s9", 20, 1, None, None),
                   ("s4", 7, 3, 600, "07:00:00")}


def test_route_directions_balance(spark, scratch_dir):
    from timetabler.plans.network import route_directions_balance

    tables = dict(TABLES, trips=TABLES["trips"] + "r2,sat,t10,1\nr2,sat,t11,2\n")
    feed = read_feed(spark, write_edge_feed(os.path.join(scratch_dir, "dirs"), tables), fmt="csv")
    got = set(rows(route_directions_balance(feed)))
    weekdays = {("r1", d, 0, 1, 0, True) for d in range(5)}
    assert got == weekdays | {("r1", 6, 0, 2, 0, True), ("r2", 6, 1, 1, 1, False), ("r3", 6, 0, 1, 1, True),
                              ("r4", 6, 1, 0, 0, True), ("r5", 6, 1, 0, 0, True)}
