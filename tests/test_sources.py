"""Reader variants, watchlists, CSV round trips and archive ingest."""

import datetime as dt
import io
import os
import zipfile

import pytest

from tests.edge_feed import TABLES, write_edge_feed
from timetabler.operators.selection import watchlist_route_names
from timetabler.plans.boards import departure_board_by_code
from timetabler.plans.csv_jobs import export_feed_csv
from timetabler.sources.feed import read_feed

SAT = dt.date(2026, 8, 22)


def board(feed):
    return [tuple(r) for r in departure_board_by_code(feed, ["60", "71"], ["100"], SAT).collect()]


def test_bom_and_crlf_read_like_plain(spark, scratch_dir):
    plain = read_feed(spark, write_edge_feed(os.path.join(scratch_dir, "a")), fmt="csv")
    odd = read_feed(spark, write_edge_feed(os.path.join(scratch_dir, "b"), newline="\r\n", bom=True), fmt="csv")
    assert odd.stops.columns == plain.stops.columns
    assert board(odd) == board(plain)
    assert [r.stop_name for r in odd.stops.orderBy("stop_id").collect()][2] == 'Mill, "East"'


def test_reordered_and_extra_columns_bind_by_name(spark, scratch_dir):
    tables = dict(TABLES)
    lines = TABLES["trips"].strip().split("\n")
    cells = [line.split(",") for line in lines]
    tables["trips"] = "\n".join(",".join([c[3], c[2], "note", c[0], c[1]]) for c in cells) + "\n"
    feed = read_feed(spark, write_edge_feed(os.path.join(scratch_dir, "r"), tables), fmt="csv")
    plain = read_feed(spark, write_edge_feed(os.path.join(scratch_dir, "p")), fmt="csv")
    assert "note" in feed.trips.columns
    assert board(feed) == board(plain)


def test_header_only_and_missing_weekday(spark, scratch_dir):
    tables = dict(TABLES)
    tables["stop_times"] = TABLES["stop_times"].split("\n")[0] + "\n"
    tables["calendar"] = "\n".join(",".join(c for i, c in enumerate(line.split(",")) if i != 7)
                                   for line in TABLES["calendar"].strip().split("\n")) + "\n"
    feed = read_feed(spark, write_edge_feed(os.path.join(scratch_dir, "h"), tables), fmt="csv")
    assert feed.stop_times.count() == 0
    assert "saturday" not in feed.calendar.columns
    assert board(feed) == []


def test_missing_key_column_fails(spark, scratch_dir):
    tables = dict(TABLES)
    tables["stops"] = "stop_code,stop_name\n100,Central\n"
    with pytest.raises(ValueError):
        read_feed(spark, write_edge_feed(os.path.join(scratch_dir, "k"), tables), fmt="csv")


def test_watchlist_variants(spark):
    # Made-up watchlist lines: blank, tab-padded, repeated, no pipe, empty route field, extra field.
    lines = ["60|20030.", "", "\t71 |20033.", "71|20033.", "060", "|20039.", "20א|1|extra", " 60　|x"]
    df = spark.createDataFrame([(1, i, line) for i, line in enumerate(lines)], "list_id long, line_no int, line string")
    got = sorted(r.route_short_name for r in watchlist_route_names(df).collect())
    assert got == ["060", "20א", "60", "71"]


def test_csv_export_round_trip(spark, scratch_dir):
    feed = read_feed(spark, write_edge_feed(os.path.join(scratch_dir, "f")), fmt="csv")
    tables = dict(TABLES)
    tables["stops"] = TABLES["stops"] + 's5,  7 ,"Café, \'\'x\'\' ",\n' + 's6,8,Café\n'
    feed = read_feed(spark, write_edge_feed(os.path.join(scratch_dir, "g"), tables), fmt="csv")
    report = {r.table_name: (r.rows_written, r.rows_equal)
              for r in export_feed_csv(feed, os.path.join(scratch_dir, "out")).collect()}
    assert report["stops"] == (6, 6)
    assert all(w == e for w, e in report.values())
    empty = feed.with_tables(stop_times=feed.stop_times.limit(0))
    export_feed_csv(empty, os.path.join(scratch_dir, "empty"))
    parts = [f for f in os.listdir(os.path.join(scratch_dir, "empty", "stop_times")) if f.startswith("part-")]
    assert any(open(os.path.join(scratch_dir, "empty", "stop_times", p)).read().startswith("trip_id") for p in parts)


def _zip(members: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()
