"""Changes between landed versions against plain Python over the ZIP files."""

import csv
import datetime as dt
import io
import re
import zipfile
from collections import defaultdict

import pytest

from timetabler.plans import change_history

from tests.plain_feed import DAYS, rows

MEMBERS = ("routes", "trips", "stop_times", "stops", "calendar")


def table(archive, name):
    """Rows of a member with empty cells as null; an unreadable one has none."""
    try:
        lines = csv.reader(io.TextIOWrapper(archive.open(f"{name}.txt"), "utf-8-sig", newline=""))
        header = next(lines, [])
        return [{c: v or None for c, v in zip(header, line)} for line in lines if line]
    except KeyError:
        return []


def departures(content):
    """(route name, stop code, weekday, minute) of one archive; None if it is no ZIP file."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    routes, trips, calls, stops, calendar = (table(archive, m) for m in MEMBERS)
    names, days, codes, by_trip = (defaultdict(set) for _ in range(4))
    for r in routes:
        names[r["route_id"]].add(r["route_short_name"])
    for c in calendar:
        days[c["service_id"]] |= {i for i, day in enumerate(DAYS) if c.get(day) == "1"}
    for s in stops:
        codes[s["stop_id"]] |= {s["stop_code"]} - {None}
    for t in trips:
        by_trip[t["trip_id"]] |= {(n, d) for n in names[t["route_id"]] for d in days[t["service_id"]]}
    out = set()
    for c in calls:
        at = re.fullmatch(r"(\d{1,2}):(\d\d):\d\d", c["departure_time"] or "", re.ASCII)
        if at:
            out |= {(n, code, d, f"{int(at[1]):02d}:{at[2]}") for n, d in by_trip[c["trip_id"]] for code in codes[c["stop_id"]]}
    return out


def expected(archives):
    feeds, out = defaultdict(list), set()
    for path, modified, content in archives:
        found = departures(content)
        if found is not None:
            feeds[path.rpartition("/")[0]].append((modified, path, found))
    for feed, versions in feeds.items():
        versions.sort(key=lambda v: v[:2])
        for (_, before, old), (_, path, new) in zip(versions, versions[1:]):
            out |= {(feed, path, before, *d, "added") for d in new - old} | {(feed, path, before, *d, "removed") for d in old - new}
    return out


def changes(spark, archives, folder):
    df = spark.createDataFrame(archives, "path string, modification_time timestamp, content binary")
    found = [tuple(r) for r in change_history.timetable_changes(df, folder).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_archives(spark, folder, scratch_dir):
    archives = [(r["path"], r["modification_time"], r["content"]) for r in rows(folder, "feed_archives")]
    found = changes(spark, archives, scratch_dir)
    assert found and found == expected(archives)


def made(times, days="1,0,0,0,0,0,0", ids="x", name="7"):
    """A small made-up feed with one trip for each time."""
    data, out = io.BytesIO(), {"routes": ["route_id,route_short_name", f"{ids},{name}"], "stops": ["stop_id,stop_code", f"{ids},c", f"{ids}2,"],
                               "calendar": [f"service_id,{','.join(DAYS)}", f"{ids},{days}"], "trips": ["trip_id,route_id,service_id"],
                               "stop_times": ["trip_id,stop_id,departure_time"]}
    for i, t in enumerate(times):
        out["trips"].append(f"{ids}{i},{ids},{ids}")
        out["stop_times"] += [f"{ids}{i},{ids},{t}", f"{ids}{i},{ids}2,{t}"]
    with zipfile.ZipFile(data, "w") as archive:
        for member, lines in out.items():
            archive.writestr(zipfile.ZipInfo(f"{member}.txt"), "\n".join(lines) + "\n")
    return data.getvalue()


def test_chain_of_versions(spark, scratch_dir):
    first, more = made(["8:00:00", "25:10:00", "bad"]), made(["8:00:30", "9:00:00"], "1,0,0,0,0,1,0")
    chain = [first, first, made(["8:00:00", "25:10:00"], ids="y"), more, b"no archive", more, first, made([], name=""), made(["7:00:00"], name="")]
    archives = [(f"/f/{i}.zip", dt.datetime(2026, 1, 20 - i), c) for i, c in enumerate(reversed(chain))] + [("/g/0.zip", dt.datetime(2026, 1, 1), first)]
    found = changes(spark, archives, scratch_dir)
    assert found == expected(archives)
    assert {(r[1], r[-1]) for r in found} == {("/f/5.zip", "added"), ("/f/5.zip", "removed"), ("/f/2.zip", "added"), ("/f/2.zip", "removed"),
                                              ("/f/1.zip", "removed"), ("/f/0.zip", "added")}
