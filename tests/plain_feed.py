"""A feed as plain Python rows, and the readings of its fields that several
brute-force checks share."""

import datetime as dt
import os
import re
from collections import defaultdict
from functools import lru_cache

import pyarrow.parquet as pq

from tests.conftest import data_dir

DAYS = ("sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday")


@lru_cache(maxsize=32)
def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir(folder), f"{table}.parquet")).to_pylist()


def seconds(text):
    found = re.fullmatch(r"(\d{1,2}):(\d\d):(\d\d)", text or "", re.ASCII)
    return None if not found else int(found[1]) * 3600 + int(found[2]) * 60 + int(found[3])


def hms(s):
    return None if s is None else f"{s // 3600:02d}:{s % 3600 // 60:02d}:{s % 60:02d}"


def gtfs_date(text):
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date() if re.fullmatch(r"\d{8}", text or "", re.ASCII) else None
    except ValueError:
        return None


def service_dates(folder):
    """Dates of each service: weekday flag 1 within the validity range."""
    out = defaultdict(set)
    for c in rows(folder, "calendar"):
        first, last = gtfs_date(c["start_date"]), gtfs_date(c["end_date"])
        if first and last:
            for n in range((last - first).days + 1):
                day = first + dt.timedelta(n)
                if c[DAYS[(day.weekday() + 1) % 7]] == 1:
                    out[c["service_id"]].add(day)
    return out


def agencies(folder):
    out = defaultdict(set)
    for r in rows(folder, "routes"):
        out[r["route_id"]].add(r["agency_id"])
    return out


def timed_trips(folder, weekday="saturday"):
    """{(agency_id, trip_id): (start, end, start stop, end stop)} of a weekday."""
    running = {c["service_id"] for c in rows(folder, "calendar") if c[weekday] == 1}
    owners = agencies(folder)
    trips = {(a, t["trip_id"]) for t in rows(folder, "trips") if t["service_id"] in running for a in owners.get(t["route_id"], ())}
    calls = defaultdict(list)
    for s in rows(folder, "stop_times"):
        calls[s["trip_id"]].append((seconds(s["departure_time"]), seconds(s["arrival_time"]), s["stop_sequence"], s["stop_id"]))
    out = {}
    for a, t in trips:
        starts = [(d, q, stop) for d, _, q, stop in calls[t] if d is not None]
        ends = [(-r, -q, stop) for _, r, q, stop in calls[t] if r is not None]
        if starts and ends and -min(ends)[0] > min(starts)[0]:
            out[a, t] = min(starts)[0], -min(ends)[0], min(starts)[2], min(ends)[2]
    return out
