"""Plain-Python versions of the graph, routing and sketch queries, for
checking the Spark jobs on small tables."""

from __future__ import annotations

import math
import re

import pandas as pd

TIME = re.compile(r"^(\d{1,2}):(\d{2}):(\d{2})$")
WEEKDAYS = ("sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday")


def secs(t):
    if t is None or (isinstance(t, float) and math.isnan(t)):
        return None
    m = TIME.match(t)
    return int(m[1]) * 3600 + int(m[2]) * 60 + int(m[3]) if m else None


def haversine(lat1, lon1, lat2, lon2, r=6_371_008.8):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * r * math.asin(min(1.0, math.sqrt(a)))


def clusters(stops: pd.DataFrame, radius=150.0) -> dict:
    ids = list(stops.stop_id)
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    pts = [(r.stop_id, r.stop_lat, r.stop_lon) for r in stops.itertuples()
           if pd.notna(r.stop_lat) and pd.notna(r.stop_lon) and r.stop_lat != 0 and r.stop_lon != 0]
    for i in range(len(pts)):
        for j in range(i + 1, len(pts)):
            if haversine(pts[i][1], pts[i][2], pts[j][1], pts[j][2]) <= radius:
                a, b = find(pts[i][0]), find(pts[j][0])
                if a != b:
                    parent[max(a, b)] = min(a, b)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    return {i: min(members) for members in groups.values() for i in members}


def earliest(stop_times, trips, calendar, origin, weekday, t0):
    active = set(calendar.loc[calendar[weekday].fillna(0) == 1, "service_id"])
    running = set(trips.loc[trips.service_id.isin(active), "trip_id"])
    st = stop_times[stop_times.trip_id.isin(running)].drop_duplicates()
    by_trip = {}
    for r in st.itertuples():
        by_trip.setdefault(r.trip_id, []).append((r.stop_sequence, r.stop_id, secs(r.departure_time),
                                                  secs(r.arrival_time)))
    best = {origin: t0}
    changed = True
    while changed:
        changed = False
        for rows in by_trip.values():
            boards = [seq for seq, stop, dep, _ in rows
                      if dep is not None and stop in best and dep >= best[stop]]
            if not boards:
                continue
            b = min(boards)
            for seq, stop, _, arr in rows:
                if seq > b and arr is not None and stop != origin and arr < best.get(stop, 10 ** 9):
                    best[stop] = arr
                    changed = True
    return best


def archive_members(content: bytes) -> dict | None:
    """{table: list of records as dicts} of one archive, None if not a ZIP."""
    import csv
    import io
    import zipfile

    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    out = {}
    for table in ("routes", "trips", "stop_times", "stops", "calendar"):
        if f"{table}.txt" not in archive.namelist():
            continue
        text = archive.read(f"{table}.txt").decode("utf-8-sig")
        reader = csv.reader(io.StringIO(text, newline=""))
        header = next(reader, [])
        out[table] = [{k: (v if v != "" else None) for k, v in zip(header, rec)} for rec in reader if rec]
    return out


def version_diff(old: dict, new: dict) -> set:
    keys = {"routes": ("route_id",), "trips": ("trip_id",), "stops": ("stop_id",),
            "calendar": ("service_id",), "stop_times": ("trip_id", "stop_sequence")}
    out = set()
    for table, cols in keys.items():
        def grouped(records):
            g = {}
            for rec in records:
                key = "/".join(rec.get(c) or "" for c in cols)
                g.setdefault(key, []).append(tuple(sorted((k, v) for k, v in rec.items() if v is not None)))
            return {k: sorted(v) for k, v in g.items()}
        a, b = grouped(old.get(table, [])), grouped(new.get(table, []))
        for key in set(a) | set(b):
            if key not in a:
                out.add((table, key, "added"))
            elif key not in b:
                out.add((table, key, "removed"))
            elif a[key] != b[key]:
                out.add((table, key, "changed"))
    return out
