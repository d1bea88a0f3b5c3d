"""A small hand-written feed whose every row is made up for the tests.

It holds a shared route name across agencies, a name with a Hebrew suffix, a
leading-zero name, two stops sharing a code and a name, a stop without a
code, a stop time at a stop missing from stops, a null direction, an
expired service, a service missing from the calendar, an hour above 23 and
an hour without a leading zero."""

from __future__ import annotations

import os

ROUTES = """route_id,agency_id,route_short_name
r1,1,60
r2,2,60
r3,1,71
r4,1,20א
r5,1,060
"""

TRIPS = """route_id,service_id,trip_id,direction_id
r1,sat,t1,1
r2,sat,t2,0
r3,sat,t3,1
r1,week,t4,1
r3,expired,t5,
r4,sat,t6,0
r5,sat,t7,0
r1,sat,t8,1
r1,unknown,t9,1
"""

STOP_TIMES = """trip_id,departure_time,stop_id,stop_sequence
t1,20:30:00,s1,1
t1,20:40:00,s3,2
t1,20:50:00,s9,3
t2,20:30:00,s1,1
t3,20:30:00,s1,1
t4,06:00:00,s1,1
t5,9:05:00,s1,1
t6,08:00:00,s1,1
t7,08:10:00,s1,1
t8,20:30:00,s2,1
t8,24:30:00,s1,2
t9,12:00:00,s1,1
"""

STOPS = '''stop_id,stop_code,stop_name
s1,100,Central
s2,100,Central
s3,,"Mill, ""East"""
s4,400,שוק/צפון
'''

CALENDAR = """service_id,sunday,monday,tuesday,wednesday,thursday,friday,saturday,start_date,end_date
sat,0,0,0,0,0,0,1,20260101,20261231
week,1,1,1,1,1,0,0,20260101,20261231
expired,0,0,0,0,0,0,1,20250101,20251231
"""

TABLES = {"routes": ROUTES, "trips": TRIPS, "stop_times": STOP_TIMES, "stops": STOPS, "calendar": CALENDAR}


def write_edge_feed(root: str, tables: dict[str, str] | None = None, newline: str = "\n",
                    bom: bool = False) -> str:
    """Write the feed as ``<table>.txt`` files under ``root``."""
    os.makedirs(root, exist_ok=True)
    for name, text in (tables or TABLES).items():
        data = text.replace("\n", newline)
        with open(os.path.join(root, f"{name}.txt"), "w", encoding="utf-8-sig" if bom else "utf-8",
                  newline="") as handle:
            handle.write(data)
    return root
