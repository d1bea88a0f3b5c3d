"""Spark jobs over public-transport timetables in the GTFS layout.

The package turns a feed (routes, trips, stop_times, stops, calendar) into
departure boards, weekly timetables, feed subsets and network reports.  Every
function builds a lazy DataFrame plan; only the writer functions run actions.
"""

from timetabler.sources.feed import Feed, read_feed

__all__ = ["Feed", "read_feed"]
