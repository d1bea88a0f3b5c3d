"""Selections that turn rider-facing selectors into key sets.

A selector is a Python list (a short literal list, compiled into an ``IN``
set) or a one-column DataFrame (joined as the right side of a semi join, so
it is never collected to the driver).  Both sides are compared as text, so a
column read as numbers still matches.  There is no trimming, case folding,
Unicode normalisation or substring matching.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timetabler.functions.calendar import as_date, runs_on_weekday, valid_on, weekday_name
from timetabler.functions.text import code_list, first_field, strip_ws

Selector = Iterable[str] | DataFrame


def _matches(df: DataFrame, column: str, values: Selector) -> DataFrame:
    if isinstance(values, DataFrame):
        wanted = values.select(F.col(values.columns[-1]).cast("string").alias("_wanted")).distinct()
        return df.join(wanted, F.col(column).cast("string") == F.col("_wanted"), "left_semi")
    wanted = sorted({str(v) for v in values})
    if not wanted:
        return df.where(F.lit(False))
    return df.where(F.col(column).cast("string").isin(wanted))


def routes_named(routes: DataFrame, names: Selector) -> DataFrame:
    """Routes rows whose ``route_short_name`` equals one of ``names``,
    across all agencies, with every column unchanged."""
    return _matches(routes, "route_short_name", names)


def stops_with_codes(stops: DataFrame, codes: Selector) -> DataFrame:
    """Stops rows whose ``stop_code`` equals one of ``codes`` as text."""
    return _matches(stops, "stop_code", codes)


def stops_named(stops: DataFrame, names: Selector) -> DataFrame:
    """Stops rows whose ``stop_name`` equals one of ``names`` exactly."""
    return _matches(stops, "stop_name", names)


def stop_ids_by_code(stops: DataFrame, codes: str | Selector) -> DataFrame:
    """Distinct stop ids for a comma-separated code text or a code list."""
    if isinstance(codes, str):
        codes = code_list(codes)
    return stops_with_codes(stops, codes).select("stop_id").distinct()


def stop_ids_by_name(stops: DataFrame, names: Selector) -> DataFrame:
    return stops_named(stops, names).select("stop_id").distinct()


def service_filter(calendar: DataFrame, service_date, check_dates: bool = False) -> Column:
    """Condition on calendar rows: the flag for the date's weekday is 1 and,
    with ``check_dates``, ``start_date <= date <= end_date``."""
    day = as_date(service_date)
    cond = runs_on_weekday(calendar, weekday_name(day))
    if check_dates:
        cond = cond & valid_on(F.lit(day))
    return cond


def active_services(calendar: DataFrame, service_date, check_dates: bool = False) -> DataFrame:
    """Distinct service ids running on ``service_date``'s weekday.

    Validity dates are ignored unless ``check_dates`` is set."""
    return calendar.where(service_filter(calendar, service_date, check_dates)).select("service_id").distinct()


def watchlist_route_names(lines: DataFrame, line_col: str = "line",
                          group_cols: tuple[str, ...] = ("list_id",)) -> DataFrame:
    """Distinct route short names per watchlist.

    A line reads ``route|stop_code.``: the text before the first ``|`` is the
    route, stripped of white space at both ends; blank results are dropped.
    """
    name = strip_ws(first_field(F.col(line_col)))
    return (lines.select(*group_cols, name.alias("route_short_name"))
            .where(F.col("route_short_name") != "")
            .distinct())
