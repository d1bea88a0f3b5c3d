"""Weekday and validity expressions over the ``calendar`` table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timetabler.sources.feed import WEEKDAYS


def weekday_name(day: dt.date) -> str:
    """Lower-case English weekday name, the calendar column for ``day``."""
    return WEEKDAYS[(day.weekday() + 1) % 7]


def day_index(day: dt.date) -> int:
    """0 for Sunday through 6 for Saturday."""
    return (day.weekday() + 1) % 7


def as_date(day) -> dt.date:
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def runs_on_weekday(calendar: DataFrame, weekday: str) -> Column:
    """True where the flag for ``weekday`` is 1; a null flag or a calendar
    without that column counts as not running."""
    if weekday not in calendar.columns:
        return F.lit(False)
    return F.coalesce(F.col(weekday) == 1, F.lit(False))


def gtfs_date(c: Column | str) -> Column:
    """A ``yyyyMMdd`` text as a date; unreadable text gives null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(col, "yyyyMMdd")


def valid_on(date_col: Column) -> Column:
    """True where ``start_date <= date <= end_date``; false when either bound
    is unreadable or the range is reversed."""
    start, end = gtfs_date("start_date"), gtfs_date("end_date")
    return F.coalesce((start <= date_col) & (date_col <= end), F.lit(False))


def day_flags(calendar: DataFrame) -> Column:
    """The seven flags as an array, Sunday first; missing columns are null."""
    return F.array(*[F.col(d) if d in calendar.columns else F.lit(None).cast("int")
                     for d in WEEKDAYS])
