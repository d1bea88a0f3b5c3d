"""Service-day times.

GTFS times are ``H:MM:SS`` or ``HH:MM:SS`` on a service-day clock whose hours
may pass 23 (``25:10:00`` is ten past one the next morning).  They stay text;
these expressions read them without a clock-time parser, which would reject
hours of 24 and above.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or two hour digits, then two minute digits and two second digits.
TIME_PATTERN = r"^(\d{1,2}):(\d{2}):(\d{2})\z"
# The same, with minutes and seconds below 60: a well-formed GTFS time.
VALID_TIME_PATTERN = r"^(\d{1,2}):([0-5]\d):([0-5]\d)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_readable(c: Column | str) -> Column:
    return _col(c).rlike(TIME_PATTERN)


def _field(col: Column, i: int) -> Column:
    # Only used once the text has matched TIME_PATTERN, so minutes and seconds
    # are two characters each, counted from its end.
    return F.substring_index(col, ":", 1) if i == 1 else F.substring(col, 3 * i - 11, 2)


def hhmm(c: Column | str) -> Column:
    """``9:05:00`` -> ``09:05``; ``24:30:15`` -> ``24:30``; other forms -> null."""
    col = _col(c)
    return F.when(col.rlike(TIME_PATTERN),
                  F.concat(F.lpad(_field(col, 1), 2, "0"), F.lit(":"), _field(col, 2)))


def clock_number(c: Column | str) -> Column:
    """Hour and minute as written in one number (``8:75:00`` -> 875), which
    sorts like the time; null for unreadable text."""
    col = _col(c)
    return F.when(col.rlike(TIME_PATTERN), _field(col, 1).cast("int") * 100 + _field(col, 2).cast("int"))


def clock_text(c: Column | str) -> Column:
    """A clock number back to ``HH:MM`` with the hour padded."""
    col = _col(c)
    return F.when(col.isNotNull(), F.format_string("%02d:%02d", F.floor(col / 100).cast("int"),
                                                   (col % 100).cast("int")))


def seconds(c: Column | str) -> Column:
    """Seconds since the start of the service day; null for unreadable text."""
    col = _col(c)
    h, m, s = (_field(col, i).cast("int") for i in (1, 2, 3))
    return F.when(col.rlike(TIME_PATTERN), h * 3600 + m * 60 + s)


def hour_of(c: Column | str) -> Column:
    """The integer before the first ``:`` (``9:05:00`` -> 9, ``25:10:00`` -> 25)
    for readable times, else null."""
    col = _col(c)
    return F.when(col.rlike(TIME_PATTERN), _field(col, 1).cast("int"))


def hms(c: Column | str) -> Column:
    """Seconds back to ``HH:MM:SS`` with the hour padded and never wrapped."""
    col = _col(c)
    text = F.format_string("%02d:%02d:%02d", F.floor(col / 3600).cast("int"),
                           F.floor((col % 3600) / 60).cast("int"), (col % 60).cast("int"))
    return F.when(col.isNotNull(), text)


def seconds_literal(text: str) -> int:
    """Seconds of a ``H:MM:SS`` parameter given on the driver."""
    h, m, s = (int(x) for x in text.strip().split(":"))
    return h * 3600 + m * 60 + s
