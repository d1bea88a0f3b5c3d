"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

FEED_VIEWS = ("routes", "trips", "stop_times", "stops", "calendar", "watch_lines", "feed_archives")


def duck(feed_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in FEED_VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{feed_dir}/{name}.parquet')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


def same_rows(spark_df, con, sql: str) -> tuple[bool, str]:
    got = rows_of(spark_df.collect())
    want = rows_of(con.execute(sql).fetchall())
    if got == want:
        return True, ""
    missing = [r for r in want if r not in got][:5]
    extra = [r for r in got if r not in want][:5]
    return False, f"{len(got)} rows vs {len(want)}; missing {missing}; extra {extra}"
