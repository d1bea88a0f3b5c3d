"""Whole jobs that build a board or timetable and write it out.

Each writes to the folder it is given (by default a folder under the
session's shared checkpoint location), replacing earlier output, and returns
what it wrote as read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timetabler.operators.selection import Selector
from timetabler.plans.boards import (CODE_BOARD_ORDER, DEFAULT_DATE, DEFAULT_NAME_ROUTES,
                                     DEFAULT_ROUTES, DEFAULT_STOP_CODES, DEFAULT_STOP_NAMES,
                                     NAME_BOARD_ORDER, departure_board_by_code,
                                     departure_board_by_name)
from timetabler.plans.subset import publish_feed, read_published_feed, subset_feed, watchlist_names
from timetabler.plans.timetable import timetable_lines, weekly_timetable
from timetabler.session import new_run_dir, shared_dir
from timetabler.sources.feed import Feed, read_feed
from timetabler.sources.sinks import (board_array, board_document, numbered_board,
                                      read_board_array, read_board_document, write_json_lines,
                                      write_json_value, write_lines)


def write_board_document(feed: Feed, out_path: str, route_names: Selector = DEFAULT_ROUTES,
                         stop_codes: Selector = DEFAULT_STOP_CODES, service_date=DEFAULT_DATE,
                         run_time: dt.datetime | None = None) -> DataFrame:
    """Write ``{update_time, results}`` for the flagship board; return it as
    read back."""
    board = departure_board_by_code(feed, route_names, stop_codes, service_date)
    write_json_value(board_document(board, CODE_BOARD_ORDER, run_time), None, out_path)
    return read_board_document(feed.routes.sparkSession, out_path)


def write_board_array(feed: Feed, out_path: str, route_names: Selector = DEFAULT_NAME_ROUTES,
                      stop_names: Selector = DEFAULT_STOP_NAMES, service_date=DEFAULT_DATE) -> DataFrame:
    """Write the by-name board as a bare JSON array (``[]`` when empty)."""
    board = departure_board_by_name(feed, route_names, stop_names, service_date)
    write_json_value(board_array(board, NAME_BOARD_ORDER), "results", out_path)
    return read_board_array(feed.routes.sparkSession, out_path)


def write_board_json_lines(feed: Feed, out_path: str, route_names: Selector = DEFAULT_ROUTES,
                           stop_codes: Selector = DEFAULT_STOP_CODES,
                           service_date=DEFAULT_DATE) -> DataFrame:
    """Write the flagship board as JSON lines in board order; return the
    numbered rows."""
    board = departure_board_by_code(feed, route_names, stop_codes, service_date)
    numbered = numbered_board(board, CODE_BOARD_ORDER)
    write_json_lines(numbered, out_path)
    return numbered


def write_timetable_lines(feed: Feed, out_path: str, route_names: Selector = DEFAULT_ROUTES,
                          stop_codes: Selector = DEFAULT_STOP_CODES) -> DataFrame:
    """Write the weekly timetable as ``|``-delimited lines in key order, and
    return the lines in that order."""
    shared_dir(feed.routes.sparkSession)
    lines = timetable_lines(weekly_timetable(feed, route_names, stop_codes).checkpoint())
    write_lines(lines, out_path)
    return lines


def route_watch_run(spark: SparkSession, feed: Feed, route_names: Selector, out_dir: str,
                    stop_codes: Selector = DEFAULT_STOP_CODES, service_date=DEFAULT_DATE,
                    run_time: dt.datetime | None = None) -> DataFrame:
    """Watchlist routes -> published subset -> reloaded subset -> stamped
    board document.  Every step writes into ``out_dir``; a restart redoes the
    whole run and the subset pointer only moves once all five tables exist."""
    publish_feed(subset_feed(feed, route_names), f"{out_dir}/subset")
    reloaded = read_published_feed(spark, f"{out_dir}/subset")
    return write_board_document(reloaded, f"{out_dir}/board", route_names, stop_codes,
                                service_date, run_time)


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or new_run_dir(spark, name)


def board_document_job(spark: SparkSession, feed_dir: str, out_dir: str | None = None,
                       route_names: Selector = DEFAULT_ROUTES, stop_codes: Selector = DEFAULT_STOP_CODES,
                       service_date=DEFAULT_DATE, run_time: dt.datetime | None = None) -> DataFrame:
    return write_board_document(read_feed(spark, feed_dir), _out(spark, "board_document", out_dir),
                                route_names, stop_codes, service_date, run_time)


def board_array_job(spark: SparkSession, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    return write_board_array(read_feed(spark, feed_dir), _out(spark, "board_array", out_dir))


def board_json_lines_job(spark: SparkSession, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    return write_board_json_lines(read_feed(spark, feed_dir), _out(spark, "board_json_lines", out_dir))


def timetable_lines_job(spark: SparkSession, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    return write_timetable_lines(read_feed(spark, feed_dir), _out(spark, "timetable_lines", out_dir))


def route_watch_run_job(spark: SparkSession, feed_dir: str, list_id: int = 1, out_dir: str | None = None,
                        stop_codes: Selector = DEFAULT_STOP_CODES, service_date=DEFAULT_DATE,
                        run_time: dt.datetime | None = None) -> DataFrame:
    names = watchlist_names(spark, feed_dir, list_id)
    return route_watch_run(spark, read_feed(spark, feed_dir), names, _out(spark, "route_watch_run", out_dir),
                           stop_codes, service_date, run_time)
