"""From landed archives to departure boards: one board for the current
version of every feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timetabler.operators.selection import Selector, stops_with_codes
from timetabler.plans.boards import (CODE_BOARD_ORDER, DEFAULT_DATE, DEFAULT_ROUTES, DEPARTURE_COLUMNS,
                                     board_candidates, board_order, dedup_departures)
from timetabler.plans.ingest import current_table, read_archives, read_current, upsert_versions
from timetabler.session import new_run_dir
from timetabler.sources.feed import FEED_TABLES, Feed
from timetabler.sources.sinks import write_feed_documents

# Stop codes looked up in landed feeds by default.
LANDED_STOP_CODES = ("30000", "30002", "30004", "30006", "30008", "30014")

ID_COLUMNS = ("route_id", "trip_id", "service_id", "stop_id")


def current_feeds(spark: SparkSession, store_dir: str) -> Feed:
    """The current versions of all feeds in a store as one feed.

    An archive's ids mean nothing outside it, so every id here is the pair of
    feed and id, and equal ids of two feeds never match.  A null id stays null."""
    tables = {}
    for name in FEED_TABLES:
        table = current_table(spark, store_dir, name)
        tables[name] = table.withColumns({
            c: F.when(F.col(c).isNotNull(), F.struct("feed", F.col(c).alias("id")))
            for c in ID_COLUMNS if c in table.columns})
    return Feed(**tables)


def feed_boards(feeds: Feed, route_names: Selector, stop_codes: Selector, service_date) -> DataFrame:
    """The board by stop code of every feed, with its ``feed``, in no order."""
    stops = stops_with_codes(feeds.stops, stop_codes).select("feed", "stop_id", "stop_name")
    board = dedup_departures(board_candidates(feeds, route_names, stops, service_date), "feed")
    return board.select("feed", *DEPARTURE_COLUMNS)


def landed_feed_boards(archives: DataFrame, store_dir: str, out_dir: str, route_names: Selector = DEFAULT_ROUTES,
                       stop_codes: Selector = LANDED_STOP_CODES, service_date=None,
                       run_time: dt.datetime | None = None) -> DataFrame:
    """Merge ``archives`` into the store, then write each feed's board for
    ``service_date`` (today by default) as a JSON document under
    ``out_dir/documents``.  Returns the board rows by feed, in board order.

    A feed whose current version lacks a table or the weekday's column has an
    empty board and still gets its document."""
    spark = archives.sparkSession
    upsert_versions(archives, store_dir)
    boards = feed_boards(current_feeds(spark, store_dir), route_names, stop_codes, service_date or dt.date.today())
    boards.write.mode("overwrite").parquet(f"{out_dir}/rows")
    boards = spark.read.schema(boards.schema).parquet(f"{out_dir}/rows")
    write_feed_documents(boards, read_current(spark, store_dir).select("feed"), CODE_BOARD_ORDER,
                         f"{out_dir}/documents", run_time)
    return boards.orderBy("feed", *board_order(*CODE_BOARD_ORDER))


def landed_feed_boards_job(spark: SparkSession, feed_dir: str, store_dir: str | None = None,
                           out_dir: str | None = None, service_date=DEFAULT_DATE) -> DataFrame:
    return landed_feed_boards(read_archives(spark, feed_dir), store_dir or new_run_dir(spark, "feed_store"),
                              out_dir or new_run_dir(spark, "landed_feed_boards"), service_date=service_date)
