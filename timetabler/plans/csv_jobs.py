"""Feeds as headed CSV: export that reads back to the same values, and a
typed load that binds columns by header name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timetabler.session import new_run_dir
from timetabler.sources.feed import (CSV_READ_OPTIONS, FEED_TABLES, Feed, read_feed, write_table)
from timetabler.sources.roundtrip import matching_rows


def export_feed_csv(feed: Feed, out_dir: str) -> DataFrame:
    """Write every table whole as headed CSV and check the copy: read back
    with every column as text, each row must equal the source row with its
    values as text and null as empty."""
    spark = feed.routes.sparkSession
    parts = []
    for name in FEED_TABLES:
        path = f"{out_dir}/{name}"
        write_table(feed.table(name), path, "csv")
        copy = spark.read.options(**CSV_READ_OPTIONS).csv(path)
        parts.append(matching_rows(feed.table(name), copy, as_text=True).select(
            F.lit(name).alias("table_name"), F.col("rows_source").alias("rows_written"), "rows_equal"))
    return reduce(DataFrame.unionByName, parts)


def load_report(source: Feed, loaded: Feed) -> DataFrame:
    """(table_name, rows_read, rows_equal) for a feed loaded from CSV against
    the feed it was written from, comparing typed values by column name."""
    parts = [matching_rows(source.table(name), loaded.table(name).select(*source.table(name).columns))
             .select(F.lit(name).alias("table_name"), F.col("rows_copy").alias("rows_read"), "rows_equal")
             for name in FEED_TABLES]
    return reduce(DataFrame.unionByName, parts)


def load_feed_csv(spark: SparkSession, csv_dir: str) -> Feed:
    """Typed feed from headed CSV folders, columns bound by header name."""
    return read_feed(spark, csv_dir, fmt="csv")


def feed_csv_export_job(spark: SparkSession, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    return export_feed_csv(read_feed(spark, feed_dir), out_dir or new_run_dir(spark, "feed_csv_export"))
