"""Result sinks: a stamped JSON board document, a bare JSON array, JSON
lines and delimited timetable text.

A document or array is one row holding one bounded board, written as one
UTF-8 text file with non-ASCII text left readable and nulls written as
``null``.  Large boards go out as JSON lines, one object per row, written by
every task in parallel.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timetabler.plans.boards import DEPARTURE_COLUMNS, DEPARTURE_SCHEMA

JSON_OPTIONS = {"ignoreNullFields": "false"}


def iso_stamp(run_time: dt.datetime | None = None) -> str:
    """``yyyy-MM-ddTHH:mm:ss.SSSSSS`` without a zone; default now (local)."""
    return (run_time or dt.datetime.now()).strftime("%Y-%m-%dT%H:%M:%S.%f")


def ordered_records(board: DataFrame, order: tuple[str, ...], fields=DEPARTURE_COLUMNS) -> Column:
    """Aggregate expression: the board rows as an array of records in
    ``order`` (nulls last per key).  The sort happens inside the array, since
    ``collect_list`` does not keep an earlier row order."""
    key = []
    for c in order:
        key += [F.col(c).isNull(), F.col(c)]
    sort_key = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(key)],
                        F.struct(*fields).alias("record"))
    return F.transform(F.sort_array(F.collect_list(sort_key)), lambda x: x["record"])


def board_document(board: DataFrame, order: tuple[str, ...], run_time: dt.datetime | None = None) -> DataFrame:
    """One row: ``update_time`` and ``results``, the ordered board records.
    An empty board gives an empty list."""
    return board.agg(ordered_records(board, order).alias("results")).select(
        F.lit(iso_stamp(run_time)).alias("update_time"),
        F.col("results").cast(f"array<{DEPARTURE_SCHEMA}>").alias("results"))


def board_array(board: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """One row holding the ordered board records as ``results``."""
    return board.agg(ordered_records(board, order).alias("results")).select(
        F.col("results").cast(f"array<{DEPARTURE_SCHEMA}>").alias("results"))


def write_json_value(df: DataFrame, column: str | None, path: str) -> None:
    """Write one JSON text per row (the struct of all columns, or one array
    column) as a single UTF-8 file under ``path``, replacing earlier output."""
    value = F.col(column) if column else F.struct(*df.columns)
    df.select(F.to_json(value, JSON_OPTIONS).alias("value")).coalesce(1).write.mode(
        "overwrite").option("encoding", "UTF-8").text(path)


def write_feed_documents(boards: DataFrame, feeds: DataFrame, order: tuple[str, ...], path: str,
                         run_time: dt.datetime | None = None) -> None:
    """Write one stamped board document for each row of ``feeds``, replacing
    earlier output: ``feed`` and ``update_time`` with the feed's ``results``,
    an empty list if ``boards`` has none."""
    results = boards.groupBy("feed").agg(ordered_records(boards, order).alias("results"))
    empty = F.array().cast(f"array<{DEPARTURE_SCHEMA}>")
    document = F.struct("feed", F.lit(iso_stamp(run_time)).alias("update_time"),
                        F.coalesce("results", empty).alias("results"))
    (feeds.join(results, "feed", "left").select(F.to_json(document, JSON_OPTIONS).alias("value"))
     .write.mode("overwrite").option("encoding", "UTF-8").text(path))


def read_board_document(spark: SparkSession, path: str) -> DataFrame:
    schema = f"struct<update_time:string,results:array<{DEPARTURE_SCHEMA}>>"
    return spark.read.text(path).select(F.from_json("value", schema).alias("d")).select("d.*")


def read_board_array(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(
        F.from_json("value", f"array<{DEPARTURE_SCHEMA}>").alias("results"))


def numbered_board(board: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """Board rows with ``position``, their 1-based place in board order."""
    from timetabler.operators.ordering import number_rows

    numbered = number_rows(board.select(*DEPARTURE_COLUMNS), [F.asc_nulls_last(c) for c in order])
    return numbered.select("position", *DEPARTURE_COLUMNS)


def write_json_lines(numbered: DataFrame, path: str) -> None:
    """One JSON object per line, in position order, replacing earlier output.

    Rows are range-partitioned on position and written part by part, so part
    files concatenated in name order give the board order."""
    (numbered.repartitionByRange("position").sortWithinPartitions("position")
     .select(F.to_json(F.struct(*DEPARTURE_COLUMNS), JSON_OPTIONS).alias("value"))
     .write.mode("overwrite").option("encoding", "UTF-8").text(path))


def mounted_folder(spark: SparkSession, path: str) -> str | None:
    """The folder that a path means on this machine and the executors; null for
    other storage."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    url = urlsplit(fs.makeQualified(jpath).toUri().toString())
    return unquote(url.path) if url.scheme == "file" else None


def partition_folder(column: str, value: str) -> str:
    """The folder that Spark's readers take for a partition with this value."""
    escaped = re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", value)
    return f"{column}={escaped or '__HIVE_DEFAULT_PARTITION__'}"


def write_json_folders(rows: DataFrame, column: str, order: str, path: str) -> None:
    """JSON lines in one folder for each value of a text column, each folder's
    rows in ascending order, nulls last, replacing all earlier output.  Range
    partitioning on both columns splits a large folder over several tasks whose
    part files follow each other in order.

    Spark's writer starts two processes for each file in a mounted folder, to
    set its permissions, which takes most of the time when files are small and
    many.  There, tasks write their files themselves; a file gets its name once
    it is whole, so a repeated task replaces what it wrote before."""
    keys = [column, F.asc_nulls_last(order)]

    def writer(df: DataFrame):
        return df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(column).options(**JSON_OPTIONS)

    root = mounted_folder(rows.sparkSession, path)
    if root is None:
        writer(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)).json(path)
        return

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}.json"
        lines = (line for batch in batches for line in zip(batch[column].to_pylist(), batch["line"].to_pylist()))
        for value, group in groupby(lines, itemgetter(0)):
            folder = os.path.join(root, partition_folder(column, value))
            os.makedirs(folder, exist_ok=True)
            unfinished = os.path.join(folder, f".{name}.{task.taskAttemptId()}")
            with open(unfinished, "wb") as out:
                out.writelines(line + b"\n" for _, line in group)
            os.replace(unfinished, os.path.join(folder, name))
        yield from ()

    writer(rows.limit(0)).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").json(path)
    line = F.to_json(F.struct(*[c for c in rows.columns if c != column]), JSON_OPTIONS).cast("binary")
    (rows.withColumn(column, F.coalesce(F.make_valid_utf8(column), F.lit(""))).repartitionByRange(*keys).sortWithinPartitions(*keys)
     .select(column, line.alias("line")).mapInArrow(write, "written long").collect())
    open(os.path.join(root, "_SUCCESS"), "wb").close()


def write_lines(lines: DataFrame, path: str) -> None:
    """Write an ordered one-column text table as UTF-8 lines, no header, no
    quoting, replacing earlier output.

    ``lines`` comes from a global sort, so its partitions are consecutive
    ranges; each is written by its own task, and the part files read in name
    order give the line order.  No single task writes every line."""
    lines.write.mode("overwrite").option("encoding", "UTF-8").text(path)


def write_geojson_lines(lines: DataFrame, points: str, path: str) -> None:
    """Write each row as a GeoJSON feature on a line of its own, replacing
    earlier output.  ``points`` is an array of (lon, lat); fewer than two make
    no line, so such a feature has a null geometry.  The other columns become
    its properties."""
    positions = F.transform(points, lambda p: F.array(p["lon"], p["lat"]))
    geometry = F.when(F.size(points) > 1, F.struct(F.lit("LineString").alias("type"), positions.alias("coordinates")))
    feature = F.struct(F.lit("Feature").alias("type"), geometry.alias("geometry"), F.struct(*[c for c in lines.columns if c != points]).alias("properties"))
    lines.select(F.to_json(feature, JSON_OPTIONS).alias("value")).write.mode("overwrite").option("encoding", "UTF-8").text(path)
