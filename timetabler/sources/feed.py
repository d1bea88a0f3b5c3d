"""The feed: five GTFS tables as lazy DataFrames, read from Parquet or CSV.

Ids, codes, names and times stay text from the scan onwards, so a code such
as ``020030`` keeps its zero and a time such as ``24:30:00`` is never parsed
as a clock time.  CSV files are read with every column as text and then cast
by header name: a fixed schema would bind by position and silently swap
reordered columns.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_TABLES = ("routes", "trips", "stop_times", "stops", "calendar")

WEEKDAYS = ("sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday")

# Non-text columns of each table, cast by name after an all-text CSV read.
TYPED_COLUMNS = {
    "routes": {"route_type": "int"},
    "trips": {"direction_id": "int", "wheelchair_accessible": "int"},
    "stop_times": {"stop_sequence": "int", "pickup_type": "int",
                   "drop_off_type": "int", "shape_dist_traveled": "int"},
    "stops": {"stop_lat": "double", "stop_lon": "double", "location_type": "int"},
    "calendar": {day: "int" for day in WEEKDAYS},
}

# Columns a table cannot do without; reading a table that lacks one fails.
KEY_COLUMNS = {
    "routes": ("route_id",),
    "trips": ("trip_id", "route_id", "service_id"),
    "stop_times": ("trip_id", "stop_id"),
    "stops": ("stop_id",),
    "calendar": ("service_id",),
}

# Options that keep CSV text exactly as written: doubled quotes inside quoted
# fields, leading and trailing blanks, and an empty header-only file.
CSV_READ_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "encoding": "UTF-8",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                    "multiLine": "true", "mode": "PERMISSIVE"}
CSV_WRITE_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "encoding": "UTF-8",
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                     "nullValue": "", "emptyValue": '""', "quoteAll": "false"}


# A file whose text may hold line breaks is read by one task, so it stays small.
CSV_FILE_ROWS = 1_000_000


@dataclass(frozen=True)
class Feed:
    """The five tables of one feed."""

    routes: DataFrame
    trips: DataFrame
    stop_times: DataFrame
    stops: DataFrame
    calendar: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in FEED_TABLES}

    def with_tables(self, **tables: DataFrame) -> "Feed":
        return replace(self, **tables)


def _jvm_path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def table_path(spark: SparkSession, root: str, name: str, fmt: str) -> str:
    """Where table ``name`` lives under ``root``: ``name.parquet``/``name.txt``
    as a file or folder, else a folder called ``name``."""
    suffix = ".parquet" if fmt == "parquet" else ".txt"
    for candidate in (f"{root}/{name}{suffix}", f"{root}/{name}"):
        if _jvm_path_exists(spark, candidate):
            return candidate
    raise FileNotFoundError(f"feed table {name} not found under {root}")


def cast_by_name(df: DataFrame, table: str) -> DataFrame:
    """Cast the known non-text columns of ``table`` by name; keep the rest.

    Values that do not parse become null instead of failing the job."""
    types = TYPED_COLUMNS.get(table, {})
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items() if c in df.columns})


def require_columns(df: DataFrame, table: str, columns=None) -> DataFrame:
    missing = [c for c in (columns or KEY_COLUMNS.get(table, ())) if c not in df.columns]
    if missing:
        raise ValueError(f"table {table} lacks required column(s) {missing}")
    return df


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one headed CSV table with every cell as text, then cast by name."""
    df = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    return cast_by_name(require_columns(df, table), table)


def read_feed(spark: SparkSession, root: str, fmt: str = "parquet") -> Feed:
    """Read the five tables of a feed stored under ``root``.

    ``fmt`` is ``parquet`` (typed columns) or ``csv`` (headed text files,
    one file or a folder of parts per table)."""
    tables = {}
    for name in FEED_TABLES:
        path = table_path(spark, root, name, fmt)
        if fmt == "parquet":
            tables[name] = require_columns(spark.read.parquet(path), name)
        elif fmt == "csv":
            tables[name] = read_csv_table(spark, path, name)
        else:
            raise ValueError(f"unknown feed format {fmt}")
    return Feed(**tables)


def write_table(df: DataFrame, path: str, fmt: str = "csv", compression: str = "none") -> None:
    """Replace the table at ``path``.  CSV gets a header in every part, even
    for an empty table, and keeps blanks and quotes as they are; it can be
    compressed (``gzip``), which the readers see by the file names."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS, maxRecordsPerFile=CSV_FILE_ROWS, compression=compression).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown feed format {fmt}")


def write_feed(feed: Feed, root: str, fmt: str = "csv") -> dict[str, str]:
    """Write all five tables under ``root``; returns the table paths."""
    paths = {}
    for name, df in feed.tables().items():
        paths[name] = f"{root}/{name}"
        write_table(df, paths[name], fmt)
    return paths
