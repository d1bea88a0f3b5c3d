"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timetabler.session import new_run_dir


def landed(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back, so
    that a lost executor never repeats the work before it."""
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spare_name(df: DataFrame, name: str) -> str:
    """A column name that ``df`` does not use: ``name``, longer if need be."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def documents(spark, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def broadcast_if_small(table: DataFrame, row_bytes: int | Column, most_mb: int = 32) -> DataFrame:
    """Mark a landed table for a broadcast join if its rows, of ``row_bytes``
    each, are small enough together; a larger one is left to Spark, which
    shuffles it."""
    size = table.agg(F.sum(row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(table) if size <= most_mb << 20 else table
