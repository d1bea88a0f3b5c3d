"""Row-for-row comparison of a table with its copy after a write and read.

Rows are compared as multisets.  Both sides are first dealt into groups by a
hash of the whole row, and each group is reduced to its row count and sums of
two 64-bit hashes, which is all that moves between tasks.  Only rows of groups
that differ are compared value by value: each distinct row is counted on both
sides and matched by a join on all of its values, so repeated rows need no key
and a heavily repeated row costs one grouped count, not one task per copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _text_key(df: DataFrame, columns: list[str], empty_is_null: bool, as_text: bool) -> Column:
    values = []
    for c in columns:
        if c not in df.columns:
            values.append(F.lit(None).cast("string").alias(c))
            continue
        col = F.col(c)
        if as_text and not isinstance(df.schema[c].dataType, StringType):
            col = col.cast("string")
        if empty_is_null and (as_text or isinstance(df.schema[c].dataType, StringType)):
            col = F.coalesce(col.cast("string"), F.lit(""))
        values.append(col.alias(c))
    return F.struct(*values)


GROUPS = 1 << 14
_SUMS = ("_rows", "_s0", "_s1", "_s2", "_s3")


def _grouped(rows: DataFrame) -> DataFrame:
    """Rows (_row) with their hashes and their group.  Hashes skip nulls, so
    each value is hashed along with whether it is null."""
    values = [v for c in rows.schema["_row"].dataType.names for v in (F.col("_row")[c], F.col("_row")[c].isNull())]
    hashed = rows.select("_row", F.xxhash64(*values).alias("_h0"), F.xxhash64(F.lit("second"), *reversed(values)).alias("_h1"))
    return hashed.withColumn("_group", F.pmod("_h0", F.lit(GROUPS)).cast("int"))


def _sums(grouped: DataFrame) -> DataFrame:
    """Row count and hash sums per group; hashes are added up in halves, which
    leaves room for two thousand million rows in a group."""
    halves = [half for h in ("_h0", "_h1") for half in (F.shiftright(h, 32), F.col(h).bitwiseAND(F.lit(0xFFFFFFFF)))]
    return grouped.groupBy("_group").agg(F.count(F.lit(1)).alias("_rows"), *[F.sum(half).alias(f"_s{i}") for i, half in enumerate(halves)])


def matching_rows(source: DataFrame, copy: DataFrame, as_text: bool = False) -> DataFrame:
    """One row (rows_source, rows_copy, rows_equal) comparing ``copy`` with
    ``source`` column by column, bound by name.  Null and empty text are
    equal; with ``as_text`` every value is compared as text."""
    columns = source.columns
    left = _grouped(source.select(_text_key(source, columns, True, as_text).alias("_row")))
    right = _grouped(copy.select(_text_key(copy, columns, True, as_text).alias("_row")))
    sums = (_sums(left).select("_group", F.struct(*_SUMS).alias("_a"))
            .join(_sums(right).select("_group", F.struct(*_SUMS).alias("_b")), "_group", "full_outer"))
    alike = F.col("_a").eqNullSafe(F.col("_b"))
    # At most one number for each group.
    unlike = F.broadcast(sums.where(~alike).select("_group"))
    both = (left.join(unlike, "_group", "left_semi").groupBy("_row").agg(F.count(F.lit(1)).alias("_n"))
            .join(right.join(unlike, "_group", "left_semi").groupBy("_row").agg(F.count(F.lit(1)).alias("_m")), "_row"))
    none = F.lit(0).cast("bigint")
    counts = sums.select(F.coalesce("_a._rows", none).alias("rows_source"), F.coalesce("_b._rows", none).alias("rows_copy"),
                         F.when(alike, F.col("_a._rows")).otherwise(none).alias("rows_equal"))
    matched = both.select(none.alias("rows_source"), none.alias("rows_copy"), F.least("_n", "_m").alias("rows_equal"))
    return counts.unionByName(matched).agg(*[F.coalesce(F.sum(c), none).alias(c) for c in counts.columns])
