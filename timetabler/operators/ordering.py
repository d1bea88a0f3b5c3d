"""Global row numbering without funnelling every row through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timetabler.session import shared_dir


def number_rows(df: DataFrame, order: list[Column], name: str = "position", dtype: str = "int") -> DataFrame:
    """Add a 1-based ``name`` of type ``dtype`` following ``order`` over the whole DataFrame.

    The rows are range-partitioned on the order, numbered inside each range
    and shifted by the row counts of the ranges before it.  Only one count per
    range travels to a small offset table, which is broadcast; its size is
    bounded by the number of partitions.  The numbered ranges are checkpointed
    so both uses see the same partitioning."""
    shared_dir(df.sparkSession)
    keyed = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    local = keyed.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    local = local.checkpoint()
    counts = local.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast(dtype))
            .drop("_range", "_local", "_offset"))


def with_next(df: DataFrame, group: str | list[str], order: list[Column], columns: list[str],
              prefix: str = "next_") -> DataFrame:
    """Add, for every row, the ``columns`` of the next row of its ``group``
    in ``order`` (null for the group's last row).

    ``group`` is one column name or several; a null group value is a group of
    its own.  Rows are range-partitioned on (group, order), so even a group
    holding a large share of all rows is spread over consecutive partitions.
    The next row is found inside each partition by a window over (partition,
    group), whose frames are bounded by the partition size; the last row of a
    group in one partition takes the first row of the same group in the
    following partition through a null-safe equi-join on (group, partition)."""
    groups = [group] if isinstance(group, str) else list(group)
    shared_dir(df.sparkSession)
    keyed = (df.repartitionByRange(*[F.col(g) for g in groups], *order)
             .withColumn("_range", F.spark_partition_id()))
    w = Window.partitionBy("_range", *groups).orderBy(*order)
    local = keyed.select("*", *[F.lead(c).over(w).alias(f"{prefix}{c}") for c in columns],
                         F.lead(F.lit(True)).over(w).alias("_has_next")).checkpoint()
    firsts = (local.withColumn("_first", F.row_number().over(w) == 1).where("_first")
              .select(*[F.col(g).alias(f"_g_{g}") for g in groups], (F.col("_range") - 1).alias("_prev"),
                      *[F.col(c).alias(f"_f_{c}") for c in columns]))
    on = [local["_range"] == firsts["_prev"]] + [local[g].eqNullSafe(firsts[f"_g_{g}"]) for g in groups]
    stitched = local.join(firsts, on, "left")
    inside = F.col("_has_next").isNotNull()
    return stitched.select(*[local[c] for c in df.columns],
                           *[F.when(inside, F.col(f"{prefix}{c}")).otherwise(F.col(f"_f_{c}"))
                             .alias(f"{prefix}{c}") for c in columns])
