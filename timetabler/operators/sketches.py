"""Approximate aggregates for network dashboards.

All run as ordinary partial aggregates: each task folds its rows into a
small per-key sketch and only sketches are shuffled, so a stop holding a
large share of all rows costs one sketch per task, not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog sketches of 2^14 registers: a relative standard deviation below 1%.
DISTINCT_LOG_K = 14
# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_key(df: DataFrame, key: str, value: str, log_k: int = DISTINCT_LOG_K) -> DataFrame:
    """Estimated distinct non-null values per key.  A sketch starts as a short
    list and grows with what it holds, so the many keys with few values in a
    task don't each take up a full set of registers."""
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(value, log_k))
    return df.groupBy(key).agg(F.coalesce(sketch, F.lit(0)).cast("double").alias("estimate"))


def approx_quantiles_per_key(df: DataFrame, key: str, value: str, quantiles=(0.1, 0.5, 0.9),
                             accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    return df.groupBy(key).agg(F.count(value).alias("n"),
                               F.percentile_approx(value, list(quantiles), accuracy).alias("q"))


def heavy_hitters(df: DataFrame, key: str, share: float = 0.0075) -> DataFrame:
    """Keys holding more than ``share`` of all rows, with their counts.

    Counts are combined map-side, so they are exact at the cost of one
    partial count per key and task; the total comes from the same aggregate
    and is attached through a one-row broadcast."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("calls_estimate"))
    total = counts.agg(F.sum("calls_estimate").alias("_total")).withColumn("_one", F.lit(1))
    return (counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
            .where(F.col("calls_estimate") > F.col("_total") * share)
            .select(key, "calls_estimate"))
