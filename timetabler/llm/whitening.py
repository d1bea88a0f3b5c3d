"""Whitening of embeddings along their leading principal components.

The covariance is gathered by Spark as sums of small matrices; only that one
matrix, as wide as a vector is long, reaches the driver.  There its spectrum is
sliced: the signs of the pivots of an LDL' factorisation of the covariance less
a shift tell how many eigenvalues lie above the shift.  Halving intervals by
these counts isolates each leading eigenvalue, Rayleigh quotient iteration
closes in on it, and two more counts prove that it has the right number."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Entries become whole numbers on this grid, so that sums are exact.
SCALE, SHIFT = 1024, 100_000
#: Larger entries count as this, which keeps sums of many rows whole.
LARGEST = float(1 << 40)
COMPONENTS = 8
#: Eigenvalues below this share of the largest are rounding, not variance.
LEAST_SHARE = 1e-12


def tridiagonal(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The diagonals of a tridiagonal matrix with the eigenvalues of ``v``, by
    Householder reflections; the shifted matrix then factors in one sweep."""
    a, n = v.copy(), len(v)
    for k in range(n - 2):
        x = a[k + 1:, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(x)
        if size == 0:
            continue
        x /= size
        rest = a[k + 1:, k:]
        rest -= 2 * np.outer(x, x @ rest)
        rest = a[k:, k + 1:]
        rest -= 2 * np.outer(rest @ x, x)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of LDL'."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    count, pivot = 0, 1.0
    for d, b in zip((diagonal - shift).tolist(), [0.0, *(beside ** 2).tolist()]):
        pivot = d - b / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot > 0
    return count


def refined(v: np.ndarray, start: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """The eigenpair that Rayleigh quotient iteration reaches from ``start``,
    at right angles to the vectors ``found``."""
    x, shift, scale = np.random.default_rng(len(found)).standard_normal(len(v)), start, np.abs(v).max()
    for turn in range(60):
        x -= found.T @ (found @ x)
        x /= np.linalg.norm(x)
        if turn >= 3:  # the first steps keep the shift, so that the nearest pair wins
            shift = x @ v @ x
            if np.linalg.norm(v @ x - shift * x) <= 4e-15 * len(v) * scale:
                break
        try:
            x = np.linalg.solve(v - shift * np.eye(len(v)), x)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            x = np.linalg.solve(v - (shift + 1e-15 * scale) * np.eye(len(v)), x)
    x -= found.T @ (found @ x)
    x /= np.linalg.norm(x)
    return float(x @ v @ x), x


def leading_pairs(v: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues of a covariance, falling, and their
    unit vectors as rows.  Directions without variance are left out."""
    diagonal, beside = tridiagonal(v)
    top = float(np.abs(v).sum(axis=1).max()) if v.size else 0.0
    values, vectors = [], np.empty((0, len(v)))
    slack = 1e-13 * len(v) * top
    for k in range(1, min(most, len(v)) + 1):
        low, high = 0.0, top * (1 + 1e-9)
        if top == 0 or above(diagonal, beside, LEAST_SHARE * len(v) * top) < k:
            break
        while True:
            middle = (low + high) / 2
            low, high = (middle, high) if above(diagonal, beside, middle) >= k else (low, middle)
            alone = above(diagonal, beside, low) - above(diagonal, beside, high) == 1
            if (not alone or high - low > low / 64) and high - low > slack / 8:
                continue
            value, vector = refined(v, (low + high) / 2, vectors)
            if above(diagonal, beside, value + slack) < k <= above(diagonal, beside, value - slack):
                break
            if high - low <= slack / 8:
                raise ArithmeticError(f"eigenvalue {k} could not be told from its neighbours")
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def usable(vector: str, size: int | None = None) -> Column:
    """Whether a vector is there and all of its entries are finite numbers."""
    fine = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    return F.coalesce(fine if size is None else fine & (F.size(vector) == size), F.lit(False))


def grid(vectors: pa.Array, size: int) -> np.ndarray:
    """Whole-numbered entries of vectors with ``size`` entries each, by row."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(SCALE * np.clip(flat, -LARGEST / SCALE, LARGEST / SCALE)).astype(np.int64).reshape(-1, size) + SHIFT


def summed(vectors: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], dtype: str) -> np.ndarray:
    """Add up the arrays that ``part`` makes of the batches of a vector column.
    Every task sends one array, cell by cell, so that Spark adds them up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(grid(batch.column(0), size)).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"cell": np.arange(len(total)), "value": total})

    cells = vectors.mapInArrow(run, f"cell long, value {dtype}").groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell")
    return np.array([r.value for r in cells.collect()])


@dataclass(frozen=True)
class Whitening:
    """What one set of vectors taught: row i of ``directions`` is component
    i + 1 over the root of its variance."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    explained: tuple[float, ...]

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.rows) @ self.directions.T

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact sums of (rows * x - sums)^2; null beyond 64 bits."""
        largest = 2 * self.rows * float(np.abs(x).max(initial=1))
        away = self.rows * (x if largest < 1 << 62 else x.astype(object)) - self.sums
        if float(np.abs(away).max(initial=0)) ** 2 * away.shape[1] < 1 << 62:
            return (away ** 2).sum(axis=1).tolist()
        exact = (away.astype(object) ** 2).sum(axis=1)
        return [int(d) if d < 1 << 63 else None for d in exact]


def fitted(vectors: DataFrame, components: int = COMPONENTS) -> tuple[int, Whitening | None]:
    """Learn from a column of usable vectors.  If they differ in length, the
    commonest length counts, of several the longest.  Without vectors, or if
    all are equal, there is nothing to learn."""
    column = vectors.columns[0]
    sizes = vectors.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    size, rows = sizes[0] if sizes else (0, 0)
    if not size:
        return size, None
    alike = vectors.where(F.size(column) == size)
    sums = summed(alike, size, lambda x: x.sum(axis=0), "long")

    def products(x: np.ndarray) -> np.ndarray:
        away = x - sums / rows
        return away.T @ away

    covariance = summed(alike, size, products, "double").reshape(size, size) / rows
    values, directions = leading_pairs((covariance + covariance.T) / 2, components)
    if not len(values):
        return size, None
    return size, Whitening(rows, sums, directions / np.sqrt(values)[:, None], tuple((values / np.trace(covariance)).tolist()))


def identity_error(vectors: DataFrame, size: int, white: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity."""
    k = len(white.directions)

    def moments(x: np.ndarray) -> np.ndarray:
        own = np.column_stack([np.ones(len(x)), white.apply(x)])
        return own.T @ own

    found = summed(vectors.where(F.size(vectors.columns[0]) == size), size, moments, "double").reshape(k + 1, k + 1) / white.rows
    return float(np.abs(found[1:, 1:] - np.outer(found[0, 1:], found[0, 1:]) - np.eye(k)).max())


def with_whitened(rows: DataFrame, vector: str = "embedding", name: str = "white", components: int = COMPONENTS) -> DataFrame:
    """Rows with a usable vector and a new column ``name``: n, deviation,
    identity_error and parts, an array of (component, whitened, explained).

    Rows whose vector is null, holds a null, NaN or infinite entry, or differs
    in length from most are left out.  Repeated rows count as often as they
    occur.  If no direction has any variance, no row comes back.  A column
    already called ``name`` is replaced, unless it is the vector itself."""
    vectors = rows.where(usable(vector)).select(vector)
    size, white = fitted(vectors, components)
    shape = StructType.fromDDL("n long, deviation long, parts array<struct<component: int, whitened: double, explained: double>>, identity_error double")
    if white is None:
        return rows.where("false").withColumn(name, F.lit(None).cast(shape))
    error = identity_error(vectors, size, white)

    def run(batch: pa.Array) -> pa.Array:
        x = grid(batch, size)
        k, found = len(white.directions), white.apply(x)
        parts = pa.StructArray.from_arrays([pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()), pa.array(found.ravel()),
                                            pa.array(np.tile(white.explained, len(x)))], names=["component", "whitened", "explained"])
        return pa.StructArray.from_arrays([pa.array([white.rows] * len(x), pa.int64()), pa.array(white.deviations(x), pa.int64()),
                                           pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * k, parts), pa.array([error] * len(x), pa.float64())],
                                          names=["n", "deviation", "parts", "identity_error"])

    return rows.where(usable(vector, size)).withColumn(name, F.arrow_udf(run, shape)(vector))


def whitening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the eight leading components, one row for each."""
    found = with_whitened(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding"))
    return found.select("vec_id", "white.*").select("vec_id", "n", "deviation", F.inline("parts"), "identity_error")
