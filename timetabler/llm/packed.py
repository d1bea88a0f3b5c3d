"""Many small numbers per Spark row: columns of integers packed into bytes.

Operators that compare hundreds of word windows per document would otherwise
shuffle one row per window.  Here a row carries the numbers of one bucket of
keys as byte planes (all lowest bytes, then all second bytes, ...), which the
shuffle's compression shrinks where high bytes repeat."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Entries gathered in a task before they are dealt out to buckets.
FLUSH = 1 << 18


def pack(values: np.ndarray, width: int = 8) -> bytes:
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize)
    return planes[:, :width].T.tobytes()


def unpack(blobs: Iterable[bytes], width: int = 8) -> np.ndarray:
    """The unsigned numbers of several packed columns, one after the other."""
    parts = []
    for blob in blobs:
        planes = np.frombuffer(blob, dtype=np.uint8).reshape(width, -1)
        full = np.zeros((planes.shape[1], 8), dtype=np.uint8)
        full[:, :width] = planes.T
        parts.append(full.view(np.uint64).ravel())
    return np.concatenate(parts) if parts else np.empty(0, dtype=np.uint64)


def bucket_bits(spark: SparkSession) -> int:
    """Buckets, as a power of two: one or two for each shuffle partition."""
    return min(16, max(3, (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()))


def deal(bucket: np.ndarray, columns: dict[str, tuple[np.ndarray, int]]) -> pa.RecordBatch:
    """One row for each bucket that has entries; ``columns`` maps a name to
    its values and their width in bytes."""
    order = np.argsort(bucket.astype(np.uint16), kind="stable")
    sorted_buckets = bucket[order]
    cuts = np.flatnonzero(np.diff(sorted_buckets, prepend=-1, append=-1))
    out = {"bucket": pa.array(sorted_buckets[cuts[:-1]].astype(np.int32))}
    for name, (values, width) in columns.items():
        ranked = values[order]
        out[name] = pa.array([pack(ranked[a:b], width) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
    return pa.RecordBatch.from_pydict(out)


def gathered(pieces: Iterable[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """Join pieces of columns until they hold ``FLUSH`` entries."""
    held, n = [], 0
    for piece in pieces:
        held.append(piece)
        n += len(piece[0])
        if n >= FLUSH:
            yield tuple(map(np.concatenate, zip(*held)))
            held, n = [], 0
    if n:
        yield tuple(map(np.concatenate, zip(*held)))
