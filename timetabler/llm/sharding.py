"""Deal rows to shards by consistent hashing with bounded loads.

Every shard owns many points on a ring of hash values.  A row goes clockwise
from its own hash to the next point; if that point's shard is full, it goes on
to the next shard with room.  Capacities add up to the number of rows, so row
counts differ by one at most, while most rows keep their shard when a shard is
added or rows come and go.

Only the number of rows between neighbouring points (one count for each point)
is needed to plan where the overflow goes; rows are then placed by their rank
between two points."""

from __future__ import annotations

import hashlib
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timetabler.llm.tables import documents, landed

#: Points of each shard on the ring.  Rows between two points are ranked in
#: one task, so raise it with the table: rows / (shards * points) at a time.
POINTS = 256


def ring(n_shards: int, points: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all points in order, and the shard that owns each."""
    at = lambda s, k: int.from_bytes(hashlib.blake2b(f"{s}/{k}".encode(), digest_size=8).digest(), "big", signed=True)
    placed = sorted((at(s, k), s) for s in range(n_shards) for k in range(points))
    return np.array([p for p, _ in placed], dtype=np.int64), np.array([s for _, s in placed])


def placed_spans(counts: list[int], owners: np.ndarray, n_shards: int) -> list[tuple[int, int, int, int]]:
    """Where the rows before each point go: (point, first rank, shard, first
    slot).  Rows that find their shard full are carried clockwise; after two
    laps every shard has been passed by all of them."""
    total = sum(counts)
    room = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    used, spans, carried = [0] * n_shards, [], deque()

    def place(point: int, rank: int, n: int, shard: int) -> int:
        taken = min(n, room[shard] - used[shard])
        if taken:
            spans.append((point, rank, shard, used[shard]))
            used[shard] += taken
        return taken

    for lap in range(2):
        for point, shard in enumerate(owners.tolist()):
            if lap == 0 and counts[point]:
                taken = place(point, 0, counts[point], shard)
                if taken < counts[point]:
                    carried.append((point, taken, counts[point] - taken))
            while carried and used[shard] < room[shard]:
                source, rank, n = carried.popleft()
                taken = place(source, rank, n, shard)
                if taken < n:
                    carried.appendleft((source, rank + taken, n - taken))
    return spans


def sharded(rows: DataFrame, key: str, n_shards: int, points: int = POINTS, seed: int = 7) -> DataFrame:
    """Add struct column ``place``: shard, and slot, the row's number in its
    shard from 0 without gaps.

    Rows with equal or null keys lie at one place of the ring and are told
    apart by their other columns; whole repeated rows are interchangeable.  An
    empty table gives an empty result.  A column that is already called
    ``place`` is replaced; all others come back as they are."""
    positions, owners = ring(n_shards, points)

    @F.arrow_udf("int")
    def next_point(hashes: pa.Array) -> pa.Array:
        return pa.array((np.searchsorted(positions, hashes.to_numpy(zero_copy_only=False)) % len(positions)).astype(np.int32))

    keyed = (rows.select(F.struct("*").alias("_row"), F.xxhash64(F.lit(seed), F.col(key)).alias("_hash"))
             .withColumn("_point", next_point("_hash")))
    counts = [0] * len(positions)
    for point, n in keyed.groupBy("_point").count().collect():  # at most a row for each point
        counts[point] = n
    spans = (rows.sparkSession.createDataFrame(placed_spans(counts, owners, n_shards), "_point int, first long, shard int, slot long")
             .groupBy("_point").agg(F.array_sort(F.collect_list(F.struct("first", "shard", "slot"))).alias("_spans")))
    order = Window.partitionBy("_point").orderBy("_hash", *[F.col("_row")[c] for c, kind in rows.dtypes if not kind.startswith(("map", "variant"))])
    ranked = keyed.withColumn("_rank", F.row_number().over(order) - 1)
    own = F.element_at(F.filter("_spans", lambda s: s["first"] <= F.col("_rank")), -1)
    return (ranked.join(F.broadcast(spans), "_point").withColumn("_own", own)
            .select(*[F.col("_row")[c].alias(c) for c in rows.columns if c != "place"], F.struct(F.col("_own.shard").alias("shard"), (F.col("_own.slot") + F.col("_rank") - F.col("_own.first")).alias("slot")).alias("place")))


def shard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of the documents, with equal numbers of rows."""
    text = F.coalesce("text", F.lit(""))
    docs = landed(documents(spark, data_dir).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")), "shard_sizes")
    return sharded(docs, "doc_id", 8).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "place.shard", "place.slot",
                                             F.lit(None).cast("int").alias("grown_shard"))
