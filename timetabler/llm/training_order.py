"""Write token sequences to disk in the order in which training reads them.

Documents become a stream of token ids, cut into sequences of equal length.  A
keyed permutation of the sequence numbers (a Feistel network, applied again
while it leaves the range) gives each its slot in the training order without
sorting by a random key, and slot, shard and row follow from one another.

A shard is one uncompressed file of records of equal length: the ids as unsigned
16-bit numbers, then ``RECORD_END``.  Slot s begins at byte ``s % shard_rows *
stride(length)`` of shard ``s // shard_rows``, so a reader that stopped at a slot
seeks to it and reads on from end to end.  Spark's text writer puts the bytes
down as they are, on any file system and with its commit protocol."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timetabler.llm.tables import documents, landed
from timetabler.llm.tokens import read_tokenizer, word_encoder
from timetabler.llm.words import mix, slices
from timetabler.session import new_run_dir

LENGTH, SHARD_ROWS = 2048, 4096
PAD_ID = 0
ROUNDS = 4
RECORD_END = "\n\n"
#: Words that the encoder remembers here, where little else needs memory.
REMEMBERED_WORDS = 1_000_000

SEQUENCES = "part int, number long, n_tokens int, doc_ids array<long>, ids binary"


def sequences(tokenizer: str, length: int):
    """Each task's documents one after the other, cut every ``length`` ids.
    The last sequence of a task is padded."""
    stride = 2 * length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = word_encoder(tokenizer, REMEMBERED_WORDS), TaskContext.get().partitionId(), 0
        held, owners, rows = bytearray(), [], []

        def cut(size: int) -> None:
            nonlocal number, owners
            ids = bytes(held[:size])
            rows.append((part, number, size // 2, [d for d, _ in owners], ids + np.full((stride - size) // 2, PAD_ID, dtype="<u2").tobytes()))
            del held[:size]
            owners = [(d, end - size) for d, end in owners if end > size]
            number += 1

        def batch() -> pa.RecordBatch:
            kinds = [pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary()]
            out = pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=[x.split()[0] for x in SEQUENCES.split(", ")])
            rows.clear()
            return out

        for docs in batches:
            for at, texts in slices(docs.column(1), 256):
                for doc_id, ids in zip(docs.column(0)[at:at + len(texts)].to_pylist(), encode(texts.to_pylist())):
                    held += ids
                    owners.append((doc_id, len(held)))
                    while len(held) >= stride:
                        cut(stride)
                if len(rows) >= 512:
                    yield batch()
        if held:
            cut(len(held))
        if rows:
            yield batch()
    return run


def permuted(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """A one-to-one map of 0 ... n-1 onto itself, chosen by ``key``."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask, keys = (np.uint64(1) << half) - np.uint64(1), mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % (1 << 63)))

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        return left << half | right

    out = once(numbers.astype(np.uint64))
    while (outside := out >= n).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def stride(length: int = LENGTH) -> int:
    """Bytes of a record in a shard."""
    return 2 * length + len(RECORD_END)


def write_training_order(docs: DataFrame, path: str, key: int = 20, length: int = LENGTH, shard_rows: int = SHARD_ROWS,
                         tokenizer: str | None = None, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the documents' tokens under ``path``: the shards in ``shards``, one
    file in each folder ``shard=k``, and in ``index`` a Parquet table of slot,
    n_tokens and doc_ids (documents with tokens in the sequence).

    Null texts are empty and have only the end id; repeated rows are written as
    often as they occur; an empty table gives no shard and an empty index."""
    spark = docs.sparkSession
    rows = landed(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
                  .mapInArrow(sequences(read_tokenizer(tokenizer), length), SEQUENCES), "token_sequences")
    counts = dict(rows.groupBy("part").agg(F.max("number") + 1).collect())  # one row for each task
    first, n = np.zeros(max(counts, default=0) + 1, dtype=np.int64), 0
    for part in sorted(counts):
        first[part], n = n, n + counts[part]

    @F.arrow_udf("long")
    def slot(part: pa.Array, number: pa.Array) -> pa.Array:
        return pa.array(permuted(first[part.to_numpy()] + number.to_numpy(), n, key))

    placed = rows.withColumn("slot", slot("part", "number"))
    placed.select("slot", "n_tokens", "doc_ids").write.option("compression", "zstd").parquet(f"{path}/index")
    (placed.select("slot", F.floor(F.col("slot") / shard_rows).cast("int").alias("shard"), F.col("ids").cast("string").alias("value"))
     .repartitionById(max(1, -(-n // shard_rows)), F.col("shard")).sortWithinPartitions("shard", "slot").select("shard", "value")
     .write.option("lineSep", RECORD_END).option("compression", "none").partitionBy("shard").text(f"{path}/shards"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("slot long, n_tokens int, doc_ids array<long>").parquet(f"{path}/index")


def records(length: int):
    """Cut whole shards into their records."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(content.as_buffer(), dtype=np.uint8).reshape(-1, stride(length))[:, :2 * length]
                offsets = np.arange(len(ids) + 1, dtype=np.int32) * (2 * length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), shard, dtype=np.int32)), pa.array(np.arange(len(ids))),
                     pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(ids.tobytes())])],
                    names=["shard", "row", "ids"])
    return run


def read_slots(spark: SparkSession, path: str, first: int = 0, length: int = LENGTH, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(slot, shard, row, ids) from slot ``first`` on; earlier shards are not
    opened."""
    shards = spark.read.format("binaryFile").load(f"{path}/shards")
    if "shard" not in shards.columns:  # there were no documents
        shards = shards.withColumn("shard", F.lit(0))
    shards = shards.where(F.col("shard") >= first // shard_rows)
    return (shards.select("shard", "content").mapInArrow(records(length), "shard int, row long, ids binary")
            .select((F.col("shard").cast("long") * shard_rows + F.col("row")).alias("slot"), "shard", "row", "ids")
            .where(F.col("slot") >= first))


def training_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training order: every slot with its shard, its
    documents and a checksum of its ids, as read back from the shards."""
    path = new_run_dir(spark, "training_order")
    write_training_order(documents(spark, data_dir), path)
    written = read_slots(spark, path).select("slot", "shard", "row", F.octet_length("ids").alias("n_bytes"), F.crc32("ids").alias("ids_crc32"))
    return written.join(read_index(spark, path), "slot").select("slot", "shard", "row", "n_tokens", "n_bytes", "ids_crc32", "doc_ids")
