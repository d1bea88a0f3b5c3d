"""Pack documents into sequences of fixed length under several limits at once.

A sequence may hold so many tokens, so many pieces of documents, and so many
tokens that count for the loss.  Documents are cut where they exceed a whole
sequence; the rest is packed by a dot-product rule: of the pieces that still
fit, a sequence takes the one whose needs point most in the direction of what
it has left.  A gap that no piece fits is filled by cutting one.

Packing happens where a document is read: token ids are never shuffled, and
each task works through its documents in windows of bounded size."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timetabler.llm.tables import documents
from timetabler.llm.tokens import read_tokenizer, word_encoder
from timetabler.llm.words import slices

#: Documents that are packed together at most.
WINDOW = 8192

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "loss_tokens long")


@dataclass(frozen=True)
class Limits:
    """Most tokens, pieces and loss-bearing tokens of a sequence.  A gap of at
    least ``gap`` tokens is worth cutting a document for."""

    tokens: int = 2048
    pieces: int = 128
    loss_tokens: int = 2048
    gap: int = 32


def cut(length: int, prompt: int, limits: Limits) -> list[tuple[int, int]]:
    """Cut a document into (start, end) that keep the limits by themselves.
    Its first ``prompt`` tokens don't count for the loss."""
    parts, start = [], 0
    while start < length:
        end = min(length, start + limits.tokens, max(start, prompt) + limits.loss_tokens)
        parts.append((start, end))
        start = end
    return parts


def packed(parts: list[tuple[int, int, int]], prompts: list[int], limits: Limits) -> list[list[tuple[int, int, int]]]:
    """Sequences of parts (document, start, end)."""
    most = np.array([limits.tokens, limits.pieces, limits.loss_tokens], dtype=float)
    needs = lambda d, a, b: (b - a, 1, max(0, b - max(a, prompts[d])))
    alike: dict[tuple[int, int, int], list[tuple[int, int, int]]] = {}
    for part in parts:
        alike.setdefault(needs(*part), []).append(part)
    kinds = np.array(sorted(alike), dtype=float).reshape(-1, 3)
    waiting = [alike[tuple(map(int, k))] for k in kinds]
    left = np.array([len(w) for w in waiting])
    sequences = []
    while left.any():
        room, own = most.copy(), []
        while True:
            able = (left > 0) & (kinds <= room).all(axis=1)
            if able.any():
                k = int(np.where(able, (kinds / most) @ (room / most), -1).argmax())
                own.append(waiting[k].pop())
                left[k] -= 1
                room -= kinds[k]
                continue
            space = int(min(room[0], room[2]))
            if space < limits.gap or room[1] < 1 or not left.any():
                break
            k = int(np.where(left > 0, kinds[:, 0], -1).argmax())
            document, start, end = waiting[k].pop()
            left[k] -= 1
            own.append((document, start, start + space))
            rest = (document, start + space, end)
            room -= needs(document, start, start + space)
            kind = np.array(needs(*rest), dtype=float)
            same = np.flatnonzero((kinds == kind).all(axis=1))
            if len(same):
                waiting[same[0]].append(rest)
                left[same[0]] += 1
            else:
                kinds, left = np.vstack([kinds, kind]), np.append(left, 1)
                waiting.append([rest])
        sequences.append(own)
    return sequences


def packer(tokenizer: str, limits: Limits, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequence = word_encoder(tokenizer), TaskContext.get().partitionId() << 33
        held: list[tuple[int, int, bytes]] = []

        def pack() -> pa.RecordBatch:
            nonlocal sequence
            lengths, rows = [len(ids) // 2 for _, _, ids in held], []
            parts = [(d, a, b) for d, n in enumerate(lengths) for a, b in cut(n, held[d][1], limits)]
            for own in packed(parts, [p for _, p, _ in held], limits):
                offset = 0
                for d, a, b in own:
                    doc_id, prompt, ids = held[d]
                    piece = np.frombuffer(ids[2 * a:2 * b], dtype="<u2").astype("<u4").tobytes()
                    rows.append((doc_id, a, b - a, zlib.crc32(piece), lengths[d], sequence, offset, max(0, b - max(a, prompt)), *[piece] * with_ids))
                    offset += b - a
                sequence += 1
            held.clear()
            names = [x.split()[0] for x in PIECES.split(", ")]
            kinds = [pa.int64()] * len(names) + [pa.binary()] * with_ids
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=[*names, *["ids"] * with_ids])

        for batch in batches:
            for at, texts in slices(batch.column(1), 256):
                rows = slice(at, at + len(texts))
                held += zip(batch.column(0)[rows.start:rows.stop].to_pylist(), batch.column(2)[rows.start:rows.stop].to_pylist(), encode(texts.to_pylist()))
                if len(held) >= WINDOW:
                    yield pack()
        if held:
            yield pack()
    return run


def packed_documents(docs: DataFrame, tokenizer: str | None = None, limits: Limits = Limits(), with_ids: bool = False,
                     doc_id: str = "doc_id", text: str = "text", prompt_tokens: str | None = None) -> DataFrame:
    """One row for each piece of a document: where it begins in the document
    and in its sequence, and how long it is; with ``with_ids`` also its ids as
    little-endian unsigned 32-bit numbers.

    ``tokenizer`` is the path of a tokenizer that drops white space.
    ``prompt_tokens`` names a column with the number of leading tokens that
    don't count for the loss; null is 0.  A null text is an empty one and has
    only the end id.  Repeated rows are packed each by itself."""
    prompt = F.coalesce(F.col(prompt_tokens).cast("long"), F.lit(0)) if prompt_tokens else F.lit(0)
    schema = PIECES + ", ids binary" * with_ids
    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), prompt.cast("long").alias("prompt"))
            .mapInArrow(packer(read_tokenizer(tokenizer), limits, with_ids), schema))


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 2,048 tokens."""
    return packed_documents(documents(spark, data_dir))
