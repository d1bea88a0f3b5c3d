"""Document fingerprints: a hash tree over sections, paragraphs and parts.

A blank line ends a section, a line break a paragraph, and a paragraph is cut
into parts of about 64 characters.  Cuts follow from the characters before them,
so an insertion changes the part it falls in and leaves the later ones alone.
Each node's hash covers those below it, so equal roots mean equal texts, and
where roots differ, the branches that differ lead to the edited parts.

A fingerprint is written as ``root:sections``, with ``/`` between sections and
``,`` between paragraphs.  Each section and paragraph begins with its own hash of
``DIGITS`` hex digits, and a paragraph goes on with as many for each part."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from timetabler.llm.tables import documents

DIGITS = 6
#: One in ``PART`` places is a cut, but no part but a paragraph's last is
#: shorter than ``LEAST`` characters.
PART, LEAST = 48, 16
#: Factors of the characters before a place, by which it is chosen as a cut.
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], dtype=np.uint32)
#: Characters searched for cuts at a time.
STEP = 1 << 20

EDITS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
         "near_edited double, near_next double")


def cuts(text: str) -> list[int]:
    """Places that may end a part, chosen by the four characters before each."""
    found, before = [], len(FACTORS) - 1
    for at in range(0, len(text), STEP):
        start = max(0, at - before)
        codes = np.frombuffer(text[start:at + STEP].encode("utf-32-le"), dtype=np.uint32)
        if len(codes) > before:
            mixed = sum(codes[k:len(codes) - before + k] * factor for k, factor in enumerate(FACTORS))
            found += (np.flatnonzero((mixed >> np.uint32(12)) % PART == 0) + start + before + 1).tolist()
    return found


def fingerprint(text: str | None) -> str:
    """The text's hash tree; a null text has that of an empty one."""
    text = text or ""
    sections, written, places, start = [], [], iter([*cuts(text), len(text) + 1]), 0
    place = next(places)
    for section in text.split("\n\n"):
        paragraphs, lines = [], []
        for line in section.split("\n"):
            parts, end = [], start + len(line)
            while start < end:
                while place < min(start + LEAST, end):
                    place = next(places)
                to = min(place, end)
                parts.append(xxh3_128_digest(text[start:to].encode()))
                start = to
            start = end + 1
            paragraphs.append(xxh3_128_digest(b"".join(parts)))
            lines.append("".join([p[:DIGITS // 2].hex() for p in (paragraphs[-1], *parts)]))
        start += 1
        sections.append(xxh3_128_digest(b"".join(paragraphs)))
        written.append(sections[-1][:DIGITS // 2].hex() + ",".join(lines))
    return f"{xxh3_128_digest(b''.join(sections)).hex()}:{'/'.join(written)}"


def below(node: str, level: int) -> list[str]:
    """The nodes under the root's sections (level 0), a section or a paragraph,
    each beginning with its hash."""
    if level == 0:
        return node.split("/")
    node = node[DIGITS:]
    return node.split(",") if level == 1 else [node[i:i + DIGITS] for i in range(0, len(node), DIGITS)]


def parts_of(mark: str) -> list[str]:
    """The hashes of all parts of a fingerprint."""
    return [part for section in below(mark.partition(":")[2], 0) for line in below(section, 1) for part in below(line, 2)]


def likeness(a: str, b: str) -> float:
    """Share of parts that two fingerprints have in common, from 0 to 1."""
    if a == b:
        return 1.0
    left, right = parts_of(a), parts_of(b)
    common = Counter(left) & Counter(right)
    return 2 * sum(common.values()) / max(1, len(left) + len(right))


def unmatched(nodes: list[str], others: list[str]) -> list[tuple[int, str]]:
    """The nodes, with their places, whose hash the others don't have as often."""
    left, out = Counter(n[:DIGITS] for n in others), []
    for i, node in enumerate(nodes):
        left[node[:DIGITS]] -= 1
        if left[node[:DIGITS]] < 0:
            out.append((i, node))
    return out


def differences(a: str, b: str) -> list[tuple[int, int, int]]:
    """(section, paragraph, part) of every part of ``b`` that is new against
    ``a``, by going down those branches only whose hash ``a`` does not have.
    Where a branch only lost or moved something, its first part is named."""
    found = []

    def down(x: str, y: str, at: tuple[int, ...]) -> None:
        old, new = below(x, len(at)), below(y, len(at))
        changed, gone = unmatched(new, old), unmatched(old, new)
        if not changed:
            found.append((*at, 0, 0, 0)[:3])
        for k, (i, node) in enumerate(changed):
            if len(at) == 2:
                found.append((*at, i))
            else:
                down(gone[k][1] if k < len(gone) else "", node, (*at, i))

    if a != b:
        down(a.partition(":")[2], b.partition(":")[2], ())
    return found


def edited(text: str, following: str) -> str:
    """The text with its second half replaced by the beginning of another."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (part, guest, doc_id, text) in order, each with the one after it in
    its part.  The guest, the first row of the next part, only ends a part."""
    names, kinds = zip(*[x.split() for x in EDITS.split(", ")])
    kinds = [{"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[k] for k in kinds]
    last, rows = None, []

    def ended(following: tuple) -> None:
        _, guest, doc_id, text, own = last
        if not guest:
            changed = edited(text, following[0])
            mark = fingerprint(changed)
            rows.append((doc_id, len(text), hashlib.sha256(changed.encode()).hexdigest(), own, mark, likeness(own, mark), likeness(own, following[1])))

    for batch in batches:
        for part, guest, doc_id, text in zip(*[c.to_pylist() for c in batch.columns]):
            row = (part, guest, doc_id, text or "", fingerprint(text))
            if last:
                ended(row[3:] if last[0] == part else ("", fingerprint("")))
            last = row
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows) if rows else [[]] * len(names), kinds)], names=names)
        rows.clear()
    if last:
        ended(("", fingerprint("")))
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows) if rows else [[]] * len(names), kinds)], names=names)


def edit_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy of it, whose second half is
    the beginning of the next document by id (after the last, the first).

    Null texts are empty.  Rows that share an id follow each other by text;
    rows without an id come last.  A row that has no next one gets nothing in
    place of its second half.

    Texts move once: ids that split the rows evenly are found first, and each
    part also gets the first row of the part after it."""
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    first, splits = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", [i / n for i in range(1, n)] or [0.5], 20 * n)).first()
    splits = sorted(set(splits or ()) - {first})

    @F.arrow_udf("array<struct<part:int,guest:boolean>>")
    def places(ids: pa.Array) -> pa.Array:
        out = []
        for i, part in zip(ids.to_pylist(), np.searchsorted(splits, ids.fill_null(0).to_numpy(zero_copy_only=False), side="right").tolist()):
            own = [(len(splits) if i is None else part, False)]
            if i is not None and part and splits[part - 1] == i:
                own.append((part - 1, True))
            if i is not None and i == first:
                own.append((len(splits), True))
            out.append([{"part": p, "guest": g} for p, g in own])
        return pa.array(out, pa.list_(pa.struct([("part", pa.int32()), ("guest", pa.bool_())])))

    return (docs.select(F.explode(places("doc_id")).alias("place"), "doc_id", "text").select("place.part", "place.guest", "doc_id", "text")
            .repartition(n, "part").sortWithinPartitions("part", "guest", F.col("doc_id").asc_nulls_last(), "text")
            .mapInArrow(compared, EDITS))


def fingerprint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edit_fingerprints(documents(spark, data_dir))
