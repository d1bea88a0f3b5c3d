"""Remove long passages that occur more than once in a corpus.

Every run of ``WINDOW`` words that also starts anywhere else is removed, in all
places.  Comparing all runs would move many times the corpus, so repeats are
found on a sparse de Bruijn graph first:

1. In every window the k-mer (``KMER`` words) with the smallest hash is an
   anchor.  Equal windows have equal anchors, so a window whose anchor occurs
   once is unique.  Anchors are the graph's nodes, and the words from one to
   the next its edges.
2. Where all occurrences of a repeated anchor stand between the same
   neighbours, the path does not branch.  A chain of such anchors is one path:
   its text is the same wherever it occurs, and all windows in it are repeats.
3. What is left, windows at the ends and branches of repeated paths, is
   verified by the hash of its words.

Texts are dealt to groups once.  Only hashes travel between groups, each with
the numbers of the groups that asked about it, and come back if repeated."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timetabler.llm.packed import bucket_bits, deal, gathered, unpack
from timetabler.llm.tables import documents, landed
from timetabler.llm.words import mix, runs, slices, window_codes, window_starts, words_of

WINDOW, KMER = 35, 16
REACH = WINDOW - KMER + 1

#: Kinds of repeated hashes: anchors on a path that doesn't branch, other
#: anchors, and whole windows.
STRAIGHT, BRANCHING, WHOLE = 0, 1, 2

ENTRIES = "bucket int, code binary, context binary, many binary, origin binary"
REPEATED = "bucket int, kind int, code binary"

_NONE = np.uint64(2**64 - 1)


class Anchors:
    """Anchors of a slice of texts: ``at`` are their word numbers, ``lowest``
    the smallest k-mer hash of each window, ``starts`` the windows."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words_of(texts)
        self.codes = self.words.codes()
        self.starts = window_starts(self.words.first, WINDOW)
        self.kmers = window_codes(self.codes, KMER)
        lowest = self.kmers
        for step in (1, 2, 4, 8, REACH - 16):
            lowest = np.minimum(lowest[:-step], lowest[step:]) if len(lowest) > step else lowest[:0]
        self.lowest = np.full(len(self.kmers), _NONE)
        self.lowest[self.starts] = lowest[self.starts]
        chosen = np.zeros(len(self.kmers), dtype=bool)
        for d in range(min(REACH, len(chosen))):
            chosen[d:] |= self.lowest[:len(chosen) - d] == self.kmers[d:]
        self.at = np.flatnonzero(chosen)
        self.text = np.searchsorted(self.words.first, self.at, side="right") - 1
        self.hash = self.kmers[self.at]

    def around(self) -> tuple[np.ndarray, np.ndarray]:
        """First word of the anchor before each one and last word, plus 1, of
        the one after, in the same text."""
        before, after = self.at.copy(), self.at.copy()
        joined = self.text[1:] == self.text[:-1]
        before[1:][joined] = self.at[:-1][joined]
        after[:-1][joined] = self.at[1:][joined]
        return before, after + KMER

    def contexts(self) -> np.ndarray:
        """A hash of the words around each anchor and its place among them."""
        begin, end = self.around()
        total = np.concatenate([[np.uint64(0)], np.cumsum(self.codes * _powers(len(self.codes)))])
        # equal words at another place differ by a power of an odd number
        spread = (total[end] - total[begin]) * _inverse_powers(len(self.codes))[begin]
        return mix(spread + mix(((end - begin) << 8 | (self.at - begin)).astype(np.uint64))) | np.uint64(1)

    def certain(self, straight: np.ndarray) -> np.ndarray:
        """Windows that lie in a chain of anchors of which all are straight."""
        begin, end = self.around()
        own = np.flatnonzero(straight)
        new = np.ones(len(own), dtype=bool)
        new[1:] = (np.diff(own) > 1) | (self.text[own[1:]] != self.text[own[:-1]])
        first = np.flatnonzero(new)
        lo, hi = begin[own[first]], end[own[np.append(first[1:], len(own)) - 1]] - WINDOW + 1 if len(own) else own
        change = np.zeros(len(self.codes) + 1, dtype=np.int64)
        np.add.at(change, lo[hi > lo], 1)
        np.add.at(change, hi[hi > lo], -1)
        return np.cumsum(change)[self.starts] > 0


_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)


def _powers(n: int, base: int = _BASE) -> np.ndarray:
    out = np.full(n + 1, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)[:n]


def _inverse_powers(n: int) -> np.ndarray:
    return _powers(n, _INVERSE)


def entries(codes: np.ndarray, contexts: np.ndarray, origins: np.ndarray, bits: int) -> pa.RecordBatch:
    """One entry for each hash and group that has it, dealt out by hash: its
    context, or 0 if there are several, and whether it occurs again."""
    order = np.lexsort((origins, codes))
    codes, contexts, origins = codes[order], contexts[order], origins[order]
    starts, lengths = runs(codes, origins)
    if len(starts):
        alike = np.minimum.reduceat(contexts, starts) == np.maximum.reduceat(contexts, starts)
        contexts = np.where(alike, contexts[starts], np.uint64(0))
    codes, origins = codes[starts], origins[starts]
    return deal((codes >> np.uint64(64 - bits)).astype(np.int64),
                {"code": (codes, 8), "context": (contexts, 8), "many": ((lengths > 1).astype(np.uint64), 1), "origin": (origins.astype(np.uint64), 2)})


def anchor_entries(bits: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces():
            for batch in batches:
                groups = batch.column(0).to_numpy()
                for at, texts in slices(batch.column(1)):
                    found = Anchors(texts)
                    if len(found.at):
                        yield found.hash, found.contexts(), groups[at + found.text]

        for piece in gathered(pieces()):
            yield entries(*piece, bits)
    return run


def repeated_codes(table: pa.Table) -> pa.Table:
    """Of one bucket of hashes those that occur more than once, sent back to
    each group that has them."""
    code, context, many, origin = (unpack((x.as_py() for x in table[name]), width) for name, width in (("code", 8), ("context", 8), ("many", 1), ("origin", 2)))
    order = np.argsort(code)
    code, context, many, origin = code[order], context[order], many[order], origin[order].astype(np.int64)
    starts, lengths = runs(code)
    twice = (lengths > 1) | (np.maximum.reduceat(many, starts) > 0)
    least = np.minimum.reduceat(context, starts)
    straight = (least == np.maximum.reduceat(context, starts)) & (least > 0)
    kind, twice = np.repeat(np.where(straight, STRAIGHT, BRANCHING), lengths), np.repeat(twice, lengths)
    parts = []
    for k in (STRAIGHT, BRANCHING):
        own = twice & (kind == k)
        if own.any():
            found = deal(origin[own], {"code": (code[own], 8)})
            parts.append(pa.RecordBatch.from_arrays([found["bucket"], pa.array(np.full(len(found), k, dtype=np.int32)), found["code"]], names=["bucket", "kind", "code"]))
    return pa.Table.from_batches(parts, pa.schema([("bucket", pa.int32()), ("kind", pa.int32()), ("code", pa.binary())]))


def answers(table: pa.Table) -> list[np.ndarray]:
    """The sorted hashes of each kind that a group got back."""
    kinds = table["kind"].to_numpy() if len(table) else np.empty(0)
    return [np.unique(unpack(x.as_py() for x in table["code"].filter(pa.array(kinds == k)))) for k in (STRAIGHT, BRANCHING, WHOLE)]


def among(codes: np.ndarray, found: np.ndarray) -> np.ndarray:
    if not len(found):
        return np.zeros(len(codes), dtype=bool)
    return found[np.minimum(np.searchsorted(found, codes), len(found) - 1)] == codes


def open_windows(bits: int) -> Callable:
    """Of one group, the windows that may be repeats but aren't certain in all
    their places, as entries by the hash of their words.

    A window in a certain path is certain wherever it occurs only if its own
    lowest anchor is straight.  Otherwise it may end a text elsewhere, and that
    place has to find this one."""
    def run(key: tuple, docs: pa.Table, back: pa.Table) -> pa.Table:
        straight, branching, _ = answers(back)
        held = []
        for _, texts in slices(docs["text"].combine_chunks()) if len(docs) and len(back) else ():
            found = Anchors(texts)
            low = found.lowest[found.starts]
            own = among(low, straight)
            maybe = among(low, branching) | own & ~found.certain(among(found.hash, straight))
            held.append(window_codes(found.codes, WINDOW)[found.starts[maybe]])
        codes = np.concatenate(held) if held else np.empty(0, dtype=np.uint64)
        return pa.Table.from_batches([entries(codes, np.zeros_like(codes), np.full(len(codes), key[0].as_py()), bits)])
    return run


def kept_texts(respace: bool) -> Callable:
    """Take the repeated windows out of one group's texts."""
    def run(docs: pa.Table, back: pa.Table) -> pa.Table:
        straight, _, whole = answers(back)
        n_words, n_removed, kept = [], [], []
        for _, texts in slices(docs["text"].combine_chunks()) if len(docs) else ():
            found = Anchors(texts)
            again = found.certain(among(found.hash, straight)) | among(window_codes(found.codes, WINDOW)[found.starts], whole)
            change = np.zeros(len(found.codes) + 1, dtype=np.int64)
            change[found.starts[again]] += 1
            change[found.starts[again] + WINDOW] -= 1
            keep, first = np.cumsum(change)[:-1] == 0, found.words.first
            total = np.concatenate([[0], np.cumsum(~keep)])
            gone = total[first[1:]] - total[first[:-1]]
            for i, text in enumerate(texts.to_pylist()):
                if gone[i] or respace:
                    words = (text or "").encode().split()
                    text = b" ".join(compress(words, keep[first[i]:first[i + 1]].tolist()) if gone[i] else words).decode()
                kept.append(text)
            n_words.append(np.diff(first))
            n_removed.append(gone)
        together = lambda x: pa.array(np.concatenate(x) if x else np.empty(0, dtype=np.int64), pa.int64())
        rest = docs.drop_columns(["bucket", "text"])
        return rest.append_column("n_words", together(n_words)).append_column("n_removed", together(n_removed)).append_column("text", pa.array(kept, pa.string()))
    return run


def repeats_removed(docs: DataFrame, respace: bool = False, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(row, n_words, n_removed, text): ``row`` is a struct of the other
    columns, ``text`` what is left, its words joined by single blanks.  A text
    that loses nothing stays as it is, unless ``respace`` is set.

    A null text has no words and stays null (empty with ``respace``).  Repeated
    rows are copies of each other, so both lose their windows."""
    bits = bucket_bits(docs.sparkSession)
    group = F.pmod(F.coalesce(F.xxhash64(F.col(doc_id)) + F.when(F.col(doc_id).isNull(), F.xxhash64(text)).otherwise(0), F.lit(0)), F.lit(1 << bits)).cast("int")
    grouped = docs.select(group.alias("bucket"), F.col(text).alias("text"), F.struct(*[F.col(c) for c in docs.columns if c != text]).alias("row"))
    anchors = landed(grouped.select("bucket", "text").mapInArrow(anchor_entries(bits), ENTRIES)
                     .groupBy("bucket").applyInArrow(repeated_codes, REPEATED), "repeated_anchors")
    texts = grouped.groupBy("bucket")
    whole = (texts.cogroup(anchors.groupBy("bucket")).applyInArrow(open_windows(bits), ENTRIES)
             .groupBy("bucket").applyInArrow(repeated_codes, REPEATED).withColumn("kind", F.lit(WHOLE)))
    kind = grouped.schema["row"].dataType.simpleString()
    return (texts.cogroup(anchors.unionByName(whole).groupBy("bucket"))
            .applyInArrow(kept_texts(respace), f"row {kind}, n_words long, n_removed long, text string"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages; those of which nothing is left
    are dropped."""
    left = repeats_removed(docs).where("n_removed = 0 or n_removed < n_words")
    return left.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document, as a checksum, and how much it lost."""
    left = repeats_removed(documents(spark, data_dir).select("doc_id", "text"), respace=True)
    return left.select("row.doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
