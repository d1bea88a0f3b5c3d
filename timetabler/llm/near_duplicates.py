"""Near-duplicate documents: a grouped prefix join on five-word shingles.

Two texts are linked when their sets of shingles have a Jaccard similarity of
``SIMILAR`` per cent or more; documents joined by links form a component.

1. Texts with the same set are one *set* from the start, under a hash of it.
2. Every set sends its shingles to the bucket of their hash, which finds those
   that another set has too.  Shingles of one set alone come first in the join
   order, so a set with fewer than ``SIMILAR`` per cent shared shingles has only
   such ones in its prefix, can have no partner and leaves here.
3. What is left is joined on prefixes.  Sets with the same prefix and size form
   a group, as do all that share a prefix shingle; each member is first verified
   against one central set of its group.
4. Groups in which components are still apart are expanded: every member looks
   for the closest sets of other components, by a bitmap that bounds how far two
   sets can be apart, and these are verified on the whole sets.  This goes on
   until no pair is left that could join two components, so thousands of near
   copies cost few comparisons of whole sets, and no link is lost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timetabler.llm.packed import bucket_bits, gathered, pack, unpack
from timetabler.llm.tables import broadcast_if_small, documents, landed
from timetabler.llm.words import mix, runs, slices, window_codes, window_starts, words_of
from timetabler.operators.graph import connected_components

SHINGLE_WORDS = 5
SIMILAR = 75
#: Bits of a shingle's hash, whatever the number of buckets.
HASH_BITS = 56
#: Texts in a slice, so that text number and hash fit in 64 bits.
ROWS_AT_ONCE = 1 << (64 - HASH_BITS)
#: Bits of the bitmap that stands for a set in a list of many.
BITMAP = 1024
#: Shingles of so many sets come last in the join order, the commonest at the
#: very end.
COMMON = 8
#: Prefix shingles by which sets are grouped at first.
FIRST_SHINGLES = 4
#: Stands for a distance at which two sets can't be similar.
FAR = 1 << 40

ENTRIES = "bucket int, kind int, shingles binary, sets binary, lengths binary, sizes binary"
SETS = "set long, n long, own long, bitmap array<long>, wide array<long>, shared array<long>"


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, in the order of the texts: their hashes,
    how many each text has, and a hash of each text's whole set.  A text of one
    to four words has one shingle, all its words."""
    words = words_of(texts)
    codes, counts = words.codes(fold_case=True), words.counts()
    starts = window_starts(words.first, SHINGLE_WORDS)
    shingles, owner = window_codes(codes, SHINGLE_WORDS)[starts], words.texts()[starts]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        whole = np.array([window_codes(codes[words.first[t]:words.first[t + 1]], int(counts[t]))[0] for t in short])
        shingles = np.concatenate([shingles, mix(whole + counts[short].astype(np.uint64))])
        owner = np.concatenate([owner, short])
    width = np.uint64(HASH_BITS)
    keyed = np.sort((owner.astype(np.uint64) << width) | (shingles >> (np.uint64(64) - width)))
    keyed = keyed[runs(keyed)[0]]
    sizes = np.bincount((keyed >> width).astype(np.int64), minlength=len(texts))
    shingles = keyed & ((np.uint64(1) << width) - np.uint64(1))
    whole, filled = np.zeros(len(texts), dtype=np.uint64), sizes > 0
    if len(shingles):
        whole[filled] = np.add.reduceat(mix(shingles + np.uint64(1)), (np.cumsum(sizes) - sizes)[filled])
    return shingles, sizes, mix(whole + sizes.astype(np.uint64))


def set_summary(texts: pa.Array) -> pa.Array:
    """A text's number of shingles and the hash of its set."""
    parts = [shingle_sets(part)[1:] for _, part in slices(texts, ROWS_AT_ONCE)]
    sizes, sets = map(np.concatenate, zip(*parts)) if parts else (np.empty(0, np.int64), np.empty(0, np.uint64))
    return pa.StructArray.from_arrays([pa.array(sizes.astype(np.int64)), pa.array(sets.view(np.int64), mask=sizes == 0)],
                                      names=["n_shingles", "set"])


def deal_sets(bucket: np.ndarray, kind: int, shingles: np.ndarray, sets: np.ndarray,
              sizes: np.ndarray) -> pa.RecordBatch:
    """Entries as one row for each bucket; a set is written once for all its
    shingles in the row."""
    order = np.argsort(bucket.astype(np.uint16), kind="stable")
    bucket, shingles, sets, sizes = bucket[order], shingles[order], sets[order], sizes[order]
    starts, lengths = runs(bucket, sets)
    cuts, n = runs(bucket[starts])
    spans = [(a, a + k, starts[a], starts[a + k] if a + k < len(starts) else len(shingles)) for a, k in zip(cuts, n)]
    return pa.RecordBatch.from_pydict({
        "bucket": pa.array(bucket[starts[cuts]].astype(np.int32)),
        "kind": pa.array(np.full(len(cuts), kind, dtype=np.int32)),
        "shingles": pa.array([pack(shingles[i:j], 7) for _, _, i, j in spans], pa.binary()),
        "sets": pa.array([pack(sets[starts[a:b]]) for a, b, _, _ in spans], pa.binary()),
        "lengths": pa.array([pack(lengths[a:b], 4) for a, b, _, _ in spans], pa.binary()),
        "sizes": pa.array([pack(sizes[starts[a:b]], 4) for a, b, _, _ in spans], pa.binary())})


def dealt_sets(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle, set and set size of every entry of the rows."""
    read = lambda name, width: unpack((x.as_py() for x in table[name]), width)
    lengths = read("lengths", 4).astype(np.int64)
    return read("shingles", 7), np.repeat(read("sets", 8), lengths), np.repeat(read("sizes", 4), lengths)


# Kinds of entries: of a shingle seen in one set of the task, the first of one
# seen in several, and the others of those.  Only the first two need to meet
# their like, so a shingle that a third of all sets share sends one entry a
# task to its bucket; the rest is spread by set.
ALONE, FIRST, OTHER = 0, 1, 2


def shingle_entries(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces():
            for batch in batches:
                for _, texts in slices(batch.column(0), ROWS_AT_ONCE):
                    shingles, sizes, sets = shingle_sets(texts)
                    yield shingles, np.repeat(sets, sizes), np.repeat(sizes, sizes)

        for shingles, sets, sizes in gathered(pieces()):
            starts, _ = runs(sets)
            copies = np.ones(len(starts), dtype=bool)
            copies[np.unique(sets[starts], return_index=True)[1]] = False
            kept = ~np.repeat(copies, np.diff(starts, append=len(sets)))
            shingles, sets, sizes = shingles[kept], sets[kept], sizes[kept]
            order = np.argsort(shingles)
            starts, lengths = runs(shingles[order])
            kind = np.empty(len(shingles), dtype=np.int8)
            ranked = np.repeat(np.where(lengths > 1, OTHER, ALONE).astype(np.int8), lengths)
            ranked[starts[lengths > 1]] = FIRST
            kind[order] = ranked
            for k in (ALONE, FIRST, OTHER):
                own = kind == k
                if own.any():
                    by = mix(sets[own]) >> np.uint64(64 - bits) if k == OTHER else shingles[own] >> np.uint64(HASH_BITS - bits)
                    yield deal_sets(by, k, shingles[own], sets[own], sizes[own])
    return run


def shared_entries(bits: int):
    """Of one bucket, the entries whose shingle two or more sets have, dealt
    out anew by set."""
    def run(table: pa.Table) -> pa.Table:
        kinds = table["kind"].to_numpy()
        shingles, sets, sizes = dealt_sets(table.filter(pa.array(kinds != OTHER)))
        first = dealt_sets(table.filter(pa.array(kinds == FIRST)))[0]
        order = np.argsort(shingles)
        shingles, sets, sizes = shingles[order], sets[order], sizes[order]
        starts, lengths = runs(shingles)
        if len(starts):
            shared = np.minimum.reduceat(sets, starts) != np.maximum.reduceat(sets, starts)
            shared |= np.isin(shingles[starts], first)
            kept = np.repeat(shared, lengths)
            shingles, sets, sizes = shingles[kept], sets[kept], sizes[kept]
        others = dealt_sets(table.filter(pa.array(kinds == OTHER)))
        shingles, sets, sizes = (np.concatenate(x) for x in zip((shingles, sets, sizes), others))
        order = np.argsort(sets, kind="stable")
        shingles, sets, sizes = shingles[order], sets[order], sizes[order]
        return pa.Table.from_batches([deal_sets(mix(sets) >> np.uint64(64 - bits), OTHER, shingles, sets, sizes)])
    return run


def possible_sets(table: pa.Table) -> pa.Table:
    """Of one bucket of sets, those with enough shared shingles to have a
    partner, with these shingles in order."""
    shingles, sets, sizes = dealt_sets(table)
    order = np.lexsort((shingles, sets))
    shingles, sets, sizes = shingles[order], sets[order], sizes[order]
    distinct = runs(sets, shingles)[0]
    shingles, sets, sizes = shingles[distinct], sets[distinct], sizes[distinct].astype(np.int64)
    starts, lengths = runs(sets)
    able = 100 * lengths >= SIMILAR * sizes[starts]
    offsets = np.concatenate([[0], np.cumsum(lengths[able])]).astype(np.int32)
    shingles = shingles[np.repeat(able, lengths)]
    sizes, lengths = sizes[starts][able], lengths[able]
    wide = np.maximum(BITMAP, 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64))
    return pa.table({"set": sets[starts][able].view(np.int64), "n": sizes, "own": sizes - lengths,
                     "bitmap": bitmaps(shingles, lengths, np.full(len(lengths), BITMAP)),
                     "wide": bitmaps(shingles, lengths, wide),
                     "shared": pa.ListArray.from_arrays(offsets, shingles.view(np.int64))})


def bitmaps(shingles: np.ndarray, lengths: np.ndarray, widths: np.ndarray) -> pa.Array:
    """For each set a bit for every remainder of a shingle by the set's width
    that occurs an odd number of times: two sets differ in as many shingles as
    bits, or more."""
    ends = np.concatenate([[0], np.cumsum(widths)])
    places = np.repeat(ends[:-1], lengths) + (shingles % np.repeat(widths, lengths).astype(np.uint64)).astype(np.int64)
    placed, counts = np.unique(places, return_counts=True)
    bits = np.zeros(ends[-1], dtype=bool)
    bits[placed[counts % 2 == 1]] = True
    return pa.ListArray.from_arrays((ends // 64).astype(np.int32), np.packbits(bits).view(np.int64))


def bits_apart(a: pa.Array, b: pa.Array) -> pa.Array:
    """Bits in which pairs of bitmaps differ.  Of two widths, both powers of
    two, the larger is folded to the smaller, which keeps its parities."""
    (x, at_x), (y, at_y) = ((m.flatten().to_numpy().view(np.uint64), np.concatenate([[0], np.cumsum(m.value_lengths().to_numpy())])) for m in (a, b))
    out = np.empty(len(a), dtype=np.int64)
    for i in range(len(a)):
        left, right = x[at_x[i]:at_x[i + 1]], y[at_y[i]:at_y[i + 1]]
        width = min(len(left), len(right))
        left, right = (np.bitwise_xor.reduce(m.reshape(-1, width)) for m in (left, right))
        out[i] = np.bitwise_count(left ^ right).sum()
    return pa.array(out)


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that are similar enough: first by their
    bitmaps, then by their shingles."""
    def side(x: str, *columns: str) -> DataFrame:
        return sets.select(F.col("set").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in columns])

    slim = broadcast_if_small(sets.select("set", "n", "own", "wide"), 8 * F.size("wide") + 72)
    near = pairs.select("a", "b")
    for x in ("a", "b"):
        near = near.join(slim.withColumnsRenamed({"set": x, "n": f"n_{x}", "own": f"own_{x}", "wide": f"wide_{x}"}), x)
    apart = F.col("own_a") + F.col("own_b") + F.arrow_udf(bits_apart, "long")("wide_a", "wide_b")
    near = (near.where(close_sizes("n_a", "n_b")).where((100 + SIMILAR) * apart <= (100 - SIMILAR) * (F.col("n_a") + F.col("n_b")))
            .select("a", "b", "n_a", "n_b"))
    near = broadcast_if_small(landed(near, "near_duplicate_candidates"), 64)
    both = F.size(F.array_intersect("shared_a", "shared_b"))
    return (near.join(side("a", "shared"), "a").join(near.join(side("b", "shared"), "b").select("a", "b", "shared_b"), ["a", "b"])
            .where(100 * both >= SIMILAR * (F.col("n_a") + F.col("n_b") - both)).select("a", "b"))


def commonest_last(sets: DataFrame) -> DataFrame:
    """Put the shingles of each set in the join order, so that a prefix holds
    those that few other sets have."""
    postings = sets.select("set", F.explode("shared").alias("shingle"))
    common = landed(postings.groupBy("shingle").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= COMMON), "near_duplicate_common")
    last = (postings.join(broadcast_if_small(common, 48), "shingle").groupBy("set")
            .agg(F.array_sort(F.collect_list(F.struct("k", "shingle")))["shingle"].alias("last")))
    return (sets.join(last, "set", "left").withColumn("last", F.coalesce("last", F.array().cast("array<long>")))
            .withColumn("shared", F.concat(F.array_except("shared", "last"), "last")).drop("last"))


def close_sizes(a: str, b: str) -> Column:
    return 100 * F.least(a, b) >= SIMILAR * F.greatest(a, b)


def closest(most: int):
    """Of the groups in a table, pairs of sets in different components that may
    be similar: for each set the ``most`` closest, and whether it had more."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("shingle")
        sets, labels, n, own = (table[c].to_numpy() for c in ("set", "label", "n", "own"))
        bits = table["bitmap"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(sets), -1)
        starts, lengths = runs(table["shingle"].to_numpy())
        found = []
        for start, length in zip(starts.tolist(), lengths.tolist()):
            for i in range(start, start + length, 256):
                a, b = slice(i, min(i + 256, start + length)), slice(start, start + length)
                apart = own[a, None] + own[None, b]
                for word in range(bits.shape[1]):
                    apart += np.bitwise_count(bits[a, None, word] ^ bits[None, b, word])
                both = n[a, None] + n[None, b]
                np.maximum(apart, np.abs(n[a, None] - n[None, b]), out=apart)
                apart[(labels[a, None] == labels[None, b]) | ((100 + SIMILAR) * apart > (100 - SIMILAR) * both)] = FAR
                near = np.argsort(apart, axis=1, kind="stable")[:, :most] if length > most else np.broadcast_to(np.arange(length), apart.shape)
                able = np.take_along_axis(apart, near, axis=1) < FAR
                more = ((apart < FAR).sum(axis=1) > most)[:, None] & able
                rows, columns = np.nonzero(able)
                found.append((sets[a][rows], sets[b][near[rows, columns]], more[rows, columns]))
        a, b, more = map(np.concatenate, zip(*found))
        pairs = np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1)
        pairs, at = np.unique(pairs, axis=0, return_inverse=True)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1], "more": np.bincount(at.ravel(), more, len(pairs)) > 0})
    return run


def links_between_sets(sets: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) that connect the same sets as all links do.  ``sets`` has
    set, n, bitmap and the sorted shingles it shares with others."""
    reach = F.size("shared") - F.ceil(F.col("n") * SIMILAR / 100) + 1
    prefixed = landed(commonest_last(sets).select("set", "n", "own", "bitmap", F.slice("shared", F.lit(1), reach.cast("int")).alias("prefix")), "near_duplicate_prefixes")
    keys = F.array_append(F.slice("prefix", 1, FIRST_SHINGLES), F.xxhash64("n", "prefix"))
    grouped = prefixed.select("set", "n", "own", F.explode(keys).alias("key"))
    central = F.max(F.struct((-F.col("own") / F.col("n")).alias("shared"), "set", "n")).alias("c")
    centres = grouped.groupBy("key").agg(central).select("key", F.col("c.set").alias("b"), F.col("c.n").alias("n_b"))
    first = (grouped.join(centres, "key").where((F.col("set") != F.col("b")) & close_sizes("n", "n_b"))
             .select(F.least("set", "b").alias("a"), F.greatest("set", "b").alias("b")).distinct())
    links, most = [landed(linked(first, sets), "near_duplicate_links")], 2
    while True:
        labels = connected_components(prefixed.select(F.col("set").alias("id")), union(links)).select(F.col("id").alias("set"), F.col("component").alias("label"))
        placed = landed(prefixed.join(labels, "set"), "near_duplicate_labels")
        members = placed.select("set", "label", F.explode("prefix").alias("shingle"))
        apart = landed(members.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("shingle"), "near_duplicate_apart")
        members = placed.withColumn("shingle", F.explode("prefix")).drop("prefix").join(broadcast_if_small(apart, 40), "shingle")
        pairs = landed(members.withColumn("bucket", F.pmod("shingle", F.lit(1 << bits))).groupBy("bucket")
                       .applyInArrow(closest(most), "a long, b long, more boolean").groupBy("a", "b").agg(F.max("more").alias("more")), "near_duplicate_pairs")
        links.append(landed(linked(pairs, sets), "near_duplicate_links"))
        if not pairs.where("more").limit(1).count():
            return union(links)
        most = 8 * most if links[-1].limit(1).count() else FAR  # the rest are hardly links: verify them all


def union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def with_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text_hash, n_shingles, component, component_id) for every row of
    ``docs``.  ``component`` tells components apart even where rows share an id;
    it is null for a text without shingles."""
    bits, summarised = bucket_bits(docs.sparkSession), F.arrow_udf(set_summary, "n_shingles long, set long")
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    summary = landed(texts.select("doc_id", F.xxhash64("text").alias("text_hash"), summarised("text").alias("s"))
                     .select("doc_id", "text_hash", "s.n_shingles", "s.set"), "near_duplicate_sizes")
    sets = landed(texts.select("text").mapInArrow(shingle_entries(bits), ENTRIES)
                  .groupBy("bucket").applyInArrow(shared_entries(bits), ENTRIES)
                  .groupBy("bucket").applyInArrow(possible_sets, SETS),
                  "near_duplicate_sets")
    merged = connected_components(sets.select(F.col("set").alias("id")), links_between_sets(sets, bits))
    first = (summary.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("first"))
             .join(merged.withColumnRenamed("id", "set"), "set", "left")
             .withColumn("component", F.coalesce("component", "set")))
    smallest = first.groupBy("component").agg(F.min("first").alias("component_id"))
    by_set = first.join(smallest, "component").select("set", "component", "component_id")
    return (summary.join(by_set, "set", "left")
            .select("doc_id", "text_hash", "n_shingles", "component",
                    F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``:
    component_id is the smallest id that links lead to, the row's own included.

    A null or blank text has no shingles and no links, so its component is its
    own id.  Repeated rows are copies of one another.  Rows without an id take
    part with their text; they get the component's smallest id, or null."""
    return with_components(docs, doc_id, text).select("doc_id", "n_shingles", "component_id")


def one_of_each(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of each component, once; rows
    without an id or without a word stay.  Different texts may share an id: each
    is judged by its own text."""
    placed = landed(with_components(docs).where("doc_id is not null").select("doc_id", "text_hash", "component").distinct(), "near_duplicate_members")
    kept = placed.groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("kept"))
    extra = (placed.join(kept, "component").where(F.struct("doc_id", "text_hash") != F.col("kept"))
             .select(F.col("doc_id").alias("extra_id"), "text_hash"))
    rest = docs.join(extra, (docs["doc_id"] == extra["extra_id"]) & (F.xxhash64(docs["text"]) == extra["text_hash"]), "left_anti")
    return rest.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).unionByName(rest.where("doc_id is null"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the documents table."""
    return near_duplicates(documents(spark, data_dir))
