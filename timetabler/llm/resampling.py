"""Draw the documents that look most like a target set of texts.

Words and, if wanted, pairs of neighbouring words are hashed into buckets.  How
much commoner a bucket is in the target than in the documents is its gain; a
document's weight is the sum of its features' gains.  Seeded Gumbel noise on
the weights makes the highest scores a random draw in proportion to them,
without replacement.

Few words make up most of any text, so each task looks the frequent ones up in
a broadcast vocabulary that holds their CRC states, from which a pair's hash
is continued, and the buckets of frequent pairs.  All other features are
hashed directly.  Both ways give the same buckets."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timetabler.llm.tables import documents, landed
from timetabler.operators.ordering import number_rows

BUCKETS = 10_000
#: A word or pair is frequent if it makes up at least one in so many of all
#: counted ones, so there can't be more than that; and bytes of a word at most.
HEAD_WORDS, HEAD_PAIRS, HEAD_BYTES = 50_000, 50_000, 64
#: Bytes of a text that are cut into words at once, and counts held in a task.
BLOCK, HELD = 1 << 20, 200_000

#: A-Z become a-z, and all ASCII characters but letters and digits a blank.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


class States(dict):
    """CRC of each frequent word; any other word's is worked out and not kept."""

    def __missing__(self, word: bytes) -> int:
        return zlib.crc32(word)


@dataclass(frozen=True)
class Vocabulary:
    states: States = field(default_factory=States)
    pairs: dict[tuple[bytes, bytes], int] = field(default_factory=dict)

    def pair_bucket(self, pair: tuple[bytes, bytes]) -> int:
        found = self.pairs.get(pair)
        return zlib.crc32(b" " + pair[1], self.states[pair[0]]) % BUCKETS if found is None else found

    def buckets(self, words: list[bytes], before: bytes | None, longest: int) -> np.ndarray:
        """The buckets of all features that end in ``words``; ``before`` is the word ahead of them."""
        single = np.fromiter(map(self.states.__getitem__, words), np.uint32, len(words)) % BUCKETS
        if longest == 1:
            return single.astype("<u2")
        firsts = words[:-1] if before is None else [before, *words[:-1]]
        seconds = words[1:] if before is None else words
        pairs = np.fromiter(map(self.pair_bucket, zip(firsts, seconds)), np.uint32, len(firsts))
        return np.concatenate([single, pairs]).astype("<u2")


def word_blocks(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a text, a block of the text at a time."""
    data, at = (text or b"").translate(_FOLD), 0
    while at < len(data):
        end = data.find(b" ", at + BLOCK)
        end = len(data) if end < 0 else end
        words = data[at:end].split()
        if words:
            yield words
        at = end


def _texts(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[bytes | None]:
    for batch in batches:
        for value in batch.column(column).cast(pa.large_string()).cast(pa.large_binary()):
            yield value.as_py()


def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def flushed() -> pa.RecordBatch:
        short = {w: n for w, n in counts.items() if len(w) <= HEAD_BYTES}
        counts.clear()
        return pa.RecordBatch.from_pydict({"word": pa.array(short.keys(), pa.binary()), "n": pa.array(short.values(), pa.int64())})

    for text in _texts(batches):
        for words in word_blocks(text):
            counts.update(words)
            if len(counts) > HELD:
                yield flushed()
    yield flushed()


def vocabulary(texts: DataFrame, longest: int) -> Vocabulary:
    """The frequent words and pairs of a text column, counted over all rows.
    Pairs are counted among the frequent words only."""
    def commonest(counts: DataFrame, keys: list[str], most: int) -> list:
        found = landed(counts.groupBy(*keys).agg(F.sum("n").alias("n")), "importance_counts")
        total = found.agg(F.sum("n")).first()[0] or 0
        return found.where(F.col("n") * most >= total).select(*keys).collect()

    head = commonest(texts.mapInArrow(word_counts, "word binary, n long"), ["word"], HEAD_WORDS)
    states = States((bytes(r.word), zlib.crc32(r.word)) for r in head)
    if longest == 1:
        return Vocabulary(states)

    def pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flushed() -> pa.RecordBatch:
            a, b = zip(*counts) if counts else ((), ())
            out = pa.RecordBatch.from_pydict({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary()), "n": pa.array(counts.values(), pa.int64())})
            counts.clear()
            return out

        for text in _texts(batches):
            for words in word_blocks(text):
                counts.update(p for p in zip(words, words[1:]) if p[0] in states and p[1] in states)
                if len(counts) > HELD:
                    yield flushed()
        yield flushed()

    pairs = commonest(texts.mapInArrow(pair_counts, "a binary, b binary, n long"), ["a", "b"], HEAD_PAIRS)
    return Vocabulary(states, {(bytes(r.a), bytes(r.b)): zlib.crc32(r.a + b" " + r.b) % BUCKETS for r in pairs})


def featured(rows: DataFrame, text: str, known: Vocabulary, longest: int) -> DataFrame:
    """Replace column ``text`` by n_words and features, the buckets as 16-bit numbers."""
    def run(texts: pa.Array) -> pa.Array:
        n_words, features = [], []
        for value in texts.cast(pa.large_string()).cast(pa.large_binary()):
            n, parts, before = 0, [], None
            for words in word_blocks(value.as_py()):
                parts.append(known.buckets(words, before, longest).tobytes())
                n, before = n + len(words), words[-1]
            n_words.append(n)
            features.append(b"".join(parts))
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(features, pa.binary())], names=["n_words", "features"])

    found = F.arrow_udf(run, "n_words long, features binary")(text)
    return rows.withColumn(text, found).select(*[c for c in rows.columns if c != text], f"{text}.*")


def bucket_totals(features: DataFrame) -> np.ndarray:
    """How many features fall into each bucket, over all rows."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(np.frombuffer(value.as_py(), "<u2"), minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": found, "n": total[found]})

    out = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in features.select("features").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares, rounded down."""
    all_own, all_target = float(own.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_own / ((s + 1.0) * all_target))) for s, t in zip(own.tolist(), target.tolist())], dtype=np.int64)


def importance_draw(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", longest: int = 1,
                    percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs``:
    ``rank`` numbers the drawn ones by falling score and is null for the rest.

    Drawn are ``percent`` of the rows with at least ``least_words`` words;
    equal scores go by id.  A null text has no words, and a row without a
    feature has weight 0.  Rows with one id get the same noise, and a null id
    counts as an empty one.  ``target`` needs only a column ``text``; without
    any target text all buckets count as equally common there.  Features are
    runs of up to ``longest`` words, 1 or 2."""
    if longest not in (1, 2):
        raise ValueError("features are single words, or words and pairs")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    known = vocabulary(rows.select("text"), longest)
    found = landed(featured(rows, "text", known, longest), "importance_features")
    gain = gains(bucket_totals(found), bucket_totals(featured(target.select(F.col(text).alias("text")), "text", known, longest)))

    def weigh(features: pa.Array) -> pa.Array:
        return pa.array([int(gain[np.frombuffer(f.as_py(), "<u2")].sum()) for f in features], pa.int64())

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = landed(found.select("doc_id", "n_words", (F.octet_length("features") / 2).cast("long").alias("n_features"),
                                 F.arrow_udf(weigh, "long")("features").alias("weight"))
                    .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw)))), "importance_scores")
    able = scored.where(F.col("n_words") >= least_words)
    drawn = able.count() * percent // 100
    ranked = number_rows(able, [F.desc("score"), F.col("doc_id")], "rank", "long")
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    rest = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", rank).unionByName(rest).drop("n_words")


def benchmark_draw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by likeness to the benchmark's texts."""
    return importance_draw(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
