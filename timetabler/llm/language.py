"""Language identification with one Bloom filter for all languages.

Every language has a profile of its commonest four-byte n-grams.  The profiles
share one filter whose slots hold a bit for each language, so that a look-up
returns all languages that know an n-gram at once.  The hits of a text are
counted per language, corrected for those that the filter makes up, and the
language with most of them wins."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timetabler.llm.tables import documents
from timetabler.llm.words import slices

#: Labelled documents that the profiles are made from at most, an equal part for
#: each language, picked by a hash of their text; and n-grams in a profile.
MOST_LABELLED, PROFILE = 30_000, 20_000
SLOT_BITS = 20
#: Odd multipliers of the filter's hash functions.
HASHES = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
UNKNOWN = "und"


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Four-byte n-grams of the lower-cased texts, with blanks around each
    text, and how many each has."""
    data = [f"  {t.lower()}  ".encode() if t else b"" for t in texts]
    lengths = np.array([len(d) for d in data], dtype=np.int64)
    flat = np.frombuffer(b"".join(data) + b"\0\0\0", dtype=np.uint8).astype(np.uint32)
    codes = flat[:-3] | flat[1:-2] << 8 | flat[2:-1] << 16 | flat[3:] << 24
    inside = np.ones(len(codes), dtype=bool)
    ends = np.cumsum(lengths)[lengths > 0]
    for k in (1, 2, 3):
        inside[ends - k] = False
    return codes[inside], np.maximum(lengths - 3, 0)


def gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), dtype=object)
        for at, texts in slices(batch.column(1)):
            codes, counts = grams(texts.to_pylist())
            owner = np.repeat(langs[at:at + len(texts)], counts)
            for lang in set(langs[at:at + len(texts)]):
                found, n = np.unique(codes[owner == lang], return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(found), pa.string()), "gram": found.astype(np.int64), "n": n})


@dataclass(frozen=True)
class LanguageFilter:
    """``slots``: a bit for each language of ``languages``, the commonest
    first; ``wrong``: how often the filter says yes by mistake."""

    languages: tuple[str, ...]
    slots: tuple[np.ndarray, ...]
    wrong: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        codes, counts = grams(texts)
        edges = np.concatenate([[0], np.cumsum(counts)])
        at = [(codes * np.uint32(h)) >> np.uint32(32 - SLOT_BITS) for h in HASHES]
        votes = np.empty((len(texts), len(self.languages)))
        for i in range(len(self.languages)):
            if i % 64 == 0:
                slots = self.slots[i // 64]
                known = slots[at[0]] & slots[at[1]] & slots[at[2]]
            total = np.concatenate([[0], np.cumsum(known >> slots.dtype.type(i % 64) & slots.dtype.type(1), dtype=np.int64)])
            hits = total[edges[1:]] - total[edges[:-1]]
            votes[:, i] = np.maximum(0, (hits - counts * self.wrong[i]) / (1 - self.wrong[i]))
        best, score = votes.argmax(axis=1), votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1e-9)
        lettered = np.array([any(map(str.isalpha, t or "")) for t in texts], dtype=bool)
        return [self.languages[b] if has else UNKNOWN for b, has in zip(best, lettered)], np.where(lettered, np.minimum(score, 1), 0)


def language_filter(labelled: DataFrame) -> LanguageFilter:
    """Learn from rows (lang, text); rows with a null are left out.  Without
    any such row the filter knows no language."""
    labelled = labelled.select("lang", "text").where("lang is not null and text is not null")
    sizes = {lang: n for lang, n in labelled.groupBy("lang").count().collect()}
    part = max(1, MOST_LABELLED // max(1, len(sizes)))
    large = {lang: int((1 << 20) * part / n) + 1 for lang, n in sizes.items() if n > part}
    pick = F.pmod(F.xxhash64("text"), F.lit(1 << 20))
    some = labelled.where(F.coalesce(pick < F.element_at(F.from_json(F.lit(json.dumps(large)), "map<string,int>"), F.col("lang")), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (some.mapInArrow(gram_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PROFILE).select("lang", "gram").toPandas())
    languages = tuple(sorted(sizes, key=lambda x: (-sizes[x], x)))
    slots, wrong = [], np.zeros(len(languages))
    for i, lang in enumerate(languages):
        if i % 64 == 0:
            slots.append(np.zeros(1 << SLOT_BITS, dtype=np.min_scalar_type((1 << min(64, len(languages) - i)) - 1)))
        codes = rows["gram"][rows["lang"] == lang].to_numpy().astype(np.uint32)
        for h in HASHES:
            slots[-1][(codes * np.uint32(h)) >> np.uint32(32 - SLOT_BITS)] |= slots[-1].dtype.type(1 << i % 64)
        wrong[i] = np.mean(slots[-1] >> slots[-1].dtype.type(i % 64) & slots[-1].dtype.type(1)) ** len(HASHES)
    return LanguageFilter(languages, tuple(slots), wrong)


def predicted(model: LanguageFilter, text: str) -> Column:
    """(lang_pred, score) of a text column.  A text that is null or has no
    letter is ``und`` with score 0, as are all texts if no language is known."""
    def run(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for _, part in slices(texts):
            found, score = model.predict(part.to_pylist()) if model.languages else ([UNKNOWN] * len(part), np.zeros(len(part)))
            names += found
            scores.append(score)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())], names=["lang_pred", "score"])
    return F.arrow_udf(run, "lang_pred string, score double")(text)


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a third of them, chosen by a checksum
    of the id, is held out from learning."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"))
    model = language_filter(docs.where("not held_out").select("lang", "text"))
    return docs.select("doc_id", "held_out", predicted(model, "text").alias("found")).select("doc_id", "held_out", "found.*")
