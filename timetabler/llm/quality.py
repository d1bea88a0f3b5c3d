"""Quality rules for documents and for the hosts they come from.

Every text is measured and held against rules of its own: two base rules for
its length and repeated words, and two for symbols and repeated lines.  A text
that breaks one is dropped.  The failures are also counted per host, each
host's failure rate is drawn towards the rate of all hosts by a beta prior
fitted to them, and a host that still fails more often than not loses all its
documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timetabler.llm.tables import documents, landed, spare_name
from timetabler.llm.words import GAP, runs, slices, window_codes, window_starts, words_of

#: A text with fewer words fails, and so does one with a larger share (per
#: cent) of its words in repeated three-word windows.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: So does one with more symbols per 100 words, or with more than one in
#: ``LINES_PER_REPEAT`` lines equal to an earlier one.  One repeat in three
#: lines is still common in good short texts.
MOST_SYMBOLS, LINES_PER_REPEAT = 10, 3
#: A host is rejected when its shrunk failure rate is above this.
WORST_HOST = 0.5

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
#: Needed for the rules, but not part of the result.
LINES = "n_lines long"
REPEAT_WINDOW = 3

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
#: Bytes that begin a character and are no white space.
_CHARACTER = ~GAP
_CHARACTER[0x80:0xC0] = False


def measured(texts: pa.Array) -> list[np.ndarray]:
    """The columns of ``MEASURES`` and ``LINES`` for a slice of texts."""
    words = words_of(texts)
    n_words, owner = words.counts(), words.texts()

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[words.offsets[1:]] - total[words.offsets[:-1]]

    starts = window_starts(words.first, REPEAT_WINDOW)
    codes = window_codes(words.codes(), REPEAT_WINDOW)[starts] + owner[starts].astype(np.uint64)
    order = np.argsort(codes)
    first, lengths = runs(codes[order])
    twice = starts[order[np.repeat(lengths > 1, lengths)]]
    covered = np.zeros(len(owner), dtype=bool)
    for k in range(REPEAT_WINDOW):
        covered[twice + k] = True
    repeated = np.bincount(owner[covered], minlength=len(texts))
    n_lines, n_dup_lines = np.array([line_counts(t) for t in texts.to_pylist()], dtype=np.int64).T
    return [n_words, per_text(_CHARACTER[words.data]), per_text(_SYMBOL[words.data]), n_dup_lines, repeated, n_lines]


def line_counts(text: str | None) -> tuple[int, int]:
    """The lines that aren't blank, and how many of them repeat an earlier one."""
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines), len(lines) - len(set(lines))


def measured_column(texts: pa.Array) -> pa.Array:
    parts = [measured(part) for _, part in slices(texts)]
    columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.empty(0, np.int64)] * 6
    return pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in columns],
                                      names=[x.split()[0] for x in f"{MEASURES}, {LINES}".split(", ")])


def measures(text: str) -> Column:
    return F.arrow_udf(measured_column, f"{MEASURES}, {LINES}")(text)


def fails(found: str) -> Column:
    """Whether the measures in struct column ``found`` break a base rule."""
    words = F.col(f"{found}.n_words")
    return (words < LEAST_WORDS) | (100 * F.col(f"{found}.n_repeat_words") > MOST_REPEATED * words)


def breaks_rules(found: str) -> Column:
    """Whether they break any of a text's own rules."""
    return (fails(found) | (100 * F.col(f"{found}.n_symbols") > MOST_SYMBOLS * F.col(f"{found}.n_words"))
            | (LINES_PER_REPEAT * F.col(f"{found}.n_dup_lines") > F.col(f"{found}.n_lines")))


def host_rates(judged: DataFrame) -> DataFrame:
    """(host, failure_rate) of rows (host, failed); rows without a host are
    left out.  The prior is the beta distribution with the mean of the hosts'
    own rates and their variance, less what chance adds to it in hosts with few
    documents.  So such a host is judged mostly by what is usual, and one with
    many documents by its own record."""
    hosts = landed(judged.where("host is not null").groupBy("host")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("failed").cast("long")).alias("n_failed")), "host_failures")
    rate = F.col("n_failed") / F.col("n")
    mean, variance, chance = hosts.agg(F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n"))).first()
    if mean is None:
        return hosts.select("host", rate.alias("failure_rate"))
    excess = variance / (mean * (1 - mean)) - chance if variance else 0.0
    weight = min(max((1 - chance) / excess - 1, 1.0), 1e6) if excess > 0 else 1e6
    return hosts.select("host", ((F.col("n_failed") + weight * mean) / (F.col("n") + weight)).alias("failure_rate"))


def with_quality(docs: DataFrame, text: str = "text", host: str = "source", name: str = "quality") -> DataFrame:
    """Add struct column ``name``: the measures, base_failed, the host's
    failure_rate and kept.

    A null or blank text has no words and fails.  A row without a host is
    judged by its own text only.  Repeated rows count as often as they occur.
    A column that is already called ``name`` is replaced."""
    host_key, host_rate = spare_name(docs, "_host"), spare_name(docs, "_rate")
    rates = host_rates(docs.select(F.col(host).alias("host"), measures(text).alias("m")).select("host", breaks_rules("m").alias("failed")))
    hosts = landed(rates, "host_rates").select(F.col("host").alias(host_key), F.col("failure_rate").alias(host_rate))
    found = docs.withColumn(name, measures(text))
    fine = ~breaks_rules(name) & (F.coalesce(host_rate, F.lit(0.0)) <= WORST_HOST)
    return (found.join(hosts, found[host] == hosts[host_key], "left")
            .withColumn(name, F.struct(*[f"{name}.{x.split()[0]}" for x in MEASURES.split(", ")], fails(name).alias("base_failed"),
                                       F.col(host_rate).alias("failure_rate"), fine.alias("kept")))
            .drop(host_key, host_rate))


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    name = spare_name(docs, "_quality")
    return with_quality(docs, name=name).where(F.col(name)["kept"]).drop(name)


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = documents(spark, data_dir).select("doc_id", "source", "text")
    return with_quality(docs).select("doc_id", "quality.*")
