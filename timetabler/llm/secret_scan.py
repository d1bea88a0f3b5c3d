"""Find secrets in texts with built-in functions only.

Three patterns find values assigned to telling names, cloud access keys and
long hexadecimal strings.  Beyond patterns, any long unbroken string is held
against the entropy expected of random characters of its kind: a window slides
over it while the counts of its characters are kept up to date, and a string
with a random-looking window is reported unless an allow-list explains it."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timetabler.llm.tables import documents

#: Kinds of spans in their order of rank at one start.
KINDS = ("assign", "access", "hex", "entropy")

_NAMES = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]"
#: Per kind: the pattern, its group with the value, that value's least length,
#: and a cheap pattern that every text with such a span matches.
PATTERNS = {
    "assign": (f"{_NAMES}({_VALUE}+)", 1, 12, f"{_NAMES}{_VALUE}{{12}}"),
    "access": ("AKIA[A-Z0-9]+", 0, 18, "AKIA[A-Z0-9]{14}"),
    "hex": ("[0-9a-f]+", 0, 16, "[0-9a-f]{16}"),
}

WINDOW = 16
CANDIDATE = f"[A-Za-z0-9+/_-]{{{WINDOW},}}"
#: Classes of strings: what a whole string must match, the characters that are
#: counted, and the least entropy in bits of its most random window.  A window
#: of 16 random characters has 3.1 bits on average for hexadecimal digits, 3.6
#: for capitals and digits, and 3.8 for letters of both cases and digits.
CLASSES = (
    ("^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", "0123456789abcdef", 2.9),
    ("^(?=.*[0-9])(?=.*[A-Z])[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", 3.3),
    ("^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z]).+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_-", 3.6),
)
#: Strings that look random but are no secrets: identifiers in UUID form,
#: digests that name their algorithm, placeholders and rows of the alphabet.
ALLOWED = (r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", r"(?i)^(?:md5|sha\d+)[-_/]",
           r"(?i)example|sample|placeholder|redacted|changeme|x{6}", r"(?i)0123456789|abcdefgh")


def peak_entropy(word: Column, alphabet: str, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of ``window`` consecutive
    characters of ``word``; characters outside ``alphabet`` aren't counted.

    A step adds one character and drops one, so only those two counts change.
    With c the counts, entropy is log2(window) - sum(c * log2(c)) / window."""
    terms = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])

    def term(count: Column) -> Column:
        return F.get(terms, count)

    def step(state: Column, at: Column) -> Column:
        new = F.instr(F.lit(alphabet), F.substring(word, at, 1))
        old = F.when(at > window, F.instr(F.lit(alphabet), F.substring(word, at - window, 1))).otherwise(0)
        leaves = F.when(old > 0, F.get(state["counts"], old - 1)).otherwise(0)
        joins = F.when(new > 0, F.get(state["counts"], new - 1) - (new == old).cast("int")).otherwise(0)
        total = (state["total"] - F.when(old > 0, term(leaves) - term(leaves - 1)).otherwise(0.0)
                 + F.when(new > 0, term(joins + 1) - term(joins)).otherwise(0.0))
        counts = F.transform(state["counts"], lambda c, i: c + (i + 1 == new).cast("int") - (i + 1 == old).cast("int"))
        least = F.when(at >= window, F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(counts.alias("counts"), total.alias("total"), least.alias("least"))

    start = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(window * math.log2(window)).alias("least"))
    return F.aggregate(F.sequence(F.lit(1), F.length(word)), start, step, lambda s: math.log2(window) - s["least"] / window)


def looks_random(word: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """Whether the string has a window as random as its class of characters
    asks for and no pattern of ``allowed`` explains it."""
    verdict = F.lit(False)
    for shape, alphabet, least in reversed(CLASSES):
        verdict = F.when(word.rlike(shape), peak_entropy(word, alphabet) >= least).otherwise(verdict)
    for pattern in allowed:
        verdict = F.when(word.rlike(pattern), False).otherwise(verdict)
    return verdict


def spans(text: Column, pattern: str, kind: int, fits) -> Column:
    """Spans (start, kind, end) of the pattern's matches whose number ``fits``.

    Cutting a text at its matches gives the pieces between them; the lengths
    of pieces and matches add up to every match's place."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(F.split(text, pattern, -1), F.zip_with(found, fits, lambda m, ok: F.struct(F.length(m).alias("size"), ok.alias("ok"))),
                       lambda gap, m: F.struct(F.length(gap).alias("gap"), m["size"].alias("size"), m["ok"].alias("ok")))

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + m["size"]).alias("end"))
        return F.struct((start + F.coalesce(m["size"], F.lit(0))).alias("at"),
                        F.when(m["ok"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])


def long_enough(values: Column, least: int) -> Column:
    return F.transform(values, lambda v: F.length(v) >= least)


def secret_spans(text: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """All spans of a text, by start and then kind, as an array of structs
    (start, kind, end): code points with the end exclusive, and the kind's
    place in ``KINDS``.  Matches of one kind don't overlap.  A span of kind
    entropy may lie on one of another kind, which it confirms as random."""
    text = F.coalesce(text, F.lit(""))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    parts = []
    for kind, (pattern, group, least, hint) in enumerate(PATTERNS.values()):
        fits = long_enough(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), least)
        parts.append(F.when(text.rlike(hint), spans(text, pattern, kind, fits)).otherwise(none))
    random = F.transform(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), lambda v: looks_random(v, allowed))
    parts.append(F.when(text.rlike(CANDIDATE), spans(text, CANDIDATE, len(PATTERNS), random)).otherwise(none))
    return F.array_sort(F.concat(*parts))


def listed(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def with_secrets(rows: DataFrame, text: str = "text", name: str = "secrets", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Add array column ``name`` with the spans of ``secret_spans``.

    A null or empty text has none.  All rows and columns stay; a column that
    is already called ``name`` is replaced."""
    return rows.withColumn(name, secret_spans(F.col(text), allowed))


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = with_secrets(documents(spark, data_dir).select("doc_id", "text")).select("doc_id", "secrets")

    def number(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"] < len(PATTERNS))
    return found.select("doc_id", *[number(k).alias(f"n_{name}") for k, name in enumerate(PATTERNS)],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
