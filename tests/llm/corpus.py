"""Small made-up documents for the tests, odd rows included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, words: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(words)]


def odd_documents() -> list[tuple]:
    """Null, empty, blank, tiny, repeated, near-equal and very long texts."""
    rng = random.Random(5)
    long, base = prose(rng, 30_000), prose(rng, 120)
    edited = [*base[:60], "changed", *base[61:]]
    passage = prose(rng, 80)
    texts = [None, "", " \t\n", "one", "one", "two words", "One", " ".join(long), " ".join(long[:29_990]),
             " ".join(base), " ".join(edited), "\n".join(base).upper(), " ".join(base), "a b c d e", "a b c d e f",
             " ".join([*prose(rng, 50), *passage, *prose(rng, 50)]), " ".join([*passage, *prose(rng, 300)]),
             " ".join(["again"] * 200), "é ü " * 40, *(" ".join(prose(rng, n)) for n in (5, 34, 35, 36, 70, 400))]
    rows = [(i, t, ("en", "fr", None)[i % 3], ("a", "b", None, "a")[i % 4], len(t or "")) for i, t in enumerate(texts)]
    return [*rows, rows[9], (None, "no id here", None, None, None), (None, None, None, None, None)]


def documents(spark, rows=None):
    return spark.createDataFrame(odd_documents() if rows is None else rows, SCHEMA)
