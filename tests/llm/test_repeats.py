"""Repeated passages against a count of every window."""

import hashlib
import random
import re
from collections import Counter

from timetabler.llm.repeats import repeats_removed, without_repeats

from tests.llm.corpus import documents, odd_documents, prose


def expected(rows):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows]
    seen = Counter(tuple(t[i:i + 35]) for t in texts for i in range(len(t) - 34))
    for t in texts:
        gone = {j for i in range(len(t) - 34) if seen[tuple(t[i:i + 35])] > 1 for j in range(i, i + 35)}
        yield len(t), len(gone), " ".join(w for j, w in enumerate(t) if j not in gone)


def check(spark, rows):
    found = repeats_removed(documents(spark, rows), respace=True).collect()
    want = [(r[0], *e) for r, e in zip(rows, expected(rows))]
    assert Counter((r.row.doc_id, r.n_words, r.n_removed, r.text) for r in found) == Counter(want)


def test_odd_rows(spark):
    check(spark, odd_documents())


def test_passages_that_branch_and_overlap(spark):
    rng, rows = random.Random(3), []
    passages = [prose(rng, n, 3000) for n in (34, 35, 36, 50, 90, 200)]
    for i in range(150):
        words = []
        for _ in range(rng.randrange(1, 6)):
            passage = rng.choice(passages)
            a, b = sorted(rng.sample(range(len(passage) + 1), 2)) if rng.random() < 0.5 else (0, len(passage))
            words += [*prose(rng, rng.randrange(0, 30), 3000), *passage[a:b]]
        rows.append((i, " ".join(words), "en", "a", 0))
    rows += [(200 + i, "x y " * n, "en", "a", 0) for i, n in enumerate((5, 17, 18, 60))]
    check(spark, rows)


def test_two_copies_and_a_part(spark):
    """A part ends inside a passage that doesn't branch in the whole copies."""
    rows = []
    for n in range(35, 121):
        for part in (slice(n), slice(120 - n, None)):
            words = [f"w{len(rows)}.{i}" for i in range(120)]
            rows += [(len(rows) + k, " ".join(w), "en", "a", 0) for k, w in enumerate((words, words, words[part]))]
    check(spark, rows)


def test_documents_keep_their_columns(spark):
    docs = documents(spark).withColumnRenamed("lang", "n_words")
    left = without_repeats(docs)
    assert left.columns == docs.columns and left.where("doc_id = 16").first().text is not None
    assert without_repeats(documents(spark, [])).count() == 0
