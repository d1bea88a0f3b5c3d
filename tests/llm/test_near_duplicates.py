"""Near-duplicate components against a comparison of every pair."""

import random
import re

import pyarrow as pa

from timetabler.llm.near_duplicates import near_duplicates, one_of_each, shingle_sets

from tests.llm.corpus import documents, odd_documents, prose


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(rows):
    sets = [shingles(r[1]) for r in rows]
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                label[root(i)] = root(j)
    smallest = {}
    for i, r in enumerate(rows):
        if r[0] is not None:
            smallest[root(i)] = min(smallest.get(root(i), r[0]), r[0])
    return sorted(((r[0], len(s), smallest.get(root(i))) for i, (r, s) in enumerate(zip(rows, sets))), key=repr)


def found(spark, rows):
    return sorted((tuple(r) for r in near_duplicates(documents(spark, rows)).collect()), key=repr)


def test_odd_rows(spark):
    rows = odd_documents()
    assert found(spark, rows) == components(rows)


def test_chains_of_edits(spark):
    """Groups whose members differ by a few words, so that links form chains."""
    rng, rows = random.Random(11), []
    for _ in range(12):
        text = prose(rng, rng.randrange(30, 150), 5000)
        for _ in range(rng.randrange(1, 25)):
            rows.append((len(rows), " ".join(text), "en", "a", 0))
            text = list(text)
            for _ in range(rng.randrange(0, 4)):
                text[rng.randrange(len(text))] = f"e{rng.randrange(10_000)}"
            if rng.random() < 0.3:
                text = text[rng.randrange(8):]
    assert found(spark, rows) == components(rows)


def test_empty_table(spark):
    assert found(spark, []) == []


def test_one_document_of_each_component_stays(spark):
    rows = odd_documents()
    smallest = {doc for doc, _, component in components(rows) if doc is not None and doc == component}
    kept = [r.doc_id for r in one_of_each(documents(spark, rows)).collect()]
    assert sorted(d for d in kept if d is not None) == sorted(smallest) and kept.count(None) == 2


def test_texts_that_share_an_id_are_judged_each_by_itself(spark):
    rng = random.Random(8)
    base, other, third = (" ".join(prose(rng, 60)) for _ in range(3))
    rows = [(i, t, None, None, 0) for i, t in ((1, base), (2, base + " end"), (2, other), (3, third), (3, base), (3, third), (4, "a b"), (4, "c d"))]
    kept = sorted((r.doc_id, r.text) for r in one_of_each(documents(spark, rows)).collect())
    assert kept == sorted([(1, base), (2, other), (3, third), (4, "a b"), (4, "c d")])


def test_millions_of_different_shingles_are_all_counted():
    words = 4_000_000
    assert shingle_sets(pa.array([" ".join(map(str, range(words)))]))[1].tolist() == [words - 4]
