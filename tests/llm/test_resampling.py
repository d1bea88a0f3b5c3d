"""The importance draw against plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from timetabler.llm import resampling

from tests.llm.corpus import documents, odd_documents

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = words + ([" ".join(p) for p in zip(words, words[1:])] if longest == 2 else [])
    return len(words), Counter(zlib.crc32(r.encode()) % 10_000 for r in runs)


def expected(rows, target, longest, percent, seed):
    own = [(r[0], *features(r[1], longest)) for r in rows]
    s, t = sum((f for *_, f in own), Counter()), sum((features(x, longest)[1] for x in target), Counter())
    total, wanted = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (total + 10_000) / ((s[b] + 1) * (wanted + 10_000)))) for b in s}
    out, able = {}, []
    for i, n, f in own:
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] * k for b, k in f.items())
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        out[i] = [sum(f.values()), weight, score, None]
        able += [(-score, i)] if n >= 20 else []
    for rank, (_, i) in enumerate(sorted(able)[:len(able) * percent // 100], 1):
        out[i][3] = rank
    return out


@pytest.mark.parametrize("longest, head", [(1, 50_000), (2, 50_000), (2, 3), (1, 0)])
def test_draw_equals_plain_python(spark, monkeypatch, longest, head):
    monkeypatch.setattr(resampling, "HEAD_WORDS", head)
    monkeypatch.setattr(resampling, "HEAD_PAIRS", head)
    monkeypatch.setattr(resampling, "BLOCK", 1 << 10)  # a long text is cut many times
    rows = [(i, *r[1:]) for i, r in enumerate(odd_documents())] + [(90, "Ça-va\x00B7 x" * 30, None, None, None), (91, "b" * 5000, None, None, None)]
    target = ["w1 w2 w3 W1, w2", None, "", "again again", "ça va"]
    docs = documents(spark, rows).withColumn("rank", F.lit("clash")).withColumn("features", F.lit("clash"))
    found = resampling.importance_draw(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest, percent=40, seed=7)
    assert {r[0]: list(r[1:]) for r in found.collect()} == expected(rows, target, longest, 40, 7)


def test_odd_tables(spark):
    none = documents(spark, [])
    assert resampling.importance_draw(none, none).count() == 0
    found = resampling.importance_draw(documents(spark), none).collect()
    assert len(found) == len(odd_documents()) and sum(r.rank is not None for r in found) == 1
    with pytest.raises(ValueError):
        resampling.importance_draw(none, none, longest=3)
