"""Near-duplicate stop names against a comparison of every pair."""

import re
import unicodedata
from collections import Counter
from itertools import combinations

import pytest

from timetabler.plans import name_variants

from tests.conftest import data_dir
from tests.plain_feed import rows

SPACE = "[\t-\r \x85\xa0  -     　]+"


def plain(name):
    return re.sub(SPACE, " ", unicodedata.normalize("NFC", name).lower()).strip(" ")


def edits(a, b):
    if a == b:
        return 0
    if abs(len(a) - len(b)) > 1:
        return 2
    head = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return 1 if a[head + (len(a) >= len(b)):] == b[head + (len(b) >= len(a)):] else 2


def expected(names):
    counts = Counter(n for n in names if n is not None)
    forms = {n: plain(n) for n in counts}
    pairs = ((a, b, edits(forms[a], forms[b])) for a, b in combinations(sorted(counts), 2))
    return {(a, b, e, counts[a], counts[b]) for a, b, e in pairs if e < 2}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_stored_names(spark, folder):
    found = name_variants.stop_name_near_duplicates_job(spark, data_dir(folder)).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected([r["stop_name"] for r in rows(folder, "stops")])


def test_odd_names(spark):
    # names made up for the test
    names = ["", " ", "a", "b", "ab", "aab", "aaab", "ba", "Café", "Café", "cafe", "CAFÉ  ", " café", "x y", "x\xa0\t y", "xy", "x  z",
             "😀a", "😀b", "😀", "main st 1", "main st 2", "main st 12", "Main St. 1", "aab", None]
    found = name_variants.name_variants(spark.createDataFrame([(n,) for n in names], "stop_name string")).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected(names)
    assert name_variants.name_variants(spark.createDataFrame([], "stop_name string")).count() == 0
