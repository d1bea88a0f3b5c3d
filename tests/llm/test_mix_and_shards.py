"""Source mixing and sharding on odd rows and known shares."""

import re
from collections import Counter

from pyspark.sql import functions as F

from timetabler.llm.mixing import cycled_weights, mixed, mixed_documents
from timetabler.llm.quality import good_documents, with_quality
from timetabler.llm.sharding import sharded

from tests.llm.corpus import documents, odd_documents


def filled(sizes, weights, most):
    """Targets by repeated sharing among the sources that are not full."""
    budget, full = sum(sizes.values()), {}
    while True:
        rest = {s: w for s, w in weights.items() if s not in full}
        level = (budget - sum(full.values())) / sum(rest.values()) if rest else 0
        over = {s: most * sizes[s] for s, w in rest.items() if w * level > most * sizes[s]}
        if not over:
            return full | {s: w * level for s, w in rest.items()}
        full |= over


def test_targets_and_copies(spark):
    rows = [*odd_documents(), *((1000 + i, "word " * (i % 40), "en", f"s{i % 7}" if i % 9 else "tiny", 0) for i in range(900))]
    docs = documents(spark, rows).withColumn("mix", F.lit(1))
    found = mixed(docs, cycled_weights(docs)).collect()
    assert len(found) == len(rows)
    sizes, taken = Counter(), Counter()
    for r in found:
        assert r.mix.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and 0 <= r.mix.copies <= 3
        sizes[r.source] += r.mix.size
        taken[r.source] += r.mix.size * r.mix.copies
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = filled(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 3)
    for r in found:
        assert abs(r.mix.target - want[r.source]) < 1e-6 * max(1, want[r.source]) and r.mix.source_size == sizes[r.source]
    assert all(abs(taken[s] - want[s]) < 40 for s in sizes if s and s[0] == "s")
    assert sorted(mixed(docs, cycled_weights(docs)).collect(), key=repr) == sorted(found, key=repr)
    assert mixed_documents(docs).count() == sum(r.mix.copies for r in found)
    empty = documents(spark, [])
    assert mixed(empty, cycled_weights(empty)).count() == 0


def shards(rows, n):
    return {r.doc_id: r.place.shard for r in sharded(rows, "doc_id", n).collect()}


def test_shards_are_even_and_move_little(spark):
    rows = spark.range(9001).withColumnRenamed("id", "doc_id")
    eight, nine = shards(rows, 8), shards(rows, 9)
    assert max(Counter(eight.values()).values()) - min(Counter(eight.values()).values()) <= 1
    assert sum(eight[i] != nine[i] for i in eight) < 0.35 * len(eight)
    assert shards(rows.repartition(5), 8) == eight


def test_columns_named_like_helpers_come_back(spark):
    names = ["_s", "_plan", "_mix", "_host", "_rate", "_quality", "_hash", "_point", "_rank", "_own", "_spans", "_row"]
    docs = documents(spark, odd_documents()[:12]).select("*", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names])
    good = "doc_id is not null and source is not null"
    for result in (mixed(docs, cycled_weights(docs)), mixed_documents(docs), sharded(docs, "doc_id", 3), with_quality(docs), good_documents(docs)):
        assert [c for c in result.columns if c not in ("mix", "place", "quality")] == docs.columns
        assert all(r[n] == f"{n}{r.doc_id}" for r in result.where(good).collect() for n in names)


def test_slots_have_no_gaps_with_odd_rows(spark):
    found = sharded(documents(spark).withColumn("place", F.lit("clash")), "doc_id", 4).collect()
    assert len(found) == len(odd_documents())
    for shard in range(4):
        slots = sorted(r.place.slot for r in found if r.place.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharded(documents(spark, []), "doc_id", 4).count() == 0
