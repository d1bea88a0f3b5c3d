"""Per-text operators against plain Python on odd rows."""

import glob
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from timetabler.llm import fingerprints, language, packing, quality, tokens, training_order

from tests.llm.corpus import documents, odd_documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_measures(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    seen, repeated = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), repeated, len(covered)


def test_measures_and_verdicts(spark):
    extra = [(100, "a b\na b\n \n \nc <b> a b", "en", "a", 0), (101, "x y # é|ü\r\nz", "en", "b", 0)]
    rows = [*odd_documents(), *extra]
    docs = documents(spark, rows).withColumn("quality", F.lit("clash")).withColumn("text_copy", F.col("text"))
    for r in quality.with_quality(docs).collect():
        want = expected_measures(r.text_copy)
        assert tuple(r.quality)[:5] == want
        assert r.quality.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.quality.kept and r.quality.base_failed)
    assert quality.with_quality(documents(spark, [])).count() == 0


def test_bad_host_loses_all_documents(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(h * 100 + i, good if h < 9 or i < 2 else "bad", "en", f"host{h}", 0) for h in range(10) for i in range(40)]
    rows += [(9000, good, "en", None, 0), (9001, "short", "en", "new host", 0), (9002, good, "en", "new host", 0)]
    kept = {r.doc_id for r in quality.good_documents(documents(spark, rows)).collect()}
    assert kept == {*(r[0] for r in rows[:360]), 9000, 9002}


def test_chance_in_small_hosts_does_not_weaken_the_prior(spark):
    # 2,000 hosts of one document, a tenth of them bad, and 50 hosts of 40 with the same rate
    rows = [(f"one{i}", i % 10 == 0) for i in range(2000)] + [(f"many{h}", i % 10 == 0) for h in range(50) for i in range(40)]
    rates = {r.host: r.failure_rate for r in quality.host_rates(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert max(rates.values()) < 0.15 and len(rates) == 2050


def test_symbols_and_repeated_lines_reject_texts_and_hosts(spark):
    # junk made up for the test
    words = [f"w{i}" for i in range(60)]
    lines = [" ".join(words[i:i + 10]) for i in range(0, 60, 10)]
    good, few = " ".join(words), " ".join(words) + " ******"
    junk, cells = "$$$ ".join(words), " | ".join(words)
    menu, footer = "\n".join(f"{line}\nread more" for line in lines), f"read more\n{good}\nread more"
    texts = {1: good, 2: few, 3: few + "*", 4: junk, 5: cells, 6: menu, 7: "\n".join([*lines, lines[0]]), 8: footer}
    rows = [(i, t, "en", None, 0) for i, t in texts.items()]
    rows += [(h * 100 + i, good if h < 9 or i < 2 else junk, "en", f"host{h}", 0) for h in range(1, 10) for i in range(40)]
    found = {r.doc_id: r.quality for r in quality.with_quality(documents(spark, rows)).collect()}
    assert not any(q.base_failed for q in found.values())
    assert {i for i, q in found.items() if q.kept} == {1, 2, 7, 8, *(r[0] for r in rows[8:-40])}


def test_fingerprints_and_edits(spark):
    rows = [r for r in odd_documents()[:-3]]
    found = {r.doc_id: r for r in fingerprints.edit_fingerprints(documents(spark, rows)).collect()}
    texts = {r[0]: r[1] or "" for r in rows}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        following, half = texts[(i + 1) % len(texts)], len(text) // 2
        changed = text[:len(text) - half] + following[:half]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert found[i].edited_fingerprint == fingerprints.fingerprint(changed)
        assert (found[i].near_edited == 1) == (changed == text) and (found[i].near_next == 1) == (following == text)
    assert len({r.fingerprint for r in found.values()}) == len(set(texts.values()))
    assert fingerprints.edit_fingerprints(documents(spark, [])).count() == 0
    assert fingerprints.edit_fingerprints(documents(spark)).count() == len(odd_documents())


def test_differing_branches_lead_to_the_edit():
    rng = random.Random(4)
    sections = [[" ".join(prose(rng, 60, 5000)) for _ in range(3)] for _ in range(3)]
    text = "\n\n".join("\n".join(s) for s in sections)
    a = fingerprints.fingerprint(text)
    changed = text.replace(sections[1][2], sections[1][2][:200] + "!" + sections[1][2][201:])
    found = fingerprints.differences(a, fingerprints.fingerprint(changed))
    assert 1 <= len(found) <= 2 and {f[:2] for f in found} == {(1, 2)} and all(0 < f[2] < 12 for f in found)
    assert fingerprints.differences(a, a) == []
    added = fingerprints.differences(a, fingerprints.fingerprint("a new paragraph\n" + text))
    assert added == [(0, 0, 0)]
    lost = fingerprints.differences(a, fingerprints.fingerprint(text.replace(sections[2][1] + "\n", "")))
    assert lost == [(2, 0, 0)]


def test_insertions_leave_other_parts_alike():
    rng = random.Random(6)
    text = " ".join(prose(rng, 800, 5000))
    own = fingerprints.fingerprint(text)
    for at in (0, 1, 1000, len(text)):
        assert fingerprints.likeness(own, fingerprints.fingerprint(text[:at] + "é" + text[at:])) > 0.93
    assert fingerprints.likeness(own, fingerprints.fingerprint(" ".join(prose(rng, 800, 5000)))) < 0.05


def test_parts_cover_every_text(monkeypatch):
    texts = ["", "\n", "\n\n\n", "a" * 5000, "x\n\n\ny\n", *((r[1] or "") for r in odd_documents())]
    marks = [fingerprints.fingerprint(t) for t in texts]
    assert len(set(marks)) == len(set(texts))
    monkeypatch.setattr(fingerprints, "STEP", 100)
    assert [fingerprints.fingerprint(t) for t in texts] == marks


def test_language_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    found = language.language_job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).where("held_out")
    right = found.join(docs, "doc_id").where("length(text) > 40 and lang_pred != 'und'").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_of_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en", None, 0), (2, "der Hund und die Katze", "de", None, 0), (3, None, "fr", None, 0), (4, "x", None, None, 0)]
    model = language.language_filter(documents(spark, rows))
    texts = [None, "", " 12 \n", "a", "THE DOG", "die Katze"]
    names, scores = model.predict(texts)
    assert names[:3] == ["und"] * 3 and names[3] in ("en", "de") and names[4:] == ["en", "de"]
    assert all(0 <= s <= 1 for s in scores)
    none = language.language_filter(documents(spark, []))
    assert [r.found.lang_pred for r in documents(spark).select(language.predicted(none, "text").alias("found")).collect()] == ["und"] * len(odd_documents())


def test_rare_language_is_learned_beside_a_common_one(spark, monkeypatch):
    monkeypatch.setattr(language, "MOST_LABELLED", 40)
    rows = [(i, f"the cat number {i} and the dog", "en", None, 0) for i in range(4000)] + [(-1, "kissa ja koira istuvat", "fi", None, 0)]
    model = language.language_filter(documents(spark, rows))
    assert model.predict(["koira ja kissa", "the dog"])[0] == ["fi", "en"]


@pytest.fixture(scope="module")
def ids():
    from tokenizers import Tokenizer
    own = Tokenizer.from_file(tokens.tokenizer_file())
    return lambda text: [*own.encode(text or "", add_special_tokens=False).ids, tokens.END_ID]


def test_words_have_the_ids_of_whole_texts(ids):
    texts = [r[1] for r in odd_documents()] + ["It's o'clock<|endoftext|>now İ   x y é 12,5\x1cz ΣΣ end"]
    encode = tokens.word_encoder(tokens.read_tokenizer())
    assert [np.frombuffer(x, "<u2").tolist() for x in encode(texts)] == [ids(t) for t in texts]


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(tokens=64, pieces=3, loss_tokens=40, gap=8)])
def test_packing_keeps_every_token_and_all_limits(spark, ids, limits):
    rows = [(i, *r[1:]) for i, r in enumerate(odd_documents())]
    docs = documents(spark, rows).withColumn("prompt", F.when(F.col("doc_id") % 3 == 0, 20))
    pieces = packing.packed_documents(docs, limits=limits, with_ids=True, prompt_tokens="prompt").orderBy("doc_id", "start").collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, r in enumerate(rows):
        own, want = by_document[i], ids(r[1])
        assert b"".join(p.ids for p in own) == np.array(want, "<u4").tobytes()
        assert [p.start for p in own] == [0, *accumulate(p.length for p in own)][:-1]
        assert all(p.ids_crc32 == zlib.crc32(p.ids) and p.doc_tokens == len(want) for p in own)
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [0, *accumulate(p.length for p in own)][:-1]
        assert sum(p.length for p in own) <= limits.tokens and len(own) <= limits.pieces
        assert sum(p.loss_tokens for p in own) <= limits.loss_tokens
    assert packing.packed_documents(documents(spark, [])).count() == 0


def test_training_order_holds_every_token_once(spark, ids, scratch_dir):
    path, length = f"{scratch_dir}/ordered", 256
    rows = odd_documents()
    training_order.write_training_order(documents(spark, rows).repartition(3), path, length=length, shard_rows=16)
    found = training_order.read_slots(spark, path, 0, length, 16).join(training_order.read_index(spark, path), "slot").orderBy("slot").collect()
    assert [r.slot for r in found] == list(range(len(found))) and len(found) > 32
    assert all(len(r.ids) == 2 * length and (r.shard, r.row) == divmod(r.slot, 16) for r in found)
    tokens_in = Counter(i for r in rows for i in ids(r[1]))
    assert Counter(i for r in found for i in np.frombuffer(r.ids, "<u2")[:r.n_tokens].tolist()) == tokens_in
    assert {d for r in found for d in r.doc_ids} == {r[0] for r in rows}
    assert [r.slot for r in training_order.read_slots(spark, path, 20, length, 16).orderBy("slot").collect()] == list(range(20, len(found)))


def test_a_reader_seeks_to_a_slot_by_position_alone(spark, scratch_dir):
    path, length, shard_rows = f"{scratch_dir}/ordered", 128, 16
    training_order.write_training_order(documents(spark), path, length=length, shard_rows=shard_rows)
    for r in training_order.read_slots(spark, path, 0, length, shard_rows).collect():
        file, = glob.glob(f"{path}/shards/shard={r.slot // shard_rows}/part-*")
        with open(file, "rb") as shard:
            shard.seek(r.slot % shard_rows * training_order.stride(length))
            assert shard.read(2 * length) == r.ids


def test_no_documents_have_no_slots(spark, scratch_dir):
    training_order.write_training_order(documents(spark, []), scratch_dir + "/none")
    assert training_order.read_slots(spark, scratch_dir + "/none").count() == training_order.read_index(spark, scratch_dir + "/none").count() == 0


def test_permutation_is_one_to_one():
    for n in (1, 2, 3, 5, 64, 1000, 4097):
        assert sorted(training_order.permuted(np.arange(n), n, 9).tolist()) == list(range(n))
