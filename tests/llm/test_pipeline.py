"""All stages from documents to packed sequences, on odd rows."""

import random

from corpus_pipeline import run

from tests.llm.corpus import SCHEMA, odd_documents, prose


def test_documents_become_sequences(spark, scratch_dir):
    rng = random.Random(3)
    good = [" ".join(prose(rng, 90, 5000)) for _ in range(6)]
    rows = [*odd_documents(), *((100 + i, t, "en", "a", len(t)) for i, t in enumerate([*good, good[0], good[1] + " end"]))]
    for name, own in (("odd", rows), ("empty", [])):
        spark.createDataFrame(own, SCHEMA).withColumnRenamed("n_chars", "_mix").write.parquet(f"{scratch_dir}/{name}/documents.parquet")
    packed = {r.doc_id for r in run(spark, f"{scratch_dir}/odd").select("doc_id").distinct().collect()}
    assert packed <= {r[0] for r in rows} and len(packed & set(range(100, 106))) >= 4
    assert not packed & {0, 1, 2, 3, 4, 5, 106, 107}  # without enough words, or copies
    assert run(spark, f"{scratch_dir}/empty").count() == 0
