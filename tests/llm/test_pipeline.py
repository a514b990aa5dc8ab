"""The corpus pipeline keeps clean documents, one of each group, without their secrets."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect(spark, scratch, tokenizers):
    rng = random.Random(1)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(900)]
    clean = [" ".join(rng.choices(words, k=200)) for _ in range(6)]
    # The credential is made up for the test.
    texts = [*clean, clean[0] + " end", clean[1].upper(), "too short", None, "again and again " * 80, clean[5][:600] + ' password = "made-up-1234" ' + clean[4][:600]]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.schema == spark.read.parquet(f"{scratch}/documents.parquet").schema
    kept = {r.doc_id: r for r in docs.collect()}
    assert sorted(kept) == [0, 1, 2, 3, 4, 5, 11]
    assert kept[2].text == clean[2] and "made-up" not in kept[11].text and kept[11].n_chars == len(kept[11].text)
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in pieces} == set(kept)
