"""Removal of repeated passages against a plain count of all 200-byte strings."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from conflux.llm.repeated_bytes import WINDOW, deduplicated


def expected(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + WINDOW] for d in data for i in range(len(d) - WINDOW + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - WINDOW + 1):
            if seen[d[i : i + WINDOW]] > 1:
                gone[i : i + WINDOW] = b"\1" * WINDOW
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), len(d) - len(kept), spans, kept))
    return out


def made_up_texts():
    """Random letters with planted repeats of just under, exactly and well over 200 bytes."""
    draw = random.Random(7)

    def noise(n, letters="abcdefgh é\0"):
        return "".join(draw.choice(letters) for _ in range(n))

    exact, short, long = noise(200, "abcdef"), noise(199, "abcdef"), noise(900)
    texts = [noise(draw.randrange(0, 700)) for _ in range(20)]
    texts += [noise(90) + part + noise(70) for part in (exact, short, long, long[:450], long[300:], exact + long) for _ in range(3)]
    texts += [noise(400)] * 3 + ["a" * 600, "ab" * 101, "ab" * 99, exact + exact, None, "", "x", long[5:230], noise(5000) + long + noise(3000) + long]
    return texts + [common + noise(150) for common in [noise(230)] for _ in range(30)]


@pytest.mark.parametrize("most", [20_000, 3])
def test_removed_bytes_equal_a_plain_count(spark, most):
    texts = made_up_texts()
    ids = [None, 5, 5, *range(3, len(texts))]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts)], "doc_id long, text string, data string, n int")
    got = deduplicated(docs, most).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == Counter((i, *row) for i, row in zip(ids, expected(texts)))


def test_windows_are_found_across_chunks_of_a_very_long_text(spark):
    draw = random.Random(2)
    passage, filler = "".join(draw.choices("klmnop", k=500)), "".join(draw.choices("abcdefghij", k=(1 << 18) - 250))
    docs = spark.createDataFrame([(0, filler + passage + filler[:150]), (1, passage)], "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in deduplicated(docs).collect()}
    assert got == {0: (500, 1, (filler + filler[:150]).encode()), 1: (500, 1, b"")}


def test_no_texts_give_no_rows(spark):
    assert deduplicated(spark.createDataFrame([], "doc_id long, text string")).collect() == []
