"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from conflux.llm.jaccard_join import one_per_group, similar_groups


def all_pairs(rows):
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(s), find(i)) for i, s in sets.items()}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    words = [f"w{k}" for k in range(400)]
    passage = " ".join(rng.choices(words, k=40))
    out = [None, "", " \n\t ", "one", "One", "two words", "a b c d e", "A B C D E", "a b c d e f"]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(20, 160))
        out.append(" ".join(base))
        out.append(" ".join(base).upper())
        for edits in (1, 2, 4, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edited"
            out.append(" ".join(copy))
        out.append(" ".join(base[:10]) + " " + passage)
    return out


def test_groups_equal_those_of_all_pairs(docs, texts):
    found = similar_groups(docs(texts, n="x", component="y")).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == all_pairs(list(enumerate(texts)))


def test_many_column_and_row_blocks_give_the_same_groups(docs, texts, monkeypatch):
    monkeypatch.setattr("conflux.llm.jaccard_join.BLOCK_CHARS", 5000)
    monkeypatch.setattr("conflux.llm.jaccard_join.BLOCK_ROWS", 2)
    found = similar_groups(docs(texts)).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == all_pairs(list(enumerate(texts)))


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e f g"), (1, "a b c d e f g"), (1, "a b c d e f g"), (2, "other"), (None, "a b c d e f g")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = one_per_group(table, similar_groups(table)).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["1", "2", "None"]


def test_empty_table(docs):
    assert similar_groups(docs([])).collect() == []
