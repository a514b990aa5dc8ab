"""The filter audit against a plain loop over documents, orders and steps."""

from __future__ import annotations

import re
from itertools import permutations

from conflux.llm import filter_audit

PROSE = " ".join(f"word{i} of" if i % 4 == 0 else f"term{i}" for i in range(60))
# Texts made up for the test, so that each filter removes some and some fail several.
TEXTS = [
    PROSE, PROSE, PROSE + " more", "short", "short", "", None, "SHOUTING WORDS & signs", "same " * 80, PROSE.upper(),
    PROSE + " 100%", "word\x0bother\x85joined " * 30, "\t\n ", "é" * 30_000 + " " + PROSE,
]


def expected(rows, labels):
    rows = [(i, text or "", part or "") for i, text, part in rows]
    rank = {i: i if i is not None else float("inf") for i, _, _ in rows}
    first = {}
    for i, text, _ in rows:
        first[text] = min(first.get(text, float("inf")), rank[i])
    judged = []
    for i, text, part in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": rank[i] > first[text],
        }
        judged.append((part, {f for f, failed in fails.items() if failed}, labels.get(i, (0, 0))))
    out, removals = {}, {}
    for part in {p for p, _, _ in judged}:
        for order in permutations("ABCDE"):
            left, gone = [j for j in judged if j[0] == part], []
            for step, f in enumerate(order, 1):
                removed = [j for j in left if f in j[1]]
                left = [j for j in left if f not in j[1]]
                alone = sum(j[1] == {f} for j in judged if j[0] == part)
                out[part, "".join(order), step] = [
                    len(left), len(removed), sum(f in j[1] for j in gone), alone,
                    sum(j[2][0] == 1 for j in removed), sum(j[2][1] == 1 for j in removed),
                ]
                removals[part, f] = removals.get((part, f), 0) + len(removed)
                gone += removed
    return {k: (*v, removals[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_every_order_and_step_equals_a_plain_loop(spark):
    rows = [(i, text, ("web", "book", None, "")[i % 4]) for i, text in enumerate(TEXTS)]
    rows += [(3, "short", "web"), (0, PROSE, "book"), (None, PROSE, "web"), (None, "only without id", "web")]
    labels = {0: (1, 0), 1: (1, 1), 3: (0, 1), 8: (1, 0), 9: (0, 0), 99: (1, 1)}
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, source string, fails string, n int")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(11, None, None)], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audited(docs, marks).collect()}
    assert got == expected(rows, labels)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audited(docs, labels).collect() == []
