"""The trie of conversations against a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from conflux.llm import conversation_trie
from conflux.llm.double_array import DoubleArray

SCHEMA = "conv_id long, turn long, role string, text string, node string, parent int"


def expected(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((-1 if turn is None else turn, role or "", text or ""))
    own = {c: [t[1:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in own:
        h = zlib.crc32(str(c).encode()) % 4
        path = tuple(own.get(c - c % 20, [])[:h] + own[c][h:])
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    below = {}
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves = sum(below[c][0] for c in children[path]) or 1
        below[path] = leaves, (len(members[path]) - 1) * words + sum(below[c][1] for c in children[path])
    return sorted(
        (
            min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), *below[p],
            hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest(),
        )
        for p, m in members.items()
    )


def made_up_conversations():
    """Turns invented for the test, with shared beginnings, copies, gaps, NULLs and one long conversation."""
    draw = random.Random(3)
    rows = []
    for conv in [*range(0, 130), 20_005, 20_006, 31_000]:
        if conv == 40:
            continue
        for turn in range(draw.choice([1, 2, 4, 5])):
            text = draw.choice(["hello there", "hello  there you", "", None, "tell\tme more\x0b now", "no"])
            rows.append((conv, turn if turn else None, draw.choice(["user", "user", None]), text))
    rows += [(conv, turn, "user", f"same {turn}") for conv in (3, 7, 20_003, 31_005, 31_006) for turn in range(10, 14)]
    rows += [(200, turn, "user", "word " * (turn % 3)) for turn in range(400)]
    return rows + [(None, 0, "user", "nobody's")]


@pytest.mark.parametrize("shard_rows, turns", [(100_000, 1_000_000), (9, 1_000_000), (30, 12), (100_000, 1)])
def test_nodes_equal_a_dictionary_of_prefixes(spark, shard_rows, turns):
    rows = made_up_conversations()
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    nodes = conversation_trie.prefix_nodes(table, shard_rows, turns).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in nodes) == expected(rows)


def test_no_conversations_give_no_nodes(spark):
    assert conversation_trie.prefix_nodes(spark.createDataFrame([], SCHEMA)).collect() == []


def test_double_array_finds_every_child():
    draw = np.random.default_rng(1)
    trie, parents = DoubleArray(), np.array([0])
    for _ in range(4):
        pairs = np.unique(np.stack([draw.choice(parents, 3000), draw.integers(0, 900, 3000)], axis=1), axis=0)
        trie.add_children(pairs[:, 0], pairs[:, 1])
        slots = trie.step(pairs[:, 0], pairs[:, 1])
        assert len(set(slots.tolist())) == len(pairs)
        assert (trie.check[slots] == pairs[:, 0]).all()
        parents = slots
