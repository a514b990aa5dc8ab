"""The trie of all conversations: which beginnings they share, how often, and what sharing saves.

A turn becomes a key of 20 bytes: 16 of the hash of its role and text, and its number of words. A
conversation is the row of its turns' keys, so a common beginning is a common prefix of bytes.
Equal conversations are merged first. The rest is dealt in sorted order into shards, each a range
between two conversations that exist, and each packed as a double-array trie. Only nodes on the
edges of a shard can lie in two shards. These are few; their sums are merged over all shards, and
all other nodes are final where they were made.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conflux.llm.double_array import DoubleArray
from conflux.llm.storage import stored

_KEY = 20
_NODE = (
    "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
    "node binary, parent binary, parent_conv_id long"
)
_IDS_A_ROW = 10_000
_NO_IDS = hashlib.sha256(b"").hexdigest()


def turn_keys(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, key): each turn's content as 40 hexadecimal digits, the last eight its number of words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    words = F.lpad(F.hex(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))), 8, "0")
    return conversations.where("conv_id IS NOT NULL").select("conv_id", "turn", F.concat(F.substring(content, 1, 32), words).alias("key"))


def rebuilt(turns: DataFrame, family: int = 20, longest_head: int = 3) -> DataFrame:
    """(conv_id, path): every conversation after taking over the first turns of its family's first one.

    Conversation c takes the first crc32(c) % (longest_head + 1) turns of conversation c - c % family
    in place of as many of its own. One shuffle by family serves both steps.
    """
    first = F.col("conv_id") - F.col("conv_id") % family
    own = (
        turns.withColumn("first", first).repartition("first").groupBy("first", "conv_id")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("turn", "key"))), lambda t: t.key).alias("keys"))
    )
    head = F.max(F.when(F.col("conv_id") == F.col("first"), F.slice("keys", 1, longest_head)))
    taken = (F.crc32(F.col("conv_id").cast("string")) % (longest_head + 1)).cast("int")
    with_head = own.withColumn("head", F.coalesce(head.over(Window.partitionBy("first")), F.array().cast("array<string>")))
    keys = F.concat(F.slice("head", F.lit(1), taken), F.slice("keys", taken + 1, F.size("keys")))
    return with_head.select("conv_id", F.unhex(F.array_join(keys, "")).alias("path"))


def distinct_paths(paths: DataFrame) -> DataFrame:
    """(path, at, n, first, ids): equal conversations merged, at most 10,000 neighbouring ids a row."""
    at = F.col("conv_id") - F.pmod("conv_id", F.lit(_IDS_A_ROW))
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    return paths.groupBy("path", at.alias("at")).agg(F.count("*").alias("n"), F.min("conv_id").alias("first"), ids.alias("ids"))


def shard_starts(paths: DataFrame, rows: int) -> list[bytes]:
    """Conversations that cut the sorted ones into shards of about ``rows``: every eighth of a random choice.

    The driver holds eight conversations a shard, as 20 bytes a turn.
    """
    shards = paths.count() // rows
    if not shards:
        return []
    chosen = paths.select("path").orderBy(F.xxhash64("path")).limit(8 * shards).collect()
    return sorted({bytes(r.path) for r in chosen})[7::8]


@dataclass
class _Shard:
    """Distinct conversations in sorted order, with the sums of their equal copies."""

    paths: list[bytes] = field(default_factory=list)
    n: list[int] = field(default_factory=list)
    first: list[int] = field(default_factory=list)
    ends: list = field(default_factory=list)

    def add(self, path: bytes, n: int, first: int, ids: str) -> None:
        if self.paths and self.paths[-1] == path:
            self.n[-1] += n
            self.first[-1] = min(self.first[-1], first)
            self.ends[-1].update(b"," + ids.encode())
        else:
            self.paths.append(path)
            self.n.append(n)
            self.first.append(first)
            self.ends.append(hashlib.sha256(ids.encode()))


def _common_turns(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b)) // _KEY * _KEY
    differ = np.frombuffer(a[:size], np.uint8) != np.frombuffer(b[:size], np.uint8)
    return int(differ.argmax()) // _KEY if differ.any() else size // _KEY


def _prefix_names(path: bytes) -> list[bytes]:
    """A hash for each prefix of whole turns, the empty one first."""
    running, names = hashlib.sha256(), []
    names.append(running.digest()[:16])
    for at in range(0, len(path), _KEY):
        running.update(path[at : at + _KEY])
        names.append(running.digest()[:16])
    return names


def shard_nodes(shard: _Shard, following: bytes | None) -> pa.RecordBatch:
    """The nodes of one shard; ``following`` is the conversation after its last one, if there is any.

    A node that goes on in the next shard is counted there, as a child, as a leaf and as a distinct
    turn, so that sums over shards are right. Nodes on either edge carry their names for that.
    """
    n, first, ends = np.array(shard.n, np.int64), np.array(shard.first, np.int64), shard.ends
    sizes = np.array([len(p) // _KEY for p in shard.paths])
    starts = np.cumsum(sizes) - sizes
    deepest = int(sizes.max())
    # Turns in order of depth get their numbers as they first appear, so siblings' are close together.
    levels = [np.flatnonzero(sizes > depth) for depth in range(deepest)]
    turns = np.frombuffer(b"".join(shard.paths), np.dtype((np.void, _KEY)))
    ordered = turns[np.concatenate([starts[rows] + depth for depth, rows in enumerate(levels)])] if levels else turns
    keys = pa.FixedSizeBinaryArray.from_buffers(pa.binary(_KEY), len(ordered), [None, pa.py_buffer(ordered.tobytes())])
    coded = keys.dictionary_encode()
    codes = np.asarray(coded.indices, np.int64)
    words = np.frombuffer(b"".join(coded.dictionary.to_pylist()), np.uint8).reshape(-1, _KEY)[:, 16:].copy().view(">u4").ravel().astype(np.int64)

    trie, state, at = DoubleArray(), np.zeros(len(n), np.int64), 0
    for rows in levels:
        code, at = codes[at : at + len(rows)], at + len(rows)
        new = np.r_[True, (state[rows][1:] != state[rows][:-1]) | (code[1:] != code[:-1])]
        trie.add_children(state[rows][new], code[new])
        state[rows] = trie.step(state[rows], code)

    # Traverse the packed trie: each conversation passes its nodes from the root down.
    size = len(trie.check)
    convs, least, depth_of = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max), np.full(size, -1)
    last_words, ending, owned = np.zeros(size, np.int64), np.full(size, -1), np.ones(size, bool)
    left_edge, right_edge, state, at = [], [], np.zeros(len(n), np.int64), 0
    shared_depth = -1 if following is None else _common_turns(shard.paths[-1], following)
    for depth in range(deepest + 1):
        rows = np.arange(len(n)) if depth == 0 else levels[depth - 1]
        if depth:
            code, at = codes[at : at + len(rows)], at + len(rows)
            state[rows] = trie.step(state[rows], code)
            last_words[state[rows]] = words[code]
        np.add.at(convs, state[rows], n[rows])
        np.minimum.at(least, state[rows], first[rows])
        depth_of[state[rows]] = depth
        done = rows[sizes[rows] == depth]
        ending[state[done]] = done
        if rows[0] == 0:
            left_edge.append(state[0])
        if depth <= shared_depth:
            right_edge.append(state[-1])
    owned[right_edge] = False

    nodes = np.flatnonzero(depth_of >= 0)
    nodes = nodes[np.argsort(depth_of[nodes], kind="stable")]
    children, below = np.zeros(size, np.int64), np.zeros(size, np.int64)
    np.add.at(below, trie.check[nodes[1:]], 1)
    np.add.at(children, trie.check[nodes[1:]], owned[nodes[1:]].astype(np.int64))
    leaves = ((below == 0) & owned).astype(np.int64)
    saved = (convs - owned) * last_words
    bounds = np.searchsorted(depth_of[nodes], np.arange(deepest + 2))
    for depth in range(deepest, 0, -1):
        level = nodes[bounds[depth] : bounds[depth + 1]]
        np.add.at(leaves, trie.check[level], leaves[level])
        np.add.at(saved, trie.check[level], saved[level])

    names: dict[int, bytes] = dict(zip(left_edge, _prefix_names(shard.paths[0])))
    names.update(zip(right_edge, _prefix_names(shard.paths[-1])))
    parents = trie.check[nodes]
    parent_names = [names.get(p) for p in parents.tolist()]
    parent_names[0] = None
    return pa.RecordBatch.from_arrays([
        pa.array(least[nodes]), pa.array(depth_of[nodes].astype(np.int64)), pa.array(convs[nodes]), pa.array(children[nodes]),
        pa.array(leaves[nodes]), pa.array(saved[nodes]),
        pa.array([ends[e].hexdigest() if e >= 0 else None for e in ending[nodes].tolist()], pa.string()),
        pa.array([names.get(v) for v in nodes.tolist()], pa.binary()), pa.array(parent_names, pa.binary()),
        pa.array(least[parents], mask=np.array([p is not None for p in parent_names]) | (depth_of[nodes] == 0)),
    ], ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "node", "parent", "parent_conv_id"])


def _nodes_of(starts: list[bytes], turns_at_once: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads sorted conversations and gives the nodes of each shard, cut further where one has very many turns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number, turns = _Shard(), None, 0
        for batch in batches:
            for path, n, first, ids, own in zip(*(batch.column(c).to_pylist() for c in ("path", "n", "first", "ids", "shard"))):
                new = bool(shard.paths) and path != shard.paths[-1]
                if new and (own != number or turns > turns_at_once):
                    yield shard_nodes(shard, path if own == number else starts[number])
                    shard, turns = _Shard(), 0
                shard.add(path, n, first, ids)
                number, turns = own, turns + len(path) // _KEY + 1
        if shard.paths:
            yield shard_nodes(shard, starts[number] if number < len(starts) else None)

    return run


def _shard_of(path: Column, starts: list[bytes]) -> Column:
    def run(paths: pd.Series) -> pd.Series:
        return paths.map(lambda p: bisect_right(starts, p)).astype("int32")

    return F.pandas_udf(run, "int")(path) if starts else F.lit(0)


def prefix_nodes(conversations: DataFrame, shard_rows: int = 100_000, turns_at_once: int = 1_000_000) -> DataFrame:
    """One row for each distinct beginning of the rebuilt ``conversations`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, NULL first, and equal ones by a hash of their content; a NULL role
    or text counts as empty, and rows without ``conv_id`` are left out. A node has the smallest
    ``conv_id`` that begins with it, its ``depth`` in turns, its parent's ``conv_id``, the numbers of
    conversations, children and leaves below, the words saved by keeping each shared turn once, and
    the SHA-256 of the ids that end there. The root has depth 0. An empty table gives no rows.

    Sizes of shards change no result. One conversation's keys must fit a task, at 20 bytes a turn.
    """
    paths = stored(distinct_paths(rebuilt(turn_keys(conversations))), "conversations")
    starts = shard_starts(paths, shard_rows)
    dealt = paths.withColumn("shard", _shard_of(F.col("path"), starts)).repartition(len(starts) + 1, "shard")
    nodes = stored(dealt.sortWithinPartitions("path", "at").mapInArrow(_nodes_of(starts, turns_at_once), _NODE), "nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    edges = stored(
        nodes.where("node IS NOT NULL").groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums, F.max("ends_sha256").alias("ends_sha256"),
            F.max("parent").alias("parent"), F.lit(None).cast("long").alias("parent_conv_id"),
        ), "edges",
    )
    inner = nodes.where("node IS NULL")
    below_edge = edges.where("parent IS NOT NULL").unionByName(inner.where("parent IS NOT NULL")).drop("parent_conv_id")
    named = below_edge.join(edges.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    every = inner.where("parent IS NULL").unionByName(edges.where("parent IS NULL")).unionByName(named)
    return every.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(_NO_IDS)).alias("ends_sha256")
    )
