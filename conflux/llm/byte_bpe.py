"""Byte-level BPE encoding and decoding in numpy, many strings at a time.

A text is split by a pattern, and each distinct part is encoded once. Parts of similar length
form the rows of a padded matrix of token ids. In each round every row merges its leftmost pair
of lowest rank, found by hashed lookup of all neighbouring pairs, and the matrix is compacted.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from conflux.llm.memo import PartEncoder

#: Splits text into contractions, words, numbers, signs and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for text of ASCII characters only, which the standard library splits much faster.
ASCII_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""

_NONE = np.int32(1 << 30)
_CELLS = 1 << 18

_loaded: dict[tuple[str, str], ByteBPE] = {}


class ByteBPE:
    """An encoder for a file of ranks: one token per line in Base64, a space and its rank."""

    def __init__(self, path: str, pattern: str = PATTERN) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.split = regex.compile(pattern).findall
        self.split_ascii = re.compile(ASCII_PATTERN, re.ASCII).findall if pattern == PATTERN else self.split
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.join = PartEncoder(self._part_ids)
        self.whole = ranks
        pairs = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        left, right, rank = np.array(pairs, np.int64).T
        self._hash_pairs((left << 32) | right, rank)
        # A merge may be done at all its places in a row at once if no pair with the new token ranks lower.
        self.lone = np.zeros(len(self.tokens) + 1, bool)
        self.lone[left[rank < left]] = True
        self.lone[right[rank < right]] = True

    def _hash_pairs(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        """Open addressing: a pair lies at its hashed slot or in one of the next ``probes``."""
        bits = int(len(keys) * 4).bit_length()
        self.shift, self.keys = np.uint64(64 - bits), np.full((1 << bits) + 64, -1, np.int64)
        self.ranks, self.probes = np.full(len(self.keys), _NONE, np.int32), 0
        slots = self._slots(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slots] < 0)
            _, first = np.unique(slots[free], return_index=True)
            won = free[first]
            self.keys[slots[won]], self.ranks[slots[won]] = keys[won], ranks[won]
            keys, ranks, slots = (np.delete(x, won) for x in (keys, ranks, slots))
            slots, self.probes = slots + 1, self.probes + 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def _pair_ranks(self, ids: np.ndarray) -> np.ndarray:
        """Rank of each neighbouring pair in a matrix padded with -1; _NONE where it is no token."""
        keys = (ids[:, :-1].astype(np.int64) << 32) | ids[:, 1:].astype(np.int64)
        flat = keys.ravel()
        out = np.full(len(flat), _NONE, np.int32)
        open_ = np.flatnonzero((ids[:, 1:] >= 0).ravel())
        slots = self._slots(flat[open_])
        for _ in range(self.probes):
            held = self.keys[slots]
            hit = held == flat[open_]
            out[open_[hit]] = self.ranks[slots[hit]]
            more = ~hit & (held >= 0)
            if not more.any():
                break
            open_, slots = open_[more], slots[more] + 1
        return out.reshape(keys.shape)

    def encode_parts(self, parts: list[bytes]) -> list[bytes]:
        """The ids of each part as little-endian unsigned 32-bit integers."""
        out: list[bytes] = [b""] * len(parts)
        sizes = np.array([len(p) for p in parts])
        order = np.argsort(sizes, kind="stable")
        at = 0
        while at < len(order):
            # Rows of one matrix differ little in length and have a bounded number of cells.
            shortest = max(1, sizes[order[at]])
            end = int(np.searchsorted(sizes[order], shortest * 5 // 4 + 1, side="right"))
            rows = order[at : min(end, at + max(1, _CELLS // (shortest * 5 // 4 + 1)))]
            self._merge([parts[i] for i in rows], rows, out)
            at += len(rows)
        return out

    def _merge(self, parts: list[bytes], rows: np.ndarray, out: list[bytes]) -> None:
        lengths = np.array([len(p) for p in parts])
        ids = np.full((len(parts), max(2, int(lengths.max()))), -1, np.int32)
        ids[np.arange(ids.shape[1]) < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(parts), np.uint8)]
        while len(rows):
            ranks = self._pair_ranks(ids)
            lowest = ranks.min(axis=1)
            done = lowest == _NONE
            if done.any():
                final = ids[done]
                keep = final >= 0
                data, ends = final[keep].astype("<u4").tobytes(), (np.cumsum(keep.sum(axis=1)) * 4).tolist()
                for row, start, end in zip(rows[done].tolist(), [0, *ends], ends):
                    out[row] = data[start:end]
                rows, ids, ranks, lowest = rows[~done], ids[~done], ranks[~done], lowest[~done]
                if not len(rows):
                    return
            ids = self._compacted(ids, ranks == lowest[:, None], lowest)

    def _compacted(self, ids: np.ndarray, merge: np.ndarray, lowest: np.ndarray) -> np.ndarray:
        """Merge the marked pairs from the left, without overlaps, and close the gaps."""
        place = np.arange(merge.shape[1])
        first = merge.argmax(axis=1)
        merge &= ~self.lone[lowest][:, None] | (place == first[:, None])
        # Of neighbouring marks, every second one overlaps the pair before it.
        last_gap = np.maximum.accumulate(np.where(merge, -1, place), axis=1)
        merge &= (place - last_gap) % 2 == 1
        row, column = np.nonzero(merge)
        ids[row, column] = lowest[row]
        ids[row, column + 1] = -1
        keep = ids >= 0
        sizes = keep.sum(axis=1)
        out = np.full((len(ids), max(2, int(sizes.max()))), -1, np.int32)
        out[np.arange(out.shape[1]) < sizes[:, None]] = ids[keep]
        return out

    def _part_ids(self, parts: list[str]) -> list[bytes]:
        data = [p.encode("utf-8", "replace") for p in parts]
        merged = self.encode_parts([b"" if d in self.whole else d for d in data])
        return [np.uint32(self.whole[d]).tobytes() if d in self.whole else ids for d, ids in zip(data, merged)]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text; None counts as empty."""
        texts = list(texts)
        groups = ([(self.split_ascii if t.isascii() else self.split)(t) if t else [] for t in texts[low : low + 128]] for low in range(0, len(texts), 128))
        return [ids for group in groups for ids in self.join(group)]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def load(path: str, pattern: str = PATTERN) -> ByteBPE:
    """The encoder of a rank file, read once per process."""
    if (path, pattern) not in _loaded:
        _loaded[path, pattern] = ByteBPE(path, pattern)
    return _loaded[path, pattern]


def encode(text: Column, ranks_path: str, pattern: str = PATTERN) -> Column:
    """Each text's token ids as binary, little-endian unsigned 32-bit; NULL and empty texts have none.

    Special tokens are not recognised: their strings are ordinary text. Spark may copy the call of a
    deterministic function into each expression that uses its result; this one runs once a text.
    """

    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(load(ranks_path, pattern).encode([t if isinstance(t, str) else None for t in texts]), dtype=object)

    return F.pandas_udf(run, "binary").asNondeterministic()(text)


def decode(ids: Column, ranks_path: str) -> Column:
    """The bytes that token ids stand for; NULL gives empty bytes."""

    def run(values: pd.Series) -> pd.Series:
        coder = load(ranks_path)
        return pd.Series([coder.decode(v) if v is not None else b"" for v in values], dtype=object)

    return F.pandas_udf(run, "binary")(ids)
