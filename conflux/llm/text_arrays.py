"""Words and word windows of many texts as numpy arrays.

A word is a run of bytes other than the ASCII white space characters (space, tab, line
feed, vertical tab, form feed, carriage return). Words carry a 64-bit hash that is the same
in every process, so windows of words can be compared across tasks without their text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEPARATORS = b" \t\n\x0b\x0c\r"
_IS_SEPARATOR = np.isin(np.arange(256, dtype=np.uint8), np.frombuffer(SEPARATORS, np.uint8))

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SEGMENT = 1 << 19

_BYTE_VALUES = np.random.Generator(np.random.PCG64(20_011)).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n, kept between calls."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, _SEGMENT), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits (the splitmix64 finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of several texts in order: byte bounds in ``data``, text number and hash."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    counts: np.ndarray

    def word(self, i: int) -> bytes:
        return self.data[self.start[i] : self.end[i]]


def slices(texts: Sequence[str | None], max_chars: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together hold about ``max_chars`` characters; one longer text is its own range."""
    first, size = 0, 0
    for i, t in enumerate(texts):
        n = len(t) if t else 0
        if size and size + n > max_chars:
            yield first, i
            first, size = i, 0
        size += n
    if first < len(texts):
        yield first, len(texts)


def text_slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Parts of Arrow batches whose texts (the last column) are moderate in number and size."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            texts = part.column(part.num_columns - 1).to_pylist()
            for low, high in slices(texts):
                yield part.slice(low, high - low), texts[low:high]


def split_words(texts: Sequence[str | None], fold_case: bool = False) -> Words:
    """Words of all texts; None counts as empty. ``fold_case`` makes A-Z hash as a-z."""
    encoded = [t.encode("utf-8", "surrogatepass") if t else b"" for t in texts]
    data = b"\n".join(encoded) + b"\n"
    raw = np.frombuffer(data, np.uint8)
    inside = np.empty(len(raw) + 1, dtype=bool)
    inside[0] = False
    np.logical_not(_IS_SEPARATOR[raw], out=inside[1:])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[0::2], edges[1::2]
    bounds = np.cumsum([len(e) + 1 for e in encoded], dtype=np.int64) if encoded else np.zeros(0, np.int64)
    text = np.searchsorted(bounds, start, side="right").astype(np.int32)
    return Words(data, start, end, text, _hashes(raw, start, end, fold_case), np.bincount(text, minlength=len(texts)))


def _hashes(raw: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool) -> np.ndarray:
    """Polynomial hash of each word, computed from running sums over segments of the bytes."""
    values, out, i = _FOLDED_VALUES if fold_case else _BYTE_VALUES, np.empty(len(start), np.uint64), 0
    while i < len(start):
        low = start[i]
        j = max(i + 1, int(np.searchsorted(start, low + _SEGMENT, side="left")))
        size = int(end[j - 1] - low)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[raw[low : low + size]] * _power_table(_BASE, size)[:size], out=sums[1:])
        a, b = start[i:j] - low, end[i:j] - low
        out[i:j] = (sums[b] - sums[a]) * _power_table(_INVERSE, size)[a]
        i = j
    return mix(out)


def window_hashes(words: Words, size: int, short_whole: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of each window of ``size`` consecutive words within one text.

    With ``short_whole``, a text of fewer (but some) words has one window of all of them.
    """
    h, n = words.hash, len(words.hash)
    weights = _power_table(_BASE, _SEGMENT)[1 : size + 1]
    full = max(0, n - size + 1)
    keep = np.flatnonzero(words.text[:full] == words.text[size - 1 :]) if full else np.zeros(0, np.int64)
    sums = np.zeros(len(keep), np.uint64)
    for k in range(size):
        sums += h[keep + k] * weights[k]
    text, value = words.text[keep], mix(sums)
    if short_whole:
        few = np.flatnonzero((words.counts > 0) & (words.counts < size))
        if len(few):
            first = np.searchsorted(words.text, few)
            whole = np.full(len(few), size, np.uint64) - words.counts[few].astype(np.uint64)
            for k in range(size - 1):
                has = words.counts[few] > k
                whole[has] += h[first[has] + k] * weights[k]
            text, value = np.concatenate([text, few.astype(np.int32)]), np.concatenate([value, mix(whole)])
            order = np.argsort(text, kind="stable")
            text, value = text[order], value[order]
    return text, value
