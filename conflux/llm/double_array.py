"""A trie in two arrays: children of node ``s`` by code ``c`` lie at ``base[s] + c``, where ``check`` names ``s``."""

from __future__ import annotations

import numpy as np

_FREE = -1
_TRIED = 4096


class DoubleArray:
    """Packs the levels of a trie one after the other; node 0 is the root and codes start at 0."""

    def __init__(self) -> None:
        self.base = np.zeros(1, np.int64)
        self.check = np.zeros(1, np.int64)
        self.first_free = 1

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The children of ``states`` by ``codes``; all must exist."""
        return self.base[states] + codes

    def add_children(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Add distinct (parent, code) pairs, grouped by parent; each parent gets all its children at once."""
        starts = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]])
        sizes = np.diff(np.r_[starts, len(parents)])
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            own = np.sort(codes[start : start + size])
            base = self._fit(own)
            self._place(np.full(size, parents[start]), own, base)
        single = starts[sizes == 1]
        self._place(parents[single], codes[single], self._free_slots(len(single)) - codes[single])

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, _FREE, np.int64)])

    def _free_slots(self, n: int) -> np.ndarray:
        """The first ``n`` free slots."""
        self._grow(self.first_free + 1)
        free = self.first_free + np.flatnonzero(self.check[self.first_free :] == _FREE)
        if len(free) < n:
            end = len(self.check)
            free = np.concatenate([free, np.arange(end, end + n - len(free))])
        return free[:n]

    def _fit(self, codes: np.ndarray) -> int:
        """A base at which the slots of all ``codes`` (ascending) are free."""
        span, at = int(codes[-1] - codes[0]), self.first_free
        while True:
            self._grow(at + _TRIED + span + 1)
            slots = at + np.flatnonzero(self.check[at : at + _TRIED] == _FREE)
            for code in codes[1:]:
                slots = slots[self.check[slots + (code - codes[0])] == _FREE]
            if len(slots):
                return int(slots[0] - codes[0])
            at += _TRIED

    def _place(self, parents: np.ndarray, codes: np.ndarray, base: np.ndarray | int) -> None:
        if not len(parents):
            return
        slots = base + codes
        self._grow(int(slots.max()) + 1)
        self.base[parents] = base
        self.check[slots] = parents
        while self.first_free < len(self.check) and self.check[self.first_free] != _FREE:
            taken = self.check[self.first_free : self.first_free + _TRIED] != _FREE
            self.first_free += len(taken) if taken.all() else int(taken.argmin())
