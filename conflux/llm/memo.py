"""Encodes texts by their parts, working out each distinct part once."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

Part = TypeVar("Part", str, bytes)


class PartEncoder:
    """Joins the codes of parts, where ``encode`` gives the codes of many distinct parts.

    The first ``limit`` parts are remembered, which are mostly the frequent ones; later ones are
    worked out once per call. So memory is bounded and results are the same at any limit.
    """

    def __init__(self, encode: Callable[[list[Part]], list[bytes]], limit: int = 200_000) -> None:
        self.encode, self.limit = encode, limit
        self.known: dict[Part, bytes] = {}

    def __call__(self, texts: list[list[Part]]) -> list[bytes]:
        new = list(set().union(*texts) - self.known.keys())
        self.known.update(zip(new, self.encode(new)))
        out = [b"".join(map(self.known.__getitem__, parts)) for parts in texts]
        if len(self.known) > self.limit:
            for part in new:
                del self.known[part]
        return out
