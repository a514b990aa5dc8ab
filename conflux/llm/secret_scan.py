"""Finds credentials in text: known formats, and random-looking strings by their entropy.

Random keys spread evenly over their alphabet. A window slides over each candidate string and
its Shannon entropy is kept up to date from character counts; strings with a window near the
entropy that random text of that alphabet would have are reported. Credentials of known formats
and harmless parts (identifiers, dates, sequences of the alphabet) are cut out first, so that a key
joined to one of them is still found. What is left is passed over if it is plain words, an
identifier or a path, part by part.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind: string, start: int, end: int>>"
KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ASSIGN_HINT = re.compile(r"passw|secret|token|api_?key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_JOINTS = "-_/="
#: Words, acronyms and numbers that make up an identifier such as getElementById2.
_PIECE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_SIZE = re.compile(r"[0-9]+x[0-9]+")


@dataclass(frozen=True)
class EntropyRules:
    """Window length and entropy limits in bits per character, by character class.

    A window's class is the smallest that holds it: ``hex`` (0-9 and one case of a-f), ``upper``
    or ``lower`` (one case of letters with digits), or ``mixed`` (both cases with digits, and the
    signs of Base64). Windows without both letters and digits have no class and never count.
    ``allowed`` has patterns of whole strings, ``allowed_parts`` of parts that are cut out of them.
    Names and paths are made of words and numbers of at least ``word_length`` characters on average.
    """

    window: int = 20
    limits: dict[str, float] = field(default_factory=lambda: {"hex": 3.0, "lower": 3.6, "upper": 3.6, "mixed": 3.8})
    word_length: float = 3.5
    allowed: tuple[str, ...] = (
        r"[A-Za-z]+([-_/][A-Za-z]+)*([-_/]?[0-9]{1,4})?",  # words, slugs and paths, perhaps numbered
    )
    allowed_parts: tuple[str, ...] = (
        r"(?<![0-9A-Za-z])[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}(?![0-9A-Za-z])",  # UUID
        r"(?<![0-9A-Za-z])[0-9]{4}-[0-9]{2}-[0-9]{2}([T_-]?[0-9]{2}([-_]?[0-9]{2}){1,2}Z?(?![0-9A-Za-z]))?",  # dates, perhaps with a time
        r"0123456789|abcdefghijk?l?m?n?o?p?q?r?s?t?u?v?w?x?y?z?|ABCDEFGHIJK?L?M?N?O?P?Q?R?S?T?U?V?W?X?Y?Z?",  # counters and alphabets
    )


def secrets(text: Column, rules: EntropyRules = EntropyRules()) -> Column:
    """The spans of all secrets in each text, by start, then kind; offsets in code points, end exclusive.

    Kinds: ``assign`` (a named credential with a value of 8 or more characters), ``access`` (an
    access key id), ``hex`` (32 or more hexadecimal digits), ``entropy`` (a random-looking string
    that no other kind overlaps). NULL and empty texts have none.
    """

    def scan(texts: pd.Series) -> pd.Series:
        allowed = _patterns(rules)
        return pd.Series([_spans(t, rules, allowed) if isinstance(t, str) else [] for t in texts])

    return F.pandas_udf(scan, SPANS)(text)


def redact(text: Column, rules: EntropyRules = EntropyRules(), marker: str = "[secret]") -> Column:
    """Each text with its secrets replaced by ``marker``; of a named credential, the name goes too. NULL stays NULL."""

    def clean(texts: pd.Series) -> pd.Series:
        allowed = _patterns(rules)
        return pd.Series([_without(t, _spans(t, rules, allowed), marker) if isinstance(t, str) else None for t in texts], dtype=object)

    return F.pandas_udf(clean, "string")(text)


def _patterns(rules: EntropyRules) -> tuple[re.Pattern, re.Pattern]:
    """Patterns of allowed strings and of allowed parts; an empty list allows nothing."""
    return re.compile("|".join(rules.allowed) or r"(?!)"), re.compile("|".join(rules.allowed_parts) or r"(?!)")


def _without(text: str, spans: list[dict], marker: str) -> str:
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at : span["start"]], marker]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


def _spans(text: str, rules: EntropyRules, allowed: tuple[re.Pattern, re.Pattern]) -> list[dict]:
    found = [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if _ASSIGN_HINT.search(text.lower()):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found.sort()
    (whole, parts), k, random = allowed, 0, []
    for m in _CANDIDATE.finditer(text):
        start, end = m.span()
        while k < len(found) and found[k][2] <= start:
            k += 1
        cuts = [(start + p.start(), start + p.end()) for p in parts.finditer(m[0])]
        at = k
        while at < len(found) and found[at][0] < end:
            cuts.append((found[at][0], found[at][2]))
            at += 1
        for low, high in _between(start, end, cuts):
            # The sign that joins a stretch to what was cut out is part of neither.
            low += low > start and text[low] in _JOINTS
            high -= high < end and text[high - 1] in _JOINTS
            if high - low >= rules.window and not whole.fullmatch(text, low, high) and not _is_name(text[low:high], rules.word_length):
                random += [(low + a, 3, low + b) for a, b in _random_stretches(text[low:high], rules)]
    return [{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in sorted(found + random)]


def _is_name(candidate: str, word_length: float) -> bool:
    """Whether every part of a string is words with at most one number, or a size such as 1024x768.

    Random text changes between capitals, small letters and digits every two characters or so. In a
    long part without capitals in between, a number hardly ever belongs to a name.
    """
    parts = [p for p in re.split(r"[-_/=+]+", candidate) if p]
    pieces = [[p] if _SIZE.fullmatch(p) else _PIECE.findall(p) for p in parts]
    for part, words in zip(parts, pieces):
        numbers = sum(w[0].isdigit() for w in words)
        if numbers > 1 or numbers and 1 < len(words) < 4 and len(part) > 15:
            return False
    return sum(map(len, parts)) >= word_length * sum(map(len, pieces))


def _between(start: int, end: int, cuts: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The stretches from ``start`` to ``end`` that no cut covers."""
    out = []
    for low, high in sorted(cuts):
        if low > start:
            out.append((start, low))
        start = max(start, high)
    return [*out, (start, end)] if start < end else out


def _classes(chars: dict[str, int]) -> str | None:
    present = "".join(c for c, n in chars.items() if n)
    if not any(c.isdigit() for c in present) or not any(c.isalpha() for c in present):
        return None
    if re.fullmatch("[0-9a-f]+|[0-9A-F]+", present):
        return "hex"
    if present.isalnum() and present in (present.lower(), present.upper()):
        return "lower" if present == present.lower() else "upper"
    return "mixed"


def _random_stretches(candidate: str, rules: EntropyRules) -> list[tuple[int, int]]:
    """Joined windows of the candidate whose entropy reaches the limit of their class.

    The entropy of a window of w characters is log2(w) - sum(n * log2(n)) / w over its character
    counts n, so moving the window by one changes two terms.
    """
    width, counts = rules.window, {}
    weigh = [0.0] + [n * math.log2(n) for n in range(1, width + 2)]
    total, out = 0.0, []
    lowest = min(rules.limits.values())
    for i, c in enumerate(candidate):
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += weigh[n + 1] - weigh[n]
        if i >= width:
            old = candidate[i - width]
            n = counts[old]
            counts[old] = n - 1
            total += weigh[n - 1] - weigh[n]
        if i >= width - 1:
            entropy = math.log2(width) - total / width
            if entropy >= lowest and (kind := _classes(counts)) and entropy >= rules.limits[kind]:
                start = i - width + 1
                if out and start <= out[-1][1]:
                    out[-1] = (out[-1][0], i + 1)
                else:
                    out.append((start, i + 1))
    return out
