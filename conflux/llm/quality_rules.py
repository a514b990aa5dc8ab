"""Quality rules for text: counts of words and repeats, and bands of compression ratios.

Ordinary prose compresses within a narrow band that widens slowly with length. Text far
above the band repeats itself (templates, loops, copied lines); text below it is noise, such
as encoded data. The ratio is taken over the whole document, which sees repeats any distance
apart, and over fixed chunks, which find a bad stretch that a long document would hide.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from conflux.llm.text_arrays import SEPARATORS, slices, split_words, window_hashes

SYMBOLS = "#*$%&|<>"
SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, ratio double, n_chunks long, n_bad_chunks long, kept boolean"
)


@dataclass(frozen=True)
class CompressionBands:
    """Accepted ratios of size to compressed size, by UTF-8 size of the document.

    ``bands`` holds (size from, lowest ratio, highest ratio). ``chunk_band`` holds the limits
    for each full chunk of ``chunk_bytes``, the last of which ends where the text ends and may
    overlap the one before; a document fails when more than ``bad_chunk_share`` of its chunks lie
    outside.
    """

    bands: tuple[tuple[int, float, float], ...] = (
        (0, 0.9, 2.6),
        (512, 1.15, 3.0),
        (1 << 10, 1.3, 3.4),
        (4 << 10, 1.45, 4.0),
        (16 << 10, 1.5, 5.0),
        (128 << 10, 1.5, 6.5),
    )
    chunk_bytes: int = 4096
    chunk_band: tuple[float, float] = (1.35, 4.0)
    bad_chunk_share: float = 0.2
    level: int = 3

    def judge(self, data: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, int, int, bool]:
        """(ratio, full chunks, chunks outside their band, accepted)."""
        ratio = len(data) / len(compressor.compress(data)) if data else 0.0
        _, low, high = self.bands[bisect_right(self.bands, len(data), key=lambda band: band[0]) - 1]
        view, size = memoryview(data), self.chunk_bytes
        starts = [*range(0, len(data) - size + 1, size)]
        if starts and len(data) % size:
            starts.append(len(data) - size)
        chunks = [size / len(compressor.compress(view[at : at + size])) for at in starts]
        bad = sum(not self.chunk_band[0] <= r <= self.chunk_band[1] for r in chunks)
        return ratio, len(chunks), bad, low <= ratio <= high and bad <= self.bad_chunk_share * len(chunks)


def quality(text: Column, rules: CompressionBands = CompressionBands()) -> Column:
    """A struct of the counts, the ratios and the verdict ``kept`` for each text.

    ``base_failed`` marks texts of fewer than 50 words, and those where over half of the words
    lie in three-word sequences that the text repeats. Such texts are rejected whatever their
    ratios. NULL counts as an empty text: all counts are 0 and it is rejected.
    """

    def measure(texts: pd.Series) -> pd.DataFrame:
        compressor = zstandard.ZstdCompressor(level=rules.level, write_content_size=False, write_checksum=False)
        values, rows = [t if isinstance(t, str) else "" for t in texts], []
        for low, high in slices(values):
            part = values[low:high]
            for t, n, repeated in zip(part, *_word_counts(part)):
                failed = n < 50 or 100 * repeated > 50 * n
                chars = len(t) - sum(t.count(chr(c)) for c in SEPARATORS)
                ratio, chunks, bad, fits = rules.judge(t.encode("utf-8", "surrogatepass"), compressor)
                rows.append((n, chars, sum(map(t.count, SYMBOLS)), _repeated_lines(t), repeated, failed, ratio, chunks, bad, fits and not failed))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])

    return F.pandas_udf(measure, SCHEMA)(text)


def _word_counts(texts: list[str]) -> tuple[list[int], list[int]]:
    """Words of each text, and those in three-word windows that occur twice or more in it."""
    words = split_words(texts)
    text, window = window_hashes(words, 3)
    order = np.lexsort((window, text))
    same = (text[order][1:] == text[order][:-1]) & (window[order][1:] == window[order][:-1])
    again = np.zeros(len(text), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    # Windows come in word order, so each text's k-th window starts at its k-th word.
    firsts = np.cumsum(words.counts) - words.counts
    windows = np.maximum(words.counts - 2, 0)
    start = np.arange(len(text)) + np.repeat(firsts - (np.cumsum(windows) - windows), windows)
    covered = np.zeros(len(words.start), bool)
    for k in range(3):
        covered[start[again] + k] = True
    return words.counts.tolist(), np.bincount(words.text[covered], minlength=len(texts)).tolist()


def _repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    white = SEPARATORS.decode()
    lines = [line for line in text.split("\n") if line.strip(white)]
    return len(lines) - len(set(lines))
