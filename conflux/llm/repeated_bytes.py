"""Removes passages of at least 200 bytes that also stand elsewhere in a collection of texts.

Every window of 200 bytes has an anchor: the 64 bytes within it whose hash is least. Equal windows
have equal anchors at the same place, so only texts around an anchor that occurs twice or more can
hold repeated windows. Texts are cut at anchors into pieces, each the union of neighbouring windows
with one anchor, and equal pieces are merged.

Pieces are then aligned at their anchors and sorted together, one column of bytes at a time from the
last to the first. Each round puts one more symbol before every suffix, takes the order of the
suffixes over from the round before (the symbols in this order are that column of the pieces'
Burrows-Wheeler transform) and updates how far neighbours in this order agree. Neighbours that agree
on 200 bytes are repeated windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conflux.llm.storage import small_batches, stored
from conflux.llm.text_arrays import mix

WINDOW = 200
_ANCHOR = 64
_SPREAD = WINDOW - _ANCHOR + 1
_COLUMNS = WINDOW + _SPREAD - 1
_NO_BYTE = 256

_BASE = 0xD1342543DE82EF95
_CHUNK = 1 << 18
_POWERS, _INVERSES = (
    np.cumprod(np.r_[np.uint64(1), np.full(_CHUNK + WINDOW, b, np.uint64)], dtype=np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64))
)
_VALUES = np.random.Generator(np.random.PCG64(40_009)).integers(1, 1 << 63, 256, dtype=np.uint64)

_TEXT = "id long, mark long"
_PIECE = "anchor long, content long, place long"


def _window_anchors(hashes: np.ndarray) -> np.ndarray:
    """For each run of ``_SPREAD`` hashes, the place of the least one, the leftmost if there are several."""
    keys = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    rows = np.concatenate([keys, np.full(-len(keys) % _SPREAD, ~np.uint64(0))]).reshape(-1, _SPREAD)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(keys) - _SPREAD + 1
    return (np.minimum(after[:n], before[_SPREAD - 1 : _SPREAD - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def cut_pieces(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text number, anchor hash, content hash, place) of all pieces, which together hold every window once.

    A place packs where the piece starts in its text, the number of its windows less one (8 bits) and
    how far its anchor lies behind its start (8 bits).
    """
    data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])
    found = []
    for low in range(0, len(data) - WINDOW + 1, _CHUNK):
        part = data[low : low + _CHUNK + WINDOW - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUES[part] * _POWERS[: len(part)], out=sums[1:])
        hashes = mix((sums[_ANCHOR:] - sums[:-_ANCHOR]) * _INVERSES[: len(part) - _ANCHOR + 1])
        at = _window_anchors(hashes)
        # No window may reach into the next text.
        edges = ends[(ends > low) & (ends < low + len(part))] - low
        change = np.zeros(len(at) + 1, np.int32)
        np.add.at(change, np.clip(edges - WINDOW + 1, 0, len(at)), 1)
        np.add.at(change, np.minimum(edges, len(at)), -1)
        start = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        if len(start):
            at = at[start]
            first = np.flatnonzero(np.r_[True, (np.diff(at) != 0) | (np.diff(start) != 1)])
            last = start[np.r_[first[1:], len(start)] - 1]
            start, at = start[first], at[first]
            content = mix((sums[last + WINDOW] - sums[start]) * _INVERSES[start])
            text = np.searchsorted(ends, start + low, side="right")
            begin = start + low - (ends[text] - np.array([len(t) for t in texts])[text])
            found.append((text, hashes[at].view(np.int64), content.view(np.int64), (begin << 16) | ((last - start) << 8) | (at - start)))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text, *piece = cut_pieces(batch.column("data").to_pylist())
        owner = [batch.column(c).take(pa.array(text)) for c in ("id", "mark")]
        yield pa.RecordBatch.from_arrays([*owner, *map(pa.array, piece)], ["id", "mark", "anchor", "content", "place"])


def _repeated(pieces: DataFrame) -> DataFrame:
    """The pieces whose anchor occurs more than once."""
    # Stored first: Spark splits a very common key only in joins whose sides are both plain shuffles.
    often = stored(pieces.groupBy("anchor").count().where("count > 1").select("anchor"), "common-anchors")
    return pieces.join(often, "anchor")


def _with_lists(texts: DataFrame, rows: DataFrame, *columns: str) -> DataFrame:
    """``texts`` that own any of ``rows``, with all of these as arrays; the arrays are no longer than the text."""
    lists = rows.groupBy("id", "mark").agg(F.collect_list(F.struct(*columns)).alias("wanted"))
    return texts.join(lists, ["id", "mark"])


def _wanted(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes, dict[str, np.ndarray]]]:
    """(row, text, its list's fields) for each row."""
    lists = batch.column("wanted")
    fields, at = lists.flatten(), 0
    columns = {fields.type.field(i).name: np.asarray(fields.field(i)) for i in range(fields.type.num_fields)}
    for row, (data, size) in enumerate(zip(batch.column("data").to_pylist(), lists.value_lengths().to_pylist())):
        yield row, data, {name: values[at : at + size] for name, values in columns.items()}
        at += size


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces cut into their windows, whose anchor and content are then the hash of all 200 bytes."""
    for batch in batches:
        rows, places, names = [], [], []
        for row, data, wanted in _wanted(batch):
            for place in wanted["place"].tolist():
                start, windows, at = place >> 16, (place >> 8) & 255, place & 255
                for i in range(windows + 1):
                    rows.append(row)
                    places.append((start + i) << 16 | (at - i))
                    names.append(hashlib.blake2b(data[start + i : start + i + WINDOW], digest_size=16).digest())
        owner = [batch.column(c).take(pa.array(rows, pa.int64())) for c in ("id", "mark")]
        hashes = np.frombuffer(b"".join(names), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [*owner, pa.array(hashes[:, 0]), pa.array(hashes[:, 1]), pa.array(places, pa.int64())], ["id", "mark", "anchor", "content", "place"]
        )


def _piece_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts, columns = [], {c: [] for c in ("anchor", "content", "place", "n")}
        for _, data, wanted in _wanted(batch):
            parts += [data[p >> 16 : (p >> 16) + ((p >> 8) & 255) + WINDOW] for p in wanted["place"].tolist()]
            for name, values in columns.items():
                values.append(wanted[name])
        if parts:
            yield pa.RecordBatch.from_arrays([*(pa.array(np.concatenate(v)) for v in columns.values()), pa.array(parts, pa.binary())], [*columns, "data"])


def repeated_windows(pieces: list[bytes], at: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Which windows of aligned ``pieces`` occur twice or more: pieces by places before the anchor.

    ``at`` is how far each piece's anchor lies behind its start, and ``n`` how often the piece occurs.
    """
    sizes, first = np.array([len(p) for p in pieces]), _SPREAD - 1 - at
    column = np.arange(_COLUMNS)
    table = np.full((len(pieces), _COLUMNS), _NO_BYTE, np.uint16)
    table[(column >= first[:, None]) & (column < (first + sizes)[:, None])] = np.frombuffer(b"".join(pieces), np.uint8)
    symbols = np.ascontiguousarray(table.T)
    last = first + sizes - WINDOW
    # order: pieces by their bytes from a column on; differ: where each first differs from the one before it.
    order, differ = np.arange(len(pieces)), np.full(len(pieces) + 1, _COLUMNS)
    out = np.zeros((len(pieces), _SPREAD), bool)
    for c in range(_COLUMNS - 1, -1, -1):
        before = symbols[c][order]
        moved = np.argsort(before, kind="stable")
        between = np.minimum.reduceat(differ, moved + 1)
        order, before = order[moved], before[moved]
        differ[1:-1] = np.where(before[1:] == before[:-1], between[:-1], c)
        differ[0] = c
        if c < _SPREAD:
            group = np.cumsum(differ[:-1] < c + WINDOW) - 1
            often = np.bincount(group, n[order])[group] > 1
            hit = order[often]
            out[hit, c] = (first[hit] <= c) & (c <= last[hit])
    return out


def _sorted_pieces(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads pieces in order of their anchors, sorts those of some anchors at once, and gives their repeated parts."""

    def found(table: pa.Table) -> pa.RecordBatch:
        place = table.column("place").to_numpy()
        at = place & 255
        hits = np.pad(repeated_windows(table.column("data").to_pylist(), at, table.column("n").to_numpy()), ((0, 0), (1, 1)))
        piece, low = np.nonzero(hits[:, 1:] & ~hits[:, :-1])
        high = np.nonzero(hits[:, :-1] & ~hits[:, 1:])[1]
        shift = _SPREAD - 1 - at[piece]
        names = [table.column(c).combine_chunks().take(pa.array(piece)) for c in ("anchor", "content")]
        return pa.RecordBatch.from_arrays([*names, pa.array(low - shift), pa.array(high - 1 - shift + WINDOW)], ["anchor", "content", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            anchors = batch.column("anchor").to_numpy()
            if not len(anchors):
                continue
            held.append(batch)
            if sum(b.num_rows for b in held) > most:
                # The last anchor may go on in the next batch.
                rows = pa.Table.from_batches(held)
                whole = int(np.searchsorted(rows.column("anchor").to_numpy(), anchors[-1]))
                if whole:
                    yield found(rows.slice(0, whole))
                held = rows.slice(whole).combine_chunks().to_batches()
        if held:
            yield found(pa.Table.from_batches(held))

    return run


def repeated_parts(texts: DataFrame, most: int = 20_000) -> DataFrame:
    """(id, mark, low, high): parts of ``texts`` (id, mark, data) whose 200-byte windows all occur elsewhere too.

    An anchor with more than ``most`` different pieces, as at the edges of a very common passage, is
    split into its single windows: equal ones meet again, and no group grows with the collection.
    """
    pieces = stored(_repeated(stored(texts.mapInArrow(_cut, f"{_TEXT}, {_PIECE}"), "pieces")), "repeated-anchors")

    def merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(F.struct("id", "mark", "place")).alias("one"))

    distinct = stored(merged(pieces), "distinct-pieces")
    crowded = distinct.groupBy("anchor").count().where(F.col("count") > most).select("anchor")
    crowded = stored(crowded, "crowded-anchors")
    if not crowded.isEmpty():
        singles = _with_lists(texts, pieces.join(crowded, "anchor"), "place").mapInArrow(_single_windows, f"{_TEXT}, {_PIECE}")
        singles = stored(_repeated(stored(singles, "windows")), "repeated-windows")
        distinct = distinct.join(crowded, "anchor", "left_anti").unionByName(merged(singles))
        pieces = pieces.join(crowded, "anchor", "left_anti").unionByName(singles)
    samples = distinct.select("anchor", "content", "n", "one.*")
    cut = _with_lists(texts, samples, "anchor", "content", "place", "n").mapInArrow(_piece_bytes, f"{_PIECE}, n long, data binary")
    parts = cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sorted_pieces(most), "anchor long, content long, low long, high long")
    start = F.shiftright("place", 16)
    return pieces.join(stored(parts, "repeated-parts"), ["anchor", "content"]).select("id", "mark", (start + F.col("low")).alias("low"), (start + F.col("high")).alias("high"))


def _without(data: bytes, low: np.ndarray, high: np.ndarray) -> tuple[bytes, int]:
    """``data`` without the bytes from each ``low`` to its ``high``, and the number of gaps this makes."""
    order = np.argsort(low, kind="stable")
    low, reach = low[order], np.maximum.accumulate(high[order])
    new = np.flatnonzero(np.r_[True, low[1:] > reach[:-1]])
    starts, ends = low[new].tolist(), reach[np.r_[new[1:], len(reach)] - 1].tolist()
    return b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)])), len(starts)


def _remove(data: Column, parts: Column) -> Column:
    def run(texts: pd.Series, lists: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, lists):
            ends = np.array([(p["low"], p["high"]) for p in own], np.int64) if own is not None and len(own) else None
            out.append((text, 0) if ends is None else _without(text, ends[:, 0], ends[:, 1]))
        return pd.DataFrame(out, columns=["kept", "n_spans"])

    return F.pandas_udf(run, "kept binary, n_spans long")(data, parts)


def deduplicated(docs: DataFrame, most: int = 20_000) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): ``docs`` (doc_id, text) without their repeated passages.

    A byte goes if any string of 200 bytes over it starts at another place of any text too, the same
    text included; so all copies go. ``kept`` is binary, as a cut may lie within a character, and
    ``n_spans`` counts the unbroken removed parts. Texts are judged as they came. NULL counts as
    empty, repeated rows and ids are separate texts, other columns are ignored, and an empty table
    gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    texts = small_batches(docs).select(
        "doc_id", F.coalesce("doc_id", F.xxhash64("text")).cast("long").alias("id"), F.crc32(text).alias("mark"), text.cast("binary").alias("data")
    )
    parts = repeated_parts(texts.where(F.octet_length("data") >= WINDOW).drop("doc_id"), most)
    lists = stored(parts.groupBy("id", "mark").agg(F.collect_list(F.struct("low", "high")).alias("parts")), "parts")
    found = texts.join(lists, ["id", "mark"], "left").select("doc_id", F.octet_length("data").cast("long").alias("n_bytes"), _remove(F.col("data"), F.col("parts")).alias("r"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("r.kept")).alias("n_removed"), "r.n_spans", "r.kept")
