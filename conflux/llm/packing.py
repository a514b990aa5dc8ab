"""Packs tokenised documents into training sequences of one length with hardly any padding.

Each document's tokens are cut into full windows and one remainder. Remainders are combined by
minimum bin slack: for each window, a subset-sum table over the lengths that are left finds the
set of lengths that comes closest to filling it. The table is a bitset, one bit per reachable
sum, and the set is read back from its earlier states. Only the number of pieces of each length
matters, so the plan is small and takes the same time for any number of documents; a found set
is used as often as the remaining pieces allow.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import cache
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conflux.llm.memo import PartEncoder
from conflux.llm.storage import stored

if TYPE_CHECKING:
    from tokenizers import Encoding

CAPACITY = 4096
#: Signs that may follow a word; the tokenizer takes a run of them as one part.
_SIGNS = b"""!"#$%&'()*+,-./:;<=>?@[]^_`{|}~\\"""
_PIECES = "doc_id long, start long, length int, doc_tokens long, task int, rank long, ids binary"


def closest_fill(left: dict[int, int], room: int) -> Counter:
    """How many of each length fill ``room`` best, given how many pieces of each are left."""
    sums, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted(left, reverse=True):
        copies = min(left[length], room // length)
        take = 1
        while copies > 0 and not sums >> room & 1:
            take = min(take, copies)
            steps.append((length, take, sums))
            sums |= sums << length * take & mask
            copies -= take
            take *= 2
        if sums >> room & 1:
            break
    filled, chosen = sums.bit_length() - 1, Counter()
    for length, take, before in reversed(steps):
        if not before >> filled & 1:
            chosen[length] += take
            filled -= length * take
    return chosen


def plan_sequences(pieces: dict[int, int], capacity: int = CAPACITY) -> list[tuple[Counter, int]]:
    """(lengths in a sequence, number of such sequences) that use up all pieces, given as counts by length."""
    left, plan = {length: n for length, n in pieces.items() if n}, []
    while left:
        longest = max(left)
        rest = {**left, longest: left[longest] - 1}
        chosen = closest_fill(rest, capacity - longest) + Counter({longest: 1})
        times = min(left[length] // n for length, n in chosen.items())
        plan.append((chosen, times))
        for length, n in chosen.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
    return plan


def _places(plan: list[tuple[Counter, int]]) -> dict[str, np.ndarray]:
    """For each run of pieces of one length: first rank, the first one's sequence, and the offset they share."""
    runs, used, sequence = [], Counter(), 0
    for chosen, times in plan:
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            for _ in range(n):
                runs.append((length, used[length], sequence, offset))
                used[length] += times
                offset += length
        sequence += times
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)
    return {"key": (table[:, 0] << 48) + table[:, 1], "sequence": table[:, 2], "offset": table[:, 3]}


def _pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, ranks, task = _encoder(tokenizer), Counter(), TaskContext.get().partitionId()
        end = np.uint32(end_id).tobytes()
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                doc_ids, texts = (column.to_pylist() for column in batch.slice(low, 512).columns)
                rows = []
                for doc_id, ids in zip(doc_ids, encode([(t or "").encode("utf-8", "replace").lower().split() for t in texts])):
                    ids += end
                    tokens = len(ids) // 4
                    for start in range(0, tokens, capacity):
                        length = min(capacity, tokens - start)
                        rows.append((doc_id, start, length, tokens, task, ranks[length], ids[4 * start : 4 * (start + length)]))
                        ranks[length] += 1
                yield from (_batch(rows[a : a + 512]) for a in range(0, len(rows), 512))

    return docs.mapInArrow(cut, _PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names, types = zip(*(c.split() for c in _PIECES.split(", ")))
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*rows), types)], names=list(names))


@cache
def _encoder(path: str) -> PartEncoder:
    """Token ids of whole lower-case texts from their words; loaded once per process.

    The tokenizer drops white space and never merges across it, so the tokens of a text are
    those of its words one after the other. It takes letters and the signs after them apart, and
    words of ASCII letters need none of its other preparations.
    """
    from tokenizers import Tokenizer, normalizers, pre_tokenizers

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    whole, letters = Tokenizer.from_file(path), Tokenizer.from_file(path)
    whole.encode_special_tokens = letters.encode_special_tokens = True
    letters.normalizer, letters.pre_tokenizer = normalizers.Sequence([]), pre_tokenizers.WhitespaceSplit()
    ends_word = np.zeros(whole.get_vocab_size(), bool)
    ends_word[[i for token, i in whole.get_vocab().items() if token.endswith(whole.model.end_of_word_suffix)]] = True

    def encoded(tokenizer: Tokenizer, words: list[bytes]) -> Iterator[tuple[list[bytes], Encoding]]:
        groups = [words[low : low + 256] for low in range(0, len(words), 256)]
        return zip(groups, tokenizer.encode_batch([b" ".join(g).decode() for g in groups], add_special_tokens=False))

    def encode(words: list[bytes]) -> list[bytes]:
        stems = [stem if (stem := w.rstrip(_SIGNS)).isalpha() else w for w in words]
        codes, distinct = {b"": b""}, {*stems, *(w[len(s) :] for w, s in zip(words, stems))} - {b""}
        plain = list(filter(bytes.isalpha, distinct))
        for group, found in encoded(letters, plain):
            ids = np.array(found.ids, dtype="<u4")
            cuts, data = ((np.flatnonzero(ends_word[ids]) + 1) * 4).tolist(), ids.tobytes()
            codes.update(zip(group, [data[a:b] for a, b in zip([0, *cuts], cuts)]))
        for group, found in encoded(whole, list(distinct.difference(plain))):
            # A word may be several parts to the tokenizer; each token belongs to the word that its first character lies in.
            ends = np.cumsum([len(w.decode()) + 1 for w in group])
            word = np.searchsorted(ends, [start for start, _ in found.offsets], side="right")
            cuts, data = (np.searchsorted(word, np.arange(len(group) + 1)) * 4).tolist(), np.array(found.ids, dtype="<u4").tobytes()
            codes.update(zip(group, [data[a:b] for a, b in zip(cuts, cuts[1:])]))
        return [codes[stem] + codes[word[len(stem) :]] for word, stem in zip(words, stems)]

    return PartEncoder(encode)


def packed_pieces(
    docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut and place every document; one row per piece.

    Columns: doc_id, start (the document's ids before the piece), length, doc_tokens (ids of the
    document with its end id), ids (little-endian unsigned 32-bit), ids_crc32, sequence_id and
    offset (where in the sequence the piece begins). Sequences hold at most ``capacity`` ids.
    ``tokenizer`` is the path of a word-level tokenizer file that every executor can open.
    A NULL or empty text is just the end id. Repeated rows and NULL ids are packed like others;
    other columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = stored(_pieces(texts, tokenizer, end_id, capacity).withColumn("ids_crc32", F.crc32("ids")), "token-pieces")
    # Ranks within a task are made ranks among all pieces of that length.
    per_task = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-counts")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    # At most one row per possible length.
    lengths = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan_sequences(lengths, capacity))

    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = (length.to_numpy(np.int64) << 48) + rank.to_numpy(np.int64)
        run = np.searchsorted(places["key"], key, side="right") - 1
        return pd.DataFrame({"sequence_id": places["sequence"][run] + key - places["key"][run], "offset": places["offset"][run]})

    placed = pieces.join(first, ["length", "task"]).withColumn("p", F.pandas_udf(place, "sequence_id long, offset long")("length", F.col("rank") + F.col("first")))
    return placed.select("doc_id", "start", F.col("length").cast("long").alias("length"), "doc_tokens", "ids", "ids_crc32", "p.sequence_id", "p.offset")
