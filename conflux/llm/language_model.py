"""A hashed maximum-entropy language model, trained and applied with Spark.

The model predicts each word from the words before it. The word before, the two words
before, and the word before a skipped one are hashed to rows of weights. The softmax is factored: first the class of the
next word, then the member within the class. A member is one frequent word, or all rarer words
with the same ending; among those, a word's share follows its count in the corpus.

Training makes one pass over the corpus. Every task takes gradient steps over its own documents
and returns its weights and how often it saw each row; rows are averaged by that, in steps, so that
no task gathers from all others. Word counts
are exact: the most frequent words travel with the scoring tasks, all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conflux.llm.storage import stored
from conflux.llm.text_arrays import Words, mix, slices, split_words

CLASSES = MEMBERS = 32
#: Members that are a single word; the others are word endings.
SINGLE = 768
ENDINGS = CLASSES * MEMBERS - SINGLE
#: Rows of weights for each factor, and the rows that one averaging group holds.
ROWS, GROUP_ROWS = 1 << 15, 1 << 10
#: Tasks whose weights are added up at once.
FAN_IN = 64
#: Words whose counts travel with the scoring tasks (16 bytes each).
CARRIED = 1 << 19
_BATCH = 1 << 16
_END = np.uint64(0x5851F42D4C957F2D)


@dataclass
class Tokens:
    """Words and one end per text, in order: hash, number of the text and ending; and where the ends are."""

    hash: np.ndarray
    text: np.ndarray
    ending: np.ndarray
    ends: np.ndarray

    def features(self) -> np.ndarray:
        """Hashes of the word before, the two words before, and the word before a skipped one.

        What lies before the start of a text counts as its end token.
        """
        one = np.concatenate([[_END], self.hash[:-1]])
        one[self.ends[:-1] + 1] = _END
        two = np.concatenate([[_END], one[:-1]])
        two[self.ends[:-1] + 1] = _END
        both = one * np.uint64(0x9E3779B97F4A7C15) + two
        return np.stack([one, both ^ (both >> np.uint64(29)), two * np.uint64(0xD6E8FEB86659FD93)]) >> np.uint64(20)


def tokens(texts: list[str | None]) -> Tokens:
    words = split_words(texts, fold_case=True)
    n = len(words.hash)
    place = np.arange(n) + words.text
    ends = np.cumsum(words.counts + 1) - 1
    value, text = np.full(n + len(texts), _END), np.zeros(n + len(texts), np.int64)
    value[place], text[place], text[ends] = words.hash, words.text, np.arange(len(texts))
    ending = np.zeros(len(value), np.int16)
    ending[place] = _endings(words)
    return Tokens(value, text, ending, ends)


def _endings(words: Words) -> np.ndarray:
    """A number for the last three bytes of each word."""
    raw, code = np.frombuffer(words.data, np.uint8), np.zeros(len(words.start), np.uint64)
    for k in range(1, 4):
        at = words.end - k
        letter = np.where(at >= words.start, raw[at], 0).astype(np.uint64)
        code = code * np.uint64(257) + np.where((letter >= 65) & (letter <= 90), letter + np.uint64(32), letter)
    return (mix(code) % np.uint64(ENDINGS)).astype(np.int16)


@dataclass
class Model:
    """Weights of both factors, the words that are members of their own, and the counts of frequent words."""

    weights: np.ndarray
    single: np.ndarray
    single_member: np.ndarray
    ending_mass: np.ndarray
    carried: np.ndarray
    carried_counts: np.ndarray

    def members(self, t: Tokens) -> np.ndarray:
        """The member of each token over all classes: member % CLASSES is its class."""
        at = np.minimum(np.searchsorted(self.single, t.hash), max(0, len(self.single) - 1))
        found = self.single[at] == t.hash if len(self.single) else np.zeros(len(t.hash), bool)
        return np.where(found, self.single_member[at] if len(self.single) else 0, SINGLE + t.ending)

    def rows(self, features: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weight rows for the class factor and for the factor within the class; first the corpus-wide shares."""
        chosen, free = (member % CLASSES).astype(np.uint64), np.uint64(ROWS - CLASSES - 1)
        outer = CLASSES + 1 + features % free
        inner = CLASSES + 1 + (features[:1] + chosen * np.uint64(0x632BE59BD9B4E019)) % free
        rows = np.concatenate([np.zeros_like(outer[:1]), outer]), np.concatenate([1 + chosen[None, :], inner])
        return tuple(r.astype(np.uint16) for r in rows)

    def log_shares(self, factor: int, rows: np.ndarray) -> np.ndarray:
        """Natural log probabilities of all choices, one row per token."""
        logits = self.weights[factor].take(rows[0], axis=0)
        for r in rows[1:]:
            logits += self.weights[factor].take(r, axis=0)
        # Weights start as logs of shares and move little, so the exponentials stay in range.
        np.clip(logits, -60, 60, out=logits)
        logits -= np.log(np.exp(logits).sum(axis=1, keepdims=True))
        return logits

    def learn(self, t: Tokens, seen: np.ndarray, rate: float) -> None:
        """One pass of gradient steps over the tokens, in batches; ``seen`` counts the uses of each row."""
        member, features = self.members(t), t.features()
        for low in range(0, len(member), _BATCH):
            goal = member[low : low + _BATCH]
            for factor, (rows, right) in enumerate(zip(self.rows(features[:, low : low + _BATCH], goal), (goal % CLASSES, goal // CLASSES))):
                slope = np.negative(np.exp(self.log_shares(factor, rows)), order="C")
                slope[np.arange(len(goal)), right] += 1
                # The first row holds the corpus-wide shares, which are known beforehand.
                flat, slope = rows[1:].ravel(), np.ascontiguousarray(slope.T)
                times = np.bincount(flat, minlength=ROWS)
                seen[factor] += times
                pace = rate / (seen[factor] + 4) ** 0.6 / np.maximum(times, 1) ** 0.4
                for choice, values in enumerate(slope):
                    sums = np.bincount(flat, weights=np.tile(values, len(rows) - 1), minlength=ROWS)
                    self.weights[factor, :, choice] += sums * pace

    def log10_scores(self, t: Tokens) -> np.ndarray:
        """log10 probability of each token's member, less the mass that words share within an ending."""
        member, features, out = self.members(t), t.features(), np.empty(len(t.hash))
        for low in range(0, len(out), _BATCH):
            part = member[low : low + _BATCH]
            outer, inner = self.rows(features[:, low : low + _BATCH], part)
            at = np.arange(len(part))
            out[low : low + _BATCH] = self.log_shares(0, outer)[at, part % CLASSES] + self.log_shares(1, inner)[at, part // CLASSES]
        shared = member >= SINGLE
        out /= np.log(10)
        out[shared] -= np.log10(self.ending_mass[member[shared] - SINGLE])
        return out

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """Corpus count of each word, or -1 for words that do not travel with the model."""
        if not len(self.carried):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.carried, hashes), len(self.carried) - 1)
        return np.where(self.carried[at] == hashes, self.carried_counts[at], -1)


def _word_counts(docs: DataFrame) -> DataFrame:
    """(word, ending, n): how often each token occurs, words by hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for low, high in slices(texts):
                t = tokens(texts[low:high])
                word, first, n = np.unique(t.hash, return_index=True, return_counts=True)
                held.append(pd.DataFrame({"word": word.view(np.int64), "ending": t.ending[first].astype(np.int32), "n": n}))
                if len(held) >= 32:
                    held = [_summed(held)]
                    if len(held[0]) > 1 << 20:
                        yield from pa.Table.from_pandas(held.pop(), preserve_index=False).to_batches()
        if held:
            yield from pa.Table.from_pandas(_summed(held), preserve_index=False).to_batches()

    partial = docs.select("text").mapInArrow(count, "word long, ending int, n long")
    return partial.groupBy("word", "ending").agg(F.sum("n").alias("n"))


def _summed(parts: list[pd.DataFrame]) -> pd.DataFrame:
    rows = pd.concat(parts)
    word, first, at = np.unique(rows["word"].to_numpy(), return_index=True, return_inverse=True)
    return pd.DataFrame({"word": word, "ending": rows["ending"].to_numpy()[first], "n": np.bincount(at, weights=rows["n"]).astype(np.int64)})


def _untrained(counts: DataFrame, carried: int) -> Model:
    """A model that gives each member its share in the corpus, whatever comes before."""
    # The lowest count at which no more than ``carried`` words remain; few distinct counts exist.
    many = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(carried).toPandas()
    fits = many["n"][many["words"].cumsum() <= carried]
    top = counts.where(F.col("n") >= int(fits.min())).toPandas() if len(fits) else pd.DataFrame({"word": [], "ending": [], "n": []}, dtype=np.int64)
    top = top.sort_values(["n", "word"], ascending=[False, True])
    single = top.head(SINGLE)
    mass = np.ones(ENDINGS)
    for row in counts.groupBy("ending").agg(F.sum(F.col("n") + 1).alias("mass")).collect():
        mass[row["ending"]] += row["mass"]
    np.subtract.at(mass, single["ending"].to_numpy(np.int64), single["n"].to_numpy(np.float64) + 1)
    shares = np.concatenate([np.pad(single["n"].to_numpy(np.float64) + 1, (0, SINGLE - len(single)), constant_values=1e-3), mass])
    shares = shares.reshape(MEMBERS, CLASSES)
    weights = np.zeros((2, ROWS, CLASSES), np.float32)
    weights[0, 0] = np.log(shares.sum(axis=0) / shares.sum())
    weights[1, 1 : 1 + CLASSES] = np.log(shares / shares.sum(axis=0)).T
    words, order = single["word"].to_numpy(np.int64).view(np.uint64), top["word"].to_numpy(np.int64).view(np.uint64)
    by_word, all_words = np.argsort(words), np.argsort(order)
    return Model(weights, words[by_word], by_word, mass, order[all_words], top["n"].to_numpy(np.int64)[all_words])


def _trained(docs: DataFrame, start: Model, rate: float) -> Model:
    start = replace(start, carried=start.carried[:0], carried_counts=start.carried_counts[:0])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = replace(start, weights=start.weights.copy()), np.zeros((2, ROWS))
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for low, high in slices(texts):
                own.learn(tokens(texts[low:high]), seen, rate)
        times, step = seen.ravel(), (own.weights - start.weights).reshape(-1, CLASSES)
        for group in range(len(times) // GROUP_ROWS if times.any() else 0):
            part = slice(group * GROUP_ROWS, (group + 1) * GROUP_ROWS)
            moved = step[part] * times[part, None]
            yield pa.RecordBatch.from_pydict({
                "task": pa.array([TaskContext.get().partitionId()], pa.int32()), "part": pa.array([group], pa.int32()), "moved": [moved.astype(np.float32).tobytes()], "seen": [times[part].astype(np.float32).tobytes()]
            })

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        moved, seen = np.zeros(GROUP_ROWS * CLASSES), np.zeros(GROUP_ROWS)
        for m, s in zip(rows["moved"], rows["seen"]):
            moved += np.frombuffer(m, np.float32)
            seen += np.frombuffer(s, np.float32)
        return rows[:1].assign(moved=[moved.astype(np.float32).tobytes()], seen=[seen.astype(np.float32).tobytes()])

    kind = "task int, part int, moved binary, seen binary"
    sums = docs.select("text").mapInArrow(learn, kind)
    tasks = (docs.select(F.spark_partition_id().alias("task")).agg(F.max("task")).first()[0] or 0) + 1
    while tasks > FAN_IN:
        sums = sums.withColumn("task", F.expr(f"int(task div {FAN_IN})")).groupBy("part", "task").applyInPandas(add, kind)
        tasks = -(-tasks // FAN_IN)
    weights = start.weights.reshape(-1, CLASSES).copy()
    # The weights have a fixed size, whatever the size of the corpus.
    for row in sums.groupBy("part").applyInPandas(add, kind).collect():
        step = np.frombuffer(row["moved"], np.float32).reshape(-1, CLASSES) / np.maximum(np.frombuffer(row["seen"], np.float32), 1)[:, None]
        weights[row["part"] * GROUP_ROWS : (row["part"] + 1) * GROUP_ROWS] += step
    return replace(start, weights=weights.reshape(start.weights.shape))


def _first_scores(docs: DataFrame, model: Model) -> DataFrame:
    """Scores without the words whose counts are not at hand, which come as ``rare``."""
    kind = pa.list_(pa.int64())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for low, high in slices(texts):
                t, size = tokens(texts[low:high]), high - low
                n, count, member = np.bincount(t.text, minlength=size), model.counts(t.hash), model.members(t)
                rare, logs = count < 0, np.log10(np.maximum(count, 0) + 1.0)

                def total(values: np.ndarray) -> np.ndarray:
                    return np.bincount(t.text, weights=values, minlength=size)

                cuts = np.cumsum(np.bincount(t.text[rare], minlength=size))
                yield pa.RecordBatch.from_pydict({
                    "row": np.arange(row, row + size), "doc_id": batch.column(0).slice(low, size), "held_out": batch.column(1).slice(low, size),
                    "n_tokens": n.astype(np.int64), "n_known": total(count > 0).astype(np.int64), "base": total(logs),
                    "model": total(model.log10_scores(t) + np.where(member >= SINGLE, logs, 0)),
                    "rare": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], cuts]), pa.int32()), pa.array(t.hash[rare].view(np.int64))).cast(kind),
                })
                row += size

    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, model double, rare array<long>"
    return docs.select("doc_id", "held_out", "text").mapInArrow(score, schema)


def scored(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", rate: float = 0.5, carried: int = CARRIED) -> DataFrame:
    """Train on the rows where ``held_out`` is not true, and score all rows.

    Columns: doc_id, held_out, n_tokens (words and one end), n_known (tokens that occur in the
    training rows), train_tokens, base_score (log10 probability under add-one word counts) and
    score (log10 probability under the model). Words are split at ASCII white space, A-Z folded.
    NULL and empty texts are just the end token. Repeated rows are scored each. If no row is left
    for training, every token is unknown. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    training = rows.where("NOT held_out")
    counts = stored(_word_counts(training), "word-counts")
    distinct, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    start = _untrained(counts, carried)
    model = replace(_trained(training, start, rate), carried=start.carried, carried_counts=start.carried_counts)
    first = stored(_first_scores(rows, model), "first-scores")
    rare = first.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    rest = rare.groupBy("row").agg(F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    logs = F.coalesce("logs", F.lit(0.0))
    return first.drop("rare").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"), (F.col("model") + logs).alias("score"),
    )
