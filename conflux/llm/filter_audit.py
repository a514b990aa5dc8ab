"""Which documents each of five quality filters removes, in every order of applying them.

Documents are counted once by source and by the set of filters that they fail. These counts form
a tensor with one axis of length two (pass, fail) for each filter, and everything asked about an
order of filters is a contraction of it: each axis is reduced to its passing part, to its failing
part or to their sum. So the number of orders costs nothing in the documents.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conflux.llm.storage import stored

FILTERS = "ABCDE"
_SPACE = r"[\x20\x09-\x0D]+"
_PASS, _FAIL, _ALL = (1, 0), (0, 1), (1, 1)
_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
_RESULT = f"part string, filter_order string, step int, {', '.join(f'{name} long' for name in _COUNTS)}"
_PARTS_AT_ONCE = 64


def text_failures(text: Column) -> Column:
    """The filters that a text fails by itself, as bits: few words (1), repeated words (2), capitals (4), signs (8).

    A text fails with fewer than 50 words, with fewer than 65% distinct words, with more than 5%
    capitals A-Z among its characters, or with any of ``#$%&*|``. NULL counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    few = F.size(words) < 50
    repeated = F.size(F.array_distinct(words)) * 100 < F.size(words) * 65
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", "")) * 100 > F.length(text) * 5
    signs = text.rlike(r"[#$%&*|]")
    return sum(rule.cast("int") * (1 << i) for i, rule in enumerate((few, repeated, capitals, signs)))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, fails, n, good, toxic): documents of each source by the filters they fail, as bits.

    The last filter (16) fails a text that a smaller ``doc_id`` has too. Only the smallest id of
    each text passes it, so those are counted apart and no group of copies is ever gathered. Rows
    with a repeated id count singly, and all rows with the smallest id pass. A NULL id is above all
    others. Documents without a label are neither good nor toxic; of several labels of one id, any
    counts.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    rows = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), text_failures(F.col("text")).alias("fails"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("content"),
    )
    rows = stored(rows.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"]), "failures")
    firsts = (
        rows.groupBy("content", "fails", "doc_id", "good", "toxic", "part").agg(F.count("*").alias("n"))
        .groupBy("content", "fails", "doc_id", "good", "toxic").agg(F.collect_list(F.struct("part", "n")).alias("parts"))
        .groupBy("content", "fails").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "good", "toxic", "parts")).alias("first"))
        .select("fails", "first.good", "first.toxic", F.inline("first.parts"))
    )

    def counted(table: DataFrame, n: Column, fails: Column) -> DataFrame:
        return table.select("part", fails.alias("fails"), n.alias("n"), (n * F.col("good")).alias("good"), (n * F.col("toxic")).alias("toxic"))

    copy = F.col("fails") + 16
    every = counted(rows, F.lit(1), copy).unionByName(counted(firsts, -F.col("n"), copy)).unionByName(counted(firsts, F.col("n"), F.col("fails")))
    return every.groupBy("part", "fails").agg(*(F.sum(c).cast("long").alias(c) for c in ("n", "good", "toxic")))


def _selectors() -> tuple[list[tuple[str, int]], dict[str, np.ndarray]]:
    """(order, step) of each result row, and what each count selects on the five axes there."""
    steps, chosen = [], {"kept": [], "removed": [], "failing": [], "unique_fails": []}
    for order in permutations(range(len(FILTERS))):
        for step, own in enumerate(order):
            before = set(order[:step])
            steps.append(("".join(FILTERS[f] for f in order), step + 1))
            chosen["kept"].append([_PASS if f in before or f == own else _ALL for f in range(len(FILTERS))])
            chosen["removed"].append([_FAIL if f == own else _PASS if f in before else _ALL for f in range(len(FILTERS))])
            chosen["failing"].append([_FAIL if f == own else _ALL for f in range(len(FILTERS))])
            chosen["unique_fails"].append([_FAIL if f == own else _PASS for f in range(len(FILTERS))])
    return steps, {name: np.array(rows, np.int64) for name, rows in chosen.items()}


def _contract(tensor: np.ndarray, selector: np.ndarray) -> np.ndarray:
    """Reduce the five filter axes of ``tensor`` (parts first) by each row of ``selector``: parts by rows."""
    axes = string.ascii_lowercase[: len(FILTERS)]
    terms = ",".join(f"r{axis}" for axis in axes)
    return np.einsum(f"p{axes},{terms}->pr", tensor, *(selector[:, f] for f in range(len(FILTERS))), optimize="greedy")


def interactions(counts: np.ndarray) -> dict[str, np.ndarray]:
    """All result columns, parts by (order, step), from counts shaped (3, parts, 2, 2, 2, 2, 2): all, good, toxic."""
    steps, select = _selectors()
    every, good, toxic = counts
    out = {name: _contract(every, select[name]) for name in ("kept", "removed", "unique_fails")}
    out["redundant"] = _contract(every, select["failing"]) - out["removed"]
    out["good_lost"], out["toxic_lost"] = _contract(good, select["removed"]), _contract(toxic, select["removed"])
    own = np.array([FILTERS.index(order[step - 1]) for order, step in steps])
    share = np.stack([out["removed"][:, own == f].sum(axis=1) for f in range(len(FILTERS))], axis=1)
    out["shapley"] = share[:, own]
    return out


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    steps, _ = _selectors()
    orders, numbers = pa.array([o for o, _ in steps]), pa.array([s for _, s in steps], pa.int32())
    for batch in batches:
        for at in range(0, batch.num_rows, _PARTS_AT_ONCE):
            parts, cells = batch.slice(at, _PARTS_AT_ONCE).columns
            counts = np.zeros((3, len(parts), 1 << len(FILTERS)), np.int64)
            for p, row in enumerate(cells.to_pylist()):
                for cell in row:
                    counts[:, p, cell["fails"]] = cell["n"], cell["good"], cell["toxic"]
            # The lowest bit is the first filter, so the axes come out in reverse.
            shaped = counts.reshape(3, len(parts), *(2,) * len(FILTERS)).transpose(0, 1, *range(len(FILTERS) + 1, 1, -1))
            found = interactions(shaped)
            for p, part in enumerate(parts):
                columns = [pa.array([part.as_py()] * len(steps), pa.string()), orders, numbers, *(pa.array(found[name][p]) for name in _COUNTS)]
                yield pa.RecordBatch.from_arrays(columns, ["part", "filter_order", "step", *_COUNTS])


def audited(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of all 120 orders, for each source of ``docs`` (doc_id, text, source).

    ``labels`` has doc_id, quality and toxic. Filters: A few words, B repeated words, C capitals,
    D signs, E copies of a text with a smaller id. Per source, order and step: documents ``kept``
    after the step and ``removed`` by it; ``redundant``, failing its filter but removed before;
    ``unique_fails``, failing its filter only; removed ones labelled good or toxic; and
    ``shapley``, the filter's removals summed over all orders. A NULL source counts as an empty
    one; an empty table gives no rows. Other columns are ignored.
    """
    cells = failure_counts(docs, labels).groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("cells"))
    return cells.mapInArrow(_audit, _RESULT)
