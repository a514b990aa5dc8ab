"""Exact similarity join of documents on word n-grams.

Two documents are linked when their sets of word n-grams have a Jaccard similarity of at
least ``percent`` / 100. The result names each document's connected group of links.

The overlap counts come from products of the sparse incidence matrix (documents by n-grams)
with its transpose, computed block by block, and size-derived bounds discard documents and
pairs as early as possible:

1. *Column blocks.* n-grams are dealt over blocks by hash. Within its block, each n-gram is
   marked as shared if a second document has it, and the marks are summed per document. A
   document links with another only if at least ``percent`` % of its n-grams are shared, so
   most documents end here. Only packed arrays of hashes are shuffled.
2. *Neighbourhoods.* Remaining documents with equal sets are represented by one of them.
   Ordered from rare to frequent n-grams, two linked documents must share one of the first
   few; documents connected by such n-grams form neighbourhoods.
3. *Row blocks.* Each neighbourhood's rows are dealt over blocks of bounded size. For each
   pair of blocks the product is accumulated over ranges of n-grams and stops once no pair
   can still reach its bound. A pair of blocks returns a spanning forest of its links, never
   all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conflux.llm.components import connected_components
from conflux.llm.storage import broadcast_if_small, stored
from conflux.llm.text_arrays import mix, split_words, text_slices, window_hashes

#: Characters of text whose n-grams meet in one column block.
BLOCK_CHARS = 8 << 20
#: Rows of one side of a pair of row blocks.
BLOCK_ROWS = 512
_COLUMNS = 4096


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Return (id, n_shingles, component_id): one row per id, with the smallest id reachable by links.

    Words are split at ASCII white space and compared with A-Z folded. A text of fewer than
    ``size`` words has one n-gram of all its words. A text that is NULL or has no words has no
    n-grams and links with nothing. Rows with a NULL id are left out. Rows that repeat an id
    count as one document whose links are those of all its texts, with the largest set size;
    the result has that id once. Other columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    counts = stored(_shared_counts(rows, size, max(1, -(-chars // BLOCK_CHARS))), "shared-ngrams")
    left = counts.where(f"n > 0 AND 100 * shared >= {percent} * n").select("id").distinct()
    kept = rows.join(broadcast_if_small(left, left.count(), 16), "id", "left_semi")
    sets = stored(_sets(kept, size), "ngram-sets")
    classes = sets.groupBy("mark").agg(F.min("id").alias("first"), F.min_by(F.struct("n", "grams"), "id").alias("s"))
    firsts = stored(classes.select("first", "mark", "s.n", "s.grams"), "distinct-sets")
    nodes = firsts.select(F.col("mark").alias("id"), "n", "grams")
    # Texts with equal sets, and texts of one id, are linked through the id itself.
    links = _links(nodes, percent).join(firsts.select(F.col("mark").alias("a"), F.col("first").alias("x")), "a")
    links = links.join(firsts.select(F.col("mark").alias("b"), F.col("first").alias("y")), "b")
    same = sets.join(firsts.select("mark", "first"), "mark").select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links.select(F.col("x").alias("a"), F.col("y").alias("b")).unionByName(same))
    found = groups.select(F.col("node").alias("id"), "component")
    return (
        counts.groupBy("id").agg(F.max("n").alias("n_shingles")).join(found, "id", "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
    )


def _distinct_grams(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, n-gram) without repeats, ordered by both."""
    text, gram = window_hashes(split_words(texts, fold_case=True), size, short_whole=True)
    order = np.lexsort((gram, text))
    text, gram = text[order], gram[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (gram[1:] != gram[:-1])
    return text[new], gram[new]


def _shared_counts(rows: DataFrame, size: int, blocks: int) -> DataFrame:
    """(id, n, shared): distinct n-grams of each text, and how many of them another text has too.

    ``shared`` may exceed the truth slightly, as blocks compare 32 bits of each hash; it never
    falls short.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            yield from _packed_columns(part.column(0).to_numpy(zero_copy_only=False), *_distinct_grams(texts, size), blocks)

    def count(block: pd.DataFrame) -> pd.DataFrame:
        gram = np.concatenate([np.frombuffer(x, np.uint32) for x in block["grams"]])
        repeated = np.concatenate([np.frombuffer(x, np.uint32) for x in block["repeated"]])
        order = np.argsort(gram, kind="stable")
        ordered = gram[order]
        equal = ordered[1:] == ordered[:-1]
        shared = np.zeros(len(gram), bool)
        shared[order[1:][equal]] = True
        shared[order[:-1][equal]] = True
        shared |= np.isin(gram, repeated)
        per_text = np.concatenate([np.frombuffer(x, np.int32) for x in block["counts"]])
        sums = np.concatenate([[0], np.cumsum(shared)])
        bounds = np.concatenate([[0], np.cumsum(per_text)])
        found = sums[bounds[1:]] - sums[bounds[:-1]] + np.concatenate([np.frombuffer(x, np.int32) for x in block["known"]])
        ids = np.concatenate([np.frombuffer(x, np.int64) for x in block["ids"]])
        n = np.concatenate([np.frombuffer(x, np.int32) for x in block["n"]])
        told = np.flatnonzero(np.repeat(block["home"].to_numpy(), [len(x) // 8 for x in block["ids"]]) | (found > 0))
        lane = (mix(ids[told].astype(np.uint64)) % np.uint64(blocks)).astype(np.int32)
        told = told[np.argsort(lane, kind="stable")]
        cuts = np.searchsorted(np.sort(lane), np.arange(blocks + 1))
        parts = [(b, told[cuts[b] : cuts[b + 1]]) for b in range(blocks) if cuts[b] < cuts[b + 1]]
        rows = [(b, ids[at].tobytes(), n[at].tobytes(), found[at].astype(np.int32).tobytes()) for b, at in parts]
        return pd.DataFrame(rows, columns=["lane", "ids", "n", "shared"])

    def total(lane: pd.DataFrame) -> pd.DataFrame:
        kinds = {"ids": np.int64, "n": np.int32, "shared": np.int32}
        rows = pd.DataFrame({c: np.concatenate([np.frombuffer(x, kind) for x in lane[c]]).astype(np.int64) for c, kind in kinds.items()})
        return rows.rename(columns={"ids": "id"}).groupby(["id", "n"], as_index=False).sum()

    packed = rows.mapInArrow(deal, "block int, home boolean, ids binary, n binary, known binary, counts binary, grams binary, repeated binary")
    marks = packed.groupBy("block").applyInPandas(count, "lane int, ids binary, n binary, shared binary")
    return marks.groupBy("lane").applyInPandas(total, "id long, n long, shared long")


def _packed_columns(ids: np.ndarray, text: np.ndarray, gram: np.ndarray, blocks: int) -> Iterator[pa.RecordBatch]:
    """One row per column block with the n-grams that a slice of texts has in it.

    n-grams that several texts of the slice have are counted here (``known``, told to one block)
    and sent once, so a very frequent n-gram costs one entry per slice, not one per text.
    """
    n = np.bincount(text, minlength=len(ids)).astype(np.int32)
    order = np.argsort(gram, kind="stable")
    ordered = gram[order]
    equal = ordered[1:] == ordered[:-1]
    several = np.zeros(len(gram), bool)
    several[order[1:][equal]] = True
    several[order[:-1][equal]] = True
    known = np.bincount(text[several], minlength=len(ids)).astype(np.int32)
    again = np.unique(gram[several])
    text, gram = text[~several], gram[~several]
    block, again_block = (gram >> np.uint64(32)) % np.uint64(blocks), (again >> np.uint64(32)) % np.uint64(blocks)
    order = np.argsort(block, kind="stable")
    text, gram, block = text[order], gram[order], block[order]
    cuts = np.searchsorted(block, np.arange(blocks + 1))
    home = int(mix(np.array([ids[0]]).astype(np.uint64))[0] % np.uint64(blocks))
    for b in range(blocks):
        part, repeated = slice(cuts[b], cuts[b + 1]), again[again_block == b]
        if b != home and cuts[b] == cuts[b + 1] and not len(repeated):
            continue
        counts = np.bincount(text[part], minlength=len(ids)).astype(np.int32)
        # Blocks other than the home block leave out texts without n-grams in them.
        some = np.flatnonzero((counts > 0) | (b == home))
        yield pa.RecordBatch.from_pydict({
            "block": pa.array([b], pa.int32()), "home": pa.array([b == home]),
            "ids": [ids[some].astype(np.int64).tobytes()], "n": [n[some].tobytes()],
            "known": [(known[some] if b == home else np.zeros(len(some), np.int32)).tobytes()],
            "counts": [counts[some].tobytes()], "grams": [gram[part].astype(np.uint32).tobytes()],
            "repeated": [repeated.astype(np.uint32).tobytes()],
        })


def _sets(rows: DataFrame, size: int) -> DataFrame:
    """(id, n, mark, grams): the sorted n-gram hashes of each text, and a mark that equal sets share."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            text, gram = _distinct_grams(texts, size)
            cuts = np.searchsorted(text, np.arange(len(texts) + 1))
            n = np.diff(cuts)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(gram ^ np.uint64(0xA5A5)), dtype=np.uint64)])
            mark = mix(sums[cuts[1:]] - sums[cuts[:-1]] + n.astype(np.uint64))
            grams = [gram[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            out = pa.table({"id": part.column(0), "n": n.astype(np.int64), "mark": mark.view(np.int64), "grams": grams})
            yield from out.filter(pa.array(n > 0)).to_batches()

    return rows.mapInArrow(build, "id long, n long, mark long, grams binary")


def _rarest_shared(nodes: DataFrame, percent: int) -> DataFrame:
    """(gram, id): for each set the n-grams among which a linked set must have one, rare ones first."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                n = part.column(1).to_numpy()
                yield pa.RecordBatch.from_pydict({
                    "id": np.repeat(part.column(0).to_numpy(), n), "n": np.repeat(n, n),
                    "gram": np.concatenate([np.frombuffer(x, np.int64) for x in part.column(2).to_pylist()]),
                })

    entries = nodes.select("id", "n", "grams").mapInArrow(unpack, "id long, n long, gram long")
    often = entries.groupBy("gram").agg(F.count("*").alias("sets")).where("sets > 1")
    own = entries.join(often, "gram").groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("sets", "gram"))).alias("shared"))
    # Of the first n - ceil(n * percent / 100) + 1 n-grams, those that no other set has come first.
    first = F.expr(f"size(shared) - CAST(ceil(n * {percent} / 100.0) AS INT) + 1")
    return own.withColumn("take", first).where("take > 0").select("id", F.explode(F.expr("slice(shared, 1, take)")).alias("s")).select("s.gram", "id")


def _links(nodes: DataFrame, percent: int) -> DataFrame:
    """(a, b): links between distinct sets that connect the same sets as all links would."""
    posts = stored(_rarest_shared(nodes, percent), "rare-ngrams")
    least = posts.groupBy("gram").agg(F.min("id").alias("b"), F.count("*").alias("k")).where("k > 1")
    near = connected_components(posts.join(least, "gram").select(F.col("id").alias("a"), "b"))
    sizes = near.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    spread = near.join(sizes, "component").withColumn("row_block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    members = spread.join(nodes, spread.node == nodes.id)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = members.select("component", "row_block", "id", "n", "grams", other).select(
        "component", F.least("row_block", "other").alias("i"), F.greatest("row_block", "other").alias("j"), "row_block", "id", "n", "grams"
    )
    tasks = max(1, int(spread.agg(F.sum("blocks")).first()[0] or 0) // BLOCK_ROWS)
    # Small neighbourhoods share a group; a pair of full blocks is about one group of its own.
    grouped = pairs.withColumn("task", F.pmod(F.xxhash64("component", "i", "j"), F.lit(8 * tasks)))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        found = [_spanning_links(part, percent) for _, part in rows.groupby(["component", "i", "j"], sort=False) if len(part) > 1]
        return pd.concat(found) if found else pd.DataFrame({"a": [], "b": []}, dtype=np.int64)

    return grouped.groupBy("task").applyInPandas(link, "a long, b long")


def _spanning_links(part: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links (set, smallest set reached) among the rows of one pair of blocks."""
    part = part.sort_values(["n", "id"])
    n, ids = part["n"].to_numpy(), part["id"].to_numpy()
    linked = _product(n, [np.frombuffer(x, np.uint64) for x in part["grams"]], percent)
    label = np.arange(len(n))
    while True:
        nearest = np.where(linked, label[None, :], len(n)).min(axis=1)
        after = np.minimum(label, nearest)
        after = after[after]
        if (after == label).all():
            break
        label = after
    moved = np.flatnonzero(label != np.arange(len(n)))
    return pd.DataFrame({"a": ids[moved], "b": ids[label[moved]]})


def _product(n: np.ndarray, grams: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of rows overlap enough, from overlaps accumulated over ranges of columns."""
    row = np.repeat(np.arange(len(n)), n)
    gram = np.concatenate(grams)
    _, column, often = np.unique(gram, return_inverse=True, return_counts=True)
    keep = often[column] > 1
    column = (np.cumsum(often > 1) - 1)[column[keep]]
    row = row[keep]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    # percent <= 100 * overlap / (n_x + n_y - overlap), solved for the overlap.
    least = -(-percent * (n[:, None] + n[None, :]) // (100 + percent))
    left = np.bincount(row, minlength=len(n))
    overlap = np.zeros((len(n), len(n)), np.float32)
    columns = int(column[-1]) + 1 if len(column) else 0
    for low in range(0, columns, _COLUMNS):
        part = slice(*np.searchsorted(column, (low, low + _COLUMNS)))
        incidence = np.zeros((len(n), min(_COLUMNS, columns - low)), np.float32)
        incidence[row[part], column[part] - low] = 1
        overlap += incidence @ incidence.T
        left = left - np.bincount(row[part], minlength=len(n))
        if len(n) > 64 and not (overlap + np.minimum(left[:, None], left[None, :]) >= least).any():
            break
    return overlap >= least


def one_per_group(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that represent their group in the result of :func:`similar_groups`.

    That is the row with the smallest id; of rows that repeat this id, any one. Rows with a NULL
    id belong to no group and all stay. Texts are shuffled only for rows that repeat an id.
    """
    others = stored(groups.where(F.col(id_col) != F.col("component_id")).select(id_col), "group-members")
    repeated = stored(docs.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1").select(id_col), "repeated-ids")
    others, repeated = (broadcast_if_small(df, df.count(), 16) for df in (others, repeated))
    first = docs.join(others, id_col, "left_anti")
    return first.join(repeated, id_col, "left_anti").unionByName(first.join(repeated, id_col, "left_semi").dropDuplicates([id_col]))
