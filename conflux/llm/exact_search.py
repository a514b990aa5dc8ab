"""Exact nearest vectors by inner product with the threshold algorithm.

Candidates are held in blocks with one list per dimension, sorted by that component. For a
query, all lists are read from their best end in step; each vector met is scored in full. The
components reached so far bound the score of every vector not met yet. Reading stops when
that bound is below the k-th best score, so the answer is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conflux.llm.storage import stored

#: Vectors in a block of candidates, and in a block of queries.
CANDIDATE_ROWS, QUERY_ROWS = 8192, 1024
#: Bytes of query blocks up to which every task gets them all.
BROADCAST_BYTES = 32 << 20


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding", broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """(query_id, rank, id, score): the k highest inner products for each row of ``queries``.

    Components become floor(scale * component) and scores are exact integers, which must fit 64
    bits. Equal scores go to the smaller id. A query is not its own candidate. Rows whose id or
    vector is NULL, or whose vector is empty or holds NULL or non-finite components, take no
    part; vectors are compared with those of the same length only. Fewer than k candidates are
    all returned; repeated rows each take a rank. Without vectors or queries the result is empty.
    Other columns are ignored. Queries of more than ``broadcast_bytes`` are shuffled, not broadcast.
    """
    right = _blocks(_whole(vectors, scale, id_col, vector_col), CANDIDATE_ROWS)
    left = stored(_blocks(_whole(queries, scale, id_col, vector_col), QUERY_ROWS), "query-blocks")
    left = left.select("dims", F.col("ids").alias("q_ids"), F.col("data").alias("q_data"))
    if left.agg(F.coalesce(F.sum(F.length("q_ids") + F.length("q_data")), F.lit(0))).first()[0] <= broadcast_bytes:
        pairs = right.join(F.broadcast(left), "dims")
    else:
        # Vectors mostly have one length, so candidates are dealt to parts and queries copied to each of them.
        parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        copies = left.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        pairs = right.withColumn("part", F.pmod(F.hash("ids"), F.lit(parts))).join(copies, ["dims", "part"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists: dict[bytes, _SortedLists] = {}
        for batch in batches:
            for row in batch.to_pylist():
                key = row["ids"]
                if key not in lists:
                    lists = {key: _SortedLists(_matrix(row["data"], row["dims"]), np.frombuffer(key, np.int64))}
                found = lists[key].top(np.frombuffer(row["q_ids"], np.int64), _matrix(row["q_data"], row["dims"]), k)
                yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    # Every block of queries meets every block of candidates: one row per pair of blocks.
    found = pairs.select("dims", "ids", "data", "q_ids", "q_data").mapInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def _whole(df: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    vector = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(F.col(id_col).cast("long").alias("id"), vector.alias("v")).where("id IS NOT NULL AND size(v) > 0").where(finite)
    return rows.select("id", F.size("v").alias("dims"), F.transform("v", lambda x: F.floor(x * scale).cast("long")).alias("v"))


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """(dims, ids, data): vectors of equal length packed into rows of at most ``size`` vectors."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list[pd.DataFrame]] = {}
        for batch in batches:
            for dims, part in batch.groupby("dims"):
                held = waiting.setdefault(int(dims), [])
                held.append(part)
                if sum(map(len, held)) >= size:
                    joined = pd.concat(held)
                    cut = len(joined) - len(joined) % size
                    yield from (_packed(dims, joined[a : a + size]) for a in range(0, cut, size))
                    waiting[int(dims)] = [joined[cut:]]
        yield from (_packed(dims, joined) for dims, held in waiting.items() if len(joined := pd.concat(held)))

    return rows.mapInPandas(pack, "dims int, ids binary, data binary")


def _packed(dims: int, part: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"dims": [dims], "ids": [part["id"].to_numpy(np.int64).tobytes()], "data": [np.stack(part["v"].to_list()).astype(np.int64).tobytes()]})


def _matrix(data: bytes, dims: int) -> np.ndarray:
    return np.frombuffer(data, np.int64).reshape(-1, dims)


class _SortedLists:
    """Vectors of one block with an ascending list of rows per dimension."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        self.ids = ids
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(vectors, self.order, axis=0)
        # Doubles add up exactly while every sum stays below 2 ** 53, and multiply much faster.
        self.largest = int(np.abs(vectors).max(initial=0))
        self.vectors = vectors
        self.doubles = vectors.astype(np.float64)

    def top(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
        fits = self.largest * int(np.abs(queries).max(initial=0)) * queries.shape[1] < 1 << 53
        table, dtype = (self.doubles, np.float64) if fits else (self.vectors, np.int64)
        out = [self._best(qid, q, k, table) for qid, q in zip(query_ids, queries.astype(dtype))]
        scores, rows = [s for s, _ in out], [r for _, r in out]
        return pd.DataFrame({
            "query_id": np.repeat(query_ids, [len(r) for r in rows]),
            "id": self.ids[np.concatenate(rows)], "score": np.concatenate(scores).astype(np.int64),
        })

    def _best(self, query_id: int, query: np.ndarray, k: int, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, used = len(self.ids), np.flatnonzero(query)
        weights = query[used]
        met = self.ids == query_id
        scores, rows = np.zeros(0, table.dtype), np.zeros(0, np.int64)
        depth, step = 0, max(16, n // 64)
        while True:
            # Reading from the end of the list where this query's products are largest.
            end = min(n, depth + step)
            seen = np.zeros(n, bool)
            if len(used):
                seen[self.order[n - end : n - depth, used[weights > 0]]] = True
                seen[self.order[depth:end, used[weights < 0]]] = True
            else:
                seen[:] = True
            new = np.flatnonzero(seen & ~met)
            met[new] = True
            scores, rows = np.concatenate([scores, table[new] @ query]), np.concatenate([rows, new])
            if len(rows) > k:
                best = np.lexsort((self.ids[rows], -scores))[:k]
                scores, rows = scores[best], rows[best]
            if end == n or met.all():
                return scores, rows
            reached = np.where(weights > 0, self.sorted[n - end, used], self.sorted[end - 1, used])
            # A vector not met may still tie with the k-th and have a smaller id.
            if len(rows) == k and reached @ weights < scores[-1]:
                return scores, rows
            depth, step = end, step * 2
