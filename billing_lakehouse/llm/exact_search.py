"""Find the exact top-k inner products with vector-approximation files.

Vectors are whole numbers. Each component is also stored as the small number
of its cell, which bounds it from both sides, so one pass over the cells
bounds every score. Exact vectors are then read in the order of their upper
bounds, until no unread one can reach the k-th score found.

Queries and candidates are dealt into blocks. Each pair of a query block and a
candidate block is one task's work and returns k rows per query, which are
merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a candidate block and of a query block.
CANDIDATES, QUERIES = 1 << 14, 1 << 10
#: Whole numbers that share a cell.
CELL_WIDTH = 4
_MATCH = "query_id long, vec_id long, score long"


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.int64) for v in column])


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(query id, vector ids, scores)`` of each query's k best, ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    low = np.floor_divide(vectors, CELL_WIDTH).astype(np.float64) * CELL_WIDTH
    q = queries.astype(np.float64)
    base = q @ low.T
    # Sums of large products are rounded, so the bounds leave room for that.
    rounding = np.abs(q) @ np.abs(low).max(0, initial=0) * (len(low.T) + 2) * 2.0 ** -52
    above = np.maximum(q, 0).sum(1) * (CELL_WIDTH - 1) + rounding
    below = np.minimum(q, 0).sum(1) * (CELL_WIDTH - 1) - rounding
    for i, query_id in enumerate(query_ids):
        own = np.searchsorted(ids, query_id)
        if own < len(ids) and ids[own] == query_id:
            base[i, own] = -np.inf
        n = min(k, int(np.isfinite(base[i]).sum()))
        if not n:
            continue
        # The n-th largest lower bound is certain to be reached.
        sure = np.partition(base[i], -n)[-n] + below[i]
        possible = np.flatnonzero(base[i] + above[i] >= sure)
        possible = possible[np.argsort(-base[i, possible], kind="stable")]
        read, scores = 0, np.empty(0, np.int64)
        while read < len(possible):
            if read >= n and base[i, possible[read]] + above[i] < np.partition(scores, -n)[-n]:
                break
            step = possible[read:read + 4 * n]
            scores = np.concatenate([scores, vectors[step] @ queries[i]])
            read += len(step)
        best = np.lexsort((possible[:read], -scores))[:n]
        yield int(query_id), ids[possible[best]], scores[best]


def top_matches(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query its k highest inner products.

    Both inputs hold ``vec_id`` and ``vector``, an array of whole numbers whose
    inner products fit in 64 bits. A query never matches its own id. Null
    vectors, vectors with a null in them and null ids take no part; all others
    have one length. With fewer than k candidates a query gets them all.
    """
    def usable(df: DataFrame) -> DataFrame:
        kept = df.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
                        & ~F.coalesce(F.exists("vector", lambda x: x.isNull()), F.lit(False)))
        return kept.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.col("vector").cast("array<long>").alias("vector"))

    queries, vectors = usable(queries), usable(vectors)
    n_queries, n_vectors = queries.count(), vectors.count()
    q_blocks, v_blocks = n_queries // QUERIES + 1, n_vectors // CANDIDATES + 1

    def dealt(df: DataFrame, own: int, other: int, own_name: str, other_name: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return df.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(own)).alias(own_name),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long"))).alias(other_name))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({c: np.empty(0, np.int64) for c in ("query_id", "vec_id", "score")})
        found = [np.stack([np.full(len(ids), q), ids, scores]) for q, ids, scores in best_matches(
            left["vec_id"].to_numpy(), _matrix(left["vector"]),
            right["vec_id"].to_numpy(), _matrix(right["vector"]), k)]
        rows = np.concatenate(found, 1) if found else np.empty((3, 0), np.int64)
        return pd.DataFrame({"query_id": rows[0], "vec_id": rows[1], "score": rows[2]})

    found = (dealt(queries, q_blocks, v_blocks, "q", "v").groupBy("q", "v")
             .cogroup(dealt(vectors, v_blocks, q_blocks, "v", "q").groupBy("q", "v"))
             .applyInPandas(search, _MATCH))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
