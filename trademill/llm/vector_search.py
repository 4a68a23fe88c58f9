"""Exact top-k search by inner product, with candidates ruled out by a pivot table.

The distances from every vector to some pivots are computed once. For a query and a candidate, the
largest difference between their distances to one pivot bounds their own distance from below, and
so their inner product from above. Candidates are evaluated in the order of their bounds, and the
search stops at the first that can't reach the k-th best score any more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERIES = 4096  #: queries in one task
CANDIDATES = 8192  #: candidates in one task


def choose_pivots(vectors: np.ndarray, n: int) -> np.ndarray:
    """Vectors far from one another, the first being the farthest from the mean."""
    if not len(vectors):
        return vectors
    far = np.linalg.norm(vectors - vectors.mean(axis=0), axis=1)
    chosen: list[int] = []
    while len(chosen) < min(n, len(vectors)):
        chosen.append(int(far.argmax()))
        apart = np.linalg.norm(vectors - vectors[chosen[-1]], axis=1)
        far = apart if len(chosen) == 1 else np.minimum(far, apart)
    return vectors[chosen]


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = np.square(vectors).sum(axis=1)[:, None] + np.square(pivots).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


class PivotIndex:
    """Candidates with their distances to the pivots; ids ascend."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, vectors = ids[order], vectors[order].astype(np.float64)
        self.pivots = pivots.astype(np.float64)
        self.squares = np.square(vectors).sum(axis=1)
        self.table = np.ascontiguousarray(_distances(vectors, self.pivots).T)
        # Sums of products of small whole numbers are exact in single precision.
        self.largest = np.abs(vectors).max(initial=0) * vectors.shape[1]
        exact = np.abs(vectors).max(initial=0) * self.largest < 1 << 23
        self.vectors = vectors.astype(np.float32 if exact else np.float64)
        self.evaluated = 0

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best candidates but the query's own, best first, ties by smaller id."""
        query = query.astype(np.float64)
        own = _distances(query[None], self.pivots)[0]
        apart = np.zeros(len(self.ids))
        for distances, mine in zip(self.table, own):
            np.maximum(apart, np.abs(distances - mine), out=apart)
        # Rounding must not push a bound below the score it bounds.
        bounds = (self.squares + query @ query - np.square(np.maximum(apart - 1e-6 * (1 + apart), 0))) / 2 + 1e-3
        bounds[self.ids == query_id] = -np.inf
        left = np.flatnonzero(bounds > -np.inf)
        found, scores, size = left[:0], bounds[:0], max(4 * k, 64)
        exact = query.astype(self.vectors.dtype) if np.abs(query).max(initial=0) * self.largest < 1 << 23 else query
        while len(left):
            if len(left) > size:  # the next ones in the order of their bounds
                order = np.argpartition(-bounds[left], size)
                now, left = left[order[:size]], left[order[size:]]
            else:
                now, left = left, left[:0]
            self.evaluated += len(now)
            found = np.concatenate([found, now])
            scores = np.concatenate([scores, self.vectors[now] @ exact])
            best = np.lexsort((found, -scores))[:k]
            found, scores = found[best], scores[best]
            if len(found) == k:
                left = left[bounds[left] >= scores[-1]]
            size *= 8
        return self.ids[found], scores


def _usable(df: DataFrame, key: str, vector: str) -> DataFrame:
    numbers = F.col(vector).cast("array<double>")
    whole = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(F.col(key).cast("long").alias("id"), numbers.alias("vector")).where(whole).dropna()
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def top_products(
    queries: DataFrame, candidates: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding", pivots: int = 16
) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query, exactly.

    Returns ``query_id``, ``rank`` (from 1), the candidate's key and ``score``; a query is not its own
    candidate. Ties go to the smaller key. Rows without a key, and vectors that are NULL or hold NULL
    or non-finite numbers, take no part; nor do vectors of another length than most candidates have.
    Of rows with the same key one counts. Components should be whole numbers for scores to be exact.
    """
    queries, candidates = _usable(queries, key, vector), _usable(candidates, key, vector)
    sizes = candidates.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    size, most = (sizes[0]["size"], sizes[0]["count"]) if sizes else (0, 0)
    queries, candidates = (df.where(F.size("vector") == size) for df in (queries, candidates))
    sample = candidates.orderBy(F.xxhash64("id"), "id").limit(32 * pivots).collect()
    chosen = choose_pivots(np.array([r["vector"] for r in sample], float).reshape(len(sample), size), pivots)

    # Blocks of queries meet blocks of candidates; each pair of blocks is one group of bounded size.
    across, down = -(-max(most, 1) // CANDIDATES), -(-max(queries.count(), 1) // QUERIES)
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = queries.select("id", "vector", dealt(down).alias("down"), every(across).alias("across"))
    right = candidates.select("id", "vector", every(down).alias("down"), dealt(across).alias("across"))

    def search(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(others):
            index = PivotIndex(others["id"].to_numpy(), np.stack(others["vector"].to_numpy()), chosen)
            for query_id, query in zip(own["id"], own["vector"]):
                ids, scores = index.search(query_id, np.asarray(query), k)
                found.append(pd.DataFrame({"query_id": query_id, "id": ids, "score": scores.astype(float)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []}).astype({"query_id": int, "id": int})

    blocks = left.groupBy("down", "across").cogroup(right.groupBy("down", "across"))
    found = blocks.applyInPandas(search, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
