"""Exact top-k search by inner product, with pivots to skip candidates.

Scores are integer inner products of quantized vectors.  With one more
component that brings every candidate to the same length, the largest inner
product is the smallest Euclidean distance, so the triangle inequality over
distances to pivots bounds every score without computing it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id long, vec_id long, score long"


def quantized(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and its components as ``floor(scale * x)``.

    Leaves out null and empty vectors and those with a null, infinite or NaN
    component.  Rows that repeat an id count once, as the smallest vector.
    """
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    finite = F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    return (
        vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
        .select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def nearest(
    queries: np.ndarray,
    candidates: np.ndarray,
    query_ids: np.ndarray,
    ids: np.ndarray,
    k: int,
    n_pivots: int,
    step: int = 256,
) -> list[tuple[int, int, int]]:
    """``(query id, candidate id, score)`` of each query's k best candidates.

    Candidates are scored in the order of their bounds, ``step`` at a time,
    until no bound reaches the k-th best score.
    """
    norms = (candidates**2).sum(1)
    longest = norms.max()
    lifted = np.column_stack([candidates, np.sqrt(longest - norms)])
    flat = np.column_stack([queries, np.zeros(len(queries))])
    pivots = lifted[np.linspace(0, len(ids) - 1, min(n_pivots, len(ids))).astype(int)]

    def distances(rows: np.ndarray) -> np.ndarray:
        square = (rows**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * rows @ pivots.T
        return np.sqrt(np.maximum(square, 0))

    to_pivots, from_queries = distances(lifted), distances(flat)
    lengths = (queries**2).sum(1) + longest
    found = []
    for q, query in enumerate(queries):
        bound = np.abs(to_pivots - from_queries[q]).max(1)
        # The slack covers rounding, which is far below one unit of score.
        most = (lengths[q] - bound**2) / 2 + 1 + 1e-9 * lengths[q]
        most[ids == query_ids[q]] = -np.inf
        order = np.argsort(-most)
        best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
        for at in range(0, len(order), step):
            if len(best) == k and most[order[at]] < best[-1]:
                break
            some = order[at : at + step]
            some = some[most[some] > -np.inf]
            best = np.concatenate([best, np.rint(candidates[some] @ query).astype(np.int64)])
            best_ids = np.concatenate([best_ids, ids[some]])
            top = np.lexsort((best_ids, -best))[:k]
            best, best_ids = best[top], best_ids[top]
        found += zip([int(query_ids[q])] * len(best), best_ids.tolist(), best.tolist(), strict=True)
    return found


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    n_pivots: int = 32,
    candidate_block: int = 16384,
    query_block: int = 2048,
) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query.

    Both tables have ``vec_id`` and integer ``vector``.  Returns ``query_id,
    rank, vec_id, score``; ties go to the smaller id and a query never finds
    its own id.  Vectors of different lengths compare as if the shorter one
    ended in zeros.  Each task searches one block of candidates for one block
    of queries, so no task grows with the tables.
    """
    n, m = vectors.count(), queries.count()
    parts, rounds = -(-n // candidate_block) or 1, -(-m // query_block) or 1

    def block(blocks: int, seed: int) -> F.Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(blocks))

    def every(blocks: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    left = vectors.withColumn("part", block(parts, 1)).withColumn("turn", every(rounds))
    right = queries.withColumn("turn", block(rounds, 2)).withColumn("part", every(parts))

    def search(candidates: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(asked):
            width = max(map(len, [*candidates["vector"], *asked["vector"]]))
            found = nearest(
                _matrix(asked["vector"], width),
                _matrix(candidates["vector"], width),
                asked["vec_id"].to_numpy(),
                candidates["vec_id"].to_numpy(),
                k,
                n_pivots,
            )
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    found = (
        left.groupBy("part", "turn").cogroup(right.groupBy("part", "turn")).applyInPandas(search, FOUND)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
