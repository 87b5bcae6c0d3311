"""Exact top-k inner products by the threshold algorithm.

Vectors are dealt to blocks.  A block keeps one list per dimension, sorted by that
component.  A query reads all lists in step, from the end where its own component
makes the product largest, and scores what it meets.  The components last read bound
every vector not yet met; once the k-th best score beats that bound, the rest of the
block can't matter (Fagin et al., 2001).  The k best of all blocks are the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.vectors import best_hits, first_of_each, search_blocks, valid_vectors

BLOCK_VECTORS, BLOCK_QUERIES = 8192, 2048
#: Queries that read a block's lists side by side; their scores take 16 MB.
QUERIES_AT_ONCE = 256


def threshold_top(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, lists: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and scores of each query's ``k`` best vectors, itself left out.

    ``lists`` holds, per dimension, the rows in ascending order of that component.  The
    queries read from both ends of all lists in step, and what they meet is scored for
    all that are still open.
    """
    n, each = len(vectors), np.arange(vectors.shape[1])
    scores, met = np.full((len(queries), n), -np.inf), np.zeros(n, bool)
    rising, falling = np.maximum(queries, 0), np.minimum(queries, 0)
    least, still = np.full(len(queries), -np.inf), np.arange(len(queries))
    depth, step = 0, max(k, n // 64)
    while len(still) and not met.all():
        to = min(n, depth + step)
        new = np.zeros(n, bool)
        new[lists[depth:to]] = new[lists[n - to: n - depth]] = True
        new = np.flatnonzero(new & ~met)
        met[new] = True
        found = queries[still] @ vectors[new].T
        found[query_ids[still][:, None] == ids[new][None, :]] = -np.inf
        scores[np.ix_(still, new)] = found
        if k < n:
            least[still] = np.partition(scores[still], n - k, axis=1)[:, n - k]
        bound = rising[still] @ vectors[lists[n - to], each] + falling[still] @ vectors[lists[to - 1], each]
        still = still[least[still] <= bound]
        depth, step = to, 2 * step
    query, row = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    best = first_of_each(query, ids[row], scores[query, row], k)
    query, row = query[best], row[best]
    return query_ids[query], ids[row], scores[query, row]


def exact_neighbours(table: DataFrame, is_query: str, k: int = 20, scale: float = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score long): each query's ``k`` largest integer inner products.

    Every component x counts as floor(scale * x).  ``is_query`` is a condition on ``id``.
    A query is no candidate for itself; ties go to the smaller id; with fewer candidates
    all are returned.  Vectors that are null, empty, or hold null or non-finite components
    take no part.  Scores are exact below 2**53.  All vectors have one length.
    """
    vectors = valid_vectors(table, id_col, vector_col).withColumn("v", F.expr(f"transform(v, x -> double(floor({float(scale)}D * x)))"))
    total, asked = vectors.agg(F.count("*"), F.count_if(F.expr(is_query))).first()
    blocks, groups = max(1, -(-total // BLOCK_VECTORS)), max(1, -(-asked // BLOCK_QUERIES))

    def dealt(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n))).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))))

    def find(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, own: np.ndarray) -> Iterator[tuple]:
        lists = np.argsort(own, axis=0, kind="stable")
        for at in range(0, len(queries), QUERIES_AT_ONCE):
            yield threshold_top(query_ids[at: at + QUERIES_AT_ONCE], queries[at: at + QUERIES_AT_ONCE], ids, own, lists, k)

    hits = search_blocks(dealt(vectors.where(is_query), "group", groups, "block", blocks), dealt(vectors, "block", blocks, "group", groups), ["group", "block"], find)
    return best_hits(hits, k).withColumn("score", F.col("score").cast("long"))
