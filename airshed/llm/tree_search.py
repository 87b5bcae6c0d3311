"""Approximate nearest neighbours by inner product in a hierarchical k-means tree.

The tree is grown on a bounded sample; every vector is then filed under a leaf.  A
query walks down to its nearest leaf and keeps the branches it passed in a priority
queue, nearest first, from which it goes on to further leaves.  How many leaves it
visits is calibrated: twice as many, again and again, until sample queries find
the wanted share of their true neighbours.

Largest inner product is turned into nearest distance by one more component, which
gives all vectors the same length; a query has zero there.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.tables import sampled
from airshed.llm.vectors import best_hits, first_of_each, matrix, search_blocks, valid_vectors

BRANCHES = 8
#: Vectors that a leaf aims for, and the most that are searched in one piece.
LEAF_VECTORS, BLOCK_VECTORS = 800, 4096


def _lengthened(x: np.ndarray, longest: float) -> np.ndarray:
    return np.column_stack([x, np.sqrt(np.maximum(0, longest ** 2 - (x * x).sum(axis=1)))])


class Tree:
    """Nodes with the centres of their branches; a leaf has none and bears a number."""

    def __init__(self, sample: np.ndarray, leaf_size: float):
        self.centres: list[np.ndarray | None] = []
        self.children: list[list[int]] = []
        self.leaf: list[int] = []
        self.leaves = 0
        self._grow(sample, max(leaf_size, 2 * BRANCHES), np.random.default_rng(0))

    def _grow(self, x: np.ndarray, leaf_size: float, random: np.random.Generator) -> int:
        node = len(self.centres)
        self.centres.append(None)
        self.children.append([])
        self.leaf.append(-1)
        own = None
        if len(x) > leaf_size:
            centres = x[random.choice(len(x), BRANCHES, replace=False)]
            for _ in range(15):
                own = self._nearest(x, centres)
                centres = np.stack([x[own == c].mean(axis=0) if (own == c).any() else centres[c] for c in range(BRANCHES)])
            own = self._nearest(x, centres)
        if own is None or len(np.unique(own)) < 2:
            self.leaf[node] = self.leaves
            self.leaves += 1
            return node
        kept = np.unique(own)
        self.centres[node] = centres[kept]
        self.children[node] = [self._grow(x[own == c], leaf_size, random) for c in kept.tolist()]
        return node

    @staticmethod
    def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return ((centres * centres).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)

    def file(self, x: np.ndarray) -> np.ndarray:
        """Leaf of each vector."""
        out, waiting = np.zeros(len(x), np.int64), [(0, np.arange(len(x)))]
        while waiting:
            node, rows = waiting.pop()
            if self.centres[node] is None:
                out[rows] = self.leaf[node]
            elif len(rows):
                own = self._nearest(x[rows], self.centres[node])
                waiting += [(child, rows[own == c]) for c, child in enumerate(self.children[node])]
        return out

    def visit(self, query: np.ndarray, leaves: int) -> list[int]:
        """The first ``leaves`` leaves that best-bin-first search reaches."""
        found, queue = [], [(0.0, 0)]
        while queue and len(found) < leaves:
            node = heappop(queue)[1]
            while (centres := self.centres[node]) is not None:
                distance = ((centres - query) ** 2).sum(axis=1)
                nearest = int(distance.argmin())
                for c, child in enumerate(self.children[node]):
                    if c != nearest:
                        heappush(queue, (float(distance[c]), child))
                node = self.children[node][nearest]
            found.append(self.leaf[node])
        return found


def _calibrated(tree: Tree, sample: np.ndarray, plain: np.ndarray, k: int, recall: float) -> int:
    """Leaves to visit so that sample queries find ``recall`` of their ``k`` best in the sample."""
    own = tree.file(sample)
    asked = np.arange(0, len(plain), max(1, len(plain) // 200))
    scores = plain[asked] @ plain.T
    scores[np.arange(len(asked)), asked] = -np.inf
    k = min(k, len(plain) - 1)
    if k < 1:
        return tree.leaves
    best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    order = [tree.visit(np.append(plain[i], 0.0), tree.leaves) for i in asked.tolist()]
    turn = np.stack([np.argsort(x) for x in order])
    when = turn[np.arange(len(asked))[:, None], own[best]]
    leaves = 1
    while leaves < tree.leaves and (when < leaves).mean() < recall:
        leaves = min(tree.leaves, max(leaves + 1, leaves * 5 // 4))
    return leaves


def near_neighbours(table: DataFrame, is_query: str, k: int = 20, recall: float = 0.95, sample: int = 20_000,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score double): about ``recall`` of each query's ``k`` largest inner products.

    The tree learns from about ``sample`` vectors; all vectors are filed and searched.
    ``is_query`` is a condition on ``id``.  A query is no candidate for itself; ties go to
    the smaller id.  Vectors that are null, empty or zero, or hold null or non-finite
    components take no part.  All vectors have one length.
    """
    vectors = valid_vectors(table, id_col, vector_col).where("exists(v, x -> x <> 0)")
    total, longest = vectors.agg(F.count("*"), F.max(F.expr("sqrt(aggregate(v, 0D, (s, x) -> s + x * x))"))).first()
    share = min(1.0, sample / max(1, total))
    rows = vectors.where(sampled(F.xxhash64("id", F.lit("tree")), share)).orderBy("id").select("v").collect()
    if not rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    plain = np.array([r.v for r in rows])
    tree = Tree(_lengthened(plain, longest), LEAF_VECTORS * share)
    visits = _calibrated(tree, _lengthened(plain, longest), plain, k, recall)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.record_batch([*batch.columns, pa.array(tree.file(_lengthened(matrix(batch.column(1)), longest)))], ["id", "v", "leaf"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.record_batch([*batch.columns, pa.array([tree.visit(np.append(q, 0.0), visits) for q in matrix(batch.column(1))], pa.list_(pa.int64()))], ["id", "v", "leaves"])

    def find(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, own: np.ndarray) -> Iterator[tuple]:
        for at in range(0, len(queries), 512):
            some, asked = queries[at: at + 512], query_ids[at: at + 512]
            scores = some @ own.T
            scores[asked[:, None] == ids[None, :]] = -np.inf
            least = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k] if len(ids) > k else np.full(len(some), -np.inf)
            # equal scores may differ in their last bits here: keep all near the k-th, then score them plainly
            least = np.where(least > -np.inf, least - 1e-9 * np.abs(least), least)
            query, row = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
            exact = (own[row] * some[query]).sum(axis=1)
            best = first_of_each(query, ids[row], exact, k)
            yield asked[query[best]], ids[row[best]], exact[best]

    filed = vectors.mapInArrow(file, "id long, v array<double>, leaf long")
    # neighbouring leaves are searched together, so that a query's hits in them are merged at once; a large leaf is cut up
    groups, pieces, held = {}, [], BLOCK_VECTORS
    for leaf, size in sorted((r[0], r[1]) for r in filed.groupBy("leaf").count().collect()):
        if held + size > BLOCK_VECTORS:
            pieces.append(-(-size // BLOCK_VECTORS))
            held = 0
        held += size
        groups[leaf] = len(pieces) - 1
    group_of = F.create_map(*(F.lit(x) for pair in groups.items() for x in pair))
    parts = F.array(*map(F.lit, pieces))
    filed = (filed.withColumn("leaf", group_of[F.col("leaf").cast("int")])
             .withColumn("block", F.pmod(F.xxhash64("id"), F.get(parts, F.col("leaf")))))
    asked = (vectors.where(is_query).mapInArrow(walk, "id long, v array<double>, leaves array<long>")
             .select("id", "v", F.explode(F.array_distinct(F.transform("leaves", lambda x: group_of[x.cast("int")]))).alias("leaf")).where("leaf is not null")
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.get(parts, F.col("leaf")).cast("long") - 1))))
    return best_hits(search_blocks(asked, filed, ["leaf", "block"], find), k)
