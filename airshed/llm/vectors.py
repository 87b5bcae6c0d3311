"""Vectors that take part in a search, and searches over blocks of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HITS = "query_id long, vec_id long, score double"


def valid_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, v array<double>) without null or empty vectors and those with null or non-finite components."""
    return (table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
            .where("id is not null and size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"))


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of an array column whose arrays have one length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def search_blocks(queries: DataFrame, vectors: DataFrame, keys: list[str], find: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple]]) -> DataFrame:
    """Bring the queries (id, v) and vectors (id, v) of each key together and let ``find`` yield their hits."""
    def cell(left: pa.Table, right: pa.Table) -> pa.Table:
        q, c = left.column("id").to_numpy(), right.column("id").to_numpy()
        hits = list(find(q, matrix(left.column("v")), c, matrix(right.column("v")))) if len(q) and len(c) else []
        names = ["query_id", "vec_id", "score"]
        parts = [np.concatenate(x) for x in zip(*hits)] if hits else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table([pa.array(x) for x in parts], names)

    return queries.groupBy(*keys).cogroup(vectors.groupBy(*keys)).applyInArrow(cell, HITS)


def first_of_each(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best hits of each query number, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    query = query[order]
    return order[np.arange(len(query)) - np.searchsorted(query, query) < k]


def best_hits(hits: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query's hits, ranked from 1, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
