"""Steps that several corpus operators share: stored intermediate tables and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.plans.workspace import new_table_path

#: Rows whose texts are looked at together.
ROWS_AT_ONCE = 1000
#: Folders that ``stored`` wrote for the result that ``stored_alone`` is making.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps survive lost executors and repeat no work."""
    path = new_table_path(df.sparkSession, name)
    if (others := _on_the_way.get()) is not None:
        others.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(spark: SparkSession, make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what ``make`` returns, then remove the tables that it stored on the way, as nothing reads them any more."""
    made: list[str] = []
    try:
        before = _on_the_way.set(made)
        try:
            result = make()
        finally:
            _on_the_way.reset(before)
        return stored(result, name)
    finally:
        Path = spark._jvm.org.apache.hadoop.fs.Path
        for path in made:
            Path(path).getFileSystem(spark._jsc.hadoopConfiguration()).delete(Path(path), True)


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id of ``edges`` (a, b): the smallest id that links reach.

    Every round points each id's larger neighbours, then its smaller ones, at the
    smallest neighbour (the star contraction of Kiveris et al., 2014).  Minima are
    combined before the shuffle and stored before the join, as Spark splits hot ids in
    joins of stored tables but not in joins with an aggregate on the same key.
    """
    def contract(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.select(F.col("a").alias("u"), F.col("b").alias("v"))
        if larger:
            both = both.union(both.select("v", "u"))
        lowest = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "least-neighbours")
        linked = both.join(lowest, "u")
        if larger:
            linked = linked.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        else:
            linked = linked.select(F.col("v").alias("a"), F.col("m").alias("b")).union(
                lowest.select(F.col("u").alias("a"), F.col("m").alias("b")))
        return linked.where("a <> b").distinct()

    state = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    seen = None
    while True:
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        state = stored(contract(contract(state, True), False), "links")
    return state.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        state.select(F.col("b"), F.col("b")).distinct())


def fold(id_col: F.Column, folds: int) -> F.Column:
    """A row's fold, 0 to ``folds - 1``: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds


def sampled(hashed: F.Column, share: float) -> F.Column:
    """Whether a row is in a sample of ``share`` of all rows, however small, by a 64-bit hash."""
    return hashed.bitwiseAND(F.lit(2**63 - 1)) <= min(2**63 - 1, int(share * 2**63))


def class_sample(rows: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each value of ``label``, or all where there are fewer, chosen by a hash of the id.

    ``rows`` has a column ``id``; the result also has ``weight``, how many rows each one
    stands for, as classes are sampled unequally.  The result is bounded by ``per_class`` and the number
    of classes, so it may be broadcast.
    """
    shares = {r[0]: min(1.0, per_class / r[1]) for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not shares:
        return rows.limit(0).withColumn("weight", F.lit(1.0))
    chosen, weight = F.lit(False), F.lit(1.0)
    for value, share in shares.items():
        chosen = chosen | ((F.col(label) == value) & sampled(F.xxhash64("id"), share))
        weight = F.when(F.col(label) == value, 1 / share).otherwise(weight)
    return rows.where(chosen).withColumn("weight", weight)


def texts_where(docs: DataFrame, text_col: str, decide: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` whose text ``decide`` accepts; they are filtered where they lie, without a shuffle."""
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(row, ROWS_AT_ONCE)
                yield part.filter(pa.array(decide(part.column(at)), pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
