"""Ranking helpers that never funnel a whole table through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.plans.workspace import shared_dir

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def top_k(df: DataFrame, k: int, order: Sequence[Column],
          partition_by: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (overall, or per ``partition_by`` group).

    ``order`` must be a total order (end it with a unique key) so that ties
    resolve deterministically.  Without groups this is a top-k sort
    (``TakeOrderedAndProject``: each task keeps its own k best, then k rows
    are merged); the rank is then numbered over those k rows only.  With
    groups, ``row_number() <= k`` lets Spark apply a per-group limit before
    the shuffle (``WindowGroupLimit``).
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Number every row 1..N by ``order`` without a single-partition window.

    Rows are range-partitioned by the order into a fixed number of partitions
    and sorted within each; a row's rank is its position in its partition
    plus the sizes of all earlier partitions.  Only the per-partition counts
    (one row per partition, a bound set by ``partitions``) are broadcast.
    ``order`` must be a total order.  The numbered partitions are checkpointed to
    the session's checkpoint folder (an eager job).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range boundaries come from a sample, so two range splits of one input may
    # differ.  The checkpoint is taken after the split: the partition sizes and
    # the final numbering then read the same partitions.
    shared_dir(spark)  # makes sure a checkpoint folder is configured
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_rid"), _POS_BITS))
        .withColumn("_pos", F.col("_rid").bitwiseAND((1 << _POS_BITS) - 1))
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, F.col("_offset") + F.col("_pos") + 1)
        .drop("_rid", "_part", "_pos", "_offset")
    )
