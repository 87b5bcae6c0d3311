"""Groups of things that links hold together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.plans.workspace import new_table_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps survive lost executors and repeat no work."""
    path = new_table_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def linked_groups(links: DataFrame) -> DataFrame:
    """(id, group) for every id of ``links`` (a, b): the smallest id that it reaches over links.

    Each round gives an id the smallest label of its neighbours and then the label of that
    label, so that long chains shorten by half.  Labels are stored between rounds.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stored(links.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("group", F.col("id")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("group").alias("near"))
        lower = stored(labels.join(near, "id", "left").select("id", "group", F.least("group", "near").alias("new")), "lower-labels")
        jump = lower.select(F.col("id").alias("new"), F.col("new").alias("far"))
        found = stored(lower.join(jump, "new").select("id", F.least("new", "far").alias("group"), (F.least("new", "far") < F.col("group")).alias("moved")), "labels")
        labels = found.drop("moved")
        if found.where("moved").isEmpty():
            return labels
