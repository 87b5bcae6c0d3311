"""All the data at hand in one daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.sources.store import publish_daily


def full_history(store: DataFrame, feeds: DataFrame, download: DataFrame) -> DataFrame:
    """Every station-day of three daily tables, from the newest that has it, with its ``source``.

    Newest first: ``download``, ``feeds``, ``store``.  All rows that this source has for the station and date
    stay, one per position; rows stored twice, equal in all columns, count once.  No
    station-day mixes sources, and none is lost.
    """
    tables = {"store": store.distinct(), "feeds": feeds, "download": download}
    both = None
    for age, (name, table) in enumerate(tables.items()):
        rows = table.select(*store.columns, F.lit(name).alias("source"), F.lit(age).alias("_age"))
        both = rows if both is None else both.unionByName(rows)
    newest = F.max("_age").over(Window.partitionBy("location", "date"))
    return both.withColumn("_newest", newest).where("_age = _newest").drop("_age", "_newest")


def publish_history(spark: SparkSession, history: DataFrame, target: str) -> dict[str, int]:
    """Publish a full history in place of the table at ``target``; returns the rows taken from each source."""
    publish_daily(spark, history, target)
    found = {r["source"]: r["count"] for r in read_history(spark, target, history).groupBy("source").count().collect()}
    return {name: found.get(name, 0) for name in ("download", "feeds", "store")}


def read_history(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """A published history with the columns of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)
