"""The daily table on storage: Parquet partitioned by ``year`` and ``month``.

Reads declare the schema instead of inferring it, so an empty table reads as
zero rows with the right types, and ``year``/``month`` come from the folder
layout (``year=2023/month=1/``) with their declared integer types.  Writes
distribute rows by partition first so each month lands in few files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from airshed.schemas import DAILY_COLUMNS, DAILY_SCHEMA


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    """Read the daily table from a folder, prefix or single Parquet file.

    Only ``*.parquet`` files are read: folder markers, ``_SUCCESS`` and other
    non-data files are ignored.  Filters on ``year``/``month`` prune
    partitions; filters on other columns are pushed into the Parquet scan.
    """
    return (
        spark.read.schema(DAILY_SCHEMA)
        .option("pathGlobFilter", "*.parquet")
        .parquet(path)
        .select(*DAILY_COLUMNS)
    )


def write_daily(daily: DataFrame, path: str, replace: str = "table") -> None:
    """Write ``daily`` partitioned by year and month.

    ``replace='table'`` replaces everything under ``path`` (static overwrite);
    ``replace='partitions'`` replaces only the year-month partitions present
    in ``daily`` and leaves every other partition's files untouched (dynamic
    overwrite).  Spark stages the new files and commits them at job end, so a
    rerun after a failed attempt produces the complete new table.

    The ``rebalance`` hint lets adaptive execution size the write tasks by
    partition: small months are coalesced, large ones split, so file counts
    stay proportional to data rather than to upstream task counts.  Rows are
    sorted by station and day within each file, so Parquet row-group
    statistics let station filters (trends, per-station views) skip data.
    """
    if replace not in ("table", "partitions"):
        raise ValueError("replace must be 'table' or 'partitions'")
    mode = "static" if replace == "table" else "dynamic"
    _partitioned(daily.select(*DAILY_COLUMNS)).mode("overwrite").option("partitionOverwriteMode", mode).parquet(path)


def _partitioned(daily: DataFrame) -> DataFrameWriter:
    return daily.hint("rebalance", "year", "month").sortWithinPartitions("year", "month", "location", "date").write.partitionBy("year", "month")


def publish_daily(spark: SparkSession, daily: DataFrame, target: str) -> int:
    """Publish ``daily`` under ``target``, partitioned by year and month, in place of what is there.

    The whole table is first written to a new folder beside ``target`` and then takes its
    name, so a run that fails at any point leaves the earlier table readable and whole.  That
    table moves to ``<target>.before-<number>`` and stays there, as this library never
    deletes what it was given; remove it once it is no longer needed.  Publishing the same
    table twice gives the same rows.  Columns beyond those of the daily table are kept.

    Returns the number of rows now under ``target``.  Any failure propagates.  Object
    stores move a folder file by file: there, readers may see part of the table during the swap.
    """
    jvm, number, plain = spark._jvm, uuid.uuid4().hex, target.rstrip("/")
    new, old, place = (jvm.org.apache.hadoop.fs.Path(p) for p in (f"{plain}.new-{number}", f"{plain}.before-{number}", plain))
    fs = place.getFileSystem(spark._jsc.hadoopConfiguration())
    try:
        _partitioned(daily).parquet(new.toString())
        rows = spark.read.schema(daily.schema).parquet(new.toString()).count()
        fs.mkdirs(place.getParent())
        earlier = fs.exists(place)
        if earlier and not fs.rename(place, old):
            raise OSError(f"could not move the earlier table away from {target}")
        if not fs.rename(new, place):
            if earlier:
                fs.rename(old, place)
            raise OSError(f"could not move the new table to {target}")
    except BaseException:
        fs.delete(new, True)  # written by this very run
        raise
    return rows
