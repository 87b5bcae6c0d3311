"""File listings of the raw dataset folder.

A listing is a DataFrame ``(path, file_name, bytes, modified)``, one row per
file.  It can come from a stored table or from :func:`list_files`.  The
operators below pick each feed's files by the case-sensitive name token, count
the files that hold data and summarise the folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.functions.expressions import normal_dir
from airshed.schemas import FEEDS

LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("modified", T.TimestampNTZType()),
])


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List every file under ``root`` recursively, zero-byte files included.

    Paths are reported under ``root`` as written by the caller, so the
    listing can be filtered with the same folder string.  Uses the Hadoop
    FileSystem API, so any URI Spark can read works
    (``file:``, ``hdfs:``, ``s3a:`` ...).  Listing is metadata work done where
    Spark's own file sources do it; the result is a DataFrame so the rest of
    the job stays distributed.  Spark's ``binaryFile`` source is not used
    because it silently skips zero-byte files.
    """
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        raise FileNotFoundError(f"raw folder does not exist: {root}")
    qualified = normal_dir(fs.makeQualified(hpath).toString()) + "/"
    shown = normal_dir(root) + "/"
    it = fs.listFiles(hpath, True)
    rows = []
    while it.hasNext():
        st = it.next()
        p = st.getPath()
        full = normal_dir(p.toString())
        # paths are reported under the root as the caller wrote it
        path = shown + full[len(qualified):] if full.startswith(qualified) else full
        rows.append((
            path,
            p.getName(),
            int(st.getLen()),
            dt.datetime.fromtimestamp(st.getModificationTime() / 1000.0, dt.UTC).replace(tzinfo=None),
        ))
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def _top_level(path_col, raw_dir: str):
    prefix = normal_dir(raw_dir) + "/"
    return path_col.startswith(prefix) & (F.locate("/", path_col, len(prefix) + 1) == 0)


def select_feed_files(listing: DataFrame, raw_dir: str) -> DataFrame:
    """Each feed's files: directly in ``raw_dir`` with the feed token in the name.

    Matching is case-sensitive and anywhere in the name, any extension.
    Zero-byte files are kept here.  A name holding both tokens yields one row
    per feed.  Output ``(feed, path, bytes)``.
    """
    feeds = F.array(*[F.when(F.col("file_name").contains(f.token), F.lit(f.name)) for f in FEEDS])
    return (
        listing
        .where(_top_level(F.col("path"), raw_dir))
        .select(F.explode(feeds).alias("feed"), "path", "bytes")
        .where(F.col("feed").isNotNull())
    )


def feed_file_counts(listing: DataFrame, raw_dir: str) -> DataFrame:
    """Per feed, the number and total size of selected files with data.

    Always one row per feed, with zeros for a feed without files.  One pass
    over the listing; the two rows come from unpivoting a single aggregate.
    """
    sel = select_feed_files(listing, raw_dir).where(F.col("bytes") > 0)
    aggs = []
    for f in FEEDS:
        is_f = F.col("feed") == f.name
        aggs.append(F.count_if(is_f).alias(f"{f.name}_files"))
        aggs.append(F.coalesce(F.sum(F.when(is_f, F.col("bytes"))), F.lit(0)).cast("bigint")
                    .alias(f"{f.name}_bytes"))
    one = sel.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("feed"),
                 F.col(f"{f.name}_files").cast("bigint").alias("files"),
                 F.col(f"{f.name}_bytes").alias("total_bytes"))
        for f in FEEDS
    ])
    return one.select(F.inline(rows))


def raw_folder_manifest(listing: DataFrame, raw_dir: str) -> DataFrame:
    """Every file under ``raw_dir`` at any depth, with its path relative to it."""
    prefix = normal_dir(raw_dir) + "/"
    return (
        listing.where(F.col("path").startswith(prefix))
        .select(F.expr(f"substring(path, {len(prefix) + 1})").alias("relative_path"), "bytes")
    )


def raw_folder_size(listing: DataFrame, raw_dir: str) -> DataFrame:
    """Number of files, zero-byte files and bytes under ``raw_dir`` (one row)."""
    prefix = normal_dir(raw_dir) + "/"
    return (
        listing.where(F.col("path").startswith(prefix))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_if(F.col("bytes") == 0).cast("bigint").alias("empty_files"),
            F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        )
    )
