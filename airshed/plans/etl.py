"""The daily ETL: select feed files, clean, pair, average, write.

The whole job is one lazy plan until the write:

    feed lines --select files--> --clean--> co-group by reading key
        --> daily means per (location, lat, lon, date) --> Parquet by year/month

Feed lines come from CSV files (:func:`daily_etl_from_csv`) or from tables of
already-parsed lines (:func:`run_daily_etl`); both carry ``source_file`` so
the file selection is the same predicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.cleaning import clean_feed, feed_rejects, is_clean
from airshed.operators.pairing import daily_from_key_sums, key_sums
from airshed.plans.workspace import new_table_path
from airshed.schemas import DAY_KEYS, FEEDS, POLLUTION, WEATHER
from airshed.sources.feeds import feed_lines_of_texts, read_feed_csv, select_feed_rows
from airshed.sources.files import feed_file_counts
from airshed.sources.store import publish_daily, read_daily, write_daily


def selected_feeds(pm_lines: DataFrame, wx_lines: DataFrame, raw_dir: str) -> tuple[DataFrame, DataFrame]:
    """Lines of each feed's selected files (top level of ``raw_dir``, name token)."""
    return (select_feed_rows(pm_lines, raw_dir, POLLUTION),
            select_feed_rows(wx_lines, raw_dir, WEATHER))


def daily_table(pm_selected: DataFrame, wx_selected: DataFrame) -> DataFrame:
    """Daily means from selected feed lines (cleaning included), not written."""
    return daily_from_key_sums(key_sums(clean_feed(pm_selected, POLLUTION),
                                        clean_feed(wx_selected, WEATHER)))


def rejects(pm_selected: DataFrame, wx_selected: DataFrame) -> DataFrame:
    """Selected lines the cleaning drops, both feeds, with the first failing column."""
    return feed_rejects(pm_selected, POLLUTION).unionByName(feed_rejects(wx_selected, WEATHER))


def run_daily_etl(spark: SparkSession, pm_selected: DataFrame, wx_selected: DataFrame,
                  output: str, rejects_output: str | None = None) -> DataFrame:
    """Compute the daily table, replace ``output`` with it, and return it read back.

    When ``rejects_output`` is given, dropped lines are written there as
    Parquet, apart from the daily table.
    """
    write_daily(daily_table(pm_selected, wx_selected), output, replace="table")
    if rejects_output is not None:
        rejects(pm_selected, wx_selected).write.mode("overwrite").parquet(rejects_output)
    return read_daily(spark, output)


def daily_etl_from_csv(spark: SparkSession, raw_dir: str, output: str,
                       rejects_output: str | None = None) -> DataFrame:
    """The ETL over raw CSV files in ``raw_dir``; returns the written table."""
    pm = read_feed_csv(spark, raw_dir, POLLUTION)
    wx = read_feed_csv(spark, raw_dir, WEATHER)
    return run_daily_etl(spark, pm, wx, output, rejects_output)


def run_report(listing: DataFrame, raw_dir: str, pm_selected: DataFrame,
               wx_selected: DataFrame) -> DataFrame:
    """Per feed: files with data, lines read, clean lines, paired lines, daily rows.

    Lines are counted in one pass over both feeds; pairing and the daily row
    count come from one pass over the same co-grouped key sums the ETL uses.
    The per-feed tables (two rows each) are joined on ``feed``.
    """
    def tagged(rows: DataFrame, feed) -> DataFrame:
        return rows.select(F.lit(feed.name).alias("feed"), is_clean(feed).alias("clean"))

    read = (tagged(pm_selected, POLLUTION).unionByName(tagged(wx_selected, WEATHER))
            .groupBy("feed").agg(F.count(F.lit(1)).alias("rows_read"),
                                 F.count_if("clean").alias("rows_clean")))
    keys = key_sums(clean_feed(pm_selected, POLLUTION), clean_feed(wx_selected, WEATHER))
    # One pass over the key sums: pairing per day, then totals.  A day is a
    # daily row when at least one of its keys has lines in both feeds.
    per_day = keys.groupBy(*DAY_KEYS).agg(
        F.sum(F.when(F.col("wx_n") > 0, F.col("pm_n")).otherwise(0)).alias("pm_paired"),
        F.sum(F.when(F.col("pm_n") > 0, F.col("wx_n")).otherwise(0)).alias("wx_paired"))
    totals = per_day.agg(
        F.coalesce(F.sum("pm_paired"), F.lit(0)).cast("bigint").alias("pollution"),
        F.coalesce(F.sum("wx_paired"), F.lit(0)).cast("bigint").alias("weather"),
        F.count_if(F.col("pm_paired") > 0).alias("daily_rows"))
    paired = totals.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("feed"), F.col(f.name).alias("rows_paired"), F.col("daily_rows"))
        for f in FEEDS])))
    return (
        feed_file_counts(listing, raw_dir)
        .join(read, "feed", "left").join(paired, "feed", "left")
        .select("feed", "files",
                F.coalesce("rows_read", F.lit(0)).alias("rows_read"),
                F.coalesce("rows_clean", F.lit(0)).alias("rows_clean"),
                F.coalesce("rows_paired", F.lit(0)).alias("rows_paired"),
                F.coalesce("daily_rows", F.lit(0)).alias("daily_rows"))
    )


def require_files(counts: DataFrame, raw_dir: str) -> dict[str, int]:
    """Files with data per feed; fails unless both feeds have some."""
    found = {r["feed"]: r["files"] for r in counts.collect()}
    lacking = [f.name for f in (POLLUTION, WEATHER) if not found.get(f.name)]
    if lacking:
        raise FileNotFoundError(f"raw folder {raw_dir} is missing or holds no file with data of: {', '.join(lacking)}")
    return found


def publish_raw_files(spark: SparkSession, files: DataFrame, raw_dir: str, target: str) -> tuple[dict[str, int], int]:
    """The full run on a folder of raw CSV files given as a table (``path``, ``content``).

    Checks that both feeds have files with data, runs the ETL and publishes the daily
    table under ``target``, replacing what was there.  Returns the files with data per feed
    and the number of daily rows.  If anything fails, the earlier table at ``target`` stays as it was.
    """
    listing = files.select("path", F.substring_index("path", "/", -1).alias("file_name"), F.octet_length("content").cast("long").alias("bytes"))
    counts = require_files(feed_file_counts(listing, raw_dir), raw_dir)
    return counts, publish_daily(spark, daily_of_texts(files, raw_dir), target)


def daily_of_texts(files: DataFrame, raw_dir: str) -> DataFrame:
    """The daily table of a folder of raw CSV files given as a table (``path``, ``content``), not written."""
    return daily_table(*(feed_lines_of_texts(files, raw_dir, feed) for feed in (POLLUTION, WEATHER)))


def acquire_process_publish(spark: SparkSession, listing: DataFrame, raw_dir: str,
                            pm_lines: DataFrame, wx_lines: DataFrame,
                            processed: str, target: str) -> tuple[dict[str, int], int]:
    """Check the raw folder, count feed files, run the ETL and publish the result.

    Raises ``FileNotFoundError`` unless the listing holds a file with data of
    each feed.  Returns the files with data per feed and the number of daily
    rows published.  Publishing replaces what an earlier publish left under
    ``target``, unless the run fails.
    """
    counts = require_files(feed_file_counts(listing, raw_dir), raw_dir)
    pm, wx = selected_feeds(pm_lines, wx_lines, raw_dir)
    daily = run_daily_etl(spark, pm, wx, processed)
    return counts, publish_daily(spark, daily, target)
