"""Keeping the stored daily table right: upsert, incremental refresh, dedup, reconcile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.quality import dedup_daily
from airshed.schemas import DAY_KEYS, METRICS
from airshed.sources.files import select_feed_files
from airshed.sources.store import read_daily, write_daily
from airshed.plans.etl import daily_table, selected_feeds
from airshed.plans.workspace import shared_dir


def upsert_daily(spark: SparkSession, fresh: DataFrame, store_path: str) -> DataFrame:
    """Merge ``fresh`` daily rows into the table at ``store_path``.

    Every year-month present in ``fresh`` is replaced wholesale; all other
    partitions keep their files byte for byte (dynamic partition overwrite).
    Recomputing and rerunning gives the same table.  Returns the table read
    back.
    """
    write_daily(fresh, store_path, replace="partitions")
    return read_daily(spark, store_path)


def touched_months(listing: DataFrame, raw_dir: str, pm_lines: DataFrame,
                   wx_lines: DataFrame, cutoff) -> DataFrame:
    """Year-months holding a reading of a selected feed file modified after ``cutoff``."""
    new_files = (select_feed_files(listing.where(F.col("modified") > F.lit(cutoff)), raw_dir)
                 .select(F.col("path").alias("source_file")).distinct())
    pm, wx = selected_feeds(pm_lines, wx_lines, raw_dir)
    stamps = pm.select("source_file", "timestamp").unionByName(wx.select("source_file", "timestamp"))
    return (stamps.join(new_files, "source_file", "left_semi")
            .where(F.col("timestamp").isNotNull())
            .select(F.year("timestamp").alias("year"), F.month("timestamp").alias("month"))
            .distinct())


def month_ranges(months: list[tuple[int, int]], column: str = "timestamp"):
    """A predicate true for timestamps inside any of the given (year, month) pairs.

    Written as half-open literal ranges, so Parquet scans can skip row groups
    whose time range misses every month.
    """
    cond = F.lit(False)
    for y, m in sorted(months):
        start = F.lit(f"{y:04d}-{m:02d}-01 00:00:00").cast("timestamp_ntz")
        end = F.lit(f"{y + (m == 12):04d}-{m % 12 + 1:02d}-01 00:00:00").cast("timestamp_ntz")
        cond = cond | ((F.col(column) >= start) & (F.col(column) < end))
    return cond


def refresh_daily(spark: SparkSession, listing: DataFrame, raw_dir: str, pm_lines: DataFrame,
                  wx_lines: DataFrame, cutoff, store_path: str) -> DataFrame:
    """Recompute only the months new raw files touch, from all files, and replace them.

    A file is new when the listing says it was modified after ``cutoff``.
    Each touched month is recomputed from every selected line of every file
    whose reading falls in it, so late lines join their day; other months are
    not rewritten.  The touched months are bounded by the calendar, so they
    are brought to the driver and turned into literal time ranges that the
    Parquet scan can use to skip row groups.
    """
    months = [(r["year"], r["month"]) for r in
              touched_months(listing, raw_dir, pm_lines, wx_lines, cutoff).collect()]
    if months:
        pm, wx = selected_feeds(pm_lines, wx_lines, raw_dir)
        in_months = month_ranges(months)
        write_daily(daily_table(pm.where(in_months), wx.where(in_months)), store_path, replace="partitions")
    return read_daily(spark, store_path)


def rewrite_deduplicated(spark: SparkSession, path: str) -> DataFrame:
    """Rewrite the table at ``path`` keeping each distinct row once.

    The distinct rows are first checkpointed to the shared checkpoint folder,
    which cuts the plan's dependence on the files about to be replaced; each
    month is then replaced in place (dynamic overwrite), so months never
    vanish even if the job is interrupted between partitions.
    """
    shared_dir(spark)  # makes sure a checkpoint folder is configured
    distinct_rows = dedup_daily(read_daily(spark, path)).checkpoint(eager=True)
    write_daily(distinct_rows, path, replace="partitions")
    return read_daily(spark, path)


def _close(a, b):
    return (a == b) | (F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b)))


def reconcile(store: DataFrame, fresh: DataFrame) -> DataFrame:
    """Compare the stored table with a fresh ETL result over the months both hold.

    Status per (location, lat, lon, date): 'store_only', 'fresh_only',
    'equal' (all five means within 1e-9 relative) or 'differ'.  A key stored
    with two different value rows is 'differ'.  The shared month set is
    bounded by the calendar and is broadcast to both sides.
    """
    distinct_store = dedup_daily(store)
    months = F.broadcast(distinct_store.select("year", "month").distinct()
                         .join(fresh.select("year", "month").distinct(), ["year", "month"]))
    s = (distinct_store.join(months, ["year", "month"], "left_semi")
         .groupBy(*DAY_KEYS)
         .agg(F.count(F.lit(1)).alias("_n"), *[F.first(m).alias(f"s_{m}") for m in METRICS]))
    f = (fresh.join(months, ["year", "month"], "left_semi")
         .select(*DAY_KEYS, F.lit(True).alias("_fresh"), *[F.col(m).alias(f"f_{m}") for m in METRICS]))
    joined = s.join(f, list(DAY_KEYS), "full")
    same = F.lit(True)
    for m in METRICS:
        same = same & _close(F.col(f"s_{m}"), F.col(f"f_{m}"))
    status = (F.when(F.col("_n").isNull(), "fresh_only")
              .when(F.col("_fresh").isNull(), "store_only")
              .when((F.col("_n") == 1) & F.coalesce(same, F.lit(False)), "equal")
              .otherwise("differ"))
    return joined.select(*DAY_KEYS, status.alias("status"))
