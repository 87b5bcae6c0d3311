"""Table maintenance: partition-precise upserts, stable refreshes, in-place dedup, loud failures."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from airshed.plans import etl, history, jobs, maintenance
from airshed.schemas import DAILY_SCHEMA
from airshed.sources.store import publish_daily, read_daily, write_daily
from tests.frames import assert_same_rows, rows_of_spark


def _files(root):
    out = {}
    for d, _, names in os.walk(root):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(d, n)
                st = os.stat(p)
                out[os.path.relpath(p, root)] = (st.st_size, st.st_mtime_ns)
    return out


@pytest.fixture()
def store(spark, sf001, scratch):
    path = os.path.join(scratch, "store")
    write_daily(jobs.daily_store(spark, sf001), path)
    return path


def test_upsert_replaces_only_covered_months(spark, sf001, store):
    before = _files(store)
    fresh = jobs.daily_means(spark, sf001)
    covered = {(r.year, r.month) for r in fresh.select("year", "month").distinct().collect()}
    got = maintenance.upsert_daily(spark, fresh, store)
    after = _files(store)
    for rel, meta in before.items():
        y, m = (int(part.split("=")[1]) for part in rel.split(os.sep)[:2])
        if (y, m) not in covered:
            assert after.get(rel) == meta, rel  # untouched partition, same file
    old = jobs.daily_store(spark, sf001)
    want = old.join(fresh.select("year", "month").distinct(), ["year", "month"], "left_anti") \
        .select(*fresh.columns).unionByName(fresh)
    assert_same_rows(rows_of_spark(got), rows_of_spark(want), what="upsert")


def test_refresh_reruns_give_the_same_table(spark, sf001, scratch):
    cutoff = F.to_timestamp_ntz(F.lit("2025-01-20 00:00:00"))
    pm, wx = jobs.pm_lines(spark, sf001), jobs.weather_lines(spark, sf001)
    listing = jobs.raw_listing(spark, sf001)
    old = (listing.where(F.col("modified") <= cutoff).select(F.col("path").alias("source_file")))
    path = os.path.join(scratch, "refresh")
    pm_s, wx_s = etl.selected_feeds(pm, wx, jobs.ARCHIVE_DIR)
    write_daily(etl.daily_table(pm_s.join(old, "source_file", "left_semi"),
                                wx_s.join(old, "source_file", "left_semi")), path)
    first = rows_of_spark(maintenance.refresh_daily(spark, listing, jobs.ARCHIVE_DIR, pm, wx, cutoff, path))
    second = rows_of_spark(maintenance.refresh_daily(spark, listing, jobs.ARCHIVE_DIR, pm, wx, cutoff, path))
    assert_same_rows(second, first, what="rerun")
    assert_same_rows(first, rows_of_spark(etl.daily_table(pm_s, wx_s)), what="refresh")


def test_dedup_rewrites_in_place(spark, sf001, store):
    n_distinct = jobs.daily_store(spark, sf001).distinct().count()
    assert jobs.daily_store(spark, sf001).count() > n_distinct
    got = maintenance.rewrite_deduplicated(spark, store)
    assert got.count() == n_distinct
    assert read_daily(spark, store).count() == n_distinct


def test_publish_fails_without_feed_files(spark, sf001, scratch):
    listing = jobs.raw_listing(spark, sf001).where(~F.col("file_name").contains("sof"))
    with pytest.raises(FileNotFoundError, match="holds no file with data of: pollution, weather"):
        etl.acquire_process_publish(spark, listing, jobs.ARCHIVE_DIR, jobs.pm_lines(spark, sf001),
                                    jobs.weather_lines(spark, sf001), os.path.join(scratch, "p"),
                                    os.path.join(scratch, "t"))


@pytest.mark.parametrize("fails_after", [0, 300])
def test_a_failed_publish_leaves_the_earlier_table_whole(spark, sf001, scratch, fails_after):
    daily, target = jobs.daily_store(spark, sf001), os.path.join(scratch, "published")
    assert publish_daily(spark, daily, target) == daily.count()
    before = _files(target)

    def fail(batches):
        seen = 0
        for batch in batches:
            seen += len(batch)
            if seen > fails_after:
                raise ValueError("made to fail")
            yield batch

    # fails in the very stage that writes the new files
    broken = daily.coalesce(1).mapInArrow(fail, daily.schema)
    with pytest.raises(Exception, match="made to fail"):
        publish_daily(spark, broken, target)
    assert _files(target) == before and os.listdir(scratch) == ["published"]
    assert_same_rows(rows_of_spark(read_daily(spark, target)), rows_of_spark(daily), what="earlier table")


def test_publishing_again_replaces_every_month(spark, sf001, scratch):
    daily, target = jobs.daily_store(spark, sf001), os.path.join(scratch, "published")
    publish_daily(spark, daily, target)
    part = daily.where("year = 2022 AND month < 4")
    assert publish_daily(spark, part, target + "/") == publish_daily(spark, part, target) == part.count()
    assert_same_rows(rows_of_spark(read_daily(spark, target)), rows_of_spark(part), what="replaced table")
    assert publish_daily(spark, daily.limit(0), target) == 0 and read_daily(spark, target).count() == 0


def test_full_history_takes_each_station_day_from_the_newest_source(spark, sf001, scratch):
    # made-up rows: (location, day, PM10); station 1 has two positions on day 1
    def table(rows):
        return spark.createDataFrame([(s, 42.0 + k, 23.0, dt.date(2022, 1, d), pm, 1.0, 1.0, 1.0, 1.0, 2022, 1) for k, (s, d, pm) in enumerate(rows)], DAILY_SCHEMA)

    store = table([(1, 1, 10.0), (1, 2, 11.0), (2, 1, 12.0), (3, 9, 1.0)])
    store = store.union(store)  # published twice
    feeds, download = table([(1, 1, 20.0), (1, 1, 21.0), (4, 1, 22.0)]), table([(1, 1, 30.0), (4, 2, 31.0)])
    whole = history.full_history(store, feeds, download)
    got = sorted((r.location, r.date.day, r.avg_PM10, r.source) for r in whole.collect())
    assert got == [(1, 1, 30.0, "download"), (1, 2, 11.0, "store"), (2, 1, 12.0, "store"), (3, 9, 1.0, "store"), (4, 1, 22.0, "feeds"), (4, 2, 31.0, "download")]
    target = os.path.join(scratch, "history")
    assert history.publish_history(spark, whole, target) == {"download": 2, "feeds": 1, "store": 3}
    assert_same_rows(rows_of_spark(history.read_history(spark, target, whole)), rows_of_spark(whole), what="published history")
