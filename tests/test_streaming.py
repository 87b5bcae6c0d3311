"""Streaming jobs: results equal the batch jobs, and restarts never lose or double-count."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from airshed.operators import findings as findings_ops
from airshed.operators import statistics
from airshed.plans import etl
from airshed.schemas import DAILY_SCHEMA, POLLUTION, WEATHER
from airshed.sources.store import read_daily
from airshed.streaming import (feed_line_stream, run_daily_stream, run_feed_ingest,
                               run_findings_stream, run_top_stations_stream)
from tests.frames import assert_same_rows, rows_of_spark

RAW = "/data/raw/sensor-archive/"


def _land(df, folder, files):
    # each wave of arriving files is written into the watched folder
    tmp = folder + "-wave"
    df.repartition(files, "source_file").write.mode("overwrite").parquet(tmp)
    os.makedirs(folder, exist_ok=True)
    for name in os.listdir(tmp):
        if name.endswith(".parquet"):
            os.rename(os.path.join(tmp, name), os.path.join(folder, f"{len(os.listdir(folder))}-{name}"))


@pytest.fixture(scope="module")
def feeds(spark, sf001):
    pm = spark.read.parquet(f"{sf001}/pm_readings.parquet")
    wx = spark.read.parquet(f"{sf001}/weather_readings.parquet")
    return pm, wx


def test_daily_stream_restarts_and_equals_batch(spark, feeds, scratch):
    pm, wx = feeds
    pm_dir, wx_dir = os.path.join(scratch, "pm"), os.path.join(scratch, "wx")
    out, state, ckpt = (os.path.join(scratch, n) for n in ("daily", "state", "ckpt"))
    # first wave: files for the first half of the source files (late rows may arrive later)
    first = F.crc32("source_file") % 2 == 0
    _land(pm.where(first), pm_dir, 3)
    _land(wx.where(~first), wx_dir, 3)

    def run():
        s_pm = feed_line_stream(spark, pm_dir, POLLUTION, RAW, files_per_trigger=2)
        s_wx = feed_line_stream(spark, wx_dir, WEATHER, RAW, files_per_trigger=2)
        run_daily_stream(s_pm, s_wx, out, state, ckpt).awaitTermination()

    run()
    # restart after the rest of the files have landed
    _land(pm.where(~first), pm_dir, 2)
    _land(wx.where(first), wx_dir, 2)
    run()
    run()  # nothing new: must not change anything
    pm_sel, wx_sel = etl.selected_feeds(pm, wx, RAW)
    assert_same_rows(rows_of_spark(read_daily(spark, out)), rows_of_spark(etl.daily_table(pm_sel, wx_sel)),
                     what="daily_stream")


def test_feed_ingest_exactly_once_across_restarts(spark, feeds, scratch):
    pm, wx = feeds
    pm_dir, wx_dir = os.path.join(scratch, "pm"), os.path.join(scratch, "wx")
    out, ckpt = os.path.join(scratch, "readings"), os.path.join(scratch, "ckpt")
    half = F.crc32("source_file") % 3 == 0
    _land(pm.where(half), pm_dir, 2)
    _land(wx.where(half), wx_dir, 2)

    def run():
        s_pm = feed_line_stream(spark, pm_dir, POLLUTION, RAW, files_per_trigger=1)
        s_wx = feed_line_stream(spark, wx_dir, WEATHER, RAW, files_per_trigger=1)
        run_feed_ingest(s_pm, s_wx, out, ckpt).awaitTermination()

    run()
    _land(pm.where(~half), pm_dir, 2)
    _land(wx.where(~half), wx_dir, 2)
    run()
    run()
    got = spark.read.parquet(out)
    pm_sel, wx_sel = etl.selected_feeds(pm, wx, RAW)
    assert got.count() == pm_sel.count() + wx_sel.count()
    nan_kept = got.where(F.isnan("pm10") | F.isnan("temperature")).count()
    assert nan_kept == pm_sel.where(F.isnan("P1")).count() + wx_sel.where(F.isnan("temperature")).count()


def test_findings_and_top_stations_streams(spark, sf001, scratch):
    daily = spark.read.schema(DAILY_SCHEMA).parquet(f"{sf001}/daily_store.parquet")
    landing = os.path.join(scratch, "daily-landing")
    daily.where("month <= 6").repartition(3).write.parquet(landing)
    f_out, f_ckpt = os.path.join(scratch, "findings"), os.path.join(scratch, "f-ckpt")
    t_out, t_ckpt = os.path.join(scratch, "top"), os.path.join(scratch, "t-ckpt")

    def run():
        rows = spark.readStream.schema(DAILY_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        run_findings_stream(rows, f_out, f_ckpt).awaitTermination()
        rows = spark.readStream.schema(DAILY_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        run_top_stations_stream(rows, t_out, t_ckpt).awaitTermination()

    run()
    daily.where("month > 6").repartition(2).write.mode("append").parquet(landing)
    run()
    run()
    want = findings_ops.findings(daily).drop("text")
    assert_same_rows(rows_of_spark(spark.read.parquet(f_out)), rows_of_spark(want), what="findings_stream")
    assert_same_rows(rows_of_spark(spark.read.parquet(t_out)), rows_of_spark(statistics.top_stations(daily)),
                     what="top_stations_stream")


def test_csv_files_stream_into_readings_and_daily_table(spark, scratch):
    from tests.fixtures import EXPECTED_DAILY, write_raw_folder

    raw = write_raw_folder(os.path.join(scratch, "raw"))
    pm_header = ("sensor_id", "location", "lat", "lon", "timestamp", "P1", "P2")
    wx_header = ("sensor_id", "location", "lat", "lon", "timestamp", "temperature", "humidity", "pressure")
    pm = feed_line_stream(spark, raw, POLLUTION, raw, fmt="csv", header=pm_header)
    wx = feed_line_stream(spark, raw, WEATHER, raw, fmt="csv", header=wx_header)
    out, ckpt = os.path.join(scratch, "readings"), os.path.join(scratch, "ckpt")
    run_feed_ingest(pm, wx, out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == 20  # ten lines per feed from the top-level lower-case files only
    assert {r.source_file.rsplit("/", 1)[1] for r in got.select("source_file").distinct().collect()} == \
        {"2023_sds011sof.csv", "2023_bme280sof.csv"}

    pm = feed_line_stream(spark, raw, POLLUTION, raw, fmt="csv", header=pm_header)
    wx = feed_line_stream(spark, raw, WEATHER, raw, fmt="csv", header=wx_header)
    daily = os.path.join(scratch, "daily")
    run_daily_stream(pm, wx, daily, os.path.join(scratch, "state"), os.path.join(scratch, "ckpt2")) \
        .awaitTermination()
    rows = sorted((r.location, r.lat, r.lon, r.date.isoformat(), r.avg_PM10, r.avg_PM2_5, r.avg_temperature,
                   r.avg_humidity, r.avg_pressure, r.year, r.month) for r in read_daily(spark, daily).collect())
    assert rows == sorted(EXPECTED_DAILY)
