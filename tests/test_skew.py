"""A hot key, a hot site and a hot day: results stay exact and no pairs are built."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airshed.operators.pairing import daily_means, joined_readings
from airshed.operators.quality import duplicate_join_keys
from airshed.operators.readings import outlier_readings
from airshed.schemas import POLLUTION, WEATHER
from airshed.streaming.ingest import feed_table_schema

HOT = dt.datetime(2023, 5, 1, 12, 0, 0)


def _feeds(spark, hot_lines: int):
    """Invented readings: one key repeated ``hot_lines`` times in each feed, plus a normal day."""
    pm = [(HOT, 1764, 42.7, 23.3, HOT.date(), float(i % 50), float(i % 20)) for i in range(hot_lines)]
    wx = [(HOT, 1764, 42.7, 23.3, HOT.date(), float(i % 7), 50.0 + i % 3, 95000.0) for i in range(hot_lines)]
    for h in range(24):
        t = dt.datetime(2023, 5, 2, h, 0, 0)
        pm.append((t, 7, 42.6, 23.2, t.date(), 10.0 + h, 5.0 + h))
        wx.append((t, 7, 42.6, 23.2, t.date(), 1.0 * h, 60.0, 94000.0))
    pm_df = spark.createDataFrame(pm, "timestamp timestamp_ntz, location long, lat double, lon double, "
                                      "date date, PM10 double, PM2_5 double")
    wx_df = spark.createDataFrame(wx, "timestamp timestamp_ntz, location long, lat double, lon double, "
                                      "date date, temperature double, humidity double, pressure double")
    return pm_df, wx_df


def test_hot_key_means_equal_the_mean_over_all_pairs(spark):
    hot = 400  # 160,000 pairs from 800 lines
    pm, wx = _feeds(spark, hot)
    got = {r.location: r for r in daily_means(pm, wx).collect()}
    pm10 = [float(i % 50) for i in range(hot)]
    temp = [float(i % 7) for i in range(hot)]
    # over m x n pairs each particulate value appears n times, so the pair mean is the plain mean
    assert got[1764].avg_PM10 == pytest.approx(sum(pm10) / hot, rel=1e-12)
    assert got[1764].avg_temperature == pytest.approx(sum(temp) / hot, rel=1e-12)
    assert got[7].avg_PM10 == pytest.approx(sum(10.0 + h for h in range(24)) / 24)
    assert joined_readings(pm, wx).where(F.col("location") == 1764).count() == hot * hot


def test_daily_plan_never_joins_or_expands(spark):
    pm, wx = _feeds(spark, 10)
    text = spark._jvm.PythonSQLUtils.explainString(daily_means(pm, wx)._jdf.queryExecution(), "simple")
    for node in ("Join", "CartesianProduct", "Expand", "Generate"):
        assert node not in text, node
    # both aggregations combine map-side before their shuffle
    assert text.count("functions=[partial_sum") == 2
    assert text.count("Exchange hashpartitioning") == 2


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")


def test_duplicate_keys_are_grouped_per_feed(spark):
    text = _plan(duplicate_join_keys(*(spark.createDataFrame([], feed_table_schema(f)) for f in (POLLUTION, WEATHER))))
    assert text.index("Union") < text.index("HashAggregate")


def test_readings_are_counted_before_their_measures_are_parted(spark):
    text = _plan(outlier_readings(spark.createDataFrame([], "sensor_id long, location long, timestamp timestamp_ntz, PM10 double, PM2_5 double")))
    assert "HashAggregate" in text[text.rindex("Generate"):]
