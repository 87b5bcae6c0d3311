"""Fault counts, limit exceedances and approximate quartiles on small or real inputs."""

from __future__ import annotations

import datetime as dt

import numpy as np

from airshed.operators.quality import fault_readings
from airshed.operators.statistics import approx_quartiles, limit_exceedances
from airshed.schemas import DAILY_SCHEMA, METRICS
from airshed.sources.store import read_daily

_PM = ("sensor_id long, sensor_type string, location long, lat double, lon double, timestamp timestamp_ntz, "
       "P1 double, durP1 double, ratioP1 double, P2 double, durP2 double, ratioP2 double, source_file string")
_WX = ("sensor_id long, sensor_type string, location long, lat double, lon double, timestamp timestamp_ntz, "
       "pressure double, altitude double, pressure_sealevel double, temperature double, humidity double, "
       "source_file string")


def test_fault_counts_ignore_nan_and_missing(spark):
    # made-up lines: ceiling, negative, NaN and null particulate values; weather faults
    t = dt.datetime(2023, 3, 1, 12, 0, 0)
    pm = spark.createDataFrame([
        (2, "SDS011", 1, 42.0, 23.0, t, 999.9, None, None, 10.0, None, None, "f"),
        (2, "SDS011", 1, 42.0, 23.0, t, 5.0, None, None, -0.5, None, None, "f"),
        (2, "SDS011", 1, 42.0, 23.0, t, float("nan"), None, None, None, None, None, "f"),
        (2, "SDS011", 1, 42.0, 23.0, t, 5.0, None, None, 3.0, None, None, "f"),
    ], _PM)
    wx = spark.createDataFrame([
        (3, "BME280", 1, 42.0, 23.0, t, 0.0, None, None, -145.75, 100.0, "g"),
        (3, "BME280", 1, 42.0, 23.0, t, 95000.0, None, None, float("nan"), None, "g"),
    ], _WX)
    got = {r.feed: r.asDict() for r in fault_readings(pm, wx).collect()}
    assert got["pollution"] == {"feed": "pollution", "sensor_id": 2, "readings": 4, "faulty": 2, "at_ceiling": 1,
                                "negative": 1, "error_temperature": 0, "zero_pressure": 0, "saturated_humidity": 0}
    assert got["weather"] == {"feed": "weather", "sensor_id": 3, "readings": 2, "faulty": 1, "at_ceiling": 0,
                              "negative": 0, "error_temperature": 1, "zero_pressure": 1, "saturated_humidity": 1}


def test_limit_exceedances_count_station_days(spark):
    # made-up daily rows: a site stored at two positions on one day, a row stored twice
    d = dt.date
    rows = [
        (1, 42.0, 23.0, d(2022, 1, 1), 60.0, 20.0, 0.0, 0.0, 0.0, 2022, 1),
        (1, 42.1, 23.0, d(2022, 1, 1), 30.0, 10.0, 0.0, 0.0, 0.0, 2022, 1),
        (1, 42.0, 23.0, d(2022, 1, 2), 51.0, 15.0, 0.0, 0.0, 0.0, 2022, 1),
        (1, 42.0, 23.0, d(2022, 1, 2), 51.0, 15.0, 0.0, 0.0, 0.0, 2022, 1),
        (1, 42.0, 23.0, d(2023, 1, 2), 10.0, 16.0, 0.0, 0.0, 0.0, 2023, 1),
    ]
    got = {(r.location, r.year): (r.days, r.pm10_days_over, r.pm25_days_over, r.max_pm10, r.pm10_compliant)
           for r in limit_exceedances(spark.createDataFrame(rows, DAILY_SCHEMA)).collect()}
    # 2022-01-01 averages 45 (no PM10 exceedance) and 15 (not above the guideline)
    assert got == {(1, 2022): (2, 1, 0, 51.0, True), (1, 2023): (1, 0, 1, 10.0, True)}


def test_approx_quartiles_on_the_stored_table(spark, sf001):
    daily = read_daily(spark, f"{sf001}/daily_store.parquet")
    got = approx_quartiles(daily).collect()
    data = {}
    for r in daily.select("year", "month", *METRICS).collect():
        for m in METRICS:
            v = r[m]
            if v is not None and not np.isnan(v):
                data.setdefault((r.year, r.month, m), []).append(v)
    assert len(got) == len(data)
    for r in got:
        vals = sorted(data[(r.year, r.month, r.metric)])
        n = len(vals)
        assert r.n == n
        for q, x in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == x]
            assert ranks and min(abs(i / n - q) for i in ranks) <= 0.01 + 1 / n
