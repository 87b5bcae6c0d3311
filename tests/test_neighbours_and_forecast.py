"""Nearest weather, episodes, neighbouring stations, the surface and the forecast on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from airshed.operators.forecasting import pm25_forecast
from airshed.operators.pairing import nearest_weather_daily
from airshed.operators.space import pollution_surface, station_pair_correlation
from airshed.operators.statistics import pollution_episodes
from airshed.schemas import DAILY_SCHEMA

DAY = dt.date(2022, 1, 30)


def daily(spark, rows):
    """(location, lat, lon, day number, PM10, PM2.5) as stored daily rows."""
    dates = [DAY + dt.timedelta(days=r[3]) for r in rows]
    return spark.createDataFrame([(*r[:3], d, *r[4:], 0.0, 0.0, 0.0, d.year, d.month) for r, d in zip(rows, dates)], DAILY_SCHEMA)


def test_episodes_cross_months_and_end_at_missing_days(spark):
    nan = float("nan")
    rows = [(1, 42.0, 23.0, n, pm, 0.0) for n, pm in [(0, 60.0), (1, 80.0), (2, 51.0), (3, 50.0), (5, 70.0), (7, 90.0), (7, nan)]]
    rows += [(1, 42.5, 23.0, 7, 10.0, 0.0), (2, 42.0, 23.0, 1, 55.0, 0.0)]
    got = {(r.location, (r.first_date - DAY).days, (r.last_date - DAY).days, r.days, r.peak_PM10) for r in pollution_episodes(daily(spark, rows)).collect()}
    # day 7 averages 50 over two positions
    assert got == {(1, 0, 2, 3, 80.0), (1, 5, 5, 1, 70.0), (2, 1, 1, 1, 55.0)}


def test_nearest_weather_keeps_every_reading(spark):
    t = dt.datetime(2022, 1, 31, 23, 59, 0)

    def at(seconds):
        return t + dt.timedelta(seconds=seconds)

    pm = spark.createDataFrame([(at(0), 1, 42.0, 23.0, 10.0, 1.0), (at(0), 1, 42.0, 23.0, 20.0, 3.0), (at(-1000), 1, 42.0, 23.0, 30.0, 5.0),
                                (at(120), 1, 42.0, 23.0, 7.0, 7.0), (at(0), 2, 42.0, 23.0, 1.0, 1.0)],
                               "timestamp timestamp_ntz, location long, lat double, lon double, PM10 double, PM2_5 double")
    # equally near before and after the first readings; a repeated instant; another position
    wx = spark.createDataFrame([(at(-60), 1, 5.0), (at(-60), 1, 7.0), (at(60), 1, 100.0), (at(420), 1, 200.0), (at(301), 2, 9.0)],
                               "timestamp timestamp_ntz, location long, temperature double").selectExpr("*", "0D lat", "0D lon", "1D humidity", "2D pressure")
    got = {(r.location, r.date.day): (r.avg_PM10, r.avg_temperature, r.readings, r.paired) for r in nearest_weather_daily(pm, wx).collect()}
    assert got == {(1, 31): (20.0, 6.0, 3, 2), (1, 1): (7.0, 100.0, 1, 1), (2, 31): (1.0, None, 1, 0)}


def test_neighbours_on_both_sides_of_the_date_line(spark):
    # 0.01 degrees at the equator are 1112 m
    rows = [(1, 0.0, 179.995, n, 0.0, float(n)) for n in range(4)] + [(2, 0.0, -179.995, n, 0.0, -2.0 * n) for n in range(1, 5)]
    rows += [(3, 0.0, 179.99, 9, 0.0, 1.0), (4, 0.0, 100.0, 1, 0.0, 1.0), (1, 0.0, 179.996, 1, 0.0, 5.0)]
    got = {(r.location_a, r.lon_a, r.location_b): (round(r.distance_m), r.common_days, r.correlation) for r in station_pair_correlation(daily(spark, rows), 1200).collect()}
    assert got[1, 179.995, 2] == (1112, 3, pytest.approx(-1.0)) and got[1, 179.995, 3] == (556, 0, None) and got[1, 179.996, 2] == (1001, 1, None)
    assert set(got) == {(1, 179.995, 2), (1, 179.995, 3), (1, 179.996, 2), (1, 179.996, 3)}


def test_surface_weights_stations_by_distance(spark):
    rows = [(1, 42.0025, 23.0025, 0, 0.0, 10.0), (2, 42.0025, 23.0125, 0, 0.0, 30.0), (3, 42.0, 23.0, 0, 0.0, math.inf), (4, 42.0, 23.0, 5, 0.0, 99.0)]
    got = {(r.lat_cell, r.lon_cell): r for r in pollution_surface(daily(spark, rows), 2022, 1, radius=600.0).collect()}
    assert got[8400, 4601].points == 2 and got[8400, 4601].pm2_5 == pytest.approx(20.0)
    assert got[8400, 4600].pm2_5 == pytest.approx(10.0) and (8400, 4604) not in got
    assert pollution_surface(daily(spark, rows), 2020, 1).count() == 0


def test_surface_crosses_the_date_line(spark):
    rows = [(1, 0.0025, 179.9975, 0, 0.0, 10.0), (2, 0.0025, -179.9975, 0, 0.0, 30.0)]
    got = {(r.lat_cell, r.lon_cell): r for r in pollution_surface(daily(spark, rows), 2022, 1, radius=600.0).collect()}
    # a cell is 556 m wide; each side sees the station on the other
    assert set(got) == {(0, 35998), (0, 35999), (0, -36000), (0, -35999), (-1, 35999), (1, 35999), (-1, -36000), (1, -36000)}
    assert got[0, 35999].points == got[0, -36000].points == 2 and got[0, 35998].points == 1
    assert got[0, 35999].pm2_5 == pytest.approx(10.0, abs=0.01)


def test_forecast_ignores_the_day_itself_and_later_ones(spark):
    level = [20 + 15 * math.sin(n / 20) for n in range(200)]
    rows = [(s, 42.0, 23.0, n, 0.0, level[n] + s) for n in range(200) for s in range(5)] + [(9, 42.0, 23.0, 199, 0.0, 7.0)]
    changed = [(*r[:5], 500.0) if r[3] >= 150 else r for r in rows]
    a, b = ({(r.location, r.date): r for r in pm25_forecast(daily(spark, x)).collect()} for x in (rows, changed))
    assert len(a) == 90 * 5 + 1 and all(math.isfinite(r.prediction) for r in a.values())
    until = DAY + dt.timedelta(days=150)
    assert all(a[k].prediction == pytest.approx(b[k].prediction) for k in a if k[1] <= until)
    assert sum(abs(r.actual - r.prediction) for r in a.values()) < 0.5 * sum(abs(r.actual - r.history_mean) for r in a.values())
    assert {r.prediction for r in pm25_forecast(daily(spark, rows[-30:])).collect()} == {None}
    assert pm25_forecast(daily(spark, rows).limit(0)).count() == 0
