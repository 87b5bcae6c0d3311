"""Dashboard views over a small hand-made daily table, checked value by value."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airshed.functions.expressions import pearson, round2
from airshed.operators import correlation, findings, selection, statistics
from airshed.schemas import DAILY_SCHEMA
from tests.fixtures import EXPECTED_DAILY


@pytest.fixture(scope="module")
def daily(spark):
    rows = [(loc, lat, lon, dt.date.fromisoformat(d), *vals) for loc, lat, lon, d, *vals in EXPECTED_DAILY]
    return spark.createDataFrame(rows, DAILY_SCHEMA)


def _col(df, c):
    return [r[c] for r in df.collect()]


def test_years_months_stations(daily):
    assert _col(selection.available_years(daily), "year") == [2023, 2024]
    assert _col(selection.months_of_year(daily, 2023), "month") == [1, 2]
    assert _col(selection.period_stations(daily, 2023, 1), "location") == [1, 2]
    assert _col(selection.default_station(daily, 2023, 1), "location") == [1]
    assert selection.default_station(daily, 2030, 1).count() == 0


def test_period_summary(daily):
    stats = {r.metric: r for r in statistics.summary_stats(selection.period_rows(daily, 2023, 1)).collect()}
    pm = stats["avg_PM2_5"]
    assert (pm["count"], pm.mean, pm.std, pm["min"], pm.p25, pm.p50, pm.p75, pm["max"]) == \
        (3, 25.0, 21.79, 10.0, 12.5, 15.0, 32.5, 50.0)
    assert statistics.summary_stats(selection.period_rows(daily, 2030, 1)).count() == 0


def test_monthly_profile_and_extremes(daily):
    prof = {r.month: (r.month_name, r.avg_PM10, r.avg_PM2_5) for r in statistics.monthly_profile(daily).collect()}
    assert prof == {1: ("Jan", 32.0, 21.75), 2: ("Feb", 30.0, 12.0)}
    assert findings.extreme_months(daily).first().asDict() == {"highest_month": 1, "lowest_month": 2}
    assert findings.extreme_stations(daily).first().asDict() == {"worst_station": 2, "best_station": 3}
    series = statistics.monthly_series(statistics.monthly_profile(daily))
    assert series.count() == 4


def test_top_stations(daily):
    top = [(r["rank"], r.location, r.avg_PM10, r.avg_PM2_5) for r in statistics.top_stations(daily).collect()]
    assert top == [(1, 2, 50.0, 30.0), (2, 1, 30.0, 13.5), (3, 3, -2.0, 12.0)]


def test_weather_correlations_and_rules(daily, spark):
    c = correlation.weather_correlations(daily).first()
    assert round(c.pm25_temperature, 2) == -0.82
    assert round(c.pm25_humidity, 2) == 0.69
    rules = {r.rule for r in correlation.fired_rules(correlation.weather_correlations(daily)).collect()}
    assert rules == {"cold"}
    dry = daily.withColumn("avg_humidity", 100 - F.col("avg_humidity"))
    rules = {r.rule for r in correlation.fired_rules(correlation.weather_correlations(dry)).collect()}
    assert rules == {"cold", "low_humidity"}


def test_findings_and_narrative(daily):
    found = {r.finding: r for r in findings.findings(daily).collect()}
    assert set(found) == {"months", "stations", "cold"}
    assert (found["months"].high, found["months"].low) == (1, 2)
    assert (found["stations"].high, found["stations"].low) == (2, 3)
    text = findings.narrative(findings.findings(daily)).first().narrative
    for n in ("1", "2", "3"):
        assert n in text
    assert "cold" in text and "humidity" not in text
    empty = daily.limit(0)
    assert findings.findings(empty).count() == 0
    assert findings.narrative(findings.findings(empty)).count() == 0


def test_trend_window(daily):
    b = selection.trend_window_bounds(daily, [1], 60).first()
    assert (b.first_date, b.last_date) == (dt.date(2022, 12, 3), dt.date(2023, 2, 1))
    assert (b.first_text, b.last_text) == ("2022-12-03", "2023-02-01")
    assert selection.station_trend(daily, []).count() == 0
    assert selection.recent_trend(daily, [], days=60).count() == 0
    assert selection.recent_trend(daily, [1, 3], days=0).count() == 3
    # the window ends at the latest date of the chosen stations together
    assert [r.location for r in selection.recent_trend(daily, [1, 3], days=60).collect()] == [3]


def test_map_points_labels(spark):
    rows = [(7, 42.0, 23.0, dt.date(2022, 1, 5), 12.3, -0.5, 0.125, 1.015, 95123.456, 2022, 1)]
    d = spark.createDataFrame(rows, DAILY_SCHEMA)
    p = selection.map_points(d, 2022, 1).first()
    assert (p.pm10_label, p.pm2_5_label, p.temperature_label, p.humidity_label, p.pressure_label) == \
        ("12.30", "-0.50", "0.12", "1.01", "95123.46")
    assert p.period == "2022-01" and p.size == -0.5 and p.colour == 12.3


def test_edge_cases(spark):
    q = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 10)], "x double")
    got = q.agg(F.percentile("x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))).first()[0]
    assert got == [1.75, 2.5, 4.75]
    r = spark.createDataFrame([(0.125,), (0.375,), (1.015,), (-0.001,)], "x double")
    assert [row[0] for row in r.select(round2("x")).collect()] == [0.12, 0.38, 1.01, 0.0]
    pairs = spark.createDataFrame([(1.0, 2.0), (2.0, None), (3.0, 5.0), (None, 9.0), (7.0, 6.0)],
                                  "x double, y double")
    assert pairs.agg(pearson("x", "y")).first()[0] == pytest.approx(0.891042, abs=1e-6)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert const.agg(pearson("x", "y")).first()[0] is None
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert one.agg(pearson("x", "y"), F.stddev_samp("x")).first() == (None, None)
    nan = spark.createDataFrame([(1.0, 2.0), (float("nan"), 9.0), (3.0, 5.0), (7.0, 6.0)], "x double, y double")
    assert nan.agg(pearson("x", "y")).first()[0] == pytest.approx(0.891042, abs=1e-6)


def test_ties_pick_the_smaller_key(spark):
    rows = [(9, 42.0, 23.0, dt.date(2022, 1, 1), 1.0, 5.0, 0.0, 0.0, 0.0, 2022, 1),
            (4, 42.0, 23.0, dt.date(2022, 2, 1), 1.0, 5.0, 0.0, 0.0, 0.0, 2022, 2)]
    d = spark.createDataFrame(rows, DAILY_SCHEMA)
    assert findings.extreme_stations(d).first().asDict() == {"worst_station": 4, "best_station": 4}
    assert findings.extreme_months(d).first().asDict() == {"highest_month": 1, "lowest_month": 1}
    assert [r.location for r in statistics.top_stations(d).collect()] == [4, 9]
    assert [(r["rank"], r.location) for r in statistics.station_rankings(d).collect()] == [(1, 4), (2, 9)]
