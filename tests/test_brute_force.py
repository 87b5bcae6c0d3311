"""Operators without SQL, checked against brute-force computations on small inputs."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.operators.correlation import pm25_weather_regression
from airshed.operators.ranking import global_rank, top_k
from airshed.operators.statistics import approx_quartiles, approx_station_counts
from airshed.schemas import DAILY_SCHEMA


def _daily_rows(n, seed=7, stations=40):
    # made-up daily rows: PM2.5 falls with temperature and humidity plus noise
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        t = rnd.uniform(-10, 30)
        h = rnd.uniform(20, 100)
        pm = 40 - 0.8 * t - 0.1 * h + rnd.gauss(0, 3)
        d = dt.date(2022, 1, 1) + dt.timedelta(days=rnd.randrange(0, 400))
        rows.append((rnd.randrange(stations), 42.0, 23.0, d, pm * 1.6, pm, t, h, 95000.0, d.year, d.month))
    return rows


def test_regression_matches_least_squares(spark):
    rows = _daily_rows(500)
    rows.append((1, 42.0, 23.0, dt.date(2022, 3, 1), 1.0, float("nan"), 1.0, 1.0, 1.0, 2022, 3))
    rows.append((1, 42.0, 23.0, dt.date(2022, 3, 2), 1.0, None, 1.0, 1.0, 1.0, 2022, 3))
    got = pm25_weather_regression(spark.createDataFrame(rows, DAILY_SCHEMA)).first()
    x = np.array([[1.0, r[6], r[7]] for r in rows[:500]])
    y = np.array([r[5] for r in rows[:500]])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
    assert got.rows == 500
    assert got.intercept == pytest.approx(beta[0], rel=1e-9)
    assert got.coef_temperature == pytest.approx(beta[1], rel=1e-9)
    assert got.coef_humidity == pytest.approx(beta[2], rel=1e-9)
    assert got.r2 == pytest.approx(r2, rel=1e-9)


def test_regression_nulls_when_collinear_or_too_few(spark):
    rows = [(1, 42.0, 23.0, dt.date(2022, 1, d), 1.0, float(d), float(d), 2.0 * d, 1.0, 2022, 1)
            for d in range(1, 10)]
    got = pm25_weather_regression(spark.createDataFrame(rows, DAILY_SCHEMA)).first()
    assert got.coef_temperature is None and got.coef_humidity is None
    got = pm25_weather_regression(spark.createDataFrame(_daily_rows(2), DAILY_SCHEMA)).first()
    assert got.rows == 2 and got.coef_temperature is None


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_global_rank_numbers_every_row_in_order(spark, partitions):
    rnd = random.Random(partitions)
    rows = [(i, float(rnd.randrange(20))) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, v double")
    order = [F.col("v").desc(), F.col("k").asc()]
    got = sorted((r["rank"], r.k) for r in global_rank(df, order, partitions=partitions).collect())
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == [(i + 1, r[0]) for i, r in enumerate(want)]


def test_top_k_per_group(spark):
    rows = [(g, i, float((i * 7) % 5)) for g in range(3) for i in range(10)]
    df = spark.createDataFrame(rows, "g long, k long, v double")
    got = sorted((r.g, r["rank"], r.k) for r in
                 top_k(df, 3, [F.col("v").desc(), F.col("k")], partition_by=("g",)).collect())
    want = []
    for g in range(3):
        grp = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:3]
        want += [(g, i + 1, r[1]) for i, r in enumerate(grp)]
    assert got == sorted(want)


def test_approx_quartiles_are_data_values_within_rank_bounds(spark):
    rows = _daily_rows(3000, seed=3)
    q = {(r.year, r.month, r.metric): r for r in
         approx_quartiles(spark.createDataFrame(rows, DAILY_SCHEMA)).collect()}
    col = {"avg_PM10": 4, "avg_PM2_5": 5, "avg_temperature": 6, "avg_humidity": 7, "avg_pressure": 8}
    for (y, m, metric), r in q.items():
        vals = sorted(row[col[metric]] for row in rows if row[9] == y and row[10] == m)
        n = len(vals)
        assert r.n == n
        for p, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, "quantile must be a data value"
            assert min(abs(i / n - p) for i in ranks) <= 0.01 + 1 / n


def test_approx_station_counts_within_bounds(spark):
    rows = _daily_rows(6000, seed=5, stations=300)
    got = {(r.year, r.month): r for r in approx_station_counts(spark.createDataFrame(rows, DAILY_SCHEMA)).collect()}
    for (y, m), r in got.items():
        part = [row for row in rows if row[9] == y and row[10] == m]
        exact_st = len({row[0] for row in part})
        exact_sd = len({(row[0], row[3]) for row in part})
        assert r.rows == len(part)
        for est, exact in ((r.stations, exact_st), (r.station_days, exact_sd)):
            if exact <= 100:
                assert est == exact
            else:
                assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("partitions", [1, 4, 13])
def test_exact_quantiles_match_numpy(spark, partitions):
    from airshed.operators.quantiles import exact_quantiles

    # made-up values: one hot group holding most rows, repeated values, a null
    rnd = random.Random(partitions)
    rows = [("hot", float(rnd.randrange(50))) for _ in range(2000)]
    rows += [(f"g{i}", float(rnd.randrange(10))) for i in range(30) for _ in range(i + 1)]
    rows += [("hot", None)]
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        df = spark.createDataFrame(rows, "g string, v double")
        got = {r.g: (r.n, r.q0, r.q1, r.q2) for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for g in {r[0] for r in rows}:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        want = np.percentile(vals, [25, 50, 75])
        assert got[g][0] == len(vals)
        assert got[g][1:] == pytest.approx(tuple(want), rel=1e-12, abs=1e-12)


def test_summary_stats_sorted_quartiles_equal_in_memory(spark, sf001):
    from airshed.operators.statistics import summary_stats
    from airshed.sources.store import read_daily
    from tests.frames import assert_same_rows, rows_of_spark

    daily = read_daily(spark, f"{sf001}/daily_store.parquet")
    for by in [(), ("year", "month")]:
        assert_same_rows(rows_of_spark(summary_stats(daily, by=by, in_memory_limit=0)),
                         rows_of_spark(summary_stats(daily, by=by)), what=str(by))


@pytest.mark.parametrize("accuracy", [50, 200, 1000])
def test_exact_quantiles_bracket_path_matches_numpy(spark, accuracy):
    from airshed.operators.quantiles import exact_quantiles

    # made-up values: groups larger than the sketch accuracy take the bracket
    # path; one group is mostly ties, one has a long tail
    rnd = random.Random(accuracy)
    rows = [("ties", float(rnd.choice([1, 2, 2, 2, 3]))) for _ in range(3000)]
    rows += [("tail", rnd.paretovariate(1.5)) for _ in range(4000)]
    rows += [("small", float(i)) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", qs, accuracy=accuracy).collect()}
    for g in ("ties", "tail", "small"):
        vals = np.array([v for k, v in rows if k == g])
        want = np.percentile(vals, [q * 100 for q in qs])
        assert [got[g][f"q{i}"] for i in range(len(qs))] == pytest.approx(list(want), rel=1e-12, abs=1e-12), g
