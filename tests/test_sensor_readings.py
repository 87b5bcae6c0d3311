"""Outlying readings and silent sensors, against plain versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import correlation, median

import pytest

from airshed.operators import readings as readings_ops
from airshed.operators.readings import closest_sensors, outlier_readings, sensor_outages
from airshed.operators.summaries import read_summaries, span_percentiles, write_summaries

START = dt.datetime(2023, 12, 30, 5)
LINES = "sensor_id long, location long, timestamp timestamp_ntz"


def at(hours):
    return START + dt.timedelta(seconds=round(hours * 3600))


@pytest.mark.parametrize("stretch,cells", [(30, 1 << 20), (1, 64)])
def test_outliers_equal_all_surroundings(spark, monkeypatch, stretch, cells):
    monkeypatch.setattr(readings_ops, "STRETCH", stretch)
    monkeypatch.setattr(readings_ops, "CELLS", cells)
    r, rows = random.Random(0), []
    for s in range(4):
        for _ in range(250):
            row = (s, r.choice([1, 2]), at(r.choice([r.randint(0, 200), r.uniform(0, 200)])), *[round(r.gauss(20, 1) * r.choice([1] * 15 + [5]), 1) for _ in "ab"])
            rows += [row] * r.choice([1, 1, 1, 3])
    rows += [(0, 1, at(3), math.inf, 20.0), (9, 1, at(0), 5.0, 5.0), (8, 1, at(0), 1.0, 1.0), (8, 1, at(12), 1.0, 1.0), (8, 1, at(24), 50.0, 1.0)]
    want = Counter()
    for k, measure in ((3, "PM10"), (4, "PM2_5")):
        held = defaultdict(list)
        for row in rows:
            if math.isfinite(row[k]):
                held[row[0]].append(row)
        for own in held.values():
            for row in own:
                around = [x[k] for x in own if abs(x[2] - row[2]) <= dt.timedelta(hours=6)]
                typical = median(around)
                spread = median(abs(x - typical) for x in around)
                if abs(row[k] - typical) > 4 * spread + 1e-6:
                    want[(*row[:3], measure, row[k], round(typical, 6), round(spread, 6))] += 1
    table = spark.createDataFrame(rows, LINES + ", PM10 double, PM2_5 double")
    got = Counter((*x[:5], round(x.typical, 6), round(x.spread, 6)) for x in outlier_readings(table, hours=6, factor=4).collect())
    assert got == want and sum(want.values()) > 50
    assert outlier_readings(table.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_outages_equal_all_successive_readings(spark, seed):
    r, lines = random.Random(seed), {"pollution": [], "weather": []}
    for feed in lines:
        for s in range(6):
            hour = r.uniform(0, 50)
            while hour < 400:
                place = s if r.random() < 0.9 else r.randint(0, 5)
                lines[feed] += [(s, place, at(hour))] * r.choice([1, 2]) + [(s, place + 1, at(hour))] * (r.random() < 0.1)
                hour += r.choice([1, 5, 23, 24, 25, r.uniform(0, 90)])
    everything = [(feed, *x) for feed, own in lines.items() for x in own]
    last, want = max(x[3] for x in everything), set()
    for sensor in {x[:2] for x in everything}:
        times = sorted({x[3] for x in everything if x[:2] == sensor})
        for a, b in zip(times, [*times[1:], None]):
            if (b or last) - a > dt.timedelta(hours=24):
                place = min(x[2] for x in everything if x[:2] == sensor and x[3] == a)
                others = any(x[2] == place and x[:2] != sensor and x[3] > a and (b is None or x[3] < b) for x in everything)
                want.add((*sensor, a, b, int(((b or last) - a).total_seconds()), place, not others))
    frames = [spark.createDataFrame(own, LINES) for own in lines.values()]
    got = [tuple(x) for x in sensor_outages(*frames).collect()]
    assert len(got) == len(want) and set(got) == want and {w[-1] for w in want} == {True, False}
    assert sensor_outages(*[f.limit(0) for f in frames]).count() == 0


@pytest.mark.parametrize("block,strip", [(2048, 256), (4, 3)])
def test_closest_sensors_equal_every_pair(spark, monkeypatch, block, strip):
    monkeypatch.setattr(readings_ops, "BLOCK", block)
    monkeypatch.setattr(readings_ops, "STRIP", strip)
    r = random.Random(3)
    city, rows = [r.uniform(5, 50) for _ in range(40)], []
    for s in range(20):
        for n in range(40):
            for _ in range(r.choice([0, 1, 1, 2])):
                rows.append((s, at(24 * n), {17: 7.3, 18: math.inf}.get(s, city[n] * (s + 1) + r.gauss(0, 9 * s))))
    rows += [(100, t, x) for s, t, x in rows if s == 5] + [(101, at(0), 1.0)]  # a device registered twice; one that hardly reported
    values = defaultdict(lambda: defaultdict(list))
    for s, t, x in rows:
        if math.isfinite(x):
            values[s][t.date()].append(x)
    means = {s: {d: sum(v) / len(v) for d, v in own.items()} for s, own in values.items()}
    want = {}
    for s, own in means.items():
        found = []
        for o, other in means.items():
            days = own.keys() & other.keys()
            x, y = [own[d] for d in days], [other[d] for d in days]
            if o != s and len(days) >= 15 and max(x) > min(x) and max(y) > min(y):
                found.append((round(correlation(x, y), 7), -o, len(days)))
        want[s] = (lambda c, o, n: (-o, n, c))(*max(found)) if found else (None, None, None)
    table = spark.createDataFrame([(*x, x[1].date()) for x in rows], "sensor_id long, timestamp timestamp_ntz, PM2_5 double, date date")
    got = {x.sensor_id: (x.other_sensor_id, x.common_days, x.correlation and round(x.correlation, 7)) for x in closest_sensors(table, days=15).collect()}
    assert got == want and got[5][0] == 100 and got[17] == (None, None, None) and 18 not in got
    assert closest_sensors(table.limit(0)).count() == 0


def test_span_percentiles_come_from_stored_months(spark, scratch):
    r = random.Random(4)
    rows = [(dt.date(2023, m, d), r.choice([r.gauss(30, 9), 999.9, 5.0]), r.uniform(0, 9)) for m, n in ((1, 3), (2, 30_000), (4, 12_000)) for d in [1 + k % 28 for k in range(n)]]
    rows.append((dt.date(2023, 1, 5), math.inf, -math.inf))
    table = spark.createDataFrame(rows, "date date, PM10 double, PM2_5 double")
    write_summaries(table.where("month(date) < 4"), scratch)
    before = {(d, f) for d, _, files in os.walk(scratch) for f in files if f.endswith(".parquet")}
    write_summaries(table.where("month(date) = 4"), scratch)
    assert before < {(d, f) for d, _, files in os.walk(scratch) for f in files if f.endswith(".parquet")}
    got = span_percentiles(read_summaries(spark, scratch)).collect()
    assert len(got) == 6 * 2
    for x in got:
        values = sorted(row[1 + (x.measure == "PM2_5")] for row in rows if x.first_month <= row[0].replace(day=1) <= x.last_month)
        assert x.n == len(values)
        for q, v in ((0.1, x.p10), (0.5, x.p50), (0.9, x.p90)):
            low, high = bisect_left(values, v) + 1, bisect_right(values, v)
            assert low <= high and low / x.n - 0.01 - 1 / x.n <= q <= high / x.n + 0.01 + 1 / x.n
