"""Level shifts, trends, filled days, events and subtotals of stations, against plain versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import combinations
from statistics import median

import numpy as np
import pytest

from airshed.functions.expressions import normal_chance
from airshed.operators.comparison import fair_station_levels
from airshed.operators.gaps import filled_station_days
from airshed.operators.levels import level_shifts, long_term_trend, stretches
from airshed.operators.space import pollution_events
from airshed.operators.statistics import subtotal_report
from airshed.schemas import DAILY_SCHEMA

DAY = dt.date(2021, 12, 20)


def daily(spark, rows):
    """(location, lat, lon, day number, PM10, PM2.5) as stored daily rows."""
    dates = [DAY + dt.timedelta(days=r[3]) for r in rows]
    return spark.createDataFrame([(*r[:3], d, *r[4:], 0.0, 0.0, 0.0, d.year, d.month) for r, d in zip(rows, dates)], DAILY_SCHEMA)


def random_days(seed, stations=12, days=60, share=0.6, step=1.0):
    """Days of made-up stations in two places, with repeated rows, second positions, gaps and unusable values."""
    r, rows = random.Random(seed), []
    for s in range(stations):
        for n in range(days):
            if r.random() < share:
                row = (s, 42.0 + 0.004 * (s % 4) + (s > 8), 23.0 + 0.004 * (s // 4), n, round(r.uniform(20, 70) / step) * step, round(r.uniform(1, 40), 1))
                rows += [row] * r.choice([1, 1, 1, 2])
                if r.random() < 0.1:
                    rows.append((s, 42.0, 23.02, *row[3:5], row[5] + 3))
                if r.random() < 0.1:
                    rows.append((*row[:4], *r.choice([(math.nan, math.nan), (math.inf, -math.inf)])))
    return rows


def station_values(rows, metric):
    """Mean of a metric by station and day number, unusable rows left out."""
    held = defaultdict(list)
    for row in rows:
        if math.isfinite(row[metric]):
            held[row[0], row[3]].append(row[metric])
    return {k: sum(v) / len(v) for k, v in held.items()}


def best_cuts(x, penalty):
    """Every way to cut ``x`` tried."""
    def cost(ends):
        parts = [x[a:b] for a, b in zip((0, *ends), (*ends, len(x)))]
        return sum(sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts) + penalty * len(ends)
    options = [ends for k in range(len(x)) for ends in combinations(range(1, len(x)), k)]
    least = min(map(cost, options))
    return next([*ends, len(x)] for ends in options if cost(ends) <= least + 1e-9)


@pytest.mark.parametrize("seed", range(60))
def test_stretches_equal_every_way_to_cut(seed):
    r = random.Random(seed)
    x = [r.choice([0, 0, 3, 5]) + r.choice([0.0, r.gauss(0, 1)]) for _ in range(r.randint(1, 10))]
    penalty = r.choice([0.5, 2.0, 8.0])
    got, want = stretches(np.array(x), penalty), best_cuts(x, penalty)
    whole = lambda ends: sum(np.var(x[a:b]) * (b - a) for a, b in zip([0, *ends], ends)) + penalty * (len(ends) - 1)
    assert whole(got) == pytest.approx(whole(want), abs=1e-9) and len(got) == len(want)


def test_level_shifts_follow_the_city(spark):
    rows = random_days(0, stations=9, share=0.9) + [(77, 42.0, 23.0, 5, 1.0, -3.0), (78, 42.0, 23.0, 500, 1.0, 9.0)]
    # one station doubles its level on day 30
    mid = {n: median(v for (_, m), v in station_values(rows, 5).items() if m == n and v > 0) for n in range(60)}
    rows += [(50, 42.0, 23.0, n, 1.0, mid[n] * (2 if n >= 30 else 1) * (1 + n % 3 / 50)) for n in range(60)]
    values = {k: v for k, v in station_values(rows, 5).items() if v > 0}
    city = {n: median(v for (_, m), v in values.items() if m == n) for n in {n for _, n in values}}
    want = set()
    for s in {s for s, _ in values}:
        days = sorted(n for x, n in values if x == s)
        x = [math.log(values[s, n] / city[n]) for n in days]
        noise = sum((a - b) ** 2 for a, b in zip(x, x[1:])) / max(1, len(x) - 1) / 2
        ends = stretches(np.array(x), 4 * noise * math.log(len(x))) if noise else [len(x)]
        for a, b in zip([0, *ends], ends):
            want.add((s, days[a], days[b - 1], b - a, round(math.exp(sum(x[a:b]) / (b - a)), 9)))
    found = {(r.location, (r.first_date - DAY).days, (r.last_date - DAY).days, r.days, round(r.level, 9)) for r in level_shifts(daily(spark, rows)).collect()}
    assert found == want
    assert [w[1:4] for w in sorted(want) if w[0] == 50] == [(0, 29, 30), (30, 59, 30)] and (78, 500, 500, 1, 1.0) in want
    assert level_shifts(daily(spark, rows).limit(0)).count() == 0


def test_normal_chances(spark):
    values = [0.0, 1e-9, 0.3, -1.0, 1.96, 2.828, 2.829, -3.5, 8.0, 30.0]
    rows = spark.createDataFrame([(z,) for z in [*values, None]], "z double").select("z", normal_chance("z").alias("p")).collect()
    assert all(r.p == (None if r.z is None else pytest.approx(math.erfc(abs(r.z) / math.sqrt(2)), rel=1e-11)) for r in rows)


def test_trend_equals_all_pairs(spark):
    r = random.Random(1)
    # one value a month; whole numbers, so that some tie
    months = {(s, y, m): float(r.randint(5, 9) + s * y % 7) for s in range(5) for y in range(2019, 2025) for m in range(1, 13) if r.random() < 0.5}
    months |= {(9, 2020, 1): 4.0, (8, 2020, 1): 4.0, (8, 2022, 1): 4.0}
    rows = [(s, 0.0, 0.0, (dt.date(y, m, d) - DAY).days, 0.0, v + e) for (s, y, m), v in months.items() for d, e in ((3, 1.0), (9, -1.0))]
    got = {t.location: t for t in long_term_trend(daily(spark, [*rows, (9, 0.0, 0.0, 0, 0.0, math.nan)])).collect()}
    assert set(got) == {s for s, _, _ in months}
    for s, t in got.items():
        own = {k[1:]: v for k, v in months.items() if k[0] == s}
        pairs = [((y2 - y1), own[y2, m] - v) for (y1, m), v in own.items() for y2 in range(y1 + 1, 2030) if (y2, m) in own]
        variance = 0
        for m in range(1, 13):
            values = [v for (_, x), v in own.items() if x == m]
            n = len(values)
            variance += (n * (n - 1) * (2 * n + 5) - sum(c * (c - 1) * (2 * c + 5) for c in (values.count(v) for v in set(values)))) / 18
        assert (t.months, t.pairs) == (len(own), len(pairs))
        assert t.slope == (pytest.approx(median(d / years for years, d in pairs)) if pairs else None)
        rises = sum((d > 0) - (d < 0) for _, d in pairs)
        z = (rises - (rises > 0) + (rises < 0)) / math.sqrt(variance) if variance else None
        assert t.p_value == (None if z is None else pytest.approx(math.erfc(abs(z) / math.sqrt(2))))


def test_estimates_never_draw_on_the_day_itself(spark):
    rows = random_days(2, stations=6, days=50, share=0.5)
    found = {(r.location, (r.date - DAY).days): r for r in filled_station_days(daily(spark, rows)).collect()}
    values = station_values(rows, 5)
    assert len(found) == 6 * 50 and all(math.isfinite(r.estimate) for r in found.values())
    assert all(r.actual == pytest.approx(values[k]) and r.filled == r.actual if k in values else r.actual is None and r.filled == r.estimate for k, r in found.items())
    for key in random.Random(0).sample(sorted(values), 5):
        changed = [(*x[:5], 999.0) if (x[0], x[3]) == key else x for x in rows]
        again = {(r.location, (r.date - DAY).days): r for r in filled_station_days(daily(spark, changed)).collect()}
        assert again[key].actual == 999.0 and again[key].estimate == pytest.approx(found[key].estimate, rel=1e-9)


def test_estimates_beat_the_mean_of_other_stations(spark):
    r = random.Random(5)
    level = [20 + 15 * math.sin(n / 9) for n in range(150)]
    rows = [(s, 42.0, 23.0, n, 0.0, level[n] * (0.5 + s / 4) * math.exp(r.gauss(0, 0.1))) for s in range(8) for n in range(150) if r.random() < 0.7]
    found = [x for x in filled_station_days(daily(spark, rows)).collect() if x.actual is not None]
    assert sum(abs(x.actual - x.estimate) for x in found) < 0.5 * sum(abs(x.actual - x.others) for x in found)


def test_estimates_of_few_stations(spark):
    assert filled_station_days(daily(spark, [])).count() == 0
    alone = filled_station_days(daily(spark, [(1, 0.0, 0.0, 3, 0.0, 7.0)])).collect()
    assert [(r.actual, r.estimate, r.filled) for r in alone] == [(7.0, None, 7.0)]
    single = {(r.date - DAY).days: r.estimate for r in filled_station_days(daily(spark, [(1, 0.0, 0.0, n, 0.0, 7.0) for n in (0, 3)])).collect()}
    assert set(single) == {0, 1, 2, 3} and all(3 < x <= 7.000001 for x in single.values())
    apart = filled_station_days(daily(spark, [(1, 0.0, 0.0, 0, 0.0, 7.0), (2, 0.0, 0.0, 90, 0.0, 9.0)])).collect()
    assert len(apart) == 2 * 91 and all(r.estimate > 0 for r in apart)


def metres(a, b):
    """Great-circle distance by the law of cosines."""
    (la, lo), (lb, lp) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    return 6_371_000 * math.acos(min(1.0, math.sin(la) * math.sin(lb) + math.cos(la) * math.cos(lb) * math.cos(lo - lp)))


@pytest.mark.parametrize("seed,radius,gap", [(0, 600.0, 1), (1, 450.0, 0), (2, 2000.0, 2)])
def test_events_equal_all_pairs_of_high_days(spark, seed, radius, gap):
    rows = random_days(seed, stations=14, days=40, share=0.35)
    held = defaultdict(list)
    for s, lat, lon, n, pm, _ in rows:
        if math.isfinite(pm):
            held[n, s, lat, lon].append(pm)
    high = {k: sum(v) / len(v) for k, v in held.items() if sum(v) / len(v) > 50}
    near = {a: [b for b in high if abs(a[0] - b[0]) <= gap and (a[2:] == b[2:] or metres(a[2:], b[2:]) <= radius)] for a in high}
    cores = {a for a, b in near.items() if len({x[1] for x in b}) >= 3}
    want, left = set(), set(cores)
    while left:
        event, new = set(), {min(left)}
        while new:
            event |= new
            new = {b for a in new for b in near[a] if b in cores} - event
        left -= event
        pm = [high[k] for k in event]
        want.add((*min(event), max(k[0] for k in event), len({k[1] for k in event}), len(event), round(sum(pm) / len(pm), 6), round(max(pm), 6)))
    got = {((r.first_date - DAY).days, r.location, r.lat, r.lon, (r.last_date - DAY).days, r.locations, r.station_days, round(r.mean_PM10, 6), round(r.peak_PM10, 6))
           for r in pollution_events(daily(spark, rows), radius=radius, gap=gap).collect()}
    assert got == want and len(want) > 1
    assert pollution_events(daily(spark, rows), limit=1e9).count() == 0


def test_subtotals_weigh_every_station_day_once(spark):
    rows = random_days(4, stations=5, days=30)
    both = [x for x in rows if math.isfinite(x[4]) and math.isfinite(x[5])]
    values = {m: station_values(both, m) for m in (4, 5)}
    groups = defaultdict(set)
    for s, n in values[4]:
        d = DAY + dt.timedelta(days=n)
        for key in (("station", d.year, d.month, s), ("month", d.year, d.month, None), ("year", d.year, None, None), ("total", None, None, None)):
            groups[key].add((s, n))
    want = {(*k, len({s for s, _ in days}), len(days), *[round(sum(values[m][d] for d in days) / len(days), 9) for m in (4, 5)]) for k, days in groups.items()}
    got = [(*r[:6], *[round(x, 9) for x in r[6:]]) for r in subtotal_report(daily(spark, rows)).collect()]
    assert len(got) == len(want) and set(got) == want
    assert subtotal_report(daily(spark, [])).count() == 0


def test_fair_levels_equal_least_squares(spark):
    # stations 0 to 5 and 10 to 12 never share a date; 20 and 21 meet on one; 30 is alone
    rows = random_days(3, stations=6, days=40, share=0.3) + [(10 + x[0], *x[1:3], 100 + x[3], *x[4:]) for x in random_days(4, stations=3, days=9, share=0.6)]
    rows += [(20, 0.0, 0.0, n, 0.0, 5.0 + n % 7) for n in range(200, 230)] + [(21, 0.0, 0.0, n, 0.0, 9.0 - n % 5) for n in range(229, 260)] + [(30, 0.0, 0.0, 300, 0.0, 4.0)]
    values = station_values(rows, 5)
    stations, dates = sorted({s for s, _ in values}), sorted({d for _, d in values})
    a = np.zeros((len(values), len(stations) + len(dates)))
    for k, (s, d) in enumerate(values):
        a[k, stations.index(s)] = a[k, len(stations) + dates.index(d)] = 1
    fit = np.linalg.lstsq(a, np.array(list(values.values())), rcond=None)[0]
    groups = {s: 0 if s < 10 else 10 if s < 20 else 20 if s < 30 else 30 for s in stations}
    got = {r.location: r for r in fair_station_levels(daily(spark, rows)).collect()}
    assert set(got) == set(stations)
    for k, s in enumerate(stations):
        own = [v for (x, _), v in values.items() if x == s]
        shared = {d for x, d in values if groups[x] == groups[s]}
        fair = fit[k] + np.mean([fit[len(stations) + dates.index(d)] for d in shared])
        assert (got[s].station_group, got[s].days) == (min(x for x in stations if groups[x] == groups[s]), len(own))
        assert got[s].plain_PM2_5 == pytest.approx(np.mean(own)) and got[s].fair_PM2_5 == pytest.approx(fair, rel=1e-9)


def test_fair_levels_of_equal_dates_and_none(spark):
    same = fair_station_levels(daily(spark, [(s, 0.0, 0.0, n, 0.0, 3.0 * s + n * n % 11) for s in range(4) for n in range(20)])).collect()
    assert len(same) == 4 and all(r.fair_PM2_5 == pytest.approx(r.plain_PM2_5) for r in same)
    assert fair_station_levels(daily(spark, [])).count() == 0
