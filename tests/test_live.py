"""Live pairing and live alerts: whatever the batches and restarts, the result is that of the whole table."""

from __future__ import annotations

import datetime as dt
import os
import random
import time
from collections import Counter

import pytest

from airshed.operators.cleaning import clean_feed
from airshed.schemas import POLLUTION, WEATHER
from airshed.streaming import closing_line, feed_line_stream, latest_alerts, run_live_alerts, run_live_pairing
from airshed.streaming.ingest import feed_table_schema
from airshed.streaming.live import RUNNING, Watch

START, RAW = dt.datetime(2023, 12, 30, 22, 58), "/raw/archive"


def land(folder, lines):
    """Put lines as the newest file into a watched folder."""
    part = f"{folder}-part-{len(os.listdir(folder)) if os.path.isdir(folder) else 0}"
    lines.coalesce(1).write.parquet(part)
    os.makedirs(folder, exist_ok=True)
    n = len([x for x in os.listdir(folder) if x.endswith(".parquet")])
    name = next(x for x in os.listdir(part) if x.endswith(".parquet"))
    os.rename(os.path.join(part, name), os.path.join(folder, f"{n:03}.parquet"))
    os.utime(os.path.join(folder, f"{n:03}.parquet"), (1_700_000_000 + n, 1_700_000_000 + n))


def lines_of(spark, feed, rows):
    """(time, location, first measure) as made-up lines of a feed."""
    schema = feed_table_schema(feed)
    known = [{"location": s, "lat": 42.0, "lon": 23.0, "timestamp": t, "source_file": f"{RAW}/2023_{feed.token}.csv", **dict.fromkeys(feed.measures, 1.0), feed.measures[0]: x} for t, s, x in rows]
    return spark.createDataFrame([tuple(k.get(f.name) for f in schema.fields) for k in known], schema)


def waves(r, rows, n):
    """``rows`` in the order of their times, cut into ``n`` files anywhere, also within an instant."""
    rows = sorted(rows, key=lambda x: x[0])
    cuts = sorted(r.sample(range(1, len(rows)), n - 1))
    return [rows[a:b] for a, b in zip([0, *cuts], [*cuts, len(rows)])]


@pytest.mark.parametrize("seed", [0, 1])
def test_live_pairs_equal_all_pairs(spark, scratch, seed):
    r = random.Random(seed)
    seconds = [r.randint(0, 400) for _ in range(120)]
    pm = [(START + dt.timedelta(seconds=s), r.choice([1, 1, 1, 2]), float(k)) for k, s in enumerate(seconds)]
    wx = [(START + dt.timedelta(seconds=r.choice(seconds) + r.randint(-4, 4)), r.choice([1, 1, 2, 3]), float(k)) for k in range(60)]
    pm, wx = pm + pm[:9], wx + wx[:9]  # repeated lines
    want = Counter()
    for t, s, x in pm:
        found = [(w, y) for w, site, y in wx if site == s and abs(w - t) <= dt.timedelta(seconds=2)]
        want.update((t, s, x, *f) for f in found or [(None, None)])
    assert sum(w[3] is None for w in want) > 5

    feeds = [(POLLUTION, os.path.join(scratch, "pm"), waves(r, pm, 4), 3), (WEATHER, os.path.join(scratch, "wx"), waves(r, wx, 3), 1)]
    out, checkpoint = os.path.join(scratch, "pairs"), os.path.join(scratch, "checkpoint")

    def run():
        streams = [clean_feed(feed_line_stream(spark, folder, feed, RAW, files_per_trigger=1), feed) for feed, folder, *_ in feeds]
        run_live_pairing(*streams, out, checkpoint).awaitTermination()

    # the particulate feed runs ahead; the job stops and starts again in between
    for feed, folder, parts, first in feeds:
        for part in parts[:first]:
            land(folder, lines_of(spark, feed, part))
    run()
    for feed, folder, parts, first in feeds:
        for part in parts[first:]:
            land(folder, lines_of(spark, feed, part))
        land(folder, closing_line(spark, feed, RAW, START + dt.timedelta(hours=2)))
    run()
    run()  # nothing new
    got = Counter((x.timestamp, x.location, x.PM10, x.weather_timestamp, x.temperature) for x in spark.read.parquet(out).collect())
    assert got == want


def test_live_pairing_keeps_few_readings_and_repeats_none_after_a_stop(spark, scratch):
    folders = [(feed, os.path.join(scratch, feed.name)) for feed in (POLLUTION, WEATHER)]
    out, checkpoint = os.path.join(scratch, "pairs"), os.path.join(scratch, "checkpoint")

    def run():
        run_live_pairing(*(clean_feed(feed_line_stream(spark, folder, feed, RAW, files_per_trigger=1), feed) for feed, folder in folders), out, checkpoint).awaitTermination()
        return Counter((x.timestamp, x.weather_timestamp) for x in spark.read.parquet(out).collect())

    for part in range(3):
        for feed, folder in folders:
            step = 1 if feed is POLLUTION else 2
            land(folder, lines_of(spark, feed, [(START + dt.timedelta(minutes=k), 1, 1.0) for k in range(100 * part, 100 * part + 100, step)]))
    found = run()
    # the last minutes are still open; every other reading is given out, half of them without weather
    assert 296 <= sum(found.values()) <= 300 and max(found.values()) == 1 and sum(w is None for _, w in found) >= 147
    assert 0 < spark.read.parquet(f"{checkpoint}/readings/0").count() <= 6
    # as if the job had stopped before it noted the last batch as done
    for name in ("2", ".2.crc"):
        os.remove(f"{checkpoint}/commits/{name}")
    assert run() == found


@pytest.mark.parametrize("seed", [0, 1])
def test_live_alerts_equal_every_hour_looked_at(spark, scratch, seed):
    r = random.Random(seed)
    rows = []
    for s in range(5):
        hour = r.uniform(0, 30)
        while hour < 260:
            rows += [(START + dt.timedelta(seconds=int(hour * 3600)), s, r.choice([10.0, 50.0, 60.0, 120.0]) * (s > 0))] * r.choice([1, 1, 2])
            hour += r.choice([0.5, 3.0, 12.0, 24.0, r.uniform(0, 60)])
    rows.append((START.replace(minute=0) + dt.timedelta(hours=40), 1, 500.0))  # on the hour
    latest = max(x[0] for x in rows)
    last = latest.replace(minute=0, second=0) + dt.timedelta(hours=1)
    want = set()
    for s in range(5):
        run, hour = [], START.replace(minute=0)
        while hour <= last + dt.timedelta(hours=1):
            day = [x for t, site, x in rows if site == s and hour - dt.timedelta(hours=24) <= t < hour]
            if hour <= last and day and sum(day) / len(day) > 50 + 1e-9:
                run.append((hour, sum(day) / len(day)))
            elif run:
                want.add((s, run[0][0], hour if hour <= last else None, len(run), round(max(m for _, m in run), 6)))
                run = []
            hour += dt.timedelta(hours=1)
    assert {w[2] is None for w in want} == {True, False}

    folder, out, checkpoint = (os.path.join(scratch, x) for x in ("pm", "alerts", "checkpoint"))

    def run_job():
        run_live_alerts(clean_feed(feed_line_stream(spark, folder, POLLUTION, RAW, files_per_trigger=1), POLLUTION), out, checkpoint).awaitTermination()

    parts = waves(r, rows, 5)
    for part in parts[:3]:
        land(folder, lines_of(spark, POLLUTION, part))
    run_job()
    announced = {(x.location, x.start_ts) for x in spark.read.parquet(out).collect()}
    assert announced and announced <= {w[:2] for w in want}
    for part in parts[3:]:
        land(folder, lines_of(spark, POLLUTION, part))
    land(folder, closing_line(spark, POLLUTION, RAW, last + dt.timedelta(minutes=30)))
    run_job()
    run_job()
    got = [(*x[:4], round(x.peak_PM10, 6)) for x in latest_alerts(spark.read.parquet(out)).collect()]
    assert len(got) == len(want) and set(got) == want


def test_years_that_arrive_at_once_take_time_in_proportion():
    hours = 30_000
    watch = Watch(50.0, {h: (2, 120.0 if h % 100 < 50 else 20.0) for h in range(hours)}, 0, 0, 0, 0.0)
    began = time.perf_counter()
    news = list(watch.advance(hours + 48))
    assert time.perf_counter() - began < 5
    assert len(news) == hours // 100 and not any(end == RUNNING for _, end, *_ in news)
    assert news[0] == (1, 55, 54, 60.0) and not watch.hours
