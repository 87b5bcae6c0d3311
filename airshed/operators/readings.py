"""What single sensors report: outlying values, times of silence, and series that follow each other."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.expressions import is_finite
from airshed.operators.groups import stored
from airshed.operators.pairing import microseconds

#: A task looks at a sensor for this many times the width of a value's surroundings.
STRETCH = 30
#: Values that a step of the search for outliers sorts at once.
CELLS = 1 << 20


def _medians(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Median of each row of ``values``, each value counted as often as ``counts`` says."""
    order = np.argsort(values, axis=1)
    upto = np.cumsum(np.take_along_axis(counts, order, 1), axis=1)
    total = upto[:, -1:]
    middle = [np.take_along_axis(values, np.take_along_axis(order, (upto <= k).sum(axis=1, keepdims=True), 1), 1)[:, 0] for k in ((total - 1) // 2, total // 2)]
    return (middle[0] + middle[1]) / 2


def surroundings(at: np.ndarray, values: np.ndarray, counts: np.ndarray, wanted: np.ndarray, near: int) -> tuple[np.ndarray, np.ndarray]:
    """Median, and median distance from it, of the values at most ``near`` away from each ``wanted`` time; ``at`` ascends."""
    low, high = np.searchsorted(at, wanted - near), np.searchsorted(at, wanted + near, "right")
    typical, spread = np.empty(len(wanted)), np.empty(len(wanted))
    a = 0
    while a < len(wanted):
        width = np.maximum.accumulate((high - low)[a: a + CELLS])
        b = a + max(1, int(np.searchsorted(width * np.arange(1, len(width) + 1), CELLS)))
        place = low[a:b, None] + np.arange(width[min(b - a, len(width)) - 1])
        inside = place < high[a:b, None]
        place = np.minimum(place, len(at) - 1)
        own, n = np.where(inside, values[place], np.inf), np.where(inside, counts[place], 0)
        typical[a:b] = _medians(own, n)
        spread[a:b] = _medians(np.abs(own - typical[a:b, None]), n)
        a = b
    return typical, spread


def outlier_readings(readings: DataFrame, hours: float = 12, factor: float = 8) -> DataFrame:
    """Particulate values far from what the same sensor reports within ``hours`` before and after.

    ``readings`` has sensor_id, location, timestamp, PM10 and PM2_5.  ``typical`` is the median of the
    surrounding values, the value itself included, and ``spread`` the median of their
    distances from it.  A value more than ``factor`` times the spread away is an outlier;
    its row appears as often as it was reported.  Infinite values are left out.

    Repeated readings are counted before the shuffle.  A sensor's time line is cut into
    stretches, with the values near a border in both, so no sensor is bound to one task.
    """
    near = int(hours * 3_600_000_000)
    stretch = max(1, STRETCH * 2 * near)
    measures = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in ("PM10", "PM2_5")]))
    # both measures are still in one row here, which halves what a task holds
    repeats = readings.groupBy("sensor_id", "location", "timestamp", "PM10", "PM2_5").agg(F.count(F.lit(1)).alias("n"))
    counted = (repeats.select("sensor_id", "location", "timestamp", "n", measures).where(is_finite("value"))
               .withColumn("at", microseconds("timestamp")))
    dealt = counted.withColumn("stretch", F.explode(F.sequence(F.floor((F.col("at") - near) / stretch), F.floor((F.col("at") + near) / stretch))))

    def find(part: pa.Table) -> pa.Table:
        part = part.sort_by("at")
        at, values, n = (part.column(c).to_numpy() for c in ("at", "value", "n"))
        own = np.flatnonzero(at // stretch == part.column("stretch")[0].as_py())
        times, back = np.unique(at[own], return_inverse=True)
        typical, spread = surroundings(at, values, n, times, near)
        far = np.abs(values[own] - typical[back]) > factor * spread[back] + 1e-6
        found, back = part.take(pa.array(own[far])), back[far]
        return found.select(["sensor_id", "location", "timestamp", "measure", "value", "n"]).append_column("typical", pa.array(typical[back])).append_column("spread", pa.array(spread[back]))

    found = dealt.groupBy("sensor_id", "measure", "stretch").applyInArrow(
        find, "sensor_id long, location long, timestamp timestamp_ntz, measure string, value double, n long, typical double, spread double")
    return found.select("sensor_id", "location", "timestamp", "measure", "value", "typical", "spread", F.explode(F.expr("sequence(1L, n)")).alias("_")).drop("_")


def sensor_outages(pollution: DataFrame, weather: DataFrame, limit_hours: float = 24) -> DataFrame:
    """Times longer than ``limit_hours`` during which a sensor reported nothing.

    Takes all lines of both feeds (sensor_id, location, timestamp).  ``next_ts`` is null
    where the sensor stays silent until the latest reading of all; ``seconds`` then ends there.
    ``location`` is where it reported last (the smallest, if several).  ``site_silent`` tells whether all other
    sensors of that site were silent meanwhile too, as when power or network fail.

    Time is cut into spans as long as the limit.  Two readings in one span are never too far apart, so each
    sensor's first and last reading of a span are enough, and those are found
    before the shuffle.  Of a site's span, the two earliest and the two latest sensors tell whether
    one other than the silent one reported.
    """
    limit = int(limit_hours * 3_600_000_000)
    span = f"({{0}} - pmod({{0}}, {limit})) div {limit}"
    lines = pollution.select(F.lit("pollution").alias("feed"), "sensor_id", "location", "timestamp").unionByName(
        weather.select(F.lit("weather").alias("feed"), "sensor_id", "location", "timestamp"))
    spans = (lines.withColumn("at", microseconds("timestamp")).groupBy("feed", "sensor_id", "location", F.expr(span.format("at")).alias("span"))
             .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")))

    sensor = Window.partitionBy("feed", "sensor_id").orderBy("span")
    end = lines.agg(F.max("timestamp").alias("end")).select(microseconds("end")).scalar()
    gaps = (spans.groupBy("feed", "sensor_id", "span")
            .agg(F.min("first").alias("first"), F.min("first_ts").alias("first_ts"), F.max("last").alias("last"), F.max("last_ts").alias("last_ts"),
                 F.max(F.struct("last", -F.col("location"))).alias("where"))
            .withColumn("next", F.lead("first").over(sensor)).withColumn("next_ts", F.lead("first_ts").over(sensor))
            .withColumn("silent", F.coalesce("next", end) - F.col("last")).where(F.col("silent") > limit)
            .select("feed", "sensor_id", "span", "last", "last_ts", "next", "next_ts", "silent", (-F.col("where.col2")).alias("location")))

    def two(order: Column) -> Column:
        return F.row_number().over(Window.partitionBy("location", "span").orderBy(order, "feed", "sensor_id"))

    name = F.struct("feed", "sensor_id")
    ranked = spans.withColumn("early", two(F.asc("first"))).withColumn("late", two(F.desc("last"))).where("early <= 2 OR late <= 2")
    sites = (ranked.groupBy("location", "span")
             .agg(F.collect_list(F.when(F.col("early") <= 2, F.struct(name.alias("who"), "first"))).alias("earliest"),
                  F.collect_list(F.when(F.col("late") <= 2, F.struct(name.alias("who"), "last"))).alias("latest"))
             .withColumn("following", F.lead(F.struct("span", "earliest")).over(Window.partitionBy("location").orderBy("span"))))
    others = F.expr(f"""exists(latest, x -> x.who <> struct(feed, sensor_id) AND x.last > last)
                       OR (following IS NOT NULL AND (next IS NULL OR following.span < {span.format("next")}
                           OR (following.span = {span.format("next")} AND exists(following.earliest, x -> x.who <> struct(feed, sensor_id) AND x.first < next))))""")
    return (gaps.join(sites, ["location", "span"])
            .select("feed", "sensor_id", "last_ts", "next_ts", F.expr("silent div 1000000").alias("seconds"), "location", (~others).alias("site_silent")))


#: Sensors that a task compares with as many others, and how many of them at once.
BLOCK, STRIP = 2048, 256


def _best_matches(left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...], days: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each series of ``left``: its best match in ``right``, their common days and correlation (-inf if none compares).

    A side is (ids, values, known), ascending by id; ``values`` has a row per series and a column per day, 0 where not ``known``.
    """
    (ids, x, m), (other, y, k) = left, right
    n, sx, sy = m @ k.T, x @ k.T, m @ y.T
    spread_x, spread_y = n * ((x * x) @ k.T), n * (m @ (y * y).T)
    vx, vy = spread_x - sx * sx, spread_y - sy * sy
    # a series that never changes on the common days leaves nothing but rounding
    valid = (n >= days) & (vx > 1e-12 * spread_x) & (vy > 1e-12 * spread_y) & (ids[:, None] != other[None, :])
    r = np.where(valid, (n * (x @ y.T) - sx * sy) / np.sqrt(np.where(valid, vx * vy, 1)), -np.inf)
    best = r.argmax(axis=1)
    each = np.arange(len(ids))
    return best, n[each, best], r[each, best]


def closest_sensors(readings: DataFrame, days: int = 60) -> DataFrame:
    """For each particulate sensor, the one whose daily PM2.5 follows it most closely, anywhere in the network.

    (sensor_id, other_sensor_id, common_days, correlation); a correlation near 1 exposes a device registered twice.  Two
    sensors are compared if both have values on at least ``days`` common dates and neither is constant over these; ties go to the smaller id.  A sensor
    that compares with none has nulls.

    Every two sensors are compared, so the choice is exact, but as matrix products of
    whole blocks of series; only each sensor's best match of a block leaves its task.  A series is bounded by the calendar.
    """
    series = stored(readings.where(is_finite("PM2_5")).groupBy("sensor_id", F.unix_date("date").alias("day")).agg(F.avg("PM2_5").alias("value"))
                    .groupBy("sensor_id").agg(F.collect_list("day").alias("days"), F.collect_list("value").alias("values")), "sensor-series")
    first, last, n = series.agg(F.min(F.array_min("days")), F.max(F.array_max("days")), F.count(F.lit(1))).first()
    blocks = max(1, -(-n // BLOCK))
    own = F.pmod(F.xxhash64("sensor_id"), F.lit(blocks))
    dealt = (series.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
             .withColumns({"a": F.least("own", "other"), "b": F.greatest("own", "other")}))

    def side(part: pa.Table) -> tuple[np.ndarray, ...]:
        part = part.sort_by("sensor_id")
        x, known = np.zeros((len(part), last - first + 1)), np.zeros((len(part), last - first + 1))
        for row, at, values in zip(range(len(part)), part.column("days"), part.column("values")):
            at, values = at.values.to_numpy() - first, values.values.to_numpy()
            x[row, at], known[row, at] = values - values.mean(), 1
        return part.column("sensor_id").to_numpy(), x, known

    def compare(part: pa.Table) -> pa.Table:
        a, b, which = part.column("a")[0].as_py(), part.column("b")[0].as_py(), part.column("own").to_numpy()
        sides = [side(part.filter(pa.array(which == k))) for k in (a, b)]
        rows = []
        for left, right in [(0, 1), (1, 0)][: 1 + (a != b)]:
            left, right = sides[left], sides[right]
            for at in range(0, len(left[0]) if len(right[0]) else 0, STRIP):
                strip = tuple(v[at: at + STRIP] for v in left)
                best, common, r = _best_matches(strip, right, days)
                found = np.isfinite(r)
                rows.append((strip[0][found], right[0][best[found]], common[found].astype(np.int64), r[found]))
        columns = [np.concatenate(c) for c in zip(*rows)] if rows else [np.zeros(0, np.int64)] * 3 + [np.zeros(0)]
        return pa.table([pa.array(c) for c in columns], ["sensor_id", "other_sensor_id", "common_days", "correlation"])

    matches = dealt.groupBy("a", "b").applyInArrow(compare, "sensor_id long, other_sensor_id long, common_days long, correlation double")
    best = matches.groupBy("sensor_id").agg(F.max_by(F.struct("other_sensor_id", "common_days", "correlation"), F.struct("correlation", -F.col("other_sensor_id"))).alias("best"))
    return series.select("sensor_id").join(best, "sensor_id", "left").select("sensor_id", "best.*")
