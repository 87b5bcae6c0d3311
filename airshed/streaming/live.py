"""Live jobs on both feeds while they run: pairing readings, and alerts on a day's mean.

Each feed arrives in the order of its timestamps.  What can't change any more is told by
the latest time seen in every feed, less a ``delay`` for lines of one instant that are split
over batches.  The last readings of a feed that ends for good are
settled by a closing line (:func:`closing_line`).
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from airshed.functions.expressions import is_finite
from airshed.operators.pairing import microseconds
from airshed.operators.statistics import PM10_DAILY_LIMIT
from airshed.schemas import FEEDS, POLLUTION, WEATHER, Feed
from airshed.streaming.ingest import feed_table_schema

#: Seconds of a site's time line that one task pairs.
SLOT = 60
HOUR = 3_600_000_000
#: Stands for the end of an alert that still runs.
RUNNING = -1


def closing_line(spark: SparkSession, feed: Feed, raw_dir: str, at: dt.datetime) -> DataFrame:
    """A line that moves the clock of a feed on to ``at`` once no more readings will come.

    An hour is evaluated and a reading is given up once the clock is more than the delay past it.
    It belongs to no site (each feed has a negative number of its own), so it appears in no result.
    """
    known = {"location": -1 - FEEDS.index(feed), "lat": 0.0, "lon": 0.0, "timestamp": at, "source_file": f"{raw_dir.rstrip('/')}/closing_{feed.token}.csv", **{m: 0.0 for m in feed.measures}}
    schema = feed_table_schema(feed)
    return spark.createDataFrame([tuple(known.get(f.name) for f in schema.fields)], schema)


def _with_time(lines: DataFrame, name: str) -> DataFrame:
    # watermarks need a timestamp with a time zone; UTC has no gaps and no repeated hours
    return lines.withColumn(name, F.timestamp_micros(microseconds("timestamp")))


def _reading(feed_lines: DataFrame, is_pm: bool) -> DataFrame:
    """Clean readings of either feed in one shape; the measures of the other feed are null."""
    own = POLLUTION.clean_measures if is_pm else WEATHER.clean_measures
    measures = [(F.col(m) if m in own else F.lit(None).cast("double")).alias(m) for m in (*POLLUTION.clean_measures, *WEATHER.clean_measures)]
    return feed_lines.select(F.lit(is_pm).alias("is_pm"), "location", "lat", "lon", "timestamp", *measures)


def _slot(time: str) -> F.Column:
    return F.expr(f"unix_date(to_date({time})) * {86_400 // SLOT}L + floor((hour({time}) * 3600 + minute({time}) * 60 + second({time})) / {SLOT})")


def live_pairs(readings: DataFrame, settled: F.Column, tolerance: int) -> DataFrame:
    """The pairs that new readings make, and the particulate readings that can't find weather any more.

    ``readings`` holds the new ones of both feeds and those kept from before (``seen``), whose pairs among
    each other are known.  Particulate readings before ``settled`` get no more weather.  A busy site's time
    line is cut into slots that different tasks pair; weather near a border is in both.
    """
    reach = f"INTERVAL {tolerance} SECONDS"
    pm = readings.where("is_pm").select("location", "lat", "lon", "timestamp", "PM10", "PM2_5", "seen", _slot("timestamp").alias("slot"))
    wx = readings.where("NOT is_pm").select(F.col("location").alias("site"), F.col("timestamp").alias("weather_timestamp"), "temperature", "humidity", "pressure", F.col("seen").alias("weather_seen"),
                                            F.explode(F.sequence(_slot(f"timestamp - {reach}"), _slot(f"timestamp + {reach}"))).alias("weather_slot"))
    near = F.expr(f"location = site AND slot = weather_slot AND weather_timestamp BETWEEN timestamp - {reach} AND timestamp + {reach}")
    alone = F.col("weather_timestamp").isNull()
    return (pm.join(wx, near, "left_outer").where((alone & (F.col("timestamp") < settled)) | (~alone & ~(F.col("seen") & F.col("weather_seen"))))
            .select("location", "lat", "lon", "timestamp", "PM10", "PM2_5", "weather_timestamp", "temperature", "humidity", "pressure"))


def _pair_batch(spark: SparkSession, batch: DataFrame, batch_id: int, output: str, kept: str, tolerance: int, delay: int) -> None:
    readings = batch.withColumn("seen", F.lit(False))
    if batch_id:
        readings = readings.unionByName(spark.read.schema(batch.schema).parquet(f"{kept}/{(batch_id - 1) % 2}").withColumn("seen", F.lit(True)))
    readings = readings.persist()
    try:
        # the latest readings of both feeds are always kept, so the clocks never go back
        clocks = [r.latest for r in readings.groupBy("is_pm").agg(F.max("timestamp").alias("latest")).collect()]
        # as long as one feed is silent, everything waits
        settled, weather_settled = (F.to_timestamp_ntz(F.lit(str(min(clocks) - dt.timedelta(seconds=delay + n * tolerance)) if len(clocks) == 2 else None)) for n in (1, 2))
        live_pairs(readings, settled, tolerance).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
        # weather stays longer, so that a kept reading still has all its partners beside it
        gone = F.col("timestamp") < F.when(F.col("is_pm"), settled).otherwise(weather_settled)
        readings.where(~F.coalesce(gone, F.lit(False))).drop("seen").write.mode("overwrite").parquet(f"{kept}/{batch_id % 2}")
    finally:
        readings.unpersist()


def run_live_pairing(pollution: DataFrame, weather: DataFrame, output: str, checkpoint: str, tolerance: int = 2, available_now: bool = True, delay: int = 60) -> StreamingQuery:
    """Append every clean particulate reading with all weather of its site at most ``tolerance`` seconds away to the table at ``output``.

    A reading without any has null weather and is passed on as soon as none can come any more: once both
    feeds are more than ``delay`` seconds past it.  Only readings that may still find a partner are kept, in
    two small tables in the checkpoint folder that take turns, so they are few however long the job runs.
    Each batch is joined as a whole and writes its own partition (``batch``) of ``output``.  A batch that is
    run again after a stop replaces its own rows, so none is lost or repeated.
    """
    spark = pollution.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        _pair_batch(spark, batch, batch_id, output, f"{checkpoint}/readings", tolerance, delay)

    writer = _reading(pollution, True).unionByName(_reading(weather, False)).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _triggered(writer, available_now).start()


def _appended(rows: DataFrame, output: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _triggered(writer, available_now).start(output)


def _triggered(writer: DataStreamWriter, available_now: bool) -> DataStreamWriter:
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def _hourly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count and sum of each site's readings per hour, so that a busy site sends few rows."""
    for batch in batches:
        own = batch.to_pandas().groupby(["location", "hour"], as_index=False).agg(n=("PM10", "size"), total=("PM10", "sum"), time=("time", "max"))
        yield pa.RecordBatch.from_pandas(own[["location", "hour", "n", "total", "time"]], schema=pa.schema([
            ("location", pa.int64()), ("hour", pa.int64()), ("n", pa.int64()), ("total", pa.float64()), ("time", pa.timestamp("us", "UTC"))]), preserve_index=False)


class Watch:
    """The last 24 hours of one site, and its alert if one runs."""

    def __init__(self, limit: float, hours: dict[int, tuple[int, float]], done: int, start: int, length: int, peak: float):
        self.limit, self.hours, self.done, self.start, self.length, self.peak = limit, hours, done, start, length, peak

    def add(self, hour: int, n: int, total: float) -> None:
        old = self.hours.get(hour, (0, 0.0))
        self.hours[hour] = old[0] + n, old[1] + total

    def advance(self, to: int) -> Iterator[tuple]:
        """Evaluate every full hour up to ``to``; yields (start, end or ``RUNNING``, hours, peak) of alerts that began, went on or ended."""
        changed, ordered = False, sorted(self.hours)
        while self.done < to:
            if not self.length and not any(h in self.hours for h in range(self.done - 24, self.done + 1)):
                # nothing to evaluate before the hour after the next reading
                after = bisect_right(ordered, self.done)
                self.done = min([to, *ordered[after:after + 1]])
                if self.done == to:
                    break
            self.done += 1
            known = [self.hours[h] for h in range(self.done - 24, self.done) if h in self.hours]
            n = sum(x[0] for x in known)
            mean = sum(x[1] for x in known) / n if n else None
            if mean is not None and mean > self.limit + 1e-9:
                self.start = self.start if self.length else self.done
                self.peak = max(mean, self.peak) if self.length else mean
                self.length, changed = self.length + 1, True
            elif self.length:
                yield self.start, self.done, self.length, self.peak
                self.length, changed = 0, False
        self.hours = {h: x for h, x in self.hours.items() if h >= self.done - 24}
        if changed:
            yield self.start, RUNNING, self.length, self.peak


def alert_log(pollution: DataFrame, limit: float = PM10_DAILY_LIMIT, delay: str = "1 minute") -> DataFrame:
    """News of alerts as they start, go on and end: (location, start_ts, end_ts, hours, peak_PM10).

    An alert runs while the mean PM10 of a site's last 24 hours, taken at each full hour,
    is above ``limit``.  ``end_ts`` is null while it runs.  A site that falls silent is looked at by a timer every hour, so its alert ends
    too.  The state of a site is one count and sum for each of its last hours.
    """
    hourly = (_with_time(pollution.where(is_finite("PM10")), "time")
              .select("location", "PM10", F.floor(F.unix_micros("time") / HOUR).alias("hour"), "time")
              .mapInArrow(_hourly, "location long, hour long, n long, total double, time timestamp").withWatermark("time", delay))

    def watch(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            hours, counts, sums, *rest = state.get
            own = Watch(limit, dict(zip(hours, zip(counts, sums))), *rest)
        else:
            own = None
        if not state.hasTimedOut:
            for part in parts:
                for hour, n, total in zip(part["hour"].tolist(), part["n"].tolist(), part["total"].tolist()):
                    own = own or Watch(limit, {}, hour, 0, 0, 0.0)
                    own.done = own.done if state.exists else min(own.done, hour)
                    own.add(hour, n, total)
        now = state.getCurrentWatermarkMs() * 1000 // HOUR
        news = [(key[0], *x) for x in own.advance(now)]
        if own.hours or own.length:
            state.update((list(own.hours), [int(x[0]) for x in own.hours.values()], [float(x[1]) for x in own.hours.values()], own.done, own.start, own.length, own.peak))
            state.setTimeoutTimestamp((max(now, own.done) + 1) * HOUR // 1000)
        else:
            state.remove()
        if news:
            yield pd.DataFrame(news, columns=["location", "start", "end", "hours", "peak_PM10"])

    news = hourly.groupBy("location").applyInPandasWithState(
        watch, "location long, start long, end long, hours long, peak_PM10 double",
        "hours array<long>, counts array<long>, sums array<double>, done long, start long, length long, peak double", "append", GroupStateTimeout.EventTimeTimeout)
    start, end = (F.expr(f"timestampadd(HOUR, {hour}, TIMESTAMP_NTZ'1970-01-01 00:00:00')") for hour in ("start", "end"))
    return news.select("location", start.alias("start_ts"), F.when(F.col("end") != RUNNING, end).alias("end_ts"), "hours", "peak_PM10")


def run_live_alerts(pollution: DataFrame, output: str, checkpoint: str, limit: float = PM10_DAILY_LIMIT, available_now: bool = True) -> StreamingQuery:
    """Append news of alerts on a stream of clean readings to the Parquet table at ``output``, each once, also across restarts."""
    return _appended(alert_log(pollution, limit), output, checkpoint, available_now)


def latest_alerts(log: DataFrame) -> DataFrame:
    """One row per alert, by the latest news of it."""
    latest = F.max_by(F.struct("end_ts", "hours", "peak_PM10"), F.struct("hours", F.col("end_ts").isNotNull()))
    return log.groupBy("location", "start_ts").agg(latest.alias("x")).select("location", "start_ts", "x.*")
