"""Levels of stations that did not report on the same days, made comparable."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.groups import linked_groups, stored
from airshed.operators.levels import station_days

#: Fitting ends when so small a part of all squared values is left to explain.
EXACT = 1e-25


def _means(x: np.ndarray, days: np.ndarray) -> np.ndarray:
    """The mean of each station's stretch of ``x``; ``days`` is how long the stretches are."""
    return np.add.reduceat(x, np.cumsum(days) - days) / days


def fair_station_levels(daily: DataFrame) -> DataFrame:
    """Each station's PM2.5 as if all had reported on the same days.

    A station that is silent in winter looks cleaner than it is.  Every station gets a
    value and every date another, so that their sums come as near as possible to all
    station-days (least squares).  ``fair_PM2_5`` is the station's value plus the mean of
    the dates' values; ``plain_PM2_5`` is its plain mean over its ``days``.

    Only stations that share a date, directly or through others, can be compared:
    ``station_group`` is the smallest such station, and the dates are those of the group.

    Dates are bounded by the calendar, so their values go to every task.  Each step of the
    fit (conjugate gradients) is one pass over the stored series, one row per station,
    and shuffles one sum per date and task.
    """
    day = F.struct(F.unix_date("date").alias("day"), F.col("avg_PM2_5").alias("value"))
    series = stored(station_days(daily, "avg_PM2_5").groupBy("location").agg(F.collect_list(day).alias("x")).select("location", "x.day", "x.value"), "station-series")
    first = F.col("day")[0]
    linked = linked_groups(series.select(first.alias("a"), F.explode("day").alias("b")).distinct())
    smallest = series.select("location", first.alias("id")).join(linked, "id").groupBy("group").agg(F.min("location").alias("station"))
    stations = series.select(F.explode("day").alias("id")).groupBy("id").count()
    calendar = linked.join(smallest, "group").join(stations, "id").orderBy("id").select("id", "station", "count").collect()
    dates, group, count = (np.array([r[k] for r in calendar], np.int64) for k in range(3))

    def parts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position in ``dates`` and value of each station-day, and the number of days of each station."""
        return np.searchsorted(dates, batch.column(1).flatten().to_numpy()), batch.column(2).flatten().to_numpy(), pc.list_value_length(batch.column(1)).to_numpy()

    def apart(of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """Per date, the sum over stations of how far ``of`` (position, value) lies from the station's mean."""
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(dates))
            for batch in batches:
                if len(batch):
                    at, value, days = parts(batch)
                    x = of(at, value)
                    total += np.bincount(at, x - np.repeat(_means(x, days), days), len(dates))
            yield pa.record_batch([pa.array(np.arange(len(dates))), pa.array(total)], ["at", "x"])

        out = np.zeros(len(dates))
        for r in series.mapInArrow(sums, "at long, x double").groupBy("at").agg(F.sum("x").alias("x")).collect():
            out[r.at] = r.x
        return out

    level = np.zeros(len(dates))
    enough = EXACT * (series.select(F.explode("value").alias("x")).agg(F.sum(F.col("x") * F.col("x"))).first()[0] or 0)
    rest = apart(lambda at, value: value)
    step = rest / count
    left = rest @ step
    for _ in range(2 * len(dates)):
        if left <= enough:
            break
        change = apart(lambda at, value, step=step: step[at])
        size = left / (step @ change)
        level, rest = level + size * step, rest - size * change
        before, left = left, rest @ (rest / count)
        step = rest / count + left / before * step
    _, own = np.unique(group, return_inverse=True)
    level -= (np.bincount(own, level) / np.maximum(1, np.bincount(own)))[own]

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                at, value, days = parts(batch)
                yield pa.record_batch([batch.column(0), pa.array(group[at[np.cumsum(days) - days]]), pa.array(days.astype(np.int64)), pa.array(_means(value, days)), pa.array(_means(value - level[at], days))],
                                      ["location", "station_group", "days", "plain_PM2_5", "fair_PM2_5"])

    return series.mapInArrow(levels, "location long, station_group long, days long, plain_PM2_5 double, fair_PM2_5 double")
