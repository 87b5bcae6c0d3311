"""Estimates for the days on which a station has no data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.levels import station_days

#: Days before and after whose readings tell about a day, and what they weigh at a distance of one day.
CITY_DAYS, CITY_WEIGHT, OWN_DAYS = 7, 0.2, 7
#: So many days without any difference from the city are assumed of each station, to steady short series.
USUAL_DAYS, RECENT_DAYS = 5, 2


def _near(x: np.ndarray, days: int, weight: float) -> np.ndarray:
    """Sum of ``x`` over the ``days`` before and after each day, each weighing ``weight`` / distance."""
    out, padded = np.zeros(len(x)), np.concatenate([np.zeros(days), x, np.zeros(days)])
    for k in range(1, days + 1):
        out += weight / k * (padded[days - k: days - k + len(x)] + padded[days + k: days + k + len(x)])
    return out


def _estimates(own: np.ndarray, known: np.ndarray, city: np.ndarray, stations: np.ndarray) -> np.ndarray:
    """A station's logarithmic PM2.5 of every day, each worked out without that day's own value.

    ``own`` is 0 where not ``known``; ``city`` and ``stations`` are the sum and number of all
    stations' values of each day, this one's included.
    """
    others, n = city - own, stations - known
    alone = n.sum() == 0
    total, weight = others + _near(others, CITY_DAYS, CITY_WEIGHT), n + _near(n, CITY_DAYS, CITY_WEIGHT)
    level = np.where(weight > 0, total / np.where(weight > 0, weight, 1), 0 if alone else others.sum() / max(1, n.sum()))
    apart = np.where(known, own - level, 0)
    usual = (apart.sum() - apart) / np.maximum(1, known.sum() - known + (0 if alone else USUAL_DAYS))
    days = _near(known.astype(float), OWN_DAYS, 1.0)
    return level + usual + (_near(apart, OWN_DAYS, 1.0) - usual * days) / (days + RECENT_DAYS)


def filled_station_days(daily: DataFrame) -> DataFrame:
    """PM2.5 of every station on every date of the table, estimated where it has none.

    Columns: location, date, ``actual`` (null without data), ``estimate``, ``filled``
    (the estimate where there is no actual value) and ``others``, the mean of the other
    stations on that date (of all their days where there are none), as a yardstick.

    An estimate starts from what other stations report around that day and adds how this
    one usually differs from them, and how it differed in the days before and after.  It
    never draws on the day's own value, so comparing ``estimate`` with ``actual`` is an
    honest test.  All is worked out in logarithms, as differences grow with the level; values under
    1 count as 1 there.  Estimates are null only if no other station-day exists.

    The city's sums for each date are bounded by the calendar and go to every task, which
    takes one station at a time.
    """
    days = station_days(daily, "avg_PM2_5").withColumnRenamed("avg_PM2_5", "actual").withColumn("x", F.log(F.greatest("actual", F.lit(1.0))))
    dates = days.groupBy(F.unix_date("date").alias("day")).agg(F.sum("x").alias("x"), F.sum("actual").alias("actual"), F.count(F.lit(1)).alias("n")).collect()
    first = min((r.day for r in dates), default=0)
    city = np.zeros((3, max((r.day for r in dates), default=-1) + 1 - first))
    for r in dates:
        city[:, r.day - first] = r.x, r.actual, r.n

    def fill(station: pa.Table) -> pa.Table:
        day = station.column("date").cast(pa.int32()).to_numpy() - first
        own, actual, known = np.zeros(city.shape[1]), np.zeros(city.shape[1]), np.zeros(city.shape[1], bool)
        own[day], actual[day], known[day] = station.column("x").to_numpy(), station.column("actual").to_numpy(), True
        other_sum, others = city[1] - actual, city[2] - known
        # where no other station has data on the date, all other station-days count
        rest, all_days = city[1].sum() - actual, city[2].sum() - known
        mean = np.where(others > 0, other_sum / np.maximum(1, others), rest / np.maximum(1, all_days))
        estimate = np.exp(_estimates(own, known, city[0], city[2]))
        none = all_days == 0
        return pa.table([pa.array(np.full(len(own), station.column("location")[0].as_py(), np.int64)), pa.array(np.arange(len(own), dtype=np.int32) + np.int32(first)).cast(pa.date32()),
                         pa.array(actual, mask=~known), pa.array(estimate, mask=none), pa.array(np.where(known, actual, estimate), mask=none & ~known), pa.array(mean, mask=none)],
                        ["location", "date", "actual", "estimate", "filled", "others"])

    return days.groupBy("location").applyInArrow(fill, "location long, date date, actual double, estimate double, filled double, others double")
