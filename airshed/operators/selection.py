"""Selections over the daily table: periods, stations, map points and trends.

The period (year and month) drives the station list, the map and the summary
statistics; the station choice drives only the trend.  Filters on ``year`` and
``month`` prune partitions of a partitioned table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.expressions import label2, period_label
from airshed.schemas import METRICS


def available_years(daily: DataFrame) -> DataFrame:
    """Distinct years, ascending."""
    return daily.select("year").distinct().orderBy("year")


def year_rows(daily: DataFrame, year: int) -> DataFrame:
    """All rows of one year, repeats kept."""
    return daily.where(F.col("year") == F.lit(year))


def months_of_year(daily: DataFrame, year: int) -> DataFrame:
    """Distinct months holding data in ``year``, ascending."""
    return year_rows(daily, year).select("month").distinct().orderBy("month")


def period_rows(daily: DataFrame, year: int, month: int) -> DataFrame:
    """All rows of one year and month, repeats kept."""
    return daily.where((F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month)))


def period_stations(daily: DataFrame, year: int, month: int) -> DataFrame:
    """Distinct stations of the period, ascending."""
    return period_rows(daily, year, month).select("location").distinct().orderBy("location")


def default_station(daily: DataFrame, year: int, month: int) -> DataFrame:
    """The smallest station id of the period: one row, or none for an empty period."""
    return (period_rows(daily, year, month)
            .agg(F.min("location").alias("location"))
            .where(F.col("location").isNotNull()))


def map_points(daily: DataFrame, year: int, month: int) -> DataFrame:
    """One point per stored station-day of the period (not aggregated).

    ``size`` is PM2.5 and ``colour`` PM10, unrounded; the labels are the five
    means rounded half-to-even to two places and written with two decimals.
    """
    labels = {
        "pm10_label": "avg_PM10",
        "pm2_5_label": "avg_PM2_5",
        "temperature_label": "avg_temperature",
        "humidity_label": "avg_humidity",
        "pressure_label": "avg_pressure",
    }
    return period_rows(daily, year, month).select(
        "location", "lat", "lon", "date",
        F.col("avg_PM2_5").alias("size"),
        F.col("avg_PM10").alias("colour"),
        *[label2(src).alias(name) for name, src in labels.items()],
        period_label(F.col("year"), F.col("month")).alias("period"),
    )


def _check_metric(metric: str) -> None:
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, got {metric!r}")


def station_trend(daily: DataFrame, stations: Sequence[int] | DataFrame,
                  metric: str = "avg_PM10") -> DataFrame:
    """One metric over all dates for the chosen stations, ordered by date.

    ``stations`` is a list of ids or a one-column DataFrame of ids (joined as
    a semi-join, so a long list never becomes a huge ``IN`` expression).  An
    empty list yields no rows.  Missing days are not filled.
    """
    _check_metric(metric)
    if isinstance(stations, DataFrame):
        chosen = daily.join(stations.select(F.col(stations.columns[0]).alias("location")),
                            "location", "left_semi")
    else:
        ids = [int(s) for s in stations]
        chosen = daily.where(F.col("location").isin(ids)) if ids else daily.limit(0)
    return (chosen.select("location", "lat", "lon", "date", F.col(metric).alias("value"))
            .orderBy("date", "location", "lat", "lon"))


def trend_window_bounds(daily: DataFrame, stations: Sequence[int] | DataFrame,
                        days: int = 60) -> DataFrame:
    """First and last day of the trailing window, as dates and 'yyyy-MM-dd' text.

    ``last`` is the latest date of the chosen stations together; ``first`` is
    ``days`` before it.  No row when the stations have no data.
    """
    if days < 0:
        raise ValueError("days must be >= 0")
    return (
        station_trend(daily, stations).agg(F.max("date").alias("last_date"))
        .where(F.col("last_date").isNotNull())
        .select(F.date_sub("last_date", days).alias("first_date"), "last_date")
        .select("first_date", "last_date",
                F.date_format("first_date", "yyyy-MM-dd").alias("first_text"),
                F.date_format("last_date", "yyyy-MM-dd").alias("last_text"))
    )


def recent_trend(daily: DataFrame, stations: Sequence[int] | DataFrame,
                 metric: str = "avg_PM10", days: int = 60) -> DataFrame:
    """The station trend cut to ``[last - days, last]``; ``days=0`` keeps everything.

    ``last`` is computed by a scalar subquery, so the filter compares each row
    with one value instead of joining the trend with a bounds table.
    """
    if not 0 <= days <= 365:
        raise ValueError("days must be between 0 and 365")
    trend = station_trend(daily, stations, metric)
    if days == 0:
        return trend
    last = station_trend(daily, stations, metric).agg(F.max("date")).scalar()
    return trend.where(F.col("date").between(F.date_sub(last, days), last))
