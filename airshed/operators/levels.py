"""How the level of each station changes: sudden shifts, and trends over the years."""

from __future__ import annotations

from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.expressions import is_finite, normal_chance
from airshed.operators.quantiles import exact_quantiles

#: A sum of squares counts as smaller only beyond this part of all squares; less is rounding.
ROUNDING = 1e-12


def station_days(daily: DataFrame, *metrics: str) -> DataFrame:
    """(location, date, metrics): the mean of each metric over a station's rows of a day.

    Positions are pooled and repeated rows count.  Rows on which a metric is missing or
    infinite are left out.
    """
    for m in metrics:
        daily = daily.where(is_finite(m))
    return daily.groupBy("location", "date").agg(*[F.avg(m).alias(m) for m in metrics])


def stretches(x: np.ndarray, penalty: float) -> list[int]:
    """Where to cut ``x`` so that squared differences from each stretch's mean, plus ``penalty`` per cut, are least.

    Returns the end of each stretch.  Ties go to fewer cuts.  Of all earlier cuts, only
    those are kept that can still begin a best stretch (PELT; Killick et al., 2012).
    """
    x = x - x.mean()
    sums, squares = np.append(0.0, np.cumsum(x)), np.append(0.0, np.cumsum(x * x))
    slack = ROUNDING * squares[-1]
    least, cuts, previous = np.empty(len(x) + 1), np.zeros(len(x) + 1, int), np.zeros(len(x) + 1, int)
    least[0], cuts[0] = -penalty, -1
    begins = np.zeros(1, int)
    for end in range(1, len(x) + 1):
        within = least[begins] + squares[end] - squares[begins] - (sums[end] - sums[begins]) ** 2 / (end - begins)
        best = begins[within <= within.min() + slack]
        best = best[np.argmin(cuts[best])]
        least[end], cuts[end], previous[end] = within[begins == best][0] + penalty, cuts[best] + 1, best
        begins = np.append(begins[within <= least[end] + slack], end)
    ends = [len(x)]
    while previous[ends[-1]]:
        ends.append(int(previous[ends[-1]]))
    return ends[::-1]


def level_shifts(daily: DataFrame, strictness: float = 4.0) -> DataFrame:
    """One row per stretch of days over which a station keeps its PM2.5 level against the rest of the city.

    A day's level is the station's PM2.5 divided by the median of all stations on that
    date, so weather that the whole city shares cancels out.  The logarithms of a
    station's levels are cut where that lowers the squared differences from each
    stretch's mean by more than ``strictness`` times the station's usual day-to-day
    variance times ln(days).  ``level`` is the geometric mean over the stretch: 1.5 is half
    as much again as the city.  Days that aren't above 0 are left out.

    A station's series is bounded by the calendar and is cut in one task; the medians come
    from a quantile sketch and a tally, so that any number of stations may share a date.
    """
    days = station_days(daily, "avg_PM2_5").where("avg_PM2_5 > 0")
    city = exact_quantiles(days, ["date"], "avg_PM2_5", (0.5,)).select("date", F.col("q0").alias("city"))
    levels = days.join(city, "date").select("location", "date", F.log(F.col("avg_PM2_5") / F.col("city")).alias("x"))

    def cut(station: pa.Table) -> pa.Table:
        station = station.sort_by("date")
        x, dates = station.column("x").to_numpy(), station.column("date").combine_chunks()
        noise = float(np.mean(np.diff(x) ** 2)) / 2 if len(x) > 1 else 0.0
        ends = np.array(stretches(x, strictness * noise * log(len(x))) if noise else [len(x)])
        begins = np.append(0, ends[:-1])
        means = np.add.reduceat(x, begins) / (ends - begins)
        return pa.table([station.column("location").combine_chunks().take(pa.array(begins)), dates.take(pa.array(begins)), dates.take(pa.array(ends - 1)), pa.array(ends - begins), pa.array(np.exp(means))],
                        ["location", "first_date", "last_date", "days", "level"])

    return levels.groupBy("location").applyInArrow(cut, "location long, first_date date, last_date date, days long, level double")


def long_term_trend(daily: DataFrame) -> DataFrame:
    """Per station, how PM2.5 changes over the years: (location, months, pairs, slope, p_value).

    Monthly means of the same calendar month in different years are compared, so the season
    plays no part.  ``slope`` is the median yearly change over all such pairs (Theil and Sen), in
    µg/m³ per year.  ``p_value`` is how likely chance alone gives as many more rises than falls,
    or falls than rises (seasonal Kendall test with its correction for ties).  ``slope`` is null
    without pairs, ``p_value`` also where all values of each calendar month are equal.

    A station has at most one value for each month of the calendar, so pairs stay few.
    """
    monthly = (daily.where(is_finite("avg_PM2_5")).groupBy("location", "year", "month").agg(F.avg("avg_PM2_5").alias("value"))
               .groupBy("location", "month").agg(F.sort_array(F.collect_list(F.struct("year", "value"))).alias("years")))
    pairs = F.expr("""flatten(transform(years, (later, i) -> transform(slice(years, 1, i),
                      earlier -> struct(sign(later.value - earlier.value) AS way, (later.value - earlier.value) / (later.year - earlier.year) AS slope))))""")
    n = F.size("years")
    # of each group of equal values, told by its first member: its size
    ties = F.expr("""aggregate(years, 0D, (total, x) -> total + (2 * size(filter(years, y -> y.value = x.value)) + 5)
                     * (size(filter(years, y -> y.value = x.value)) - 1))""")
    seasons = monthly.select("location", n.alias("n"), pairs.alias("pairs"), ((n * (n - 1) * (2 * n + 5) - ties) / 18).alias("variance"))
    stations = seasons.groupBy("location").agg(F.sum("n").alias("months"), F.sum(F.size("pairs")).cast("long").alias("pairs"), F.flatten(F.collect_list("pairs.slope")).alias("slopes"),
                                               F.sum(F.expr("aggregate(pairs, 0D, (total, p) -> total + p.way)")).alias("s"), F.sum("variance").alias("variance"))

    slopes, half = F.sort_array("slopes"), F.expr("int(size(slopes) div 2)")
    median = F.when(F.col("pairs") > 0, (F.get(slopes, half) + F.get(slopes, F.expr("int((size(slopes) - 1) div 2)"))) / 2)
    z = F.when(F.col("variance") > 0, (F.col("s") - F.signum("s")) / F.sqrt("variance"))
    return stations.select("location", "months", "pairs", median.alias("slope"), normal_chance(z).alias("p_value"))
