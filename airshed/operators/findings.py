"""Key findings: extreme months and stations by PM2.5, and the weather rules.

Extremes use ``max_by``/``min_by`` over a (mean, tie-break) struct, so one
aggregate finds both ends with the smaller key winning equal means; groups
whose mean is null are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.expressions import nan_to_null
from airshed.operators.correlation import WEATHER_RULES, fired_rules, weather_correlations


def extremes(means: DataFrame, key: str, high: str, low: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Keys with the largest and smallest ``mean`` (per ``by`` group); smaller key on ties."""
    valid = means.where(F.col("mean").isNotNull())
    return (
        valid.groupBy(*by).agg(
            F.max_by(key, F.struct(F.col("mean"), -F.col(key))).alias(high),
            F.min_by(key, F.struct(F.col("mean"), F.col(key))).alias(low),
        ).where(F.col(high).isNotNull())
    )


def _pm25_mean(daily: DataFrame, *keys: str) -> DataFrame:
    return daily.groupBy(*keys).agg(F.avg(nan_to_null("avg_PM2_5")).alias("mean"))


def extreme_months(daily: DataFrame) -> DataFrame:
    """Calendar months (all years pooled) with the highest and lowest mean PM2.5."""
    return extremes(_pm25_mean(daily, "month"), "month", "highest_month", "lowest_month")


def extreme_months_per_year(daily: DataFrame) -> DataFrame:
    """Per year, the months with the highest and lowest mean PM2.5."""
    return extremes(_pm25_mean(daily, "year", "month"), "month", "highest_month",
                     "lowest_month", by=("year",))


def extreme_stations(daily: DataFrame) -> DataFrame:
    """Stations with the highest (worst) and lowest (best) mean PM2.5."""
    return extremes(_pm25_mean(daily, "location"), "location", "worst_station", "best_station")


_RULE_TEXT = {
    "cold": "Daily PM2.5 and temperature correlate at %.2f: more on cold days.",
    "low_humidity": "Daily PM2.5 and humidity correlate at %.2f: more at low humidity.",
}


def findings(daily: DataFrame) -> DataFrame:
    """Rows 'months' and 'stations' (high, low), then one row per fired weather rule.

    No rows for an empty table.  The text column restates each row's values.
    """
    months = extreme_months(daily).select(
        F.lit("months").alias("finding"),
        F.col("highest_month").cast("bigint").alias("high"),
        F.col("lowest_month").cast("bigint").alias("low"),
        F.lit(None).cast("double").alias("correlation"),
        F.format_string("Mean PM2.5 by month: highest in %d, lowest in %d.",
                        "highest_month", "lowest_month").alias("text"),
    )
    stations = extreme_stations(daily).select(
        F.lit("stations").alias("finding"),
        F.col("worst_station").alias("high"),
        F.col("best_station").alias("low"),
        F.lit(None).cast("double").alias("correlation"),
        F.format_string("Mean PM2.5 by station: highest at %d, lowest at %d.",
                        "worst_station", "best_station").alias("text"),
    )
    text = F.coalesce(*[F.when(F.col("rule") == r, F.format_string(t, F.col("correlation")))
                        for r, t in _RULE_TEXT.items()])
    rules = fired_rules(weather_correlations(daily)).select(
        F.col("rule").alias("finding"),
        F.lit(None).cast("bigint").alias("high"),
        F.lit(None).cast("bigint").alias("low"),
        "correlation",
        text.alias("text"),
    )
    return months.unionByName(stations).unionByName(rules)


def narrative(found: DataFrame) -> DataFrame:
    """The texts of :func:`findings` in one paragraph; no row when there are none.

    Weather is so mentioned only for rules that fired.
    """
    order = F.array(*[F.lit(x) for x in ("months", "stations", *WEATHER_RULES)])
    texts = F.sort_array(F.collect_list(F.struct(F.array_position(order, F.col("finding")).alias("at"), "text")))
    return found.agg(texts.alias("texts")).where(F.size("texts") > 0).select(F.array_join("texts.text", " ").alias("narrative"))

