"""Forecasts of daily PM2.5 from earlier days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.expressions import is_finite

#: How many days before a date its forecast looks at.
RECENT_DAYS = 7
#: How far a forecast may move from the long-term mean towards the recent level.
TRUST = (0.0, 0.25, 0.5, 0.75, 1.0)


def pm25_forecast(daily: DataFrame, test_days: int = 90) -> DataFrame:
    """Forecast and actual PM2.5 of every station-day in the last ``test_days`` days.

    The recent level is the mean of a station's own last week and of the whole network's.
    A forecast lies between the mean of the history (all days before the test period)
    and that level; how near to the level is what served best within the history.  A
    station without a recent day takes the network's level, and without that the mean.
    Only earlier dates are ever used.  ``history_mean`` is the plain forecast to beat;
    it and ``prediction`` are null when there is no history.
    """
    days = daily.where(is_finite("avg_PM2_5")).groupBy("location", "date").agg(F.avg("avg_PM2_5").alias("actual"))
    last = days.agg(F.max("date")).first()[0]
    in_history = F.col("date") <= F.date_sub(F.lit(last).cast("date"), test_days)
    mean = days.where(in_history).agg(F.avg("actual")).first()[0]
    # each date's sums count towards the dates of the week after it
    network = (days.groupBy("date").agg(F.sum("actual").alias("total"), F.count(F.lit(1)).alias("n"))
               .select(F.explode(F.sequence(F.date_add("date", 1), F.date_add("date", RECENT_DAYS))).alias("date"), "total", "n")
               .groupBy("date").agg((F.sum("total") / F.sum("n")).alias("network")))
    week = Window.partitionBy("location").orderBy(F.unix_date("date")).rangeBetween(-RECENT_DAYS, -1)
    history_mean = F.lit(mean).cast("double")
    level = (F.coalesce("own", "network", history_mean) + F.coalesce("network", history_mean)) / 2
    recent = days.withColumn("own", F.avg("actual").over(week)).join(network, "date", "left").withColumn("level", level)

    def forecast(trust: float) -> Column:
        return history_mean + trust * (F.col("level") - history_mean)

    errors = recent.where(in_history).agg(*[F.avg(F.abs(F.col("actual") - forecast(t))) for t in TRUST]).first()
    best = min(range(len(TRUST)), key=lambda i: errors[i]) if mean is not None else 0
    return (recent.where(~in_history)
            .select("location", "date", "actual", F.when(history_mean.isNotNull(), forecast(TRUST[best])).alias("prediction"),
                    history_mean.alias("history_mean")))
