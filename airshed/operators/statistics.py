"""Descriptive statistics over the daily table.

Means are plain means of stored daily means (each stored row weighs one,
repeated rows counted as stored) and NaN counts as missing, matching the
dashboard's pandas semantics.  Every statistic is a mergeable aggregate, so
Spark combines map-side before shuffling and a hot station never lands whole
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.expressions import is_finite, month_abbr, nan_to_null, round2
from airshed.operators.quantiles import exact_quantiles
from airshed.operators.ranking import global_rank, top_k
from airshed.schemas import METRICS

QUARTILES = (0.25, 0.5, 0.75)


def _unpivot_metrics(df: DataFrame, keys: Sequence[str], fields: dict[str, callable],
                     metrics: Sequence[str]) -> DataFrame:
    """Turn per-metric columns ``<metric>__<stat>`` into one row per metric."""
    rows = F.array(*[
        F.struct(F.lit(m).alias("metric"), *[fn(m).alias(name) for name, fn in fields.items()])
        for m in metrics
    ])
    return df.select(*keys, F.inline(rows))


#: Largest group whose quartiles are computed in memory by ``percentile``
#: (which holds every distinct value of a group in one task); larger groups
#: use the sketch-and-bracket method of :mod:`airshed.operators.quantiles`.
IN_MEMORY_QUANTILE_LIMIT = 100_000

#: Largest side table this module broadcasts, in rows.
BROADCAST_ROWS_LIMIT = 1_000_000


def summary_stats(daily: DataFrame, by: Sequence[str] = (), metrics: Sequence[str] = METRICS,
                  in_memory_limit: int = IN_MEMORY_QUANTILE_LIMIT) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per metric, rounded to 2 places.

    Quartiles interpolate linearly between order statistics (1, 2, 3, 10 give
    1.75, 2.5, 4.75).  ``by`` groups the table first (e.g. year and month);
    without it the whole input is one group, and an empty input gives no rows.

    The groups are counted first (their number and the largest size).  Up to ``in_memory_limit`` rows per
    group, quartiles come from the ``percentile`` aggregate in the same pass
    as the other statistics; beyond it they come from
    :func:`airshed.operators.quantiles.exact_quantiles` (a quantile sketch
    brackets each order statistic, then only the bracketed values are
    tallied), so no task ever holds a whole group.
    """
    sizes = daily.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    largest, groups = sizes.agg(F.max("n"), F.count(F.lit(1))).first()
    in_memory = (largest or 0) <= in_memory_limit
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for m in metrics:
        v = nan_to_null(m)
        aggs += [
            F.count(v).alias(f"{m}__count"),
            F.avg(v).alias(f"{m}__mean"),
            F.stddev_samp(v).alias(f"{m}__std"),
            F.min(v).alias(f"{m}__min"),
            F.max(v).alias(f"{m}__max"),
        ]
        if in_memory:
            aggs.append(F.percentile(v, F.array(*[F.lit(q) for q in QUARTILES])).alias(f"{m}__q"))
    grouped = daily.groupBy(*by).agg(*aggs).where(F.col("_rows") > 0)
    fields = {
        "count": lambda m: F.col(f"{m}__count"),
        "mean": lambda m: round2(F.col(f"{m}__mean")),
        "std": lambda m: round2(F.col(f"{m}__std")),
        "min": lambda m: round2(F.col(f"{m}__min")),
        "p25": lambda m: round2(F.col(f"{m}__q")[0]),
        "p50": lambda m: round2(F.col(f"{m}__q")[1]),
        "p75": lambda m: round2(F.col(f"{m}__q")[2]),
        "max": lambda m: round2(F.col(f"{m}__max")),
    }
    if in_memory:
        return _unpivot_metrics(grouped, by, fields, metrics)
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), nan_to_null(m).alias("v")) for m in metrics])
    values = daily.select(*by, F.inline(cells))
    # the bracket table has one row per group, metric and quartile; broadcast it when that is small
    few = groups * len(metrics) * len(QUARTILES) <= BROADCAST_ROWS_LIMIT
    quartiles = exact_quantiles(values, [*by, "metric"], "v", QUARTILES, few_groups=few).select(
        *by, "metric", F.array("q0", "q1", "q2").alias("_q"))
    rest = {k: fn for k, fn in fields.items() if k not in ("p25", "p50", "p75")}
    stats = _unpivot_metrics(grouped, by, rest, metrics)
    return (stats.join(quartiles, [*by, "metric"], "left")
            .select(*by, "metric", "count", "mean", "std", "min",
                    round2(F.col("_q")[0]).alias("p25"), round2(F.col("_q")[1]).alias("p50"),
                    round2(F.col("_q")[2]).alias("p75"), "max"))


def approx_quartiles(daily: DataFrame, by: Sequence[str] = ("year", "month"),
                     metrics: Sequence[str] = METRICS, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per group and metric, with the exact value count ``n``.

    ``percentile_approx`` keeps a bounded quantile sketch per group (rank
    error about ``1/accuracy``), so memory does not grow with the group.
    """
    aggs = []
    for m in metrics:
        v = nan_to_null(m)
        aggs += [F.count(v).alias(f"{m}__n"),
                 F.percentile_approx(v, [*QUARTILES], accuracy).alias(f"{m}__q")]
    grouped = daily.groupBy(*by).agg(*aggs)
    fields = {
        "n": lambda m: F.col(f"{m}__n"),
        "p25": lambda m: F.col(f"{m}__q")[0],
        "p50": lambda m: F.col(f"{m}__q")[1],
        "p75": lambda m: F.col(f"{m}__q")[2],
    }
    return _unpivot_metrics(grouped, by, fields, metrics)


def monthly_profile(daily: DataFrame, by_year: bool = False) -> DataFrame:
    """Mean PM10 and PM2.5 per calendar month (pooling years unless ``by_year``)."""
    keys = ["year", "month"] if by_year else ["month"]
    return (
        daily.groupBy(*keys)
        .agg(F.avg(nan_to_null("avg_PM10")).alias("avg_PM10"),
             F.avg(nan_to_null("avg_PM2_5")).alias("avg_PM2_5"))
        .select(*keys, month_abbr("month").alias("month_name"), "avg_PM10", "avg_PM2_5")
        .orderBy(*keys)
    )


def monthly_series(profile: DataFrame) -> DataFrame:
    """The monthly profile as one (month, pollutant, value) row per pollutant."""
    return profile.unpivot(["month", "month_name"], ["avg_PM10", "avg_PM2_5"],
                           "pollutant", "value")


def station_means(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean PM10 and PM2.5 per station over all its rows, positions pooled."""
    return daily.groupBy(*by, "location").agg(
        F.avg(nan_to_null("avg_PM10")).alias("avg_PM10"),
        F.avg(nan_to_null("avg_PM2_5")).alias("avg_PM2_5"),
    )


def _worst_first() -> list[Column]:
    return [F.col("avg_PM2_5").desc_nulls_last(), F.col("location").asc()]


def top_stations(daily: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` stations with the highest mean PM2.5, ranked before rounding."""
    best = top_k(station_means(daily), k, _worst_first())
    return best.select(F.col("rank").cast("int").alias("rank"), "location",
                       round2("avg_PM2_5").alias("avg_PM2_5"), round2("avg_PM10").alias("avg_PM10"))


def top_stations_per_period(daily: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` worst stations of every year and month."""
    means = station_means(daily, by=("year", "month"))
    best = top_k(means, k, _worst_first(), partition_by=("year", "month"))
    return best.select("year", "month", F.col("rank").cast("int").alias("rank"), "location",
                       round2("avg_PM2_5").alias("avg_PM2_5"), round2("avg_PM10").alias("avg_PM10"))


def station_rankings(daily: DataFrame) -> DataFrame:
    """Every station ranked 1..N by mean PM2.5, worst first, smaller id on ties."""
    ranked = global_rank(station_means(daily), _worst_first())
    return ranked.select(F.col("rank").cast("bigint").alias("rank"), "location",
                         "avg_PM2_5", "avg_PM10")


def station_monthly_means(daily: DataFrame) -> DataFrame:
    """Rows and the five means per station, year and month."""
    return daily.groupBy("location", "year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(nan_to_null(m)).alias(m) for m in METRICS],
    )


def period_station_coverage(daily: DataFrame) -> DataFrame:
    """Stored rows, distinct stations and distinct station-days per year and month.

    Counted by successive pre-aggregations (station-day, then station, then
    period) instead of two ``COUNT(DISTINCT)`` that would expand every row.
    """
    per_day = daily.groupBy("year", "month", "location", "date").agg(F.count(F.lit(1)).alias("n"))
    per_station = per_day.groupBy("year", "month", "location").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("days"))
    return per_station.groupBy("year", "month").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("stations"),
        F.sum("days").cast("bigint").alias("station_days"),
    )


def approx_station_counts(daily: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct stations and station-days per year and month.

    Uses mergeable HyperLogLog sketches (``hll_sketch_agg``): memory per group
    is fixed by ``lg_k`` whatever the data size (16 KB at the default 14,
    relative standard error about 0.8 %, so a 5 % error is a six-sigma event),
    small counts are kept as exact coupon lists, and per-month sketches could
    be unioned into larger periods.  ``rows`` is exact.
    """
    return daily.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("location"), lg_k)).alias("stations"),
        F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64("location", "date"), lg_k)).alias("station_days"),
    )


#: Daily limit values in µg/m³: the EU PM10 24-hour limit (50, at most 35
#: exceedance days per calendar year) and the WHO 2021 PM2.5 24-hour
#: guideline (15).
PM10_DAILY_LIMIT = 50.0
PM10_ALLOWED_DAYS = 35
PM25_DAILY_GUIDELINE = 15.0


def limit_exceedances(daily: DataFrame, pm10_limit: float = PM10_DAILY_LIMIT,
                      pm25_limit: float = PM25_DAILY_GUIDELINE,
                      allowed_days: int = PM10_ALLOWED_DAYS) -> DataFrame:
    """Per station and year: stored days, days over the PM10 limit and the PM2.5 guideline.

    A station-day's level is the mean of its distinct stored rows (a site
    stored at two positions on one day is averaged; a row published twice
    counts once).  A day exceeds when its level is strictly above the limit.
    ``pm10_compliant`` is true when PM10 exceedance days do not pass
    ``allowed_days``.
    """
    days = (daily.select("location", "date", "avg_PM10", "avg_PM2_5", "lat", "lon").distinct()
            .groupBy("location", "date")
            .agg(F.avg(nan_to_null("avg_PM10")).alias("pm10"), F.avg(nan_to_null("avg_PM2_5")).alias("pm25")))
    return (
        days.groupBy("location", F.year("date").alias("year"))
        .agg(F.count(F.lit(1)).alias("days"),
             F.count_if(F.col("pm10") > pm10_limit).alias("pm10_days_over"),
             F.count_if(F.col("pm25") > pm25_limit).alias("pm25_days_over"),
             F.max("pm10").alias("max_pm10"))
        .withColumn("pm10_compliant", F.col("pm10_days_over") <= allowed_days)
    )


def pollution_episodes(daily: DataFrame, limit: float = PM10_DAILY_LIMIT) -> DataFrame:
    """Unbroken runs of days on which a station's mean PM10 is strictly above ``limit``.

    A station's level on a date is the mean over its rows of that date, whatever their
    position.  Days on which nothing was stored end an episode.  Rows without a finite
    PM10 are left out.
    """
    over = (daily.where(is_finite("avg_PM10")).groupBy("location", "date").agg(F.avg("avg_PM10").alias("pm10"))
            .where(F.col("pm10") > limit))
    # consecutive dates less their number in the row give the same day
    number = F.row_number().over(Window.partitionBy("location").orderBy("date"))
    return (over.withColumn("_run", F.date_sub("date", number)).groupBy("location", "_run")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("days"),
                 F.avg("pm10").alias("mean_PM10"), F.max("pm10").alias("peak_PM10"))
            .drop("_run"))


def subtotal_report(daily: DataFrame) -> DataFrame:
    """PM10 and PM2.5 per station and month, with subtotals per month and year and a grand total.

    ``level`` tells them apart: 'station', 'month', 'year' or 'total'; columns that a level
    doesn't use are null.  A station-day, its positions and repeated rows averaged first,
    weighs one on every level.  ``stations`` counts distinct stations, so it doesn't add up.  An empty table gives no rows.

    Days are summed up per station and month first; the subtotals then add those few rows.
    """
    days = daily.where(is_finite("avg_PM10") & is_finite("avg_PM2_5")).groupBy("location", "date").agg(F.avg("avg_PM10").alias("PM10"), F.avg("avg_PM2_5").alias("PM2_5"))
    monthly = (days.groupBy(F.year("date").alias("year"), F.month("date").alias("month"), "location")
               .agg(F.count(F.lit(1)).alias("days"), F.sum("PM10").alias("PM10"), F.sum("PM2_5").alias("PM2_5")))
    depth = F.grouping_id()
    level = F.when(depth == 0, "station").when(depth == 1, "month").when(depth == 3, "year").otherwise("total")
    return (monthly.withColumn("site", F.col("location")).rollup("year", "month", "location")
            .agg(level.alias("level"), F.count_distinct("site").alias("stations"), F.sum("days").alias("station_days"), *[(F.sum(m) / F.sum("days")).alias(f"mean_{m}") for m in ("PM10", "PM2_5")])
            .where(F.col("station_days") > 0)
            .select("level", "year", "month", "location", "stations", "station_days", "mean_PM10", "mean_PM2_5"))
