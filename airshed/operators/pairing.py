"""Pairing particulate and weather readings and averaging them per day.

The daily means are defined over every matching pair of clean readings: a
key held by ``m`` particulate and ``n`` weather lines contributes ``m * n``
pairs.  Materialising those pairs lets a single hot key blow up
quadratically, so the daily job never does: it co-groups both feeds by the
exact reading key, keeping per key the counts ``m``, ``n`` and the measure
sums, and then

    avg_PM10        = sum_k(n_k * sumPM10_k) / sum_k(m_k * n_k)
    avg_temperature = sum_k(m_k * sumTemp_k) / sum_k(m_k * n_k)

which equals the mean over all pairs.  Both aggregations partially aggregate
before their shuffle, so a key or a site holding a large share of the rows
is collapsed map-side instead of landing in one task, and the co-group is a
single shuffle of both feeds instead of two shuffles and a sort-merge join.

:func:`joined_readings` still offers the explicit pairs for callers that want
them; it is a plain equi-join (adaptive execution splits skewed partitions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.schemas import DAY_KEYS, JOIN_KEYS, POLLUTION, WEATHER

PM_MEASURES = POLLUTION.clean_measures          # PM10, PM2_5
WX_MEASURES = WEATHER.clean_measures            # temperature, humidity, pressure
READING_KEYS = (*DAY_KEYS, "timestamp")         # date is a function of timestamp


def _side(df: DataFrame, mine: tuple[str, ...], other: tuple[str, ...], is_pm: bool) -> DataFrame:
    return df.select(
        *READING_KEYS,
        F.lit(1 if is_pm else 0).alias("pm_n"),
        F.lit(0 if is_pm else 1).alias("wx_n"),
        *[F.col(m) for m in mine],
        *[F.lit(None).cast("double").alias(m) for m in other],
    )


def key_sums(pollution: DataFrame, weather: DataFrame) -> DataFrame:
    """Co-group clean readings of both feeds by exact reading key.

    Output per key ``(location, lat, lon, date, timestamp)``: ``pm_n`` and
    ``wx_n`` (lines of each feed) and ``sum_<measure>`` for all five measures.
    """
    both = _side(pollution, PM_MEASURES, WX_MEASURES, True).unionByName(
        _side(weather, WX_MEASURES, PM_MEASURES, False))
    return both.groupBy(*READING_KEYS).agg(
        F.sum("pm_n").alias("pm_n"),
        F.sum("wx_n").alias("wx_n"),
        *[F.sum(m).alias(f"sum_{m}") for m in (*PM_MEASURES, *WX_MEASURES)],
    )


def daily_from_key_sums(keys: DataFrame) -> DataFrame:
    """Daily means per (location, lat, lon, date) over all matching pairs."""
    pairs = F.col("pm_n") * F.col("wx_n")
    out = {
        "avg_PM10": F.sum(F.col("wx_n") * F.col("sum_PM10")),
        "avg_PM2_5": F.sum(F.col("wx_n") * F.col("sum_PM2_5")),
        "avg_temperature": F.sum(F.col("pm_n") * F.col("sum_temperature")),
        "avg_humidity": F.sum(F.col("pm_n") * F.col("sum_humidity")),
        "avg_pressure": F.sum(F.col("pm_n") * F.col("sum_pressure")),
    }
    return (
        keys.where((F.col("pm_n") > 0) & (F.col("wx_n") > 0))
        .groupBy(*DAY_KEYS)
        .agg(F.sum(pairs).alias("_pairs"), *[v.alias(k) for k, v in out.items()])
        .select(*DAY_KEYS,
                *[(F.col(k) / F.col("_pairs")).alias(k) for k in out],
                F.year("date").alias("year"), F.month("date").alias("month"))
    )


def daily_means(pollution: DataFrame, weather: DataFrame) -> DataFrame:
    """The daily table from clean particulate and weather readings."""
    return daily_from_key_sums(key_sums(pollution, weather))


def joined_readings(pollution: DataFrame, weather: DataFrame) -> DataFrame:
    """Every matching pair of clean readings (inner equi-join on the exact key).

    ``m`` lines on one side and ``n`` on the other with one key give
    ``m * n`` rows; unmatched lines vanish.
    """
    w = weather.select(*JOIN_KEYS, *WX_MEASURES)
    return (
        pollution.select(*JOIN_KEYS, "date", *PM_MEASURES)
        .join(w, list(JOIN_KEYS), "inner")
        .select(*JOIN_KEYS, "date", *PM_MEASURES, *WX_MEASURES)
    )


def join_coverage(keys: DataFrame) -> DataFrame:
    """Per site: clean lines of each feed and how many found a partner.

    Computed from :func:`key_sums` output: a particulate line is paired when
    its key has at least one weather line, and vice versa.
    """
    return keys.groupBy("location").agg(
        F.sum("pm_n").alias("pm_rows"),
        F.sum("wx_n").alias("weather_rows"),
        F.sum(F.when(F.col("wx_n") > 0, F.col("pm_n")).otherwise(0)).alias("pm_paired"),
        F.sum(F.when(F.col("pm_n") > 0, F.col("wx_n")).otherwise(0)).alias("weather_paired"),
    )


def hourly_profile(keys: DataFrame) -> DataFrame:
    """Mean of each measure per hour of day over all matching pairs, pooling days and sites.

    Computed from :func:`key_sums` output with the same pair weighting as the
    daily means, so no pair is materialised.  Output ``hour, pairs`` and the
    five means, ordered by hour.
    """
    pairs = F.col("pm_n") * F.col("wx_n")
    sums = {
        "avg_PM10": F.sum(F.col("wx_n") * F.col("sum_PM10")),
        "avg_PM2_5": F.sum(F.col("wx_n") * F.col("sum_PM2_5")),
        "avg_temperature": F.sum(F.col("pm_n") * F.col("sum_temperature")),
        "avg_humidity": F.sum(F.col("pm_n") * F.col("sum_humidity")),
        "avg_pressure": F.sum(F.col("pm_n") * F.col("sum_pressure")),
    }
    return (
        keys.where((F.col("pm_n") > 0) & (F.col("wx_n") > 0))
        .groupBy(F.hour("timestamp").alias("hour"))
        .agg(F.sum(pairs).alias("pairs"), *[v.alias(k) for k, v in sums.items()])
        .select("hour", "pairs", *[(F.col(k) / F.col("pairs")).alias(k) for k in sums])
        .orderBy("hour")
    )


#: Shortest stretch of time, in seconds, that one task searches for a site's nearest weather.
SEARCH_SECONDS = 3600


def microseconds(timestamp: str) -> Column:
    """Microseconds since 1970 of a timestamp without time zone."""
    seconds = F.unix_date(F.to_date(timestamp)) * F.lit(86_400).cast("bigint") + F.hour(timestamp) * 3600 + F.minute(timestamp) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), timestamp) * 1_000_000).cast("bigint")


def nearest_weather_daily(pollution: DataFrame, weather: DataFrame, tolerance: int = 300) -> DataFrame:
    """Daily means that keep every particulate reading, with the weather nearest in time.

    A reading takes the mean weather of the nearest instant at its site, at most
    ``tolerance`` seconds away; the earlier of two equally near ones.  ``readings``
    counts the particulate readings of a day and ``paired`` those that found weather.

    Both feeds are first summed per instant.  A site's time line is then searched in
    stretches of an hour or more, with the weather near a border listed on both sides,
    so that a busy site is spread over many tasks.
    """
    near, stretch = tolerance * 1_000_000, max(tolerance, SEARCH_SECONDS) * 1_000_000
    pm = (pollution.groupBy(*JOIN_KEYS).agg(F.count(F.lit(1)).alias("n"), *[F.sum(m).alias(m) for m in PM_MEASURES])
          .withColumn("_at", microseconds("timestamp"))
          .withColumn("_stretch", F.floor(F.col("_at") / stretch)))
    wx = (weather.groupBy("location", "timestamp").agg(*[F.avg(m).alias(m) for m in WX_MEASURES])
          .withColumn("_at", microseconds("timestamp"))
          .select("location", "_at", F.struct("_at", *WX_MEASURES).alias("_weather"),
                  F.explode(F.sequence(F.floor((F.col("_at") - near) / stretch), F.floor((F.col("_at") + near) / stretch))).alias("_stretch")))
    line = pm.unionByName(wx, allowMissingColumns=True)
    site = Window.partitionBy("location", "_stretch")
    is_reading = F.col("n").isNotNull()
    before = F.last("_weather", ignorenulls=True).over(site.orderBy("_at", is_reading).rowsBetween(Window.unboundedPreceding, 0))
    after = F.last("_weather", ignorenulls=True).over(site.orderBy(F.desc("_at"), is_reading).rowsBetween(Window.unboundedPreceding, 0))
    gap_before, gap_after = F.col("_at") - F.col("_before._at"), F.col("_after._at") - F.col("_at")
    found = (line.withColumn("_before", before).withColumn("_after", after).where(is_reading)
             .withColumn("_nearest", F.when((gap_before <= near) & (gap_after.isNull() | (gap_before <= gap_after)), F.col("_before"))
                         .when(gap_after <= near, F.col("_after"))))
    paired = F.when(F.col("_nearest").isNotNull(), F.col("n"))
    return (
        found.groupBy("location", "lat", "lon", F.to_date("timestamp").alias("date"))
        .agg(*[(F.sum(m) / F.sum("n")).alias(f"avg_{m}") for m in PM_MEASURES],
             *[(F.sum(F.col("n") * F.col(f"_nearest.{m}")) / F.sum(paired)).alias(f"avg_{m}") for m in WX_MEASURES],
             F.sum("n").alias("readings"), F.coalesce(F.sum(paired), F.lit(0)).alias("paired"))
        .withColumns({"year": F.year("date"), "month": F.month("date")})
        .select("location", "lat", "lon", "date", "avg_PM10", "avg_PM2_5", "avg_temperature", "avg_humidity", "avg_pressure",
                "year", "month", "readings", "paired")
    )
