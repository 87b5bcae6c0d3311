"""Data-quality views of the raw feeds and the stored daily table.

Each view is a chain of aggregations with map-side combining; none collects a
group into one task.  Raw-feed views take feed rows as produced by
:mod:`airshed.sources.feeds` (with ``source_file``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.expressions import file_name, is_present, trim_space
from airshed.operators.cleaning import clean_feed, is_clean
from airshed.operators.ranking import global_rank
from airshed.schemas import DAILY_COLUMNS, JOIN_KEYS, POLLUTION, WEATHER, Feed


def _incomplete(feed: Feed):
    ok = F.lit(True)
    for m in feed.measures:
        ok = ok & is_present(m)
    return ~ok


def moved_stations(readings: DataFrame) -> DataFrame:
    """Positions of sites reported at two or more (lat, lon) pairs.

    One row per such position with its first and last reading time and its
    number of readings.  Counting positions per site is a window over the
    handful of positions each site has, not over its readings.
    """
    pos = (
        readings.where(F.col("location").isNotNull() & is_present("lat") & is_present("lon"))
        .groupBy("location", "lat", "lon")
        .agg(F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
             F.count(F.lit(1)).alias("readings"))
    )
    return (pos.withColumn("_positions", F.count(F.lit(1)).over(Window.partitionBy("location")))
            .where(F.col("_positions") >= 2).drop("_positions"))


def duplicate_join_keys(pollution_rows: DataFrame, weather_rows: DataFrame) -> DataFrame:
    """Exact reading keys held by two or more clean lines of one feed.

    ``rows`` counts the lines, ``sensors`` the distinct sensors among them.
    """
    # each feed on its own: a task then holds the keys of one feed only, without its name
    sides = [
        clean_feed(rows, feed, extra=("sensor_id",)).groupBy(*JOIN_KEYS)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("sensor_id").alias("sensors"))
        .where(F.col("rows") >= 2).select(F.lit(feed.name).alias("feed"), *JOIN_KEYS, "rows", "sensors")
        for feed, rows in ((POLLUTION, pollution_rows), (WEATHER, weather_rows))
    ]
    return sides[0].unionByName(sides[1])


_FILE_MONTH = r"^(\d{4})-(\d{2})"


def late_rows(pollution_rows: DataFrame, weather_rows: DataFrame) -> DataFrame:
    """Per raw file, readings whose month differs from the month in the file name.

    The file month is the leading 'YYYY-MM' of the file name; files without a
    valid one (no prefix, or a month outside 1-12) are skipped.  Lines are
    first counted per (file, reading year-month) with integer keys only, so
    the name parsing and text comparison run once per file and month rather
    than once per line.
    """
    def tagged(rows: DataFrame, feed: Feed) -> DataFrame:
        return rows.select(F.lit(feed.name).alias("feed"), "source_file", "timestamp")

    both = tagged(pollution_rows, POLLUTION).unionByName(tagged(weather_rows, WEATHER))
    per_month = both.groupBy("feed", "source_file", F.year("timestamp").alias("y"),
                             F.month("timestamp").alias("m")).agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"))
    name = file_name("source_file")
    month_num = F.regexp_extract(name, _FILE_MONTH, 2)
    fm = F.when((month_num != "") & month_num.cast("int").between(1, 12),
                F.regexp_extract(name, _FILE_MONTH, 0))
    other = F.col("y").isNotNull() & (F.format_string("%04d-%02d", "y", "m") != F.col("file_month"))
    return (
        per_month.withColumn("file_month", fm).where(F.col("file_month").isNotNull())
        .groupBy("feed", "source_file", "file_month")
        .agg(F.sum("n").alias("rows"),
             F.coalesce(F.sum(F.when(other, F.col("n"))), F.lit(0)).alias("other_month_rows"),
             F.min(F.when(other, F.col("first"))).alias("earliest"))
        .where(F.col("other_month_rows") > 0)
    )


#: Largest number of distinct source files whose name-to-rank table is
#: broadcast (about 100 bytes a file); beyond it the table is shuffle-joined.
BROADCAST_FILES_LIMIT = 200_000


def repeated_lines(rows: DataFrame, feed_name: str) -> DataFrame:
    """Per source file, lines that repeat an earlier line of the same feed.

    Lines are equal when every column but ``source_file`` is equal (nulls and
    NaN equal themselves, as in grouping).  Taking lines in file-name order,
    the first copy of each distinct line is original and every other copy is
    a repeat, so ``repeated(f) = rows(f) - originals(f)`` where
    ``originals(f)`` counts the distinct lines whose smallest file is ``f``.

    File names are replaced by their rank in name order before the lines are
    grouped, so the smallest file of a line is a ``min`` over a number: a
    hash aggregation with map-side combining instead of a sort of every line
    by its content.  The rank table (one row per file) is broadcast when its
    counted size is within :data:`BROADCAST_FILES_LIMIT`, and joined by
    shuffle otherwise.
    """
    content = [c for c in rows.columns if c != "source_file"]
    per_file = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    ranked = global_rank(per_file, [F.col("source_file").asc_nulls_first()], rank_col="file_rank")
    names = ranked.select(F.col("source_file").alias("_file"), "file_rank")
    if ranked.count() <= BROADCAST_FILES_LIMIT:
        names = F.broadcast(names)
    lines = rows.join(names, rows["source_file"].eqNullSafe(names["_file"])).drop("_file", "source_file")
    originals = (lines.groupBy(*content).agg(F.min("file_rank").alias("file_rank"))
                 .groupBy("file_rank").agg(F.count(F.lit(1)).alias("_originals")))
    return (
        ranked.join(originals, "file_rank", "left")
        .select(F.lit(feed_name).alias("feed"), "source_file", "rows",
                (F.col("rows") - F.coalesce("_originals", F.lit(0))).alias("repeated"))
    )


def sensor_inventory(pollution_rows: DataFrame, weather_rows: DataFrame) -> DataFrame:
    """One row per (feed, sensor): sites, first and last reading, counts, model names.

    Model names are collected raw (a sensor has a handful of spellings) and
    normalised afterwards on that small set, so no string function runs per
    line.
    """
    def tagged(rows: DataFrame, feed: Feed) -> DataFrame:
        return rows.select(F.lit(feed.name).alias("feed"), "sensor_id", "location", "timestamp",
                           "sensor_type", _incomplete(feed).alias("incomplete"))

    both = tagged(pollution_rows, POLLUTION).unionByName(tagged(weather_rows, WEATHER))
    return both.groupBy("feed", "sensor_id").agg(
        F.count_distinct("location").alias("locations"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("readings"),
        F.count_if("incomplete").alias("incomplete"),
        F.collect_set("sensor_type").alias("_types"),
    ).select("feed", "sensor_id", "locations", "first_ts", "last_ts", "readings", "incomplete",
             F.array_sort(F.array_distinct(F.transform("_types", lambda t: F.upper(trim_space(t)))))
             .alias("sensor_types"))


def daily_reading_counts(pollution_rows: DataFrame, weather_rows: DataFrame) -> DataFrame:
    """Per (location, date): lines each feed delivered and lines that passed cleaning."""
    def tagged(rows: DataFrame, feed: Feed) -> DataFrame:
        return (rows.where(F.col("timestamp").isNotNull() & F.col("location").isNotNull())
                .select("location", F.to_date("timestamp").alias("date"),
                        F.lit(feed is POLLUTION).alias("is_pm"), is_clean(feed).alias("clean")))

    both = tagged(pollution_rows, POLLUTION).unionByName(tagged(weather_rows, WEATHER))
    pm, wx = F.col("is_pm"), ~F.col("is_pm")
    return both.groupBy("location", "date").agg(
        F.count_if(pm).alias("pm_rows"),
        F.count_if(pm & F.col("clean")).alias("pm_clean"),
        F.count_if(wx).alias("weather_rows"),
        F.count_if(wx & F.col("clean")).alias("weather_clean"),
    )


def station_day_gaps(daily: DataFrame) -> DataFrame:
    """Per station: stored span, distinct days, missing days and the longest gap.

    Days are first reduced to distinct (location, date), so the window that
    finds gaps sees at most one row per calendar day of a station.
    """
    days = daily.select("location", "date").distinct()
    prev = F.lag("date").over(Window.partitionBy("location").orderBy("date"))
    gaps = days.withColumn("_gap", F.date_diff(F.col("date"), prev) - 1)
    return (
        gaps.groupBy("location").agg(
            F.min("date").alias("first_date"), F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("days"),
            F.coalesce(F.max("_gap"), F.lit(0)).cast("bigint").alias("longest_gap"))
        .select("location", "first_date", "last_date", "days",
                (F.date_diff("last_date", "first_date") + 1 - F.col("days")).cast("bigint")
                .alias("missing_days"), "longest_gap")
    )


def republished_months(daily: DataFrame) -> DataFrame:
    """Year-months whose stored rows exceed their distinct rows."""
    distinct_rows = daily.groupBy(*DAILY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (distinct_rows.groupBy("year", "month")
            .agg(F.sum("n").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") > F.col("distinct_rows")))


def dedup_daily(daily: DataFrame) -> DataFrame:
    """Each distinct stored row once (all eleven columns equal; NaN equals NaN)."""
    return daily.select(*DAILY_COLUMNS).distinct()


#: Fault signatures of the sensor models.  An SDS011 reports 999.9 µg/m³ when
#: it saturates; a BME280 reports -145.75 °C when its reading fails.
PM_CEILING = 999.9
BME280_ERROR_TEMPERATURE = -145.75


def fault_readings(pollution_rows: DataFrame, weather_rows: DataFrame) -> DataFrame:
    """Per (feed, sensor): readings and how many carry a known fault value.

    Cleaning keeps fault values (it removes missing data only), so they flow
    into the daily means; this view shows which sensors produce them.
    Particulate faults: PM10 or PM2.5 at the sensor ceiling, or negative.
    Weather faults: the error temperature, zero pressure, humidity stuck at
    exactly 100 %.  A reading counts once in ``faulty`` however many faults
    it has.
    """
    p1, p2 = F.col("P1"), F.col("P2")
    pm = pollution_rows.select(
        F.lit(POLLUTION.name).alias("feed"), "sensor_id",
        # NaN sorts above every number, so it is excluded explicitly
        ((is_present(p1) & (p1 >= PM_CEILING)) | (is_present(p2) & (p2 >= PM_CEILING))).alias("at_ceiling"),
        ((p1 < 0) | (p2 < 0)).alias("negative"),
        F.lit(False).alias("error_temperature"), F.lit(False).alias("zero_pressure"),
        F.lit(False).alias("saturated_humidity"))
    wx = weather_rows.select(
        F.lit(WEATHER.name).alias("feed"), "sensor_id",
        F.lit(False).alias("at_ceiling"), F.lit(False).alias("negative"),
        (F.col("temperature") == BME280_ERROR_TEMPERATURE).alias("error_temperature"),
        (F.col("pressure") == 0).alias("zero_pressure"),
        (F.col("humidity") == 100).alias("saturated_humidity"))
    flags = ("at_ceiling", "negative", "error_temperature", "zero_pressure", "saturated_humidity")
    # null comparisons (missing measures) count as no fault
    both = pm.unionByName(wx).select("feed", "sensor_id", *[F.coalesce(F.col(f), F.lit(False)).alias(f)
                                                            for f in flags])
    any_fault = F.lit(False)
    for f in flags:
        any_fault = any_fault | F.col(f)
    return both.groupBy("feed", "sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(any_fault).alias("faulty"),
        *[F.count_if(f).alias(f) for f in flags],
    )
