"""One job per query, each a function of ``(spark, tables_dir, **parameters)``.

``tables_dir`` is a folder (any Hadoop URI) holding the input tables as
Parquet: ``pm_readings`` and ``weather_readings`` (one row per raw CSV line,
with the ``source_file`` it came from), ``raw_files`` (a listing of the raw
dataset folder) and ``daily_store`` (the published daily table).  Parameters
default to the dashboard's defaults.  Every job returns a DataFrame.  Most are
lazy; rankings, exact quartiles and repeated lines run a job first, and jobs that write a table take the location as a parameter and otherwise write
under the session's shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators import comparison, correlation, findings as findings_ops, forecasting, gaps, levels, quality, readings, selection, space, statistics, summaries as summaries_of
from airshed.operators.cleaning import clean_feed
from airshed.operators.pairing import hourly_profile as hourly_of, join_coverage as coverage_of
from airshed.operators.pairing import joined_readings as pairs_of, key_sums, nearest_weather_daily as nearest_weather
from airshed.operators.groups import stored
from airshed.plans import etl, history, maintenance
from airshed.plans.workspace import new_table_path
from airshed.schemas import POLLUTION, WEATHER
from airshed.sources import files as file_ops
from airshed.sources.store import publish_daily as publish, read_daily

#: Folder the raw sensor archive was listed from; ``source_file`` and
#: ``raw_files.path`` values are paths under it.
ARCHIVE_DIR = "/data/raw/sensor-archive/"

#: The station shown first in trend views: the busiest site of the network.
FOCUS_STATION = 1764


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def pm_lines(spark, tables_dir):
    return _table(spark, tables_dir, "pm_readings")


def weather_lines(spark, tables_dir):
    return _table(spark, tables_dir, "weather_readings")


def raw_listing(spark, tables_dir):
    return _table(spark, tables_dir, "raw_files")


def daily_store(spark, tables_dir):
    return read_daily(spark, f"{tables_dir.rstrip('/')}/daily_store.parquet")


def _selected(spark, tables_dir, raw_dir):
    return etl.selected_feeds(pm_lines(spark, tables_dir), weather_lines(spark, tables_dir), raw_dir)


# ----------------------------------------------------------------- raw files

def feed_file_selection(spark, tables_dir, raw_dir=ARCHIVE_DIR):
    """Each feed's raw files: top level of the raw folder, name token, zero-byte kept."""
    return file_ops.select_feed_files(raw_listing(spark, tables_dir), raw_dir)


def feed_file_counts(spark, tables_dir, raw_dir=ARCHIVE_DIR):
    """Per feed, selected files with data and their bytes; always both feeds."""
    return file_ops.feed_file_counts(raw_listing(spark, tables_dir), raw_dir)


def raw_folder_manifest(spark, tables_dir, raw_dir=ARCHIVE_DIR):
    """Every file under the raw folder, any depth, with its relative path and size."""
    return file_ops.raw_folder_manifest(raw_listing(spark, tables_dir), raw_dir)


def raw_folder_size(spark, tables_dir, raw_dir=ARCHIVE_DIR):
    """Files, zero-byte files and bytes under the raw folder."""
    return file_ops.raw_folder_size(raw_listing(spark, tables_dir), raw_dir)


# ----------------------------------------------------------------------- ETL

def clean_pollution(spark, tables_dir, raw_dir=ARCHIVE_DIR):
    """Selected particulate lines, projected and renamed, incomplete lines dropped."""
    pm, _ = _selected(spark, tables_dir, raw_dir)
    return clean_feed(pm, POLLUTION)


def clean_weather(spark, tables_dir, raw_dir=ARCHIVE_DIR):
    """Selected weather lines, projected, incomplete lines dropped."""
    _, wx = _selected(spark, tables_dir, raw_dir)
    return clean_feed(wx, WEATHER)


def joined_readings(spark, tables_dir, raw_dir=ARCHIVE_DIR):
    """Every matching pair of clean particulate and weather readings."""
    return pairs_of(clean_pollution(spark, tables_dir, raw_dir),
                    clean_weather(spark, tables_dir, raw_dir))


def daily_means(spark, tables_dir, raw_dir=ARCHIVE_DIR):
    """The daily table computed from the feeds, not written."""
    pm, wx = _selected(spark, tables_dir, raw_dir)
    return etl.daily_table(pm, wx)


def daily_etl(spark, tables_dir, output=None, raw_dir=ARCHIVE_DIR):
    """The whole ETL: write the daily table to ``output`` and return it read back."""
    pm, wx = _selected(spark, tables_dir, raw_dir)
    return etl.run_daily_etl(spark, pm, wx, output or new_table_path(spark, "daily"))


def etl_rejects(spark, tables_dir, output=None, raw_dir=ARCHIVE_DIR):
    """Selected lines the cleaning drops, written apart and read back."""
    pm, wx = _selected(spark, tables_dir, raw_dir)
    path = output or new_table_path(spark, "rejects")
    etl.rejects(pm, wx).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def etl_run_report(spark, tables_dir, raw_dir=ARCHIVE_DIR):
    """Per feed: files, lines read, clean, paired, and daily rows of one ETL run."""
    pm, wx = _selected(spark, tables_dir, raw_dir)
    return etl.run_report(raw_listing(spark, tables_dir), raw_dir, pm, wx)


def acquire_process_publish(spark, tables_dir, target=None, raw_dir=ARCHIVE_DIR):
    """Check the raw folder, count feed files, run the ETL, publish, read back.

    Prints the files with data per feed and the daily rows published.
    """
    target = target or new_table_path(spark, "published")
    files, rows = etl.acquire_process_publish(
        spark, raw_listing(spark, tables_dir), raw_dir, pm_lines(spark, tables_dir),
        weather_lines(spark, tables_dir), new_table_path(spark, "processed"), target)
    _report(raw_dir, files, rows)
    return read_daily(spark, target)


def _report(raw_dir: str, files: dict[str, int], rows: int) -> None:
    print(f"{raw_dir}: " + ", ".join(f"{n} {feed} files" for feed, n in files.items()) + f"; {rows} daily rows published")


def publish_daily(spark, tables_dir, target=None):
    """Copy the stored daily table to ``target`` with the year/month layout; prints the rows written."""
    path = target or new_table_path(spark, "published")
    print(f"{publish(spark, daily_store(spark, tables_dir), path)} daily rows published")
    return read_daily(spark, path)


def load_daily_store(spark, tables_dir):
    """The stored daily table with its declared schema."""
    return daily_store(spark, tables_dir)


def hourly_profile(spark, tables_dir, raw_dir=ARCHIVE_DIR):
    """Mean measures per hour of day over all paired readings: the daily cycle."""
    return hourly_of(key_sums(clean_pollution(spark, tables_dir, raw_dir),
                              clean_weather(spark, tables_dir, raw_dir)))


def nearest_weather_daily(spark, tables_dir, tolerance=300, raw_dir=ARCHIVE_DIR):
    """A daily table that keeps every particulate reading, with the weather nearest in time."""
    return nearest_weather(clean_pollution(spark, tables_dir, raw_dir), clean_weather(spark, tables_dir, raw_dir), tolerance)


# ------------------------------------------------------------- data quality

def join_coverage(spark, tables_dir, raw_dir=ARCHIVE_DIR):
    """Per site, clean lines of each feed and how many found a partner."""
    return coverage_of(key_sums(clean_pollution(spark, tables_dir, raw_dir),
                                clean_weather(spark, tables_dir, raw_dir)))


def duplicate_join_keys(spark, tables_dir, raw_dir=ARCHIVE_DIR):
    """Reading keys held by two or more clean lines of one feed."""
    pm, wx = _selected(spark, tables_dir, raw_dir)
    return quality.duplicate_join_keys(pm, wx)


def late_rows(spark, tables_dir, raw_dir=ARCHIVE_DIR):
    """Per raw file, readings from a month other than the file's."""
    pm, wx = _selected(spark, tables_dir, raw_dir)
    return quality.late_rows(pm, wx)


def repeated_lines(spark, tables_dir):
    """Per feed and file, lines repeating an earlier line of the feed."""
    return quality.repeated_lines(pm_lines(spark, tables_dir), "pollution").unionByName(
        quality.repeated_lines(weather_lines(spark, tables_dir), "weather"))


def sensor_inventory(spark, tables_dir):
    """One line per sensor: sites, time span, readings, incomplete readings, models."""
    return quality.sensor_inventory(pm_lines(spark, tables_dir), weather_lines(spark, tables_dir))


def fault_readings(spark, tables_dir):
    """Per sensor, readings carrying a known fault value (kept by cleaning)."""
    return quality.fault_readings(pm_lines(spark, tables_dir), weather_lines(spark, tables_dir))


def moved_stations(spark, tables_dir):
    """Positions of sites reported at more than one position."""
    return quality.moved_stations(pm_lines(spark, tables_dir))


def daily_reading_counts(spark, tables_dir, raw_dir=ARCHIVE_DIR):
    """Per site and day, lines delivered and lines clean, per feed."""
    pm, wx = _selected(spark, tables_dir, raw_dir)
    return quality.daily_reading_counts(pm, wx)


def station_day_gaps(spark, tables_dir):
    """Per station, stored span, missing days and the longest gap."""
    return quality.station_day_gaps(daily_store(spark, tables_dir))


def republished_months(spark, tables_dir):
    """Year-months whose rows were stored more than once."""
    return quality.republished_months(daily_store(spark, tables_dir))


def daily_reconcile(spark, tables_dir, raw_dir=ARCHIVE_DIR):
    """Stored versus freshly computed daily rows over the months both cover."""
    return maintenance.reconcile(daily_store(spark, tables_dir),
                                 daily_means(spark, tables_dir, raw_dir))


# ----------------------------------------------------------------- selection

def available_years(spark, tables_dir):
    """Years holding data, ascending."""
    return selection.available_years(daily_store(spark, tables_dir))


def months_of_year(spark, tables_dir, year=2022):
    """Months holding data in ``year``, ascending."""
    return selection.months_of_year(daily_store(spark, tables_dir), year)


def year_rows(spark, tables_dir, year=2022):
    """All rows of ``year``."""
    return selection.year_rows(daily_store(spark, tables_dir), year)


def period_rows(spark, tables_dir, year=2022, month=1):
    """All rows of one year and month."""
    return selection.period_rows(daily_store(spark, tables_dir), year, month)


def period_stations(spark, tables_dir, year=2022, month=1):
    """Stations with data in the period."""
    return selection.period_stations(daily_store(spark, tables_dir), year, month)


def default_station(spark, tables_dir, year=2022, month=1):
    """The smallest station id of the period, or no row."""
    return selection.default_station(daily_store(spark, tables_dir), year, month)


def map_points(spark, tables_dir, year=2022, month=1):
    """Map points of the period with two-decimal labels."""
    return selection.map_points(daily_store(spark, tables_dir), year, month)


def _stations(daily: DataFrame, stations: Sequence[int] | None):
    """The chosen stations; by default the focus station and the smallest other id."""
    if stations is not None:
        return stations
    other = daily.where(F.col("location") != FOCUS_STATION).agg(F.min("location")).scalar()
    return daily.select("location").distinct().where(
        (F.col("location") == FOCUS_STATION) | (F.col("location") == other))


def station_trend(spark, tables_dir, stations=None, metric="avg_PM10"):
    """One metric over time for the chosen stations."""
    daily = daily_store(spark, tables_dir)
    return selection.station_trend(daily, _stations(daily, stations), metric)


def recent_trend(spark, tables_dir, stations=None, metric="avg_PM10", days=60):
    """The station trend over the trailing ``days`` window."""
    daily = daily_store(spark, tables_dir)
    return selection.recent_trend(daily, _stations(daily, stations), metric, days)


def trend_window_bounds(spark, tables_dir, stations=(FOCUS_STATION,), days=60):
    """First and last day of the trailing trend window."""
    return selection.trend_window_bounds(daily_store(spark, tables_dir), stations, days)


# ---------------------------------------------------------------- statistics

def period_summary_stats(spark, tables_dir, year=2022, month=1):
    """Rounded descriptive statistics of the five metrics over one period."""
    return statistics.summary_stats(selection.period_rows(daily_store(spark, tables_dir), year, month))


def summary_stats_all_periods(spark, tables_dir):
    """The period statistics for every year and month."""
    return statistics.summary_stats(daily_store(spark, tables_dir), by=("year", "month"))


def limit_exceedances(spark, tables_dir):
    """Per station and year, days over the PM10 daily limit and the PM2.5 guideline."""
    return statistics.limit_exceedances(daily_store(spark, tables_dir))


def pollution_episodes(spark, tables_dir, limit=statistics.PM10_DAILY_LIMIT):
    """Each station's unbroken runs of days above the PM10 limit."""
    return statistics.pollution_episodes(daily_store(spark, tables_dir), limit)


def station_pair_correlation(spark, tables_dir, distance=1500.0):
    """Correlation of the daily PM2.5 of neighbouring stations."""
    return space.station_pair_correlation(daily_store(spark, tables_dir), distance)


def pollution_surface(spark, tables_dir, year=2022, month=1):
    """PM2.5 estimated between the stations, on a grid, for one period."""
    return space.pollution_surface(daily_store(spark, tables_dir), year, month)


def pm25_forecast(spark, tables_dir, test_days=90):
    """PM2.5 of the last days forecast from earlier ones; prints how far it is off."""
    found = forecasting.pm25_forecast(daily_store(spark, tables_dir), test_days)
    own, plain = found.agg(*[F.avg(F.abs(F.col("actual") - F.col(c))) for c in ("prediction", "history_mean")]).first()
    if own is not None:
        print(f"mean absolute error: {own:.2f} µg/m³; {plain:.2f} when always predicting the mean of the history")
    return found.drop("history_mean")


def approx_period_quartiles(spark, tables_dir):
    """Approximate quartiles of the five metrics per year and month."""
    return statistics.approx_quartiles(daily_store(spark, tables_dir))


def approx_station_counts(spark, tables_dir):
    """Approximate distinct stations and station-days per year and month."""
    return statistics.approx_station_counts(daily_store(spark, tables_dir))


def period_station_coverage(spark, tables_dir):
    """Rows, stations and station-days per year and month."""
    return statistics.period_station_coverage(daily_store(spark, tables_dir))


def monthly_profile(spark, tables_dir):
    """Mean PM10 and PM2.5 per calendar month, all years pooled."""
    return statistics.monthly_profile(daily_store(spark, tables_dir))


def monthly_profile_by_year(spark, tables_dir):
    """Mean PM10 and PM2.5 per year and month."""
    return statistics.monthly_profile(daily_store(spark, tables_dir), by_year=True)


def monthly_series(spark, tables_dir):
    """The monthly profile as one series per pollutant."""
    return statistics.monthly_series(statistics.monthly_profile(daily_store(spark, tables_dir)))


def station_means(spark, tables_dir):
    """Mean PM10 and PM2.5 per station over all its rows."""
    return statistics.station_means(daily_store(spark, tables_dir))


def station_monthly_means(spark, tables_dir):
    """The five means per station, year and month."""
    return statistics.station_monthly_means(daily_store(spark, tables_dir))


def top_stations(spark, tables_dir, k=5):
    """The ``k`` stations with the highest mean PM2.5."""
    return statistics.top_stations(daily_store(spark, tables_dir), k)


def top_stations_per_period(spark, tables_dir, k=5):
    """The ``k`` worst stations of every year and month."""
    return statistics.top_stations_per_period(daily_store(spark, tables_dir), k)


def station_rankings(spark, tables_dir):
    """All stations ranked by mean PM2.5, worst first."""
    return statistics.station_rankings(daily_store(spark, tables_dir))


def correlation_matrix(spark, tables_dir):
    """Rounded Pearson matrix of the five metrics over the whole table."""
    return correlation.correlation_matrix(daily_store(spark, tables_dir))


def correlation_matrix_by_year(spark, tables_dir):
    """The correlation matrix per year."""
    return correlation.correlation_matrix(daily_store(spark, tables_dir), by=("year",))


def weather_correlations(spark, tables_dir):
    """Unrounded Pearson of PM2.5 with temperature and with humidity."""
    return correlation.weather_correlations(daily_store(spark, tables_dir))


def station_weather_correlations(spark, tables_dir):
    """The weather correlations per station."""
    return correlation.weather_correlations(daily_store(spark, tables_dir), by=("location",))


def weather_rules(spark, tables_dir):
    """Weather rules that fire over the whole table."""
    return correlation.fired_rules(correlation.weather_correlations(daily_store(spark, tables_dir)))


def station_weather_rules(spark, tables_dir):
    """Weather rules that fire per station."""
    per_station = correlation.weather_correlations(daily_store(spark, tables_dir), by=("location",))
    return correlation.fired_rules(per_station, keys=("location",))


def pm25_weather_regression(spark, tables_dir):
    """Least-squares fit of PM2.5 on temperature and humidity."""
    return correlation.pm25_weather_regression(daily_store(spark, tables_dir))


def extreme_months(spark, tables_dir):
    """Months with the highest and lowest mean PM2.5."""
    return findings_ops.extreme_months(daily_store(spark, tables_dir))


def extreme_months_per_year(spark, tables_dir):
    """Per year, months with the highest and lowest mean PM2.5."""
    return findings_ops.extreme_months_per_year(daily_store(spark, tables_dir))


def extreme_stations(spark, tables_dir):
    """Stations with the highest and lowest mean PM2.5."""
    return findings_ops.extreme_stations(daily_store(spark, tables_dir))


def findings(spark, tables_dir):
    """Key findings: extreme months, extreme stations, fired weather rules."""
    return findings_ops.findings(daily_store(spark, tables_dir))


def narrative(spark, tables_dir):
    """One paragraph summarising the findings."""
    return findings_ops.narrative(findings_ops.findings(daily_store(spark, tables_dir)))


# --------------------------------------------------------------- maintenance

def daily_upsert(spark, tables_dir, store_path, raw_dir=ARCHIVE_DIR):
    """Replace the months the feeds cover in the table at ``store_path``."""
    return maintenance.upsert_daily(spark, daily_means(spark, tables_dir, raw_dir), store_path)


def daily_incremental_refresh(spark, tables_dir, store_path, cutoff="2025-01-20 00:00:00",
                              raw_dir=ARCHIVE_DIR):
    """Recompute the months touched by files modified after ``cutoff``."""
    return maintenance.refresh_daily(
        spark, raw_listing(spark, tables_dir), raw_dir, pm_lines(spark, tables_dir),
        weather_lines(spark, tables_dir), F.to_timestamp_ntz(F.lit(cutoff)), store_path)


def daily_store_dedup(spark, tables_dir, store_path):
    """Rewrite the table at ``store_path`` without repeated rows."""
    return maintenance.rewrite_deduplicated(spark, store_path)


LATER_DIR = "/data/raw/later download"


def raw_folder_to_published(spark: SparkSession, tables_dir: str, raw_dir: str = LATER_DIR, target: str | None = None) -> DataFrame:
    """The full run on a downloaded folder of raw CSV files; returns the published table.

    Prints the files with data per feed and the daily rows written.
    """
    target = target or new_table_path(spark, "published")
    files, rows = etl.publish_raw_files(spark, spark.read.parquet(f"{tables_dir}/raw_csv_files.parquet"), raw_dir, target)
    _report(raw_dir, files, rows)
    return read_daily(spark, target)


# ------------------------------------------------------------ whole history

def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = _table(spark, tables_dir, "raw_csv_files")
    return history.full_history(daily_store(spark, tables_dir), daily_means(spark, tables_dir), etl.daily_of_texts(files, LATER_DIR))


def full_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Earlier published days, both raw feeds and the later download in one published daily table.

    Prints the rows taken from each source.
    """
    target, whole = target or new_table_path(spark, "history"), _history(spark, tables_dir)
    rows = history.publish_history(spark, whole, target)
    print("; ".join(f"{n} daily rows from the {name}" for name, n in rows.items()))
    return history.read_history(spark, target, whole)


def long_term_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether PM2.5 has risen or fallen over the years at each station, over the whole history."""
    return levels.long_term_trend(_history(spark, tables_dir))


def level_shifts(spark: SparkSession, tables_dir: str, strictness: float = 4.0) -> DataFrame:
    """Dates from which a station reads higher or lower against the rest of the city."""
    return levels.level_shifts(daily_store(spark, tables_dir), strictness)


def filled_station_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PM2.5 of every station and date, estimated where there is no data; prints how far estimates are off."""
    found = stored(gaps.filled_station_days(daily_store(spark, tables_dir)), "filled-days")
    own, plain = found.agg(*[F.avg(F.abs(F.col("actual") - F.col(c))) for c in ("estimate", "others")]).first()
    if own is not None:
        print(f"mean absolute error of the estimates: {own:.2f} µg/m³; {plain:.2f} when taking the other stations' mean")
    return found.drop("others")


def fair_station_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PM2.5 of each station as if all had reported on the same days."""
    return comparison.fair_station_levels(daily_store(spark, tables_dir))


def pollution_events(spark: SparkSession, tables_dir: str, limit: float = statistics.PM10_DAILY_LIMIT, radius: float = 2000.0) -> DataFrame:
    """City-wide events: high PM10 at several nearby stations on the same or following days."""
    return space.pollution_events(daily_store(spark, tables_dir), limit, radius)


def subtotal_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PM10 and PM2.5 per station and month, with subtotals per month and year and a grand total."""
    return statistics.subtotal_report(daily_store(spark, tables_dir))


# ----------------------------------------------------------- single sensors

def _sensor_readings(spark: SparkSession, tables_dir: str, raw_dir: str) -> DataFrame:
    pm, _ = _selected(spark, tables_dir, raw_dir)
    return clean_feed(pm, POLLUTION, extra=("sensor_id",))


def outlier_readings(spark: SparkSession, tables_dir: str, hours: float = 12, factor: float = 8, raw_dir: str = ARCHIVE_DIR) -> DataFrame:
    """Particulate values far from what the same sensor reports around that time."""
    return readings.outlier_readings(_sensor_readings(spark, tables_dir, raw_dir), hours, factor)


def sensor_outages(spark: SparkSession, tables_dir: str, limit_hours: float = 24) -> DataFrame:
    """When each sensor fell silent, for how long, and whether its whole site did."""
    return readings.sensor_outages(pm_lines(spark, tables_dir), weather_lines(spark, tables_dir), limit_hours)


def closest_sensor(spark: SparkSession, tables_dir: str, days: int = 60, raw_dir: str = ARCHIVE_DIR) -> DataFrame:
    """For each particulate sensor, the one whose daily PM2.5 follows it most closely."""
    return readings.closest_sensors(_sensor_readings(spark, tables_dir, raw_dir), days)


def span_percentiles(spark: SparkSession, tables_dir: str, summaries: str | None = None, raw_dir: str = ARCHIVE_DIR) -> DataFrame:
    """Percentiles of the particulate readings for any span of months, from summaries stored under ``summaries``."""
    path = summaries or new_table_path(spark, "month-summaries")
    summaries_of.write_summaries(clean_pollution(spark, tables_dir, raw_dir), path)
    return summaries_of.span_percentiles(summaries_of.read_summaries(spark, path))
