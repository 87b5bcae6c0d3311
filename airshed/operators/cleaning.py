"""Cleaning raw feed lines.

A clean line has its join keys and all of its feed's measures present (not
null, not NaN).  Fault values such as 999.9 or a negative PM2.5 stay: the
cleaning step removes missing data only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.expressions import first_failing, is_present
from airshed.schemas import JOIN_KEYS, Feed

# Order in which a line's columns are checked; the first failing one is the
# reason recorded for a rejected line.
_KEY_CHECKS = (("timestamp", False), ("location", False), ("lat", True), ("lon", True))


def required_columns(feed: Feed) -> list[tuple[str, bool]]:
    """Columns a clean line of ``feed`` must carry, in checking order."""
    return [*_KEY_CHECKS, *[(m, True) for m in feed.measures]]


def is_clean(feed: Feed) -> Column:
    """True for a line whose keys and measures are all present."""
    cond = F.lit(True)
    for name, floating in required_columns(feed):
        cond = cond & is_present(name, floating)
    return cond


def clean_feed(rows: DataFrame, feed: Feed, extra: tuple[str, ...] = ()) -> DataFrame:
    """Project a feed to its keys, day and renamed measures, dropping incomplete lines.

    Output: ``timestamp, location, lat, lon, date`` followed by the measures
    under their clean names (``PM10``, ``PM2_5`` for particulates) and any
    ``extra`` raw columns asked for.  One row per kept line; repeats stay.
    """
    measures = [F.col(m).alias(feed.renames.get(m, m)) for m in feed.measures]
    return (
        rows.where(is_clean(feed))
        .select(*JOIN_KEYS, F.to_date("timestamp").alias("date"), *measures, *extra)
    )


def feed_rejects(rows: DataFrame, feed: Feed) -> DataFrame:
    """Lines the cleaning drops, with the first failing column as ``reason``.

    Output ``feed, source_file, sensor_id, location, timestamp, reason``; one
    row per rejected line.  Lines that are clean but find no partner in the
    other feed are not rejects.
    """
    reason = first_failing(required_columns(feed))
    return (
        rows.select("source_file", "sensor_id", "location", "timestamp", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .select(F.lit(feed.name).alias("feed"), "source_file", "sensor_id", "location",
                "timestamp", "reason")
    )
