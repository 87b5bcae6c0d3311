"""Percentiles of any span of months from small stored summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Size of a KLL sketch; its ranks are then off by about 0.1 %, also after merging.
SIZE = 4096


def month_summaries(readings: DataFrame) -> DataFrame:
    """(measure, month_start, n, sketch): one KLL sketch per month and measure of clean particulate readings.

    Sketches are built before the shuffle and merged after it, so a month of any size needs
    a few kilobytes.
    """
    measures = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in ("PM10", "PM2_5")]))
    return (readings.select(F.trunc("date", "month").alias("month_start"), measures).groupBy("measure", "month_start")
            .agg(F.count("value").alias("n"), F.kll_sketch_agg_double("value", F.lit(SIZE)).alias("sketch")))


def write_summaries(readings: DataFrame, path: str) -> None:
    """Store the summaries of the months that ``readings`` hold whole; those of other months stay untouched."""
    months = month_summaries(readings).withColumns({"year": F.year("month_start"), "month": F.month("month_start")})
    months.repartition("year", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("measure string, month_start date, n long, sketch binary, year int, month int").parquet(path)


def span_percentiles(summaries: DataFrame, quantiles: Sequence[float] = (0.1, 0.5, 0.9)) -> DataFrame:
    """(first_month, last_month, measure, n, p10, ...) of every span of months, from summaries alone.

    ``n`` is exact; a percentile is a value of the data whose rank is off by less than 0.01.
    Months are bounded by the calendar, so all their spans are few.
    """
    def name(q: float) -> str:
        return f"p{round(100 * q)}"

    def value(q: float) -> Column:
        return F.kll_sketch_get_quantile_double("sketch", F.lit(float(q))).alias(name(q))

    first, last = (summaries.select("measure", F.col("month_start").alias(c)) for c in ("first_month", "last_month"))
    spans = first.join(last, "measure").where("first_month <= last_month")
    return (spans.join(summaries, "measure").where("month_start BETWEEN first_month AND last_month")
            .groupBy("first_month", "last_month", "measure").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
            .select("first_month", "last_month", "measure", "n", *[value(q) for q in quantiles]))
