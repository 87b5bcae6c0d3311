"""Live findings and top stations while daily rows keep arriving.

Both streams aggregate into small, mergeable state (sums and counts per month
and per station, central moments for the correlations), kept by Spark's state
store under the checkpoint, so a restart never counts a row twice.  Each
trigger emits the complete aggregate (one row per month and per station),
from which the findings or the ranking are derived and the result table is
rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.expressions import nan_to_null, pearson, round2
from airshed.operators.correlation import fired_rules
from airshed.operators.findings import extremes
from airshed.operators.ranking import top_k


def _start(frame: DataFrame, each, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (frame.writeStream.outputMode("complete").foreachBatch(each)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def findings_state(daily_rows: DataFrame) -> DataFrame:
    """Aggregate state behind the findings: one row per month, per station, and overall."""
    pm25 = nan_to_null("avg_PM2_5")
    parts = F.array(
        F.struct(F.lit("month").alias("kind"), F.col("month").cast("bigint").alias("key")),
        F.struct(F.lit("station").alias("kind"), F.col("location").alias("key")),
        F.struct(F.lit("all").alias("kind"), F.lit(0).cast("bigint").alias("key")),
    )
    exploded = daily_rows.select(F.inline(parts), pm25.alias("pm25"), "avg_temperature", "avg_humidity")
    # only the overall group needs the correlation moments
    overall = F.col("kind") == "all"
    exploded = exploded.select("kind", "key", "pm25",
                               F.when(overall, F.col("avg_temperature")).alias("avg_temperature"),
                               F.when(overall, F.col("avg_humidity")).alias("avg_humidity"))
    return exploded.groupBy("kind", "key").agg(
        F.sum("pm25").alias("pm25_sum"), F.count("pm25").alias("pm25_n"),
        pearson("pm25", "avg_temperature").alias("pm25_temperature"),
        pearson("pm25", "avg_humidity").alias("pm25_humidity"),
    )


def findings_from_state(state: DataFrame) -> DataFrame:
    """Findings rows (months, stations, fired rules) from :func:`findings_state` output."""
    means = state.select("kind", "key", F.try_divide("pm25_sum", "pm25_n").alias("mean"))
    months = extremes(means.where(F.col("kind") == "month"), "key", "high", "low").select(
        F.lit("months").alias("finding"), "high", "low", F.lit(None).cast("double").alias("correlation"))
    stations = extremes(means.where(F.col("kind") == "station"), "key", "high", "low").select(
        F.lit("stations").alias("finding"), "high", "low", F.lit(None).cast("double").alias("correlation"))
    rules = fired_rules(state.where(F.col("kind") == "all")).select(
        F.col("rule").alias("finding"), F.lit(None).cast("bigint").alias("high"),
        F.lit(None).cast("bigint").alias("low"), "correlation")
    return months.unionByName(stations).unionByName(rules)


def run_findings_stream(daily_rows: DataFrame, output: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the findings table at ``output`` current as daily rows stream in."""
    def each(batch: DataFrame, batch_id: int) -> None:
        findings_from_state(batch).write.mode("overwrite").parquet(output)

    return _start(findings_state(daily_rows), each, checkpoint, available_now)


def station_state(daily_rows: DataFrame) -> DataFrame:
    """Per-station sums and counts of PM2.5 and PM10 (mergeable state)."""
    return daily_rows.groupBy("location").agg(
        F.sum(nan_to_null("avg_PM2_5")).alias("pm25_sum"), F.count(nan_to_null("avg_PM2_5")).alias("pm25_n"),
        F.sum(nan_to_null("avg_PM10")).alias("pm10_sum"), F.count(nan_to_null("avg_PM10")).alias("pm10_n"),
    )


def top_from_state(state: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` worst stations from :func:`station_state` output."""
    means = state.select("location", F.try_divide("pm25_sum", "pm25_n").alias("avg_PM2_5"),
                         F.try_divide("pm10_sum", "pm10_n").alias("avg_PM10"))
    best = top_k(means, k, [F.col("avg_PM2_5").desc_nulls_last(), F.col("location").asc()])
    return best.select(F.col("rank").cast("int").alias("rank"), "location",
                       round2("avg_PM2_5").alias("avg_PM2_5"), round2("avg_PM10").alias("avg_PM10"))


def run_top_stations_stream(daily_rows: DataFrame, output: str, checkpoint: str, k: int = 5,
                            available_now: bool = True) -> StreamingQuery:
    """Keep the top-``k`` station table at ``output`` current as daily rows stream in."""
    def each(batch: DataFrame, batch_id: int) -> None:
        top_from_state(batch, k).write.mode("overwrite").parquet(output)

    return _start(station_state(daily_rows), each, checkpoint, available_now)
