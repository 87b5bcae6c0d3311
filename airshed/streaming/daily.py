"""The daily ETL as a stream: keep the daily table current while raw files land.

Each micro-batch of new lines (both feeds, any arrival order) is reduced to
per-reading-key sums (:func:`airshed.operators.pairing.key_sums`), which are added
to one table of sums, partitioned by year, month and batch.  The daily rows of the
months that the batch touches are then aggregated anew from that table and replaced in
the daily table.  So

* a particulate line and its weather twin pair even when they arrive in
  different files or batches, and late lines rejoin their month;
* replaying a batch after a failure replaces its own sums and the same months,
  so no file is lost or counted twice.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed.operators.cleaning import clean_feed
from airshed.operators.pairing import READING_KEYS, daily_from_key_sums, key_sums
from airshed.schemas import POLLUTION, WEATHER
from airshed.sources.store import write_daily

#: Reading keys that one task adds up.
TASK_KEYS = 250_000
_SUM_COLUMNS = ("pm_n", "wx_n", "sum_PM10", "sum_PM2_5", "sum_temperature", "sum_humidity", "sum_pressure")


def _tagged(pm_lines: DataFrame, wx_lines: DataFrame) -> DataFrame:
    """Clean lines of both feeds in one frame, with a feed flag, for one stream."""
    pm = clean_feed(pm_lines, POLLUTION).select(*READING_KEYS, F.lit(True).alias("is_pm"), "PM10", "PM2_5",
                                                F.lit(None).cast("double").alias("temperature"),
                                                F.lit(None).cast("double").alias("humidity"),
                                                F.lit(None).cast("double").alias("pressure"))
    wx = clean_feed(wx_lines, WEATHER).select(*READING_KEYS, F.lit(False).alias("is_pm"),
                                              F.lit(None).cast("double").alias("PM10"),
                                              F.lit(None).cast("double").alias("PM2_5"),
                                              "temperature", "humidity", "pressure")
    return pm.unionByName(wx)


def _process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, sums_dir: str, output: str) -> None:
    keys = key_sums(batch.where("is_pm"), batch.where("NOT is_pm")).withColumns({"year": F.year("date"), "month": F.month("date"), "batch": F.lit(batch_id)})
    keys.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "month", "batch").parquet(sums_dir)
    sums = spark.read.schema(keys.schema).parquet(sums_dir)
    # the months a batch touches are bounded by the calendar
    months = [(r["year"], r["month"]) for r in sums.where(F.col("batch") == batch_id).select("year", "month").distinct().collect()]
    if months:
        touched = reduce(or_, [(F.col("year") == y) & (F.col("month") == m) for y, m in months])
        found = sums.where(touched)
        # the months may hold far more than the batch, so the number of tasks follows their size
        whole = found.repartition(-(-found.count() // TASK_KEYS), *READING_KEYS).groupBy(*READING_KEYS).agg(*[F.sum(c).alias(c) for c in _SUM_COLUMNS])
        write_daily(daily_from_key_sums(whole), output, replace="partitions")


def run_daily_stream(pm_lines: DataFrame, wx_lines: DataFrame, output: str, state_dir: str,
                     checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the streaming daily ETL over two streams of selected feed lines.

    ``state_dir`` holds the table of sums that the daily table is worked out from.
    """
    spark = pm_lines.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        _process_batch(spark, batch, batch_id, state_dir, output)

    writer = (_tagged(pm_lines, wx_lines).writeStream.foreachBatch(each)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
