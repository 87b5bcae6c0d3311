"""Streams of raw feed lines, and landing them into one typed reading table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.expressions import read_file_path
from airshed.schemas import DAILY_SCHEMA, RAW_TYPES, READING_SCHEMA, Feed, POLLUTION, WEATHER
from airshed.sources.feeds import qualify, select_feed_rows


#: Streams take files however much older than the newest one they are.
ANY_AGE = "36500d"


def daily_row_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of daily rows from Parquet files landing under ``path``, of any age."""
    reader = spark.readStream.schema(DAILY_SCHEMA).option("maxFileAge", ANY_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def feed_table_schema(feed: Feed) -> T.StructType:
    """Schema of a feed's parsed lines: the raw header with declared types, plus source_file."""
    return T.StructType([T.StructField(c, RAW_TYPES.get(c, T.StringType())) for c in feed.header]
                        + [T.StructField("source_file", T.StringType())])


def feed_line_stream(spark: SparkSession, path: str, feed: Feed, raw_dir: str,
                     fmt: str = "parquet", files_per_trigger: int | None = None,
                     header: tuple[str, ...] | None = None) -> DataFrame:
    """A stream of one feed's selected lines from files landing under ``path``.

    ``fmt='csv'`` reads raw headered CSV files as they land in the raw folder
    (``path`` is then the raw folder itself).  A stream needs its columns up
    front, so the files' header is declared (``header``, default the feed's
    usual header) and every file's header is checked against it; cells are
    converted with ``try_cast`` and the file is recorded from the file
    metadata.  ``fmt='parquet'`` reads batches of already-parsed lines that
    carry ``source_file``.  Either way only lines of the feed's selected
    files pass.
    """
    reader = spark.readStream.option("maxFileAge", ANY_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fmt == "parquet":
        lines = reader.schema(feed_table_schema(feed)).parquet(path)
        return select_feed_rows(lines, raw_dir, feed)
    if fmt != "csv":
        raise ValueError("fmt must be 'parquet' or 'csv'")
    columns = header or feed.header
    text = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    raw = (reader.schema(text).option("header", True).option("enforceSchema", False)
           .option("pathGlobFilter", f"*{feed.token}*").csv(path))
    typed = [F.expr(f"try_cast(`{c}` AS {RAW_TYPES.get(c, T.StringType()).simpleString()})").alias(c)
             for c in columns]
    source = read_file_path()
    return select_feed_rows(raw.select(*typed, source.alias("source_file")), qualify(spark, raw_dir), feed)


def unified_readings(pm_lines: DataFrame, wx_lines: DataFrame) -> DataFrame:
    """Both feeds' lines in one reading schema; measures of the other feed are null."""
    null = F.lit(None).cast("double")
    pm = pm_lines.select(F.lit(POLLUTION.name).alias("feed"), "source_file", "sensor_id", "location",
                         "lat", "lon", "timestamp", F.col("P1").alias("pm10"), F.col("P2").alias("pm2_5"),
                         null.alias("temperature"), null.alias("humidity"), null.alias("pressure"))
    wx = wx_lines.select(F.lit(WEATHER.name).alias("feed"), "source_file", "sensor_id", "location",
                         "lat", "lon", "timestamp", null.alias("pm10"), null.alias("pm2_5"),
                         "temperature", "humidity", "pressure")
    return pm.unionByName(wx).select(*[f.name for f in READING_SCHEMA.fields])


def run_feed_ingest(pm_lines: DataFrame, wx_lines: DataFrame, output: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Append every selected line to the Parquet reading table at ``output``.

    The file sink and the checkpoint together make ingestion exactly-once:
    each input file is committed once, also across restarts.  Nothing is
    cleaned; NaN stays NaN.
    """
    writer = (unified_readings(pm_lines, wx_lines).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output)
