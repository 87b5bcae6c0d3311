"""Feed descriptions, the daily table schema and the metric names."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

#: Join keys shared by both feeds: a reading is identified by site, position and instant.
JOIN_KEYS = ("timestamp", "location", "lat", "lon")

#: Grain of the daily table.
DAY_KEYS = ("location", "lat", "lon", "date")

#: The five daily metrics, in display order.
METRICS = ("avg_PM10", "avg_PM2_5", "avg_temperature", "avg_humidity", "avg_pressure")


@dataclass(frozen=True)
class Feed:
    """One raw sensor feed.

    ``token`` selects the feed's files by a case-sensitive substring of the
    file name.  ``measures`` are the raw measure columns a clean row must
    carry; ``renames`` maps raw measure names to the names used after
    cleaning.  ``header`` is the declared column order of the raw CSV files;
    their Spark types are declared in ``RAW_TYPES``.
    """

    name: str
    token: str
    measures: tuple[str, ...]
    renames: dict[str, str] = field(default_factory=dict)
    header: tuple[str, ...] = ()

    @property
    def clean_measures(self) -> tuple[str, ...]:
        return tuple(self.renames.get(m, m) for m in self.measures)


# Raw particulate lines: an SDS011 sensor reports PM10 as P1 and PM2.5 as P2.
POLLUTION = Feed(
    name="pollution",
    token="sds011sof",
    measures=("P1", "P2"),
    renames={"P1": "PM10", "P2": "PM2_5"},
    header=("sensor_id", "sensor_type", "location", "lat", "lon", "timestamp",
            "P1", "durP1", "ratioP1", "P2", "durP2", "ratioP2"),
)

# Raw weather lines from a BME280 sensor.
WEATHER = Feed(
    name="weather",
    token="bme280sof",
    measures=("temperature", "humidity", "pressure"),
    header=("sensor_id", "sensor_type", "location", "lat", "lon", "timestamp",
            "pressure", "altitude", "pressure_sealevel", "temperature", "humidity"),
)

FEEDS = (POLLUTION, WEATHER)

#: Declared types of raw feed columns; anything else is read as a string.
RAW_TYPES: dict[str, T.DataType] = {
    "sensor_id": T.LongType(),
    "location": T.LongType(),
    "lat": T.DoubleType(),
    "lon": T.DoubleType(),
    "timestamp": T.TimestampNTZType(),
    "P1": T.DoubleType(),
    "P2": T.DoubleType(),
    "durP1": T.DoubleType(),
    "ratioP1": T.DoubleType(),
    "durP2": T.DoubleType(),
    "ratioP2": T.DoubleType(),
    "temperature": T.DoubleType(),
    "humidity": T.DoubleType(),
    "pressure": T.DoubleType(),
    "altitude": T.DoubleType(),
    "pressure_sealevel": T.DoubleType(),
}

DAILY_SCHEMA = T.StructType([
    T.StructField("location", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("date", T.DateType()),
    T.StructField("avg_PM10", T.DoubleType()),
    T.StructField("avg_PM2_5", T.DoubleType()),
    T.StructField("avg_temperature", T.DoubleType()),
    T.StructField("avg_humidity", T.DoubleType()),
    T.StructField("avg_pressure", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])

DAILY_COLUMNS = tuple(f.name for f in DAILY_SCHEMA.fields)

#: Columns of the unified reading table written by feed ingestion.
READING_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("location", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("pm10", T.DoubleType()),
    T.StructField("pm2_5", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
])
