"""airshed: air-quality sensor analytics on Apache Spark.

The library turns raw particulate and weather feeds from a city sensor network
into a daily table (one row per site, position and day with five mean
measures), stores it as Parquet partitioned by year and month, and answers the
dashboard and data-quality questions asked of that table.

Every public function takes and returns Spark DataFrames (or writes them) and
stays lazy: nothing is collected to the driver, so the same code runs on a
laptop and on a large cluster.

Sub-packages:

* ``functions``  -- column expressions (cleaning predicates, rounding, labels,
  guarded Pearson correlation).
* ``sources``    -- raw file listings, CSV feed readers, daily table I/O.
* ``operators``  -- DataFrame-in, DataFrame-out building blocks.
* ``plans``      -- whole jobs over a folder of tables (ETL, dashboard views,
  statistics, data quality, table maintenance).
* ``streaming``  -- Structured Streaming versions of the ETL and the findings.
"""

from airshed.schemas import DAILY_COLUMNS, DAILY_SCHEMA, METRICS, POLLUTION, WEATHER

__all__ = ["DAILY_COLUMNS", "DAILY_SCHEMA", "METRICS", "POLLUTION", "WEATHER"]
