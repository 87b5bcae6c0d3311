"""Raw folders with awkward names, missing feeds, old files, and rankings over many rows."""

import os
import time

import pytest
from pyspark.sql import functions as F

from airshed.operators.correlation import correlation_matrix
from airshed.operators.ranking import global_rank
from airshed.plans.etl import daily_etl_from_csv, publish_raw_files
from airshed.schemas import DAILY_SCHEMA
from airshed.sources.store import read_daily
from airshed.streaming.ingest import daily_row_stream

PM = "sensor_id,location,lat,lon,timestamp,P1,P2\n2,7,42.1,23.3,2025-01-01T00:00:00,10,4\n2,7,42.1,23.3,2025-01-01T01:00:00,30,n/a\n"
WX = "sensor_id,location,lat,lon,timestamp,pressure,temperature,humidity\r\n3,7,42.1,23.3,2025-01-01T00:00:00,94000,1.5,80\r\n"


@pytest.mark.parametrize("folder", ["plain", "raw archive", "a+b 100%25"])
def test_csv_folder_and_file_names_may_hold_blanks_plus_and_percent(spark, tmp_path, folder):
    raw = tmp_path / folder
    raw.mkdir()
    (raw / "2025-01 a+b_sds011sof.csv").write_text(PM)
    (raw / "2025-01 100%_bme280sof.csv").write_text(WX.replace("\r", ""))
    rows = daily_etl_from_csv(spark, str(raw), str(tmp_path / "out")).collect()
    assert [(r.location, r.avg_PM10, r.avg_PM2_5, r.avg_temperature) for r in rows] == [(7, 10.0, 4.0, 1.5)]


def test_full_run_from_whole_files(spark, tmp_path):
    files = [("/raw/later x/1%_sds011sof.csv", PM), ("/raw/later x/1+_bme280sof.csv", WX), ("/raw/later x/2_bme280sof.csv", ""),
             ("/raw/later x/backup/1_sds011sof.csv", PM), ("/raw/later x/1_SDS011SOF.csv", PM)]
    target = str(tmp_path / "published")
    table = spark.createDataFrame(files, "path string, content string")
    counts, rows = publish_raw_files(spark, table, "/raw/later x", target)
    assert (sorted(counts.values()), rows) == ([1, 1], 1)
    row = read_daily(spark, target).first()
    assert (row.avg_PM10, row.avg_PM2_5, row.avg_humidity, row.year, row.month) == (10.0, 4.0, 80.0, 2025, 1)
    with pytest.raises(FileNotFoundError, match="holds no file with data"):
        publish_raw_files(spark, table.where("path not like '%sds011sof%'"), "/raw/later x", target)
    assert read_daily(spark, target).count() == 1


def test_stream_takes_files_much_older_than_the_newest(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")

    def land(name, location, age_days):
        row = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name != "location" else F.lit(location).cast("long").alias("location") for f in DAILY_SCHEMA.fields])
        row.coalesce(1).write.parquet(str(tmp_path / name))
        part = next((tmp_path / name).glob("part-*.parquet"))
        landing.mkdir(exist_ok=True)
        part.rename(landing / f"{name}.parquet")
        then = time.time() - 86400 * age_days
        os.utime(landing / f"{name}.parquet", (then, then))

    for name, location, age in (("new", 1, 0), ("old", 2, 20)):
        land(name, location, age)
        (daily_row_stream(spark, str(landing)).writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "state"))
         .trigger(availableNow=True).start(out).awaitTermination())
    assert sorted(r.location for r in spark.read.parquet(out).collect()) == [1, 2]


def test_ranks_have_no_gaps_over_many_rows(spark):
    ranked = global_rank(spark.range(50_000).select("id", F.rand(3).alias("x")), [F.desc("x"), F.asc("id")], partitions=16)
    rows = sorted((r["rank"], -r.x) for r in ranked.collect())
    assert [r for r, _ in rows] == list(range(1, 50_001))
    assert [x for _, x in rows] == sorted(x for _, x in rows)


def test_correlation_matrix_of_an_empty_table_has_all_pairs(spark):
    rows = correlation_matrix(spark.createDataFrame([], DAILY_SCHEMA)).collect()
    assert len(rows) == 25 and all(r.correlation is None for r in rows)
