"""The ETL on hand-made CSV feeds, checked value by value."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from airshed.operators.cleaning import clean_feed
from airshed.operators.pairing import daily_means, joined_readings
from airshed.plans.etl import daily_etl_from_csv
from airshed.schemas import DAILY_COLUMNS, DAILY_SCHEMA, POLLUTION, WEATHER
from airshed.sources.feeds import read_feed_csv
from airshed.sources.files import feed_file_counts, list_files
from airshed.sources.store import read_daily, write_daily
from tests.fixtures import EXPECTED_DAILY, POLLUTION_CSV, write_raw_folder


def _daily_tuples(df):
    return sorted(tuple(r[c] if c != "date" else r[c].isoformat() for c in DAILY_COLUMNS)
                  for r in df.collect())


@pytest.fixture()
def raw(scratch):
    return write_raw_folder(os.path.join(scratch, "raw"))


def test_feed_reader_selects_top_level_token_files(spark, raw):
    pm = read_feed_csv(spark, raw, POLLUTION)
    files = {r.source_file.rsplit("/", 1)[1] for r in pm.select("source_file").distinct().collect()}
    assert files == {"2023_sds011sof.csv"}
    assert pm.count() == 10
    wx = read_feed_csv(spark, raw, WEATHER)
    assert wx.count() == 10


def test_cleaning_keeps_nine_lines_per_feed(spark, raw):
    assert clean_feed(read_feed_csv(spark, raw, POLLUTION), POLLUTION).count() == 9
    assert clean_feed(read_feed_csv(spark, raw, WEATHER), WEATHER).count() == 9


def test_join_pairs_and_daily_means(spark, raw):
    pm = clean_feed(read_feed_csv(spark, raw, POLLUTION), POLLUTION)
    wx = clean_feed(read_feed_csv(spark, raw, WEATHER), WEATHER)
    assert joined_readings(pm, wx).count() == 7
    assert _daily_tuples(daily_means(pm, wx)) == sorted(EXPECTED_DAILY)


def test_daily_means_equal_the_mean_over_explicit_pairs(spark, raw):
    pm = clean_feed(read_feed_csv(spark, raw, POLLUTION), POLLUTION)
    wx = clean_feed(read_feed_csv(spark, raw, WEATHER), WEATHER)
    pairs = joined_readings(pm, wx)
    brute = (pairs.groupBy("location", "lat", "lon", "date")
             .agg({"PM10": "avg", "PM2_5": "avg", "temperature": "avg", "humidity": "avg", "pressure": "avg"})
             .collect())
    fast = {(r.location, r.lat, r.lon, r.date): r for r in daily_means(pm, wx).collect()}
    assert len(brute) == len(fast)
    for r in brute:
        f = fast[(r.location, r.lat, r.lon, r.date)]
        assert f.avg_PM10 == pytest.approx(r["avg(PM10)"])
        assert f.avg_temperature == pytest.approx(r["avg(temperature)"])


def test_end_to_end_write_and_read_back(spark, raw, scratch):
    out = os.path.join(scratch, "processed")
    rejects = os.path.join(scratch, "rejects")
    daily = daily_etl_from_csv(spark, raw, out, rejects_output=rejects)
    assert _daily_tuples(daily) == sorted(EXPECTED_DAILY)
    assert sorted(n for n in os.listdir(out) if not n.startswith(".")) == ["_SUCCESS", "year=2023", "year=2024"]
    reasons = sorted((r.feed, r.reason) for r in spark.read.parquet(rejects).collect())
    assert reasons == [("pollution", "P2"), ("weather", "temperature")]
    # a rerun replaces the table instead of adding to it
    daily_etl_from_csv(spark, raw, out)
    assert read_daily(spark, out).count() == len(EXPECTED_DAILY)


def test_reordered_header_fails_instead_of_swapping(spark, scratch):
    raw = os.path.join(scratch, "raw2")
    os.makedirs(raw)
    with open(os.path.join(raw, "a_sds011sof.csv"), "w") as fh:
        fh.write(POLLUTION_CSV)
    swapped = POLLUTION_CSV.replace("P1,P2", "P2,P1", 1)
    with open(os.path.join(raw, "b_sds011sof.csv"), "w") as fh:
        fh.write(swapped)
    with pytest.raises(Exception, match="(?i)header|schema"):
        read_feed_csv(spark, raw, POLLUTION).collect()


def test_unparsable_cells_drop_the_row(spark, scratch):
    raw = os.path.join(scratch, "raw3")
    os.makedirs(raw)
    text = POLLUTION_CSV + "11,1,42.5,23.25,junk,1,2\n11,1,42.5,23.25,2023-03-01T00:00:00,junk,2\n"
    with open(os.path.join(raw, "x_sds011sof.csv"), "w") as fh:
        fh.write(text)
    pm = read_feed_csv(spark, raw, POLLUTION)
    assert dict(pm.dtypes)["P1"] == "double"
    assert dict(pm.dtypes)["timestamp"] == "timestamp_ntz"
    assert clean_feed(pm, POLLUTION).count() == 9


def test_missing_feed_is_a_clear_error(spark, scratch):
    empty = os.path.join(scratch, "nothing")
    os.makedirs(empty)
    with pytest.raises(FileNotFoundError):
        read_feed_csv(spark, empty, WEATHER)


def test_empty_daily_table_round_trips_with_schema(spark, scratch):
    out = os.path.join(scratch, "empty")
    write_daily(spark.createDataFrame([], DAILY_SCHEMA), out)
    back = read_daily(spark, out)
    assert back.count() == 0
    assert back.schema == DAILY_SCHEMA


def test_listing_counts_zero_byte_and_nested_files(spark, raw):
    listing = list_files(spark, raw)
    names = sorted(r.file_name for r in listing.collect())
    assert names.count("2023_sds011sof.csv") == 2  # top level and backup/
    assert "empty_bme280sof.csv" in names
    counts = {r.feed: (r.files, r.total_bytes) for r in feed_file_counts(listing, raw).collect()}
    assert counts["pollution"][0] == 1
    assert counts["weather"][0] == 1  # the zero-byte weather file is not counted
    assert listing.where("bytes = 0").count() == 1
    assert isinstance(listing.first().modified, dt.datetime)


def test_many_csv_files_are_listed_as_one_folder(spark, scratch):
    header = ",".join(POLLUTION.header)
    os.makedirs(os.path.join(scratch, "year=2022"))
    for k in range(40):
        with open(os.path.join(scratch, f"2023 {k}%_sds011sof.csv"), "w") as f:
            f.write(f"{header}\n{k},SDS011,1,42.0,23.0,2023-01-01T00:00:00,1.0,,,2.0,,\n")
    with open(os.path.join(scratch, "year=2022", "old_sds011sof.csv"), "w") as f:
        f.write("P1,lat\n1.0,2.0\n")  # another header, in a deeper folder
    lines = read_feed_csv(spark, scratch, POLLUTION)
    assert sorted(x.sensor_id for x in lines.collect()) == list(range(40))
    assert "InMemoryFileIndex(1 paths)" in lines._jdf.queryExecution().executedPlan().toString()
