"""Physical plans: pruning, pushdown, shuffle counts, and no Python on the row path."""

from __future__ import annotations

import inspect
import os
import re

import pytest

from airshed.plans import jobs
from airshed.schemas import DAILY_SCHEMA
from airshed.sources.store import read_daily, write_daily
from airshed.operators import selection


def plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


_PY_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "PythonUDF", "FlatMapCoGroupsInPandas")

CHEAP_JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
    and set(inspect.signature(fn).parameters) <= {"spark", "tables_dir", "raw_dir", "year", "month", "stations",
                                                   "metric", "days", "k"}
    and name not in ("pm_lines", "weather_lines", "raw_listing", "daily_store", "recent_trend", "station_trend")
)


@pytest.mark.parametrize("name", CHEAP_JOBS)
def test_no_python_evaluation_in_job_plans(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in text for node in _PY_NODES), name


def test_feed_selection_and_cleaning_reach_the_scan(spark, sf001):
    text = plan(jobs.daily_means(spark, sf001))
    assert "StringStartsWith(source_file,/data/raw/sensor-archive/)" in text
    assert "StringContains(source_file,sds011sof)" in text
    assert "IsNotNull(P1)" in text
    # unused raw columns are pruned from the scan
    assert "durP1" not in text and "altitude" not in text and "sensor_type" not in text


def test_daily_means_is_one_cogroup_and_one_day_aggregate(spark, sf001):
    text = plan(jobs.daily_means(spark, sf001))
    assert text.count("Exchange hashpartitioning") + text.count("Exchange (") >= 2
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" not in text and "CartesianProduct" not in text
    assert "partial_sum" in text


def test_period_selection_prunes_partitions(spark, sf001, scratch):
    store = os.path.join(scratch, "store")
    write_daily(read_daily(spark, f"{sf001}/daily_store.parquet"), store)
    rows = selection.period_rows(read_daily(spark, store), 2022, 1)
    text = plan(rows)
    part = [line for line in text.splitlines() if line.startswith("PartitionFilters")]
    assert part and re.search(r"\(year#\d+ = 2022\)", part[0]) and re.search(r"\(month#\d+ = 1\)", part[0])
    assert rows.count() == rows.where("year = 2022 AND month = 1").count() > 0


def test_top_stations_is_a_top_k_sort(spark, sf001):
    text = plan(jobs.top_stations(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_no_cartesian_products(spark, sf001):
    for name in CHEAP_JOBS:
        text = plan(getattr(jobs, name)(spark, sf001))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name


def test_daily_schema_is_declared(spark, sf001):
    assert read_daily(spark, f"{sf001}/daily_store.parquet").schema == DAILY_SCHEMA


def test_exact_quantiles_never_sort_the_values(spark, sf001):
    from pyspark.sql import functions as F

    from airshed.operators.quantiles import exact_quantiles

    daily = read_daily(spark, f"{sf001}/daily_store.parquet")
    values = daily.select("year", "month", F.col("avg_PM10").alias("v"))
    text = plan(exact_quantiles(values, ["year", "month"], "v", [0.25, 0.5, 0.75], few_groups=True))
    assert "rangepartitioning" not in text
    assert "BroadcastHashJoin" in text
    assert "percentile_approx" in text or "ApproximatePercentile" in text or "approx_percentile" in text
