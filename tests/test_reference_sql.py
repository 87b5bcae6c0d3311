"""Every query with reference SQL returns the same rows as that SQL run in DuckDB.

The SQL sits beside the jobs (``airshed/plans/sql``) and states each query's
result independently of the Spark plan that computes it.  Queries that write
tables run against a fresh folder.
"""

from __future__ import annotations

import inspect
import os

import pytest

from airshed.plans import jobs, reference_sql
from tests.conftest import data_root
from tests.frames import assert_same_rows, duck, rows_of_duck, rows_of_spark

# Jobs that need an existing stored table to modify, or are streams, have their
# own tests; every other job with reference SQL is checked here.
_NEEDS_STORE = {"daily_upsert", "daily_incremental_refresh", "daily_store_dedup"}

CASES = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and reference_sql(name) is not None and name not in _NEEDS_STORE
)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    # sf0.01 is the regular data; odd repeats rows and keys and has nulls
    folder = os.path.join(data_root(), request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, tables, name):
    folder, con = tables
    actual = getattr(jobs, name)(spark, folder)
    assert_same_rows(rows_of_spark(actual), rows_of_duck(con, reference_sql(name)), what=name)


def test_every_sql_file_names_a_job():
    from importlib import resources
    names = [p.name[:-4] for p in resources.files("airshed.plans").joinpath("sql").iterdir()
             if p.name.endswith(".sql")]
    streaming = {"daily_stream", "findings_stream", "top_stations_stream", "feed_ingest_stream"}
    for n in names:
        assert hasattr(jobs, n) or n in streaming, n
