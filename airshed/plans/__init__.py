"""Whole jobs: the ETL, table maintenance, and one job per published query.

:mod:`airshed.plans.jobs` exposes every query as a function of
``(spark, tables_dir, **parameters)`` over a folder holding the input tables
as Parquet (``pm_readings``, ``weather_readings``, ``raw_files``,
``daily_store``).  Reference SQL for a query, where its result can be stated
in SQL, sits beside this package as ``<query>.sql`` (DuckDB dialect, over
views named like the tables) and is used by the test suite.
"""

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL text for query ``name``, or None when it has none."""
    res = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return res.read_text() if res.is_file() else None
