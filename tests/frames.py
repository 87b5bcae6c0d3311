"""Comparing query results: Spark DataFrames against DuckDB or pandas frames."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("pm_readings", "weather_readings", "raw_files", "daily_store")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(type(x).__name__), x if not isinstance(x, float) else round(x, 6))
                 for x in row)


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    rows = []
    for r in rel.fetchall():
        rows.append(tuple(_norm(float(v) if isinstance(v, float) else v) for v in r))
    return cols, rows


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or a == "NaN" or b == "NaN":
            return a == b
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b), 1e-300) or abs(a - b) < 1e-12
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, rel: float = 1e-9, what: str = "") -> None:
    """Multiset equality with a relative tolerance on floating-point values."""
    acols, arows = actual
    ecols, erows = expected
    assert [c.lower() for c in acols] == [c.lower() for c in ecols], f"{what}: columns {acols} != {ecols}"
    assert len(arows) == len(erows), f"{what}: {len(arows)} rows, expected {len(erows)}"
    a = sorted(arows, key=_key)
    e = sorted(erows, key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y)
        for c, u, v in zip(acols, x, y):
            assert _close(u, v, rel), f"{what}: row {i} column {c}: {u!r} != {v!r}\n  {x}\n  {y}"
