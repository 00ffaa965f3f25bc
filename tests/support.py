"""Helpers shared by the tests: table folders, DuckDB reference queries and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import time
from decimal import Decimal

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]

# Timestamps collected from Spark are rendered in the process time zone.
os.environ["TZ"] = "UTC"
time.tzset()
STORE_TABLES = ("store_events", "event_text_rows", "foreign_clean_events")


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the store tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in STORE_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and normalised rows of a DuckDB query over the store tables of ``folder``."""
    cur = duck(folder).execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def sort_key(row: tuple):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    if not ordered:
        actual = sorted(actual, key=sort_key)
        expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"{a} != {e}"
