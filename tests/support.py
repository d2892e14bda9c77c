"""Helpers shared by the tests: data folders, DuckDB views and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("trips", "trip_csv_lines", "pickup_messages", "grid_spec", "weather_reports", "named_areas")


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 data sets."""
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{scale}")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with one view per table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        # values that cancel leave a rounding error that depends on the order of a sum
        return float(f"{v:.9g}") if abs(v) > 1e-12 else 0.0
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Assert that a Spark DataFrame and a DuckDB statement give the same multiset
    of rows (columns by position, doubles to nine significant digits)."""
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(con.execute(sql).fetchall())
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows from Spark, {sum(want.values())} expected; "
            f"unexpected {extra}; missing {missing}")
    return sum(got.values())
