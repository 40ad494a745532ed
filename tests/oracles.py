"""Helpers that compare a Spark query with reference SQL run in DuckDB."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os
from pathlib import Path

import duckdb

LANDED_TABLES = ["position_messages", "position_polls", "reference_messages", "reference_polls", "metric_samples"]


def data_folder(scale: str) -> str:
    """The folder of one scale below the test-data root named by TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def multiset_diff(left: list[tuple], right: list[tuple]) -> tuple[list, list]:
    a, b = collections.Counter(left), collections.Counter(right)
    return sorted((a - b).elements(), key=repr), sorted((b - a).elements(), key=repr)
