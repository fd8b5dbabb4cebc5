"""Comparison helpers: Spark results against DuckDB SQL or pandas."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["recent_pages", "response_log", "artists", "albums", "tracks", "tracks_played"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def sort_key(row):
    return tuple((v is not None, str(type(v)), v if v is not None else 0) for v in row)


def spark_rows(df) -> list[tuple]:
    return rows(df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return rows(con.execute(sql).fetchall())


def assert_same(actual: list[tuple], expected: list[tuple], ordered: bool = False):
    if not ordered:
        actual = sorted(actual, key=sort_key)
        expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"{a} != {e}"
