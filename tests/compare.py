"""Compare a Spark DataFrame with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("responses", "city_list", "watch_list", "staged_weather", "weather_facts",
          "time_dim", "audit_log")


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each input table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.10g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(type(v)), v) for v in row)


def rows_of(values) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in values), key=_sort_key)


def assert_same(df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Assert equal column names and equal rows as a multiset; return the row count."""
    rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns], (
        df.columns, rel.columns)
    got = rows_of(tuple(r) for r in df.collect())
    want = rows_of(rel.fetchall())
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
    return len(got)
