"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "flight_legs",
    "passengers",
    "vehicles",
    "vehicle_sales",
    "city_profits",
    "house_lines",
    "embeddings",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of_spark(df, digits: int = 6) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str, digits: int = 6) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in r) for r in con.sql(sql).fetchall()]


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False, rel: float = 1e-9):
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)


def check_against_sql(df, tables_dir: str, sql: str, ordered: bool = False, digits: int = 6):
    assert_same_rows(rows_of_spark(df, digits), rows_of_sql(duck(tables_dir), sql, digits), ordered)
