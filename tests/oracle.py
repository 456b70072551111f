"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("watchlist", "responses", "game_information", "game_genres", "playercount")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, float):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(("f", float(f"{v:.6g}")))
        elif v is None:
            out.append(("", ""))
        else:
            out.append(("v", repr(v)))
    return out


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got, want, ordered: bool = False, label: str = ""):
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w)), (
            f"{label}: row {i} differs: {g} != {w}"
        )
