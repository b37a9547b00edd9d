"""Helpers shared by the tests: DuckDB views over the tables and bag comparison."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("lead_changes", "status_changes", "stages", "leads")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(location: str, tables=TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{location}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_bag(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in row) for row in df.collect())


def duck_bag(con, sql: str) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in row) for row in con.execute(sql).fetchall())


def bag_diff(left: collections.Counter, right: collections.Counter, show: int = 5) -> str:
    only_l = left - right
    only_r = right - left
    if not only_l and not only_r:
        return ""
    lines = [f"{sum(only_l.values())} rows only in the first, {sum(only_r.values())} only in the second"]
    lines += [f"  first : {r}" for r in list(only_l)[:show]]
    lines += [f"  second: {r}" for r in list(only_r)[:show]]
    return "\n".join(lines)
