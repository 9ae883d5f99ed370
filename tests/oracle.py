"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("margin_lines", "report_control", "report_requests")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v != 0 else Decimal(0)
    if isinstance(v, int) and not isinstance(v, bool):
        return Decimal(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def diff(spark_rows, duck_rows, limit=5):
    """A short description of the difference, or '' when equal."""
    if spark_rows == duck_rows:
        return ""
    a, b = set(spark_rows), set(duck_rows)
    only_s = sorted(a - b, key=_key)[:limit]
    only_d = sorted(b - a, key=_key)[:limit]
    return f"spark {len(spark_rows)} rows, duckdb {len(duck_rows)} rows\nonly spark: {only_s}\nonly duckdb: {only_d}"
