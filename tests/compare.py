"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, cur.fetchall()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    return v


def rows_of(df, columns=None) -> Counter:
    columns = columns or df.columns
    return Counter(tuple(_canon(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(root: str, sql: str, columns=None) -> Counter:
    cols, rows = duck(root, sql)
    idx = [cols.index(c) for c in (columns or cols)]
    return Counter(tuple(_canon(r[i]) for i in idx) for r in rows)


def assert_same(spark_rows: Counter, oracle_rows: Counter, label: str = ""):
    if spark_rows == oracle_rows:
        return
    extra = spark_rows - oracle_rows
    missing = oracle_rows - spark_rows
    msg = [f"{label}: {sum(extra.values())} rows only in Spark, {sum(missing.values())} only in oracle"]
    for r in list(extra)[:5]:
        msg.append(f"  spark  {r}")
    for r in list(missing)[:5]:
        msg.append(f"  oracle {r}")
    raise AssertionError("\n".join(msg))
