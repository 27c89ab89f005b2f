"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("weather_docs", "aq_docs", "weather_hourly_legacy", "locations", "landed_files")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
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
            return None
        return v + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def _exact_part(row):
    return tuple(None if isinstance(v, float) else v for v in row)


def _close(x, y):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def diff(df, con, sql, columns=None):
    """Return (only_in_spark, only_in_duckdb) row counters; both empty when equal.

    Rows match when their non-float values are equal and their floats agree
    to a relative 1e-9 (the two engines may sum in different orders).
    """
    columns = columns or df.columns
    a = spark_rows(df, columns)
    b = duck_rows(con, sql, columns)
    exact_a, exact_b = a - b, b - a
    buckets: dict = {}
    for row, n in exact_b.items():
        buckets.setdefault(_exact_part(row), []).extend([row] * n)
    only_a: Counter = Counter()
    for row, n in exact_a.items():
        for _ in range(n):
            pool = buckets.get(_exact_part(row), [])
            hit = next((i for i, cand in enumerate(pool) if all(_close(x, y) for x, y in zip(row, cand))), None)
            if hit is None:
                only_a[row] += 1
            else:
                pool.pop(hit)
    only_b = Counter(row for pool in buckets.values() for row in pool)
    return only_a, only_b
