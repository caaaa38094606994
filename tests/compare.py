"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["order_history", "order_batch", "batch_outcomes", "color_map"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int = 8):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "__float__") and not isinstance(v, str):
        return _norm(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, v) if isinstance(v, (int, float)) else (2, str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_equal(spark_df, data_dir: str, sql: str, digits: int = 12) -> tuple[bool, str]:
    """Same multiset of rows, numbers equal to a relative 1e-6."""
    cols = spark_df.columns
    got = sorted((tuple(_norm(r[c], digits) for c in cols) for r in spark_df.collect()), key=_key)
    dcols, drows = duck(data_dir, sql)
    idx = [dcols.index(c) for c in cols]
    want = sorted((tuple(_norm(r[i], digits) for i in idx) for r in drows), key=_key)
    if len(got) == len(want) and all(_close(g, w) for g, w in zip(got, want)):
        return True, ""
    gc, wc = Counter(got), Counter(want)
    extra = list((gc - wc).elements())[:5]
    missing = list((wc - gc).elements())[:5]
    return False, f"{len(got)} vs {len(want)} rows; only in Spark: {extra}; only in SQL: {missing}"
