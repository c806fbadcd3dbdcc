"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

import duckdb
import pandas as pd

TABLES = ("rss_feeds", "rss_episodes", "listening_events", "event_stream", "social_mentions",
          "audit_log", "query_log", "model_calls", "tenants", "usage_changes")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if isinstance(v, np.generic):
        v = v.item()
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm_value(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _sort_key(r):
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in r)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm_value(x) for x in rec) for rec in df.itertuples(index=False, name=None)]
    return sorted(out, key=_sort_key)


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(a, b) for a, b in zip(x, y))
    return x == y


def compare(spark_df, sql: str, source_dir: str, con=None) -> tuple[bool, str]:
    """True when both sides hold the same multiset of rows and column names."""
    con = con or duck(source_dir)
    left = spark_df.toPandas()
    right = con.execute(sql).df()
    if list(left.columns) != list(right.columns):
        return False, f"columns differ: {list(left.columns)} vs {list(right.columns)}"
    a, b = rows_of(left), rows_of(right)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if not _same(x, y):
            return False, f"first differing row {i}: {x} vs {y}"
    return True, f"{len(a)} rows equal"
