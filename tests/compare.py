"""Helpers to compare a Spark result with rows from another engine, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("tenants", "issues", "commits", "builds", "deployments", "feed_files", "feed_messages", "tenant_settings")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in values)


def _sort_key(row):
    return tuple((v is None, type(v).__name__, round(v, 3) if isinstance(v, float) else v) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def same_rows(got_rows, want_rows, limit_diff: int = 5):
    """Assert two row collections are equal as multisets, floats compared with tolerance."""
    got, want = rows_of(got_rows), rows_of(want_rows)
    extra, missing = got - want, want - got
    if not extra and not missing:
        return
    xs = sorted(extra.elements(), key=_sort_key)
    ms = sorted(missing.elements(), key=_sort_key)
    if len(xs) == len(ms) and all(len(x) == len(m) and all(_close(a, b) for a, b in zip(x, m))
                                  for x, m in zip(xs, ms)):
        return
    raise AssertionError(f"{len(xs)} extra, {len(ms)} missing; extra {xs[:limit_diff]}; missing {ms[:limit_diff]}")


def assert_same(spark_df, sql: str, folder: str, limit_diff: int = 5):
    same_rows(spark_df.collect(), duck(folder).execute(sql).fetchall(), limit_diff)
