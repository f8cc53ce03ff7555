"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["doc_lines", "number_lines", "point_lines", "seed_lines", "centroid_files"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    return v


def _sortable(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "" if math.isnan(v) else f"{round(v, 6):+.6e}")
    if isinstance(v, tuple):
        return (2, tuple(_sortable(x) for x in v))
    return (3, repr(v) if not isinstance(v, str) else v)


def _key(row):
    return tuple(_sortable(x) for x in row)


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(spark_rows, duck_rows, rel=1e-9):
    assert len(spark_rows) == len(duck_rows), f"{len(spark_rows)} rows from Spark, {len(duck_rows)} expected"
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    for x, y in zip(a, b):
        assert _close(x, y, rel), f"{x} != {y}"
