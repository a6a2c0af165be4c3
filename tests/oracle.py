"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("taxi_trips", "ridehail_trips", "zone_lookup", "zone_shapes", "subregion_census", "file_schemas")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 5)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (bool, int, dt.datetime, dt.date)):
        return round(float(v), 5)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in map(_norm, row))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, rel: float = 1e-9, ordered: bool = False) -> None:
    s = [tuple(r) for r in spark_rows]
    d = [tuple(r) for r in duck_rows]
    assert len(s) == len(d), f"row counts differ: spark {len(s)} duckdb {len(d)}"
    if not ordered:
        s = sorted(s, key=_key)
        d = sorted(d, key=_key)
    for a, b in zip(s, d):
        assert len(a) == len(b), (a, b)
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"rows differ:\n spark  {a}\n duckdb {b}"


def check_against_sql(spark_df, sql: str, base_dir: str, rel: float = 1e-9, ordered: bool = False) -> None:
    con = duck(base_dir)
    duck_rows = con.execute(sql).fetchall()
    duck_cols = [c[0] for c in con.description]
    assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    assert_same_rows(spark_df.collect(), duck_rows, rel=rel, ordered=ordered)
