"""Compare a Spark result with the reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import math
import os
from datetime import timezone

import duckdb

from ledgerflow.plans.reference_sql import macros, reference_sql

RAW_TABLES = ["shop_customers", "shop_orders", "order_updates", "fx_rates"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for stmt in macros().split(";"):
        if stmt.strip():
            con.execute(stmt)
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    return (4, v)


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def same_rows(a, b, rel=1e-9):
    """Order-insensitive equality of two row lists, floats within ``rel``."""
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    sa = sorted(a, key=lambda r: tuple(_norm(v) for v in r))
    sb = sorted(b, key=lambda r: tuple(_norm(v) for v in r))
    for x, y in zip(sa, sb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if math.isnan(u) and math.isnan(v):
                    continue
                if not math.isclose(u, v, rel_tol=rel, abs_tol=1e-9):
                    return False, f"{x} != {y}"
            elif hasattr(u, "isoformat") and hasattr(v, "isoformat"):
                if _norm(u) != _norm(v):
                    return False, f"{x} != {y}"
            elif u != v:
                return False, f"{x} != {y}"
    return True, ""


def check_against_sql(df, base_dir: str, name: str):
    con = duck(base_dir)
    expected = [tuple(r) for r in con.execute(reference_sql(name)).fetchall()]
    got = rows_of_spark(df)
    ok, why = same_rows(got, expected)
    assert ok, f"{name}: {why}"
    return got
