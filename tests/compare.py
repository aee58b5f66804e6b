"""Comparing a Spark result with the same query stated in DuckDB SQL."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

INPUT_TABLES = ("payments", "seller_daily", "chargebacks", "exposure_snapshots", "risk_reviews",
                "rule_results", "payment_changes", "rating_decisions", "dispute_updates", "flagged_payments")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with each input registered as a view of its Parquet file."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(data_dir, t + ".parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        if os.path.exists(path) or "*" in path:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def spark_rows(df, digits: int = 10):
    return [tuple(_norm(v, digits) for v in r) for r in df.collect()]


def duck_rows(con, sql: str, digits: int = 10):
    return [tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql: str, *, ordered: bool = False, digits: int = 10) -> None:
    """Same column names, and the same rows as a multiset (or in order)."""
    cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got, want = spark_rows(df, digits), duck_rows(con, sql, digits)
    if ordered:
        assert got == want
    else:
        missing = Counter(want) - Counter(got)
        extra = Counter(got) - Counter(want)
        assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
