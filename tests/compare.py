"""Row comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

LANDED = ["catalog_responses", "quote_responses", "quote_history", "catalog_backfills", "quote_backfills"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run reference SQL over the landed tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(v) if not isinstance(v, float) else f"{v:.6e}") for v in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        if a == b:
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(spark_rows, spark_cols, ref_rows, ref_cols, rel: float = 1e-9, label: str = ""):
    """Same multiset of rows, columns matched by name, floats compared with tolerance."""
    assert [c.lower() for c in spark_cols] == [c.lower() for c in ref_cols], f"{label}: columns {spark_cols} != {ref_cols}"
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    assert len(left) == len(right), f"{label}: {len(left)} rows, reference has {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        ok = len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
        assert ok, f"{label}: row {i} differs\n spark: {a}\n   ref: {b}"
