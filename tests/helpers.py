"""Comparison helpers for the tests."""

from __future__ import annotations

import collections
import decimal

import duckdb


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def rows(df) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(tables_dir: str, sql: str) -> collections.Counter:
    con = duckdb.connect()
    for t in ("ticket_export", "export_files", "tag_catalog", "export_nw", "reference_inn"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return collections.Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())
