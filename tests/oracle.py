"""Comparing a Spark job's result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [dict(zip(cols, r)) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _same(a, b, tol):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return abs(float(a) - float(b)) <= tol
    return a == b


def _key(row, keys):
    return tuple((row[k] is None, _norm(row[k]) if row[k] is not None else 0) for k in keys)


def compare(df, folder: str, sql: str, keys, tol: float = 1e-6, ordered: bool = False):
    """Assert the Spark rows equal the DuckDB rows: same key set, same values within ``tol``."""
    cols, expected = duckdb_rows(folder, sql)
    got = [r.asDict() for r in df.collect()]
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    if not ordered:
        got.sort(key=lambda r: _key(r, keys))
        expected.sort(key=lambda r: _key(r, keys))
    bad = []
    for g, e in zip(got, expected):
        for c in cols:
            if not _same(g[c], e[c], tol):
                bad.append((c, g, e))
                break
    assert not bad, f"{len(bad)} differing rows, first: {bad[0]}"
