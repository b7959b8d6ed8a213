"""Compare a Spark result with DuckDB expected-result SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["loan_months", "tape_lines", "market_rates", "fncl_prices", "scorer_weights"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(_norm(v))) for v in row)


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if hasattr(a, "isoformat") or hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same_rows(df, data_dir: str, sql: str, tol: float = 1e-6):
    """Rows of ``df`` equal the rows of ``sql`` as multisets, doubles within ``tol``."""
    got_cols = df.columns
    exp_cols, expected = duck(data_dir, sql)
    assert [c.lower() for c in got_cols] == [c.lower() for c in exp_cols], (got_cols, exp_cols)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        assert all(_close(a, b, tol) for a, b in zip(g, e)), (g, e)
