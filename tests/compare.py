"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 4)) if not math.isnan(v) else ("nan",)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in (_norm(v) for v in row))


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df: DataFrame, con, sql: str, tol: float = 2e-6) -> int:
    """Assert that ``df`` and ``sql`` return the same multiset of rows, columns in the same order."""
    expected_cols = [d[0] for d in con.execute(sql).description]
    assert df.columns == expected_cols, (df.columns, expected_cols)
    got = sorted((tuple(r) for r in df.collect()), key=_key)
    want = sorted((tuple(r) for r in con.execute(sql).fetchall()), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, int) and isinstance(b, float):
                a = float(a)
            assert _close(a, b, tol), (g, w)
    return len(got)
