"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""
from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duck_rows(root: str, sql: str, views: dict | None = None):
    con = duckdb.connect()
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            path = os.path.join(root, name)
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
    for name, df in (views or {}).items():
        con.register(name, df)
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    return cols, rel.fetchall()


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, "nan" if math.isnan(v) else f"{v:.4e}"))
        elif isinstance(v, (int,)) and not isinstance(v, bool):
            key.append((1, f"{v:020d}" if v >= 0 else f"-{-v:020d}"))
        else:
            key.append((2, str(v)))
    return key


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_rows_match(spark_df, root: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9, views=None):
    cols, expected = duck_rows(root, sql, views)
    actual_df = spark_df.select(*cols)
    actual = [tuple(r) for r in actual_df.collect()]
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    actual.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y, c in zip(a, e, cols):
            assert _close(x, y, rel, abs_tol), f"column {c}: {x!r} != {y!r}\nspark row {a}\nduck row {e}"
