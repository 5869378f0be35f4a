"""Shared helpers: DuckDB views over the stored tables and tolerant row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["price_history", "product", "category", "price_prediction_history", "dag_runs", "tutor"]


def data_dir(scale: str) -> str:
    """The folder of one scale of the stored tables, from ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per stored table of ``folder``."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def close(a, b, rel: float = 1e-9, abs_: float = 1e-7) -> bool:
    """Equal values; floats within a relative or absolute tolerance; NaN equals NaN."""
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_rows, duck_rows, key_len: int | None = None, rel: float = 1e-9, abs_: float = 1e-7):
    """Both results hold the same rows. Rows are matched by their first ``key_len`` values."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: {len(left)} != {len(right)}"
    if key_len is None:
        key_len = len(left[0]) if left else 0
    lk = {tuple(repr(x) for x in r[:key_len]): r for r in left}
    rk = {tuple(repr(x) for x in r[:key_len]): r for r in right}
    assert len(lk) == len(left), "key is not unique in the first result"
    assert set(lk) == set(rk), f"keys differ, e.g. {sorted(set(lk) ^ set(rk))[:5]}"
    bad = [(k, lk[k], rk[k]) for k in lk if not all(close(x, y, rel, abs_) for x, y in zip(lk[k], rk[k]))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
