"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["games", "teams", "rankings", "tourney_results", "seeds"]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (bool, int, float)):
            out.append((1, round(float(v), 6)))
        else:
            out.append((2, str(v)))
    return out


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def assert_same(spark_df, sql: str, data_dir: str, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same columns (by name), same multiset of rows; doubles compared with a tolerance."""
    got = spark_df.toPandas()
    want = duckdb_result(sql, data_dir)
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (c, a, b)
                if x is not None:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, a, b)
            else:
                assert x == y, (c, a, b)
