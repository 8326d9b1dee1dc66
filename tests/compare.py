"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["operations", "transactions", "tags", "score_template", "user_ratings", "health_records"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _cell(x):
    if isinstance(x, np.ndarray):
        x = x.tolist()
    if isinstance(x, (list, tuple)):
        return _norm(x)
    return None if pd.isna(x) else _norm(x)


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        out.append(tuple(_cell(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def close(a, b, tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same(spark_df, sql: str, base_dir: str, tol: float = 1e-6) -> None:
    got = spark_df.toPandas()
    exp = duckdb_frame(sql, base_dir)
    cols = list(got.columns)
    assert sorted(cols) == sorted(exp.columns), (cols, list(exp.columns))
    g, e = rows_of(got, cols), rows_of(exp, cols)
    assert len(g) == len(e), (len(g), len(e))
    for i, (rg, re_) in enumerate(zip(g, e)):
        assert all(close(x, y, tol) for x, y in zip(rg, re_)), (i, cols, rg, re_)
