"""Runs a DuckDB statement over a data folder and compares it with a Spark result."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("postings_raw", "salary_requests", "text_requests", "skill_terms", "country_meta", "stop_words")


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _plain(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (list, tuple, np.ndarray)):
        return str([_plain(v) for v in value])
    if isinstance(value, pd.Timestamp) or hasattr(value, "isoformat"):
        return None if pd.isna(value) else pd.Timestamp(value).isoformat()
    return value


def _normalised(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=df.index)
    for c in df.columns:
        col = df[c]
        if col.dtype.kind in "fiub":
            out[c] = col.astype(float)
        else:
            out[c] = col.map(_plain).astype(object)
    return out


def assert_same(spark_df, duck_df: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    """Same columns and the same multiset of rows (floats within tolerance)."""
    s = spark_df.toPandas()
    assert list(s.columns) == list(duck_df.columns), (list(s.columns), list(duck_df.columns))
    assert len(s) == len(duck_df), (len(s), len(duck_df))
    s, d = _normalised(s), _normalised(duck_df)
    numeric = [c for c in s.columns if s[c].dtype.kind == "f"]
    keys = [c for c in s.columns if c not in numeric]
    order = keys + numeric
    s = s.sort_values(order, na_position="first", key=lambda x: x.astype(str) if x.dtype == object else x)
    d = d.sort_values(order, na_position="first", key=lambda x: x.astype(str) if x.dtype == object else x)
    s, d = s.reset_index(drop=True), d.reset_index(drop=True)
    for c in s.columns:
        if c in numeric:
            a, b = s[c].to_numpy(float), d[c].astype(float).to_numpy()
            ok = (np.isnan(a) & np.isnan(b)) | np.isclose(a, b, rtol=rel, atol=abs_tol)
        else:
            ok = np.array([x == y or (x is None and y is None) for x, y in zip(s[c], d[c])])
        assert ok.all(), f"column {c}: {s[c][~ok].head(3).tolist()} vs {d[c][~ok].head(3).tolist()}"
