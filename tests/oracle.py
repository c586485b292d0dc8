"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.dt.tz_localize(None) if getattr(s.dt, "tz", None) is not None else s
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
            s = s.astype("object").where(df[c].notna(), None)
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "year"):
            s = s.map(_date_micros)
        elif pd.api.types.is_float_dtype(s):
            s = s.round(6)
        elif pd.api.types.is_bool_dtype(s):
            s = s.astype(object)
        out[c] = s.astype(object).where(s.notna(), None)
    return out


def _date_micros(v):
    import datetime as dt

    if v is None or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, dt.datetime):
        return int(pd.Timestamp(v).tz_localize(None).value // 1000) if v.tzinfo else int(pd.Timestamp(v).value // 1000)
    return int(pd.Timestamp(v.isoformat()).value // 1000)


def _date_to_text(df: pd.DataFrame) -> pd.DataFrame:
    for c in df.columns:
        vals = df[c].dropna()
        if len(vals) and type(vals.iloc[0]).__name__ == "date":
            df[c] = df[c].map(lambda v: None if v is None else v.isoformat())
    return df


def sorted_rows(df: pd.DataFrame) -> list[tuple]:
    df = _date_to_text(normalize(df))
    rows = [tuple(r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def assert_same(spark_df, sql: str, data_dir: str) -> int:
    got = spark_df.toPandas()
    want = duck(data_dir).execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = sorted_rows(got), sorted_rows(want)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs sql {len(w)}"
    for a, b in zip(g, w):
        assert _row_eq(a, b), f"first difference: spark {a} vs sql {b}"
    return len(g)


def _row_eq(a, b) -> bool:
    for x, y in zip(a, b):
        if x is None or y is None:
            if not (x is None and y is None):
                return False
        elif isinstance(x, float) or isinstance(y, float):
            if abs(float(x) - float(y)) > 1e-6 * max(1.0, abs(float(y))):
                return False
        elif x != y:
            return False
    return True
