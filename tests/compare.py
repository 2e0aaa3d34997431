"""Helpers that run DuckDB SQL over the parquet tables and compare frames with Spark results."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("price_history", "price_scoring", "scoring_truth", "band_submissions")


def duck(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _is_time(v) -> bool:
    return isinstance(v, (datetime.date, datetime.datetime, pd.Timestamp))


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s) or (s.dtype == object and s.map(_is_time).any()):
            out[c] = s.map(lambda v: None if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v))
                           else pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S"))
        elif s.dtype == object:
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v))
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype("int64")
    return out


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g, w = _norm(got), _norm(want)
    keys = list(g.columns)

    def sort(df):
        tmp = df.copy()
        for c in keys:
            if pd.api.types.is_float_dtype(tmp[c]):
                tmp[c] = tmp[c].round(6)
        order = tmp.sort_values(keys, na_position="first", kind="mergesort").index
        return df.loc[order].reset_index(drop=True)

    g, w = sort(g), sort(w)
    for c in keys:
        a, b = g[c], w[c]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b):
            a = a.astype("float64").to_numpy()
            b = b.astype("float64").to_numpy()
            both_nan = np.isnan(a) & np.isnan(b)
            ok = both_nan | np.isclose(a, b, rtol=rtol, atol=atol)
            assert ok.all(), (c, a[~ok][:5], b[~ok][:5])
        else:
            bad = [(x, y) for x, y in zip(a, b) if not (x == y or (x is None and y is None))]
            assert not bad, (c, bad[:5])


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()
