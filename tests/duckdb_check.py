"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import os

import duckdb
import numpy as np
import pandas as pd


def dataset_dir(sf: str) -> str:
    """Folder of one scale of the test tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(dataset: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(dataset, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = {}
    for c in df.columns:
        s = df[c]
        if s.dtype == object:
            first = s.dropna().head(1)
            if len(first) and isinstance(first.iloc[0], (pd.Timestamp, datetime.datetime)):
                s = pd.to_datetime(s, utc=True)
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(s):
            s = s.astype(object)
        elif pd.api.types.is_numeric_dtype(s):
            s = s.astype(float)
        elif s.dtype == object:
            if s.map(lambda v: isinstance(v, decimal.Decimal)).any():
                s = s.map(lambda v: float(v) if v is not None else np.nan).astype(float)
            else:
                s = s.map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
        out[c] = s
    return pd.DataFrame(out)


def _sort(df: pd.DataFrame) -> pd.DataFrame:
    keys = {}
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_float_dtype(s):
            keys[c] = s.round(6).fillna(-1e300)
        else:
            keys[c] = s.map(lambda v: "\x00<null>" if v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT else str(v))
    order = pd.DataFrame(keys).sort_values(list(df.columns)).index
    return df.loc[order].reset_index(drop=True)


def frames_equal(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 0.0) -> tuple[bool, str]:
    """Multiset equality; floats exactly by default, or with relative tolerance."""
    if list(got.columns) != list(want.columns):
        return False, f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    if len(got) != len(want):
        return False, f"row counts differ: {len(got)} vs {len(want)}"
    g, w = _sort(_normalise(got)), _sort(_normalise(want))
    for c in g.columns:
        a, b = g[c], w[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a = a.astype(float).to_numpy()
            b = b.astype(float).to_numpy()
            ok = (a == b) | (np.isnan(a) & np.isnan(b))
            if rtol:
                ok |= np.isclose(a, b, rtol=rtol, atol=0)
        else:
            ok = (a.astype(object).where(a.notna(), None) == b.astype(object).where(b.notna(), None)).to_numpy()
            ok |= (a.isna() & b.isna()).to_numpy()
        if not ok.all():
            i = int(np.argmin(ok))
            return False, f"column {c} differs at sorted row {i}: {g.iloc[i].to_dict()} vs {w.iloc[i].to_dict()}"
    return True, ""


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, rtol: float = 0.0) -> tuple[bool, str]:
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    want.columns = list(got.columns) if len(want.columns) == len(got.columns) else want.columns
    return frames_equal(got, want, rtol)
