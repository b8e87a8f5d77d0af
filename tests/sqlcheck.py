"""Compare a Spark job with its DuckDB reference SQL over the same Parquet files."""

import math
import os

import duckdb
import numpy as np
import pandas as pd

from ebbtide.sources.tables import SCHEMAS


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in SCHEMAS:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]").astype("int64")
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: pd.Timestamp(v).value // 1000 if hasattr(v, "isoformat") else v)
    return out


def assert_same(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-6):
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (list(spark_pdf.columns), list(duck_pdf.columns))
    assert len(spark_pdf) == len(duck_pdf), (len(spark_pdf), len(duck_pdf))
    a, b = _norm(spark_pdf), _norm(duck_pdf)
    cols = list(a.columns)

    def key(df):
        k = df.copy()
        for c in cols:
            if pd.api.types.is_float_dtype(k[c]):
                k[c] = k[c].round(6)
        return k.astype(str)

    a = a.iloc[np.lexsort([key(a)[c].values for c in reversed(cols)])].reset_index(drop=True)
    b = b.iloc[np.lexsort([key(b)[c].values for c in reversed(cols)])].reset_index(drop=True)
    for c in cols:
        for i, (x, y) in enumerate(zip(a[c].tolist(), b[c].tolist())):
            xn = x is None or (isinstance(x, float) and math.isnan(x)) or x is pd.NA
            yn = y is None or (isinstance(y, float) and math.isnan(y)) or y is pd.NA
            if xn or yn:
                assert xn and yn, (c, i, x, y)
                continue
            if isinstance(x, (float, np.floating)) or isinstance(y, (float, np.floating)):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, i, x, y)
            else:
                assert x == y, (c, i, x, y)
