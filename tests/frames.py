"""Order-insensitive comparison of a Spark result with an expected result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd


def _canon(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float | np.floating):
        return None if math.isnan(v) else float(v)
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_canon(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, repr(v)))
    return out


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_canon(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=_key)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def duck(data_dir: str, sql: str, tables=("rides", "recent_rides", "stations", "station_snapshots", "landing_files")) -> pd.DataFrame:
    con = duckdb.connect()
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).df()


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None):
    got = spark_df.toPandas()
    cols = columns or list(got.columns)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got[cols]), rows_of(expected[cols])
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert _same(x, y), f"row {i} differs:\n spark {x}\n  duck {y}"
