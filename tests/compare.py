"""Comparing a Spark result with an expected pandas frame, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["store_sales", "stores", "promo_plan", "holiday_events", "retail_monthly", "book_sales", "ar_series"]


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=names, dtype=object)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        return ts.strftime("%Y-%m-%d") if ts == ts.normalize() and not isinstance(v, dt.datetime) else \
            ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    return v


def _rows(df: pd.DataFrame, columns: list[str], date_cols: set[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        row = []
        for c, v in zip(columns, rec):
            if v is pd.NA or v is pd.NaT:
                v = None
            if c in date_cols and v is not None and not (isinstance(v, float) and math.isnan(v)):
                v = pd.Timestamp(v).strftime("%Y-%m-%d")
            elif isinstance(v, float) and math.isnan(v) and c not in date_cols:
                v = "nan"
            elif v is pd.NaT or v is pd.NA:
                v = None
            row.append(_norm(v))
        out.append(tuple(row))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 4) if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-6,
                     date_cols: set[str] | None = None):
    """Rows equal as multisets; doubles within tolerance; nulls equal nulls."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    date_cols = date_cols or set()
    columns = list(actual.columns)
    a = sorted(_rows(actual, columns, date_cols), key=_sort_key)
    e = sorted(_rows(expected, columns, date_cols), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for c, x, y in zip(columns, ra, re_):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_tol), (c, ra, re_)
            elif isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
                assert math.isclose(float(x), y, rel_tol=rel, abs_tol=abs_tol), (c, ra, re_)
            else:
                assert x == y, (c, ra, re_)


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([list(r) for r in rows], columns=df.columns, dtype=object)


def date_columns(df) -> set[str]:
    return {f.name for f in df.schema.fields if f.dataType.typeName() == "date"}
