"""Least-squares jobs against brute-force NumPy fits on the same tables."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from panelcast.plans import  series
from panelcast.plans.oracles import oracle_queries
from tests.compare import duckdb_frame, spark_frame

START, END = pd.Timestamp("2017-01-01"), pd.Timestamp("2017-08-15")
SQL = oracle_queries()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no tables")
    return path


def average_series(tables):
    df = duckdb_frame(tables, SQL["daily_average_sales"])
    df["date"] = pd.to_datetime(df["date"])
    return df.sort_values("date").reset_index(drop=True).astype({"sales": float})


def family_panel(tables):
    df = duckdb_frame(tables, SQL["family_daily_panel"])
    df["date"] = pd.to_datetime(df["date"])
    return df.sort_values(["family", "date"]).reset_index(drop=True)


def seasonal_design(dates, t, new_year=False):
    cols = [np.ones(len(t)), t.astype(float)]
    for j in range(2, 8):
        cols.append((((t - 1) % 7) == j - 1).astype(float))
    frac = (dates.dt.day.to_numpy() - 1) / dates.dt.days_in_month.to_numpy()
    for k in range(1, 5):
        cols += [np.sin(2 * math.pi * k * frac), np.cos(2 * math.pi * k * frac)]
    if new_year:
        cols.append((dates.dt.dayofyear.to_numpy() == 1).astype(float))
    return np.column_stack(cols)


def project(x, y):
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    return x @ beta, beta


def by_date(df):
    out = spark_frame(df)
    out["date"] = pd.to_datetime(out["date"])
    return out


def test_trend_shape_comparison(spark, tables):
    monthly = duckdb_frame(tables, "SELECT month, food_and_beverage AS y FROM retail_monthly "
                                   "WHERE food_and_beverage IS NOT NULL ORDER BY month")
    y = monthly.y.astype(float).to_numpy()
    t = np.arange(1, len(y) + 1, dtype=float)
    lin, _ = project(np.column_stack([np.ones_like(t), t]), y)
    quad, _ = project(np.column_stack([np.ones_like(t), t, t * t]), y)
    _, b = project(np.column_stack([np.ones_like(t), t]), np.log(y))
    expo = np.exp(b[0] + b[1] * t)
    expect = {m: math.sqrt(np.mean((y - f) ** 2)) for m, f in (("linear", lin), ("quadratic", quad),
                                                              ("exponential", expo))}
    got = spark_frame(series.trend_shape_comparison(spark, tables)).set_index("model")
    for m, v in expect.items():
        assert got.loc[m, "rmse"] == pytest.approx(v, rel=1e-6)
    order = sorted(expect, key=expect.get)
    assert [got.loc[m, "rank"] for m in order] == [1, 2, 3]
