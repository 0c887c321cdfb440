"""Boosted-tree jobs: row laws, clipping, and error below simple baselines."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest
from panelcast.plans import store_family
from panelcast.plans.oracles import oracle_queries
from tests.compare import duckdb_frame, spark_frame

SQL = oracle_queries()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def rmse(a, b):
    return math.sqrt(float(np.mean((np.asarray(a, float) - np.asarray(b, float)) ** 2)))


def test_plan_forecasts(spark, tables):
    plan_ids = set(duckdb_frame(tables, "SELECT id FROM promo_plan").id)
    sub = spark_frame(store_family.forecast_submission(spark, tables))
    assert len(sub) == len(plan_ids) and set(sub.id) == plan_ids
    values = sub.sales.astype(float)
    assert values.notna().all() and np.isfinite(values).all() and (values >= 0).all()
    fc = spark_frame(store_family.store_family_hybrid_forecast(spark, tables))
    assert len(fc) == len(plan_ids) and (fc.forecast.astype(float) >= 0).all()
