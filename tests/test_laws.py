"""Laws of the feature jobs, checked on generated panels."""

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.operators.windows import rolling

KEY = ["store_nbr", "family"]
START = dt.date(2017, 1, 1)


def features(df):
    return df.select(*KEY, "date",
                     rolling("sales", "mean", -7, -1, KEY, "date").alias("mean_7"),
                     rolling("sales", "median", -14, -1, KEY, "date").alias("median_14"),
                     rolling("sales", "std", -7, -1, KEY, "date").alias("std_7"))


def as_map(df):
    return {(r.store_nbr, r.family, r.date): (r.mean_7, r.median_14, r.std_7) for r in df.collect()}


def same(a, b):
    return all((x is None and y is None) or (x is not None and y is not None and np.isclose(x, y))
               for x, y in zip(a, b))


values = st.lists(st.one_of(st.none(), st.floats(0, 1000, allow_nan=False)), min_size=16, max_size=30)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sales=values, cut=st.integers(0, 29), changed=st.floats(0, 1000, allow_nan=False))
def test_later_rows_never_change_lagged_statistics(spark, sales, cut, changed):
    rows = [(1, "A", START + dt.timedelta(days=i), v) for i, v in enumerate(sales)]
    schema = "store_nbr long, family string, date date, sales double"
    base = as_map(features(spark.createDataFrame(rows, schema)))
    cut = min(cut, len(sales) - 1)
    altered = [(s, f, d, changed if i >= cut else v) for i, (s, f, d, v) in enumerate(rows)]
    after = as_map(features(spark.createDataFrame(altered, schema)))
    for i, (s, f, d, _) in enumerate(rows):
        if i <= cut:
            assert same(base[(s, f, d)], after[(s, f, d)])


def test_series_do_not_affect_each_other(spark):
    rng = np.random.default_rng(5)
    rows = [(s, fam, START + dt.timedelta(days=i), float(rng.integers(0, 50)))
            for s in (1, 2) for fam in ("A", "B") for i in range(40)]
    df = spark.createDataFrame(rows, "store_nbr long, family string, date date, sales double")
    together = as_map(features(df))
    alone = as_map(features(df.where((F.col("store_nbr") == 1) & (F.col("family") == "A"))))
    for key, value in alone.items():
        assert same(value, together[key])
