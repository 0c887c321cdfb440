"""Hand-checked values on one short series, y = [2, 4, 8, 6, 10, 12]."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast.operators.diagnostics import partial_autocorrelation, periodogram, strongest_cycles
from panelcast.operators.regression import line_fit, ridge_line
from panelcast.operators.windows import lag_of, position, rolling

Y = [2.0, 4.0, 8.0, 6.0, 10.0, 12.0]


@pytest.fixture(scope="module")
def series(spark):
    start = dt.date(2017, 1, 1)
    rows = [("a", start + dt.timedelta(days=i), y) for i, y in enumerate(Y)]
    # a second series with other values must not leak into the first
    rows += [("b", start + dt.timedelta(days=i), 100.0 * i) for i in range(6)]
    return spark.createDataFrame(rows, "key string, date date, y double")


def values(df, col):
    return [r[col] for r in df.where(F.col("key") == "a").orderBy("date").collect()]


def approx_list(actual, expected):
    assert len(actual) == len(expected)
    for a, e in zip(actual, expected):
        if e is None:
            assert a is None
        else:
            assert a == pytest.approx(e, abs=1e-6)


def test_centred_mean_with_partial_edges(series):
    out = series.select("key", "date", rolling("y", "mean", -2, 1, ["key"], "date", min_count=2).alias("v"))
    approx_list(values(out, "v"), [3, 4.666667, 5, 7, 9, 9.333333])


def test_lagged_mean(series):
    out = series.select("key", "date", rolling("y", "mean", -3, -1, ["key"], "date").alias("v"))
    approx_list(values(out, "v"), [None, None, None, 4.666667, 6, 8])


def test_lagged_median(series):
    out = series.select("key", "date", rolling("y", "median", -4, -1, ["key"], "date").alias("v"))
    approx_list(values(out, "v"), [None, None, None, None, 5, 7])


def test_lagged_sample_std(series):
    out = series.select("key", "date", rolling("y", "std", -3, -1, ["key"], "date").alias("v"))
    approx_list(values(out, "v"), [None, None, None, 3.055050, 2, 2])


def test_centred_sum(series):
    out = series.select("key", "date", rolling("y", "sum", -1, 1, ["key"], "date").alias("v"))
    approx_list(values(out, "v"), [None, 14, 18, 24, 28, None])


def test_time_trend(series):
    numbered = series.withColumn("t", position(["key"], "date", 0))
    fit = line_fit(numbered, ["key"], "t", "y").where("key = 'a'").first()
    assert fit["slope"] == pytest.approx(1.885714, abs=1e-6)
    assert fit["intercept"] == pytest.approx(2.285714, abs=1e-6)
    one_based = line_fit(series.withColumn("t", position(["key"], "date", 1)), ["key"], "t", "y")
    assert one_based.where("key = 'a'").first()["intercept"] == pytest.approx(0.4, abs=1e-6)


def test_lag_regression_and_correlation(series):
    from panelcast.operators.regression import pair_correlation

    pairs = series.withColumn("prev", lag_of("y", 1, ["key"], "date"))
    fit = pairs.groupBy("key").agg(F.regr_slope("y", "prev").alias("s"), F.regr_intercept("y", "prev").alias("i"),
                                   pair_correlation(F.col("y"), F.col("prev")).alias("r"))
    row = fit.where("key = 'a'").first()
    assert (row["s"], row["i"], row["r"]) == pytest.approx((0.7, 3.8, 0.7), abs=1e-6)


def test_periodogram_values_and_variance_law(series):
    out = periodogram(series, ["key"], "date", "y").where("key = 'a'").orderBy("k").collect()
    approx_list([r["power"] for r in out], [5.555556, 6, 0.111111])
    assert sum(r["power"] for r in out) == pytest.approx(11.666667, abs=1e-6)


def test_partial_autocorrelation(series):
    out = partial_autocorrelation(series, ["key"], "date", "y", 2).where("key = 'a'").orderBy("lag").collect()
    approx_list([r["pacf"] for r in out], [0.328571, -0.185084])


def test_ridge_slope(series):
    numbered = series.withColumn("t", position(["key"], "date", 1))
    row = ridge_line(numbered, ["key"], "t", "y", alpha=1.0).where("key = 'a'").first()
    assert row["slope"] == pytest.approx(1.783784, abs=1e-6)


def test_constant_series_has_null_statistics(spark):
    rows = [("c", dt.date(2017, 1, 1) + dt.timedelta(days=i), 5.0) for i in range(5)]
    df = spark.createDataFrame(rows, "key string, date date, y double")
    assert partial_autocorrelation(df, ["key"], "date", "y", 2).first()["pacf"] is None
    numbered = df.withColumn("t", position(["key"], "date", 1))
    assert line_fit(numbered.withColumn("t", F.lit(1)), ["key"], "t", "y").first()["slope"] is None


def test_strongest_cycles_match_the_periodogram(spark, series):
    full = {r["k"]: r["power"] for r in periodogram(series, ["key"], "date", "y").where("key = 'a'").collect()}
    top = strongest_cycles(series, ["key"], "date", "y", 2).where("key = 'a'").orderBy("rank").collect()
    expected = sorted(full.items(), key=lambda kv: (-kv[1], kv[0]))[:2]
    assert [(r["k"], r["power"]) for r in top] == [(k, pytest.approx(p, abs=1e-9)) for k, p in expected]


def test_strongest_cycles_take_many_series_at_once(spark):
    """Made-up waves of different lengths; one series has a gap and one a single day."""
    waves = spark.sql("""SELECT k, j, IF(k = 7 AND j = 3, NULL, cos(2 * pi() * 3 * j / (20 + k)) + k) AS y
                         FROM (SELECT int(id) AS k FROM range(12)) JOIN (SELECT int(id) AS j FROM range(40))
                         WHERE j < IF(k = 11, 1, 20 + k)""")
    top = strongest_cycles(waves, ["k"], "j", "y", 1)
    assert "InPandas" not in top._jdf.queryExecution().toString()  # which would call Python series by series
    found = {r.k: r for r in top.collect()}
    assert found.keys() == set(range(12)) - {7, 11}
    assert all(r["rank"] == 1 and r["frequency"] == 3 / (20 + k) and abs(r.power - 0.5) < 1e-9 for k, r in found.items())
