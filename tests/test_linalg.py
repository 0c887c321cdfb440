"""The grouped least-squares solver against NumPy, including rank-deficient designs."""

import numpy as np
import pytest

from panelcast.operators.linalg import least_squares, predict, solve_normal_equations


def projection(x, y):
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    return x @ beta


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_full_rank_matches_lstsq(seed):
    rng = np.random.default_rng(seed)
    x = np.column_stack([np.ones(50), rng.normal(size=(50, 4))])
    y = x @ rng.normal(size=5) + rng.normal(size=50)
    beta, kept, rank = solve_normal_equations(x.T @ x, (x.T @ y)[:, None])
    assert rank == 5 and kept.all()
    assert np.allclose(x @ beta[:, 0], projection(x, y), atol=1e-9)


def test_collinear_and_zero_columns_are_dropped_left_to_right():
    rng = np.random.default_rng(3)
    a = rng.normal(size=40)
    b = rng.normal(size=40)
    x = np.column_stack([np.ones(40), a, 2 * a - 1, np.zeros(40), b])
    y = rng.normal(size=40)
    beta, kept, rank = solve_normal_equations(x.T @ x, (x.T @ y)[:, None])
    assert kept.tolist() == [True, True, False, False, True]
    assert rank == 3
    assert np.allclose(x @ beta[:, 0], projection(x, y), atol=1e-9)


def test_short_series_projects_onto_its_own_values():
    x = np.column_stack([np.ones(3), np.arange(1, 4), np.arange(1, 4) ** 2, np.arange(1, 4) ** 3])
    y = np.array([1.0, 5.0, 2.0])
    beta, _, rank = solve_normal_equations(x.T @ x, (x.T @ y)[:, None])
    assert rank == 3
    assert np.allclose(x @ beta[:, 0], y, atol=1e-9)


def test_grouped_fit_and_predict(spark):
    rng = np.random.default_rng(4)
    rows = []
    for key, coef in (("a", (1.0, 2.0)), ("b", (-3.0, 0.5))):
        for i in range(30):
            x = float(rng.normal())
            rows.append((key, x, coef[0] + coef[1] * x + 0.01 * float(rng.normal())))
    rows.append(("c", 1.0, 4.0))  # one-row series beside the others
    df = spark.createDataFrame(rows, "key string, x double, y double").selectExpr("*", "1.0 AS const")
    model = least_squares(df, ["key"], ["const", "x"], "y")
    fitted = predict(df, model, ["key"], ["const", "x"]).toPandas()
    for key, part in fitted.groupby("key"):
        xs = np.column_stack([np.ones(len(part)), part["x"].to_numpy()])
        assert np.allclose(part["fitted"].to_numpy(), projection(xs, part["y"].to_numpy()), atol=1e-8)


def test_coefficient_lookup_with_awkward_labels(spark):
    from pyspark.sql import functions as F

    from panelcast.operators.linalg import coefficient_lookup, dot

    # made-up labels with a comma, a quote and a backslash
    fits = {"A, B": (np.array([1.5, 1e-300]), None, 2, 3), "O'Neil\\x": (np.array([-2.0, 3.25]), None, 2, 3)}
    df = spark.createDataFrame([("A, B", 2.0), ("O'Neil\\x", 2.0), ("none", 1.0)], "k string, x double")
    out = df.withColumn("c", coefficient_lookup(fits, "k")).withColumn("v", dot(F.col("c"), ["x", "x"]))
    got = {r.k: r.v for r in out.collect()}
    assert got["A, B"] == pytest.approx(3.0) and got["O'Neil\\x"] == pytest.approx(2.5) and got["none"] is None
