"""Exact neighbour search agrees with brute force, ties included."""

import datetime as dt

import numpy as np
import pytest

from panelcast.operators.neighbors import knn_mean


def brute_force(pool, queries, k):
    out = {}
    for qk, qx in queries:
        ranked = sorted(pool, key=lambda r: (sum((a - b) ** 2 for a, b in zip(qx, r[2])), r[0], r[1]))
        out[qk] = float(np.mean([r[3] for r in ranked[:k]]))
    return out


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(11)
    # made-up pool on a coarse grid so that many distances tie
    pool = [(f"f{i % 4}", dt.date(2017, 1, 1) + dt.timedelta(days=i // 4),
             (float(rng.integers(0, 3)), float(i % 4), float(rng.integers(1, 4))), float(rng.normal()))
            for i in range(60)]
    queries = [((f"q{j}", dt.date(2017, 7, 2)), (float(rng.integers(0, 3)), float(j % 4), float(rng.integers(1, 4))))
               for j in range(25)]
    return pool, queries


def frames(spark, pool, queries):
    p = spark.createDataFrame([(f, d, x[0], x[1], x[2], y) for f, d, x, y in pool],
                              "family string, date date, a double, b double, c double, y double")
    q = spark.createDataFrame([(k[0], k[1], x[0], x[1], x[2]) for k, x in queries],
                              "family string, date date, a double, b double, c double")
    return p, q


@pytest.mark.parametrize("size", [60, 7, 1, 0])
def test_matches_brute_force(spark, data, size):
    pool, queries = data
    p, q = frames(spark, pool, queries)
    p = p.where(" OR ".join(f"(family = '{f}' AND date = '{d}')" for f, d, *_ in pool[:size]) or "false")
    got = knn_mean(q, p, ["a", "b", "c"], "y", group="family", order=["family", "date"], query_keys=["family", "date"])
    result = {(r.family, r.date): r.knn for r in got.collect()}
    expected = brute_force(pool[:size], queries, 5) if size else {key: None for key, _ in queries}
    assert set(result) == set(expected)
    for key, value in expected.items():
        assert result[key] == (value if value is None else pytest.approx(value, abs=1e-12))
