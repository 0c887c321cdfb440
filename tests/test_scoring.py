"""Replayed forecasts, their errors and exact quantiles. All records are made up."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression

from panelcast.plans import common as C
from panelcast.plans import scoring
from tests import made_tables as M


@pytest.fixture(scope="module")
def quick(spark):
    return LinearRegression(solver="normal")


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_quantiles(spark):
    rng = random.Random(3)
    values = {g: [rng.choice([0.0, 0.0, rng.gauss(0, 1)]) for _ in range(n)] for g, n in (("a", 1), ("b", 2), ("c", 999), ("é", 40))}
    table = spark.createDataFrame([(g, x) for g, part in values.items() for x in part], "g string, x double").repartition(7)
    shares = [0.0, 0.1, 0.5, 0.9, 1.0]
    for row in scoring.exact_quantiles(table, "g", "x", shares).collect():
        assert row.n == len(values[row.g])
        assert [row[f"q_{i}"] for i in range(5)] == pytest.approx(np.quantile(values[row.g], shares).tolist())


@pytest.fixture(scope="module")
def rows():
    return M.feed_rows(random.Random(11), [300, 90, 40, 25, 120, 3])


def test_backtest_ignores_later_sales(spark, tmp_path, rows, quick):
    M.write(tmp_path, "store_sales", M.FEED, rows)
    origin = dt.date(2017, 7, 30)

    def forecasts():
        return by_key(scoring.backtest(C.current(spark, str(tmp_path)), [str(origin)], quick), "store_nbr", "family", "date")

    before = forecasts()
    panel = M.daily_panel(rows)
    assert len(before) == 16 * sum(min(days) <= origin for days in panel.values())
    for (store, family, day), r in before.items():
        sales = panel[store, family]
        back = next(d for d in (origin - dt.timedelta(i) for i in range(7)) if d.weekday() == day.weekday())
        assert (r.actual, r.naive) == (sales.get(day, 0.0), sales.get(back, 0.0))
        assert min(r.submission, r.hybrid) >= 0
    M.write(tmp_path, "store_sales", M.FEED, [r if r[1] <= origin or not (r[4] or 0) > 0 else (*r[:4], r[4] + 70, *r[5:]) for r in rows])
    after = forecasts()
    assert any(r.actual != before[k].actual for k, r in after.items())
    assert {k: (r.naive, r.submission, r.hybrid) for k, r in after.items()} == {
        k: (r.naive, r.submission, r.hybrid) for k, r in before.items()}


def test_backtest_and_plan_scores(spark, tmp_path, rows, quick):
    M.write(tmp_path, "store_sales", M.FEED, rows)
    found = by_key(scoring.forecast_backtest(spark, str(tmp_path), quick), "origin", "family")
    panel = M.daily_panel(rows)
    for (origin, family), r in found.items():
        assert r.n_rows == 16 * sum(f == family and min(days) <= origin for (_, f), days in panel.items())
    day = dt.date(2017, 8, 20)
    plan = [(i, day, store, family, 0) for i, (store, family) in enumerate([(1, "BREAD"), (1, "MILK"), (9, "BREAD")])]
    M.write(tmp_path, "promo_plan", M.FEED.remove(6).remove(4), plan)
    M.write(tmp_path, "next_sales", M.FEED, [(1, day, 1, "BREAD", 5.0, 0, dt.datetime(2017, 8, 21)),
                                             (2, day, 1, "BREAD", 7.0, 0, dt.datetime(2017, 8, 22)),
                                             (3, day, 1, "MILK", -7.0, 0, dt.datetime(2017, 8, 22)),
                                             (4, day, 5, "MILK", 7.0, 0, dt.datetime(2017, 8, 22))])
    scores = by_key(scoring.plan_forecast_score(spark, str(tmp_path), quick), "family")
    assert {k[0]: (r.n_rows, r.n_reported) for k, r in scores.items()} == {"BREAD": (2, 1), "MILK": (1, 0)}
    naive = panel[1, "BREAD"].get(dt.date(2017, 8, 13), 0.0)
    assert scores["BREAD",].naive_rmsle == pytest.approx(abs(np.log1p(naive) - np.log(8)) / 2 ** 0.5)
    ranges = scoring.plan_forecast_range(spark, str(tmp_path)).collect()
    assert len(ranges) == 3 and all(r.low <= r.high for r in ranges if r.low is not None)


def test_panel_in_range_equals_the_whole_panel_cut(spark, tmp_path, rows):
    M.write(tmp_path, "store_sales", M.FEED, rows)
    sold = C.current(spark, str(tmp_path)).select("store_nbr", "family", "date", "sales", "onpromotion")
    found, whole = scoring.panel_in_range(sold), C.in_range(C.daily_panel(spark, str(tmp_path)))
    assert whole.count() > 0 and found.exceptAll(whole.select(found.columns)).count() == 0 == whole.select(found.columns).exceptAll(found).count()


def test_backtest_makes_its_forecasts_once(spark, tmp_path, rows, quick):
    M.write(tmp_path, "store_sales", M.FEED, rows)
    found = scoring.backtest(C.publish(spark, C.current(spark, str(tmp_path)), "once"), scoring.ORIGINS, quick)
    assert any("/backtest_forecasts/" in file for file in found.inputFiles())


def test_last_week_holds_all_naive_sales(spark, tmp_path, rows):
    M.write(tmp_path, "store_sales", M.FEED, rows)
    current = C.current(spark, str(tmp_path))
    future = spark.sql("SELECT explode(sequence(DATE'2017-08-01', DATE'2017-08-16')) AS date").crossJoin(
        current.select("store_nbr", "family").distinct())
    week = scoring.last_week(current, "2017-07-31")
    assert 0 < week.count() < current.count()
    found, whole = (scoring.with_naive(future, sold, "2017-07-31") for sold in (week, current))
    assert found.where("naive > 0").count() > 0 == found.exceptAll(whole).count()
