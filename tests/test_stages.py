"""Pairings of stage models against numpy fits. All records are made up."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from panelcast.plans.multistep import multistep_strategy_comparison
from tests import made_tables as M


def line(t, y, train, alpha):
    x = t[train] - t[train].mean()
    slope = x @ (y[train] - y[train].mean()) / (x @ x + alpha)
    return y[train].mean() + slope * (t - t[train].mean())


def test_strategies_on_unseen_days(spark, tmp_path):
    rows = M.feed_rows(random.Random(13), [227, 227, 227, 200])
    M.write(tmp_path, "store_sales", M.FEED, rows)
    found = {(r.strategy, r.step): r for r in
             multistep_strategy_comparison(spark, str(tmp_path), LinearRegression(solver="normal")).collect()}
    days = M.current(rows).query("date >= @start", local_dict={"start": dt.date(2017, 1, 1)}).groupby(
        ["family", "date"], as_index=False).sales.mean()
    train, valid = [], []
    for code, (_, part) in enumerate(days.groupby("family")):
        y, dates = part.sales.to_numpy(), part.date.to_numpy()
        for i in range(4, len(y) - 15):
            row = np.array([*y[i - 4:i][::-1], code, 1.0]), y[i:i + 16]
            (train if dates[i + 15] <= dt.date(2017, 7, 1) else valid if dates[i] > dt.date(2017, 7, 1) else []).append(row)
    x, y = map(np.array, zip(*train))
    new_x, new_y = map(np.array, zip(*valid))
    error = lambda guess, h: np.sqrt(np.mean((np.log1p(np.maximum(guess, 0)) - np.log1p(new_y[:, h])) ** 2))
    fit = lambda a, h: np.linalg.lstsq(a, y[:, h], rcond=None)[0]
    lags, chain, seen = new_x.copy(), new_x, x
    for h in range(16):
        assert found["direct", h + 1].n_rows == len(valid)
        assert found["direct", h + 1].rmsle == pytest.approx(error(new_x @ fit(x, h), h))
        step = lags @ fit(x, 0)
        assert found["recursive", h + 1].rmsle == pytest.approx(error(step, h))
        lags = np.column_stack([step, lags[:, :3], lags[:, 4:]])
        guess = chain @ fit(seen, h)
        assert found["dirrec", h + 1].rmsle == pytest.approx(error(guess, h), rel=1e-4)
        chain, seen = np.column_stack([chain, guess]), np.column_stack([seen, y[:, h]])
