"""Fits of single series against numpy's own solver, and the jobs built on them. All records are made up."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from panelcast.operators.series_fit import orthogonal_columns
from panelcast.plans import seasonal, store_family
from tests import made_tables as M
from tests.test_models import seasonal_design


def season(dates, new_year=False):
    dates = pd.Series(pd.to_datetime(list(dates)))
    return seasonal_design(dates, np.arange(1, len(dates) + 1), new_year)


def kept_columns(x):
    """Left to right by the distance to the columns kept before; None if rounding decides."""
    kept = []
    for j in range(x.shape[1]):
        column = x[:, j] / (np.linalg.norm(x[:, j]) or 1)
        near = x[:, kept] / np.linalg.norm(x[:, kept], axis=0)
        rest = np.linalg.norm(column - near @ np.linalg.lstsq(near, column, rcond=None)[0])
        if 1e-14 < rest < 1e-5:
            return None
        if rest > 1e-10:
            kept.append(j)
    return kept


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    rng, folder = random.Random(8), tmp_path_factory.mktemp("tables")
    rows = M.feed_rows(rng, [*range(1, 31), 227, 400])
    events = [(dt.date(2017, 7, 24), "National", "Land", "Día"), (dt.date(2017, 8, 10), "National", "Land", "Día"),
              (dt.date(2017, 8, 10), "National", "Land", "Again"), (dt.date(2017, 8, 10), "National", "Land", "Again"),
              (dt.date(2017, 8, 3), "Regional", "North", "Fair"), (dt.date(2017, 8, 5), "Local", "Port", "Fair"),
              (dt.date(2017, 8, 12), "Local", "port", "Regatta"), (dt.date(2016, 8, 12), "National", "Land", "Before")]
    M.write(folder, "store_sales", M.FEED, rows)
    M.write(folder, "holiday_events", M.EVENTS, [(d, "Event", place, name, what, False) for d, place, name, what in events])
    sites = {1: ("Port", "North"), 2: ("Port", None), 3: (None, None), 11: ("port", "South")}
    M.write(folder, "stores", M.STORES, [(n, *site, "A", 1) for n, site in sites.items()])
    return str(folder), rows, events, sites


def test_columns_that_add_rank():
    rng = np.random.default_rng(0)
    for n in (1, 2, 5, 30):
        x = rng.integers(-2, 3, (n, 9)).astype(float)
        x[:, 4] = x[:, 1] - 2 * x[:, 0]
        q, r, kept = orthogonal_columns(x)
        assert kept.tolist() == kept_columns(x)
        assert np.allclose(q @ r, x[:, kept]) and np.allclose(q.T @ q, np.eye(len(kept)))


def test_seasonal_fit_of_short_and_long_series(spark, tables):
    folder, rows, *_ = tables
    found = store_family.store_family_seasonal_fit(spark, folder).toPandas()
    panel = {key: {d: y for d, y in days.items() if d >= dt.date(2017, 1, 1)} for key, days in M.daily_panel(rows).items()}
    assert len(found) == sum(map(len, panel.values()))
    for key, part in found.groupby(["store_nbr", "family"]):
        part = part.sort_values("date")
        sales = np.array(list(panel[key].values()))
        x = season(panel[key])
        assert part.sales.tolist() == sales.tolist()
        assert np.abs(part.fitted - x @ np.linalg.lstsq(x, sales, rcond=1e-12)[0]).max() < 1e-6


def test_holiday_effects_of_each_store(spark, tables):
    folder, rows, events, sites = tables
    expected, skipped = {}, set()
    for (store, family), days in M.daily_panel(rows).items():
        days = {d: y for d, y in days.items() if d >= dt.date(2017, 1, 1)}
        city, state = sites.get(store, (None, None))
        mine = [(what, d) for d, place, name, what in events if d.year == 2017 and
                (place == "National" or (place == "Regional" and name == state) or (place == "Local" and name == city))]
        names = sorted({what for what, _ in mine})
        hits = np.array([[float((what, d) in mine) for what in names] for d in days])
        x = np.column_stack([season(days), hits])
        kept = kept_columns(x)
        if kept is None:
            skipped.add((store, family))
            continue
        coef = dict(zip(kept, np.linalg.lstsq(x[:, kept], np.array(list(days.values())), rcond=None)[0]))
        for i, what in enumerate(names):
            expected[store, family, what] = (int(hits[:, i].sum()), coef.get(x.shape[1] - len(names) + i))
    found = {(r.store_nbr, r.family, r.description): (r.n_days, r.effect)
             for r in store_family.store_family_holiday_effects(spark, folder).collect()
             if (r.store_nbr, r.family) not in skipped}
    assert len(skipped) < 12 and found.keys() == expected.keys()
    for key, (n, effect) in expected.items():
        assert found[key] == (n, None if effect is None else pytest.approx(effect, rel=1e-6, abs=1e-6)), key


def test_lag_and_promotion_forecast_of_each_family(spark, tables):
    folder, rows, *_ = tables
    current = M.current(rows)
    current = current[current.date >= dt.date(2017, 1, 1)]
    found = seasonal.family_lag_promo_forecast(spark, folder).toPandas()
    assert set(found.family) == set(current.family)
    for family, part in current.groupby("family"):
        days = part.groupby("date", as_index=False).agg({"sales": "mean", "onpromotion": "mean"})
        x, y, promo = season(days.date, True), days.sales.to_numpy(), days.onpromotion.to_numpy(float)
        rest = y - x @ np.linalg.lstsq(x, y, rcond=1e-12)[0]
        features = np.column_stack([rest[:-2], promo[:-2], promo[1:-1], promo[2:]])
        whole = ~np.isnan(features).any(1)
        features, target = features[whole], y[1:-1][whole]
        mine = found[found.family == family].sort_values("date")
        assert mine.sales.tolist() == pytest.approx(target.tolist())
        n = len(target) - 30
        assert mine.split.tolist() == ["train"] * max(n, 0) + ["valid"] * min(30, len(target))
        if n <= 0:
            assert mine.prediction.isna().all() and mine.split_rmsle.isna().all()
            continue
        guess = np.maximum(features @ (np.linalg.pinv(features[:n], 1e-10) @ target[:n]), 0)
        assert np.abs(mine.prediction - guess).max() < 1e-6
        error = np.sqrt(np.mean((np.log1p(guess[n:]) - np.log1p(target[n:])) ** 2))
        assert mine.split_rmsle.iloc[-1] == pytest.approx(error)
