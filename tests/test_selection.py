"""Model choice on series of known shape. All records are made up."""

import datetime as dt

import pytest

from panelcast.plans.selection import best_model_forecast
from tests import made_tables as M

END = dt.date(2017, 8, 15)


def test_best_model_by_series(spark, tmp_path):
    shapes = {1: lambda i: 5.0, 2: lambda i: float(i % 7), 3: lambda i: 2.0 * i, 4: lambda i: 3.0 * i + 40 * (i % 7 == 2)}
    rows = [(1000 * store + i, END - dt.timedelta(199 - i), store, "BREAD", shape(i), 0, dt.datetime(2017, 8, 16))
            for store, shape in shapes.items() for i in range(200)]
    rows += [(9001, END, 5, "BREAD", 8.0, 0, dt.datetime(2017, 8, 16)), (9002, dt.date(2017, 6, 1), 6, "BREAD", 4.0, 0, dt.datetime(2017, 8, 16)),
             (9003, dt.date(2016, 6, 1), 7, "BREAD", 4.0, 0, dt.datetime(2017, 8, 16))]
    M.write(tmp_path, "store_sales", M.FEED, rows)
    plan = [(100 * store + h, END + dt.timedelta(h), store, "BREAD", 0) for store in range(1, 9) for h in (1, 9, 16)]
    M.write(tmp_path, "promo_plan", M.FEED.remove(6).remove(4), plan)
    found = {r.id: r for r in best_model_forecast(spark, str(tmp_path)).collect()}
    assert len(found) == len(plan)
    models = {1: "mean", 2: "last_week", 3: "trend", 4: "seasonal", 5: "mean", 6: "mean", 7: None, 8: None}
    for number, day, store, *_ in plan:
        r = found[number]
        assert (r.store_nbr, r.date, r.model) == (store, day, models[store])
        if store in shapes:
            assert r.valid_rmsle == pytest.approx(0, abs=1e-5)
            assert r.forecast == pytest.approx(shapes[store](199 + number % 100), abs=1e-5)
        else:
            assert (r.valid_rmsle, r.forecast) == (None, {5: 8.0, 6: 4.0}.get(store))
