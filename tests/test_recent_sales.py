"""Features as known at forecast time, and what the promotion plan adds. All records are made up."""

import datetime as dt
import random

import pytest

from panelcast.plans import common, store_family
from tests import made_tables as M


def known(spark, folder):
    return {(r.store_nbr, r.family, r.date): (r.known_lag_1, r.known_mean_7)
            for r in store_family.point_in_time_features(spark, str(folder)).collect()}


def test_later_records_change_nothing_known(spark, tmp_path):
    rows = M.feed_rows(random.Random(9), [40, 9, 60])
    M.write(tmp_path, "store_sales", M.FEED, rows)
    before = known(spark, tmp_path)
    noon = dt.datetime(2017, 8, 1, 12)
    later = [(10_000 + i, day, store, family, 999.0, 0, noon) for i, (store, family, day) in enumerate(before)]
    M.write(tmp_path, "store_sales", M.FEED, rows + later)
    after = known(spark, tmp_path)
    assert {k: v for k, v in after.items() if k[2] <= noon.date()} == {k: v for k, v in before.items() if k[2] <= noon.date()}
    assert after != before and (None, None) in before.values()


def test_uplift_of_promoted_rows_only(spark, tmp_path):
    day = dt.date(2017, 8, 1)
    rows = [(i, day - dt.timedelta(i % 50), i % 2 + 1, "BREAD", 30.0 if i % 3 else 5.0, int(bool(i % 3)),
             dt.datetime(2017, 8, 2)) for i in range(100)]
    M.write(tmp_path, "store_sales", M.FEED, rows)
    plan = M.FEED.remove(6).remove(4)
    M.write(tmp_path, "promo_plan", plan, [(1, day, 1, "BREAD", 0), (2, day, 2, "BREAD", 0), (3, day, 9, "NEW", 4),
                                           (4, dt.date(2017, 8, 20), 1, "BREAD", 5), (5, dt.date(2017, 8, 20), 2, "BREAD", 0)])
    found = {(r.family, r.date.day): r for r in store_family.plan_promotion_uplift(spark, str(tmp_path)).collect()}
    assert {k: (r.n_rows, r.n_promoted) for k, r in found.items()} == {("BREAD", 1): (2, 0), ("NEW", 1): (1, 1), ("BREAD", 20): (2, 1)}
    assert found["BREAD", 1].uplift == 0 and found["NEW", 1].uplift == 0
    assert found["BREAD", 20].uplift > 1
    assert all(r.uplift == pytest.approx(r.planned - r.unpromoted) and r.unpromoted >= 0 for r in found.values())


def test_a_larger_feed_has_more_tasks_not_larger_ones(spark, tmp_path, monkeypatch):
    M.write(tmp_path, "store_sales", M.FEED, M.feed_rows(random.Random(4), [40, 9, 60]))
    monkeypatch.setattr(common, "SERIES_TASK_BYTES", 100)
    stored = (tmp_path / "store_sales.parquet").stat().st_size
    assert store_family.point_in_time_features(spark, str(tmp_path)).rdd.getNumPartitions() == stored // 100 > 20


def test_panels_of_a_larger_feed_have_more_tasks(spark, tmp_path, monkeypatch):
    M.write(tmp_path, "store_sales", M.FEED, M.feed_rows(random.Random(4), [40, 9, 60]))
    monkeypatch.setattr(common, "SERIES_TASK_BYTES", 100)
    stored = (tmp_path / "store_sales.parquet").stat().st_size
    assert common.daily_panel_in_range(spark, str(tmp_path)).rdd.getNumPartitions() == stored // 100
    assert common.daily_panel(spark, str(tmp_path)).rdd.getNumPartitions() == stored // 100


def test_plan_rows_see_the_sales_before_them_without_a_join(spark):
    rows = [(1, "BREAD", day, float(day * day)) for day in range(1, 11)] + [(1, "BREAD", 12, None)] * 2 + [(2, "BREAD", 12, None)]
    found = spark.createDataFrame(rows, "store_nbr long, family string, day int, sales double").select(
        "store_nbr", "day", *store_family.sales_features(2))
    planned = [tuple(r)[2:5] for r in found.where("day = 12").orderBy("store_nbr").collect()]
    assert planned == [(100.0, sum(day * day for day in range(4, 11)) / 7, None)] * 2 + [(None, None, None)]
