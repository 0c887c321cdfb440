"""Feed validation and latest-record rules on small made-up feeds."""

import datetime as dt
import random

import pytest

from panelcast.operators.cleaning import current_sales, merge_current, quarantine
from panelcast.operators.panel import fill_calendar
from panelcast.sources.tables import STORE_SALES_SCHEMA

D = dt.date(2017, 3, 1)


def ts(day, hour):
    return dt.datetime(2017, 3, day, hour)


# Made-up feed rows: (id, date, store, family, sales, onpromotion, ingested_at)
FEED = [
    (1, D, 1, "BREAD", 5.0, 0, ts(2, 1)),
    (1, D, 1, "BREAD", 5.0, 0, ts(2, 1)),             # exact repeat
    (2, D, 1, "BREAD", 7.0, 1, ts(9, 1)),             # later restatement wins
    (3, D, 2, "BREAD", 3.0, None, ts(2, 1)),          # null promotion stays null
    (4, D, 2, "BREAD", 4.0, 2, ts(2, 1)),             # same arrival time: larger id wins
    (5, D, 3, "MILK", float("nan"), 0, ts(2, 1)),     # NaN sales
    (6, D, 3, "MILK", -1.0, 0, ts(2, 2)),             # negative sales
    (7, D, 3, None, 2.0, 0, ts(2, 3)),                # missing family
    (8, D, 4, "MILK", 2.0, -3, ts(2, 4)),             # negative promotion
    (9, D, 4, "MILK", 0.0, 0, ts(2, 5)),              # zero sales is valid
    (10, D, 5, "TEA", None, 0, ts(2, 5)),             # null sales; its key gets no row
    (11, D, 1, "BREAD", 9.0, 0, ts(20, 1)),           # later but invalid? no: valid, latest
    (12, D, 1, "BREAD", -9.0, 0, ts(25, 1)),          # latest arrival but invalid: ignored
]


@pytest.fixture()
def feed(spark):
    return spark.createDataFrame(FEED, STORE_SALES_SCHEMA)


def as_dict(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_current_rows(feed):
    cur = as_dict(current_sales(feed), ["store_nbr", "family", "date"])
    assert set(cur) == {(1, "BREAD", D), (2, "BREAD", D), (4, "MILK", D)}
    assert cur[(1, "BREAD", D)]["id"] == 11 and cur[(1, "BREAD", D)]["sales"] == 9.0
    assert cur[(2, "BREAD", D)]["id"] == 4
    assert cur[(4, "MILK", D)]["id"] == 9


def test_quarantine_reasons_once_per_id(feed):
    q = as_dict(quarantine(feed), ["id"])
    assert {k[0]: v["reason"] for k, v in q.items()} == {
        5: "sales_missing", 6: "sales_negative", 7: "family_missing", 8: "promotion_negative",
        10: "sales_missing", 12: "sales_negative"}


def test_quarantine_and_candidates_partition_ids(feed):
    from panelcast.operators.cleaning import valid_rows
    bad = {r["id"] for r in quarantine(feed).collect()}
    good = {r["id"] for r in valid_rows(feed).select("id").distinct().collect()}
    assert not bad & good
    assert bad | good == {row[0] for row in FEED}


def test_order_and_repeats_do_not_matter(spark, feed):
    shuffled = list(FEED) * 2
    random.Random(7).shuffle(shuffled)
    again = spark.createDataFrame(shuffled, STORE_SALES_SCHEMA).repartition(3)
    assert sorted(current_sales(again).collect()) == sorted(current_sales(feed).collect())


def test_merge_equals_rebuild_and_is_idempotent(spark, feed):
    early = feed.where("ingested_at < timestamp_ntz'2017-03-05 00:00:00'")
    late = feed.where("ingested_at >= timestamp_ntz'2017-03-05 00:00:00'")
    merged = merge_current(current_sales(early), late)
    assert sorted(merged.collect()) == sorted(current_sales(feed).collect())
    twice = merge_current(merged, late)
    assert sorted(twice.collect()) == sorted(merged.collect())


def test_fill_calendar(spark):
    rows = [(1, "A", dt.date(2017, 1, 1), 2.0, 1), (1, "A", dt.date(2017, 1, 4), 3.0, None),
            (2, "A", dt.date(2017, 1, 2), 1.0, 0)]
    cur = spark.createDataFrame(rows, "store_nbr long, family string, date date, sales double, onpromotion long")
    out = fill_calendar(cur, ["store_nbr", "family"], "date", {"sales": 0.0, "onpromotion": 0})
    got = sorted((r.store_nbr, r.date.day, r.sales, r.onpromotion, r.observed) for r in out.collect())
    assert got == [(1, 1, 2.0, 1, True), (1, 2, 0.0, 0, False), (1, 3, 0.0, 0, False),
                   (1, 4, 3.0, None, True), (2, 2, 1.0, 0, True)]


def test_retail_load_fails_on_a_repeated_month(spark):
    from panelcast.plans.ingest import checked_retail_monthly
    from panelcast.sources.tables import RETAIL_MONTHLY_SCHEMA

    good = [(dt.date(2001, 1, 1), 1.0, 2.0, None), (dt.date(2001, 2, 1), 1.5, 2.0, 3.0),
            (dt.date(2001, 3, 15), 1.0, 1.0, 1.0), (dt.date(2001, 4, 1), None, 1.0, 1.0)]
    rows = checked_retail_monthly(spark.createDataFrame(good, RETAIL_MONTHLY_SCHEMA)).collect()
    assert [r.month.month for r in rows] == [1, 2]
    assert rows[0].clothing is None
    repeated = good + [(dt.date(2001, 2, 1), 9.0, 9.0, 9.0)]
    with pytest.raises(Exception, match="month repeats"):
        checked_retail_monthly(spark.createDataFrame(repeated, RETAIL_MONTHLY_SCHEMA)).collect()


def test_merging_a_batch_into_the_written_table_twice_changes_nothing(spark, tmp_path):
    from panelcast.plans.ingest import merge_batch
    from panelcast.sources.sinks import write_table

    feed = spark.createDataFrame(FEED, STORE_SALES_SCHEMA)
    cut = "ingested_at < timestamp_ntz'2017-03-05 00:00:00'"
    path = str(tmp_path / "current")
    write_table(current_sales(feed.where(cut)), path, partition_by="date")
    batch = feed.where(f"NOT ({cut})")
    merge_batch(spark, path, batch)
    once = sorted(spark.read.parquet(path).select("store_nbr", "family", "date", "sales", "id").collect())
    merge_batch(spark, path, batch)
    twice = sorted(spark.read.parquet(path).select("store_nbr", "family", "date", "sales", "id").collect())
    expected = sorted(current_sales(feed).select("store_nbr", "family", "date", "sales", "id").collect())
    assert once == expected and twice == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_range_panel_equals_full_panel_cut_to_the_range(spark, data_root, folder):
    import os

    from panelcast.plans import common as C

    tables = os.path.join(data_root, folder)
    cols = ["store_nbr", "family", "date", "sales", "onpromotion", "observed"]
    full = C.in_range(C.daily_panel(spark, tables)).select(*cols)
    ranged = C.daily_panel_in_range(spark, tables).select(*cols)
    assert full.exceptAll(ranged).count() == 0 and ranged.exceptAll(full).count() == 0
