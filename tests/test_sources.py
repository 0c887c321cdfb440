"""Readers, slicing and metrics on small made-up inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast.functions.numeric import rmsle
from panelcast.operators.panel import period_bounds, slice_time, split_last_n
from panelcast.operators.cleaning import current_sales
from panelcast.plans.ingest import ingest_store_sales
from panelcast.sources.csv_files import write_csv
from panelcast.sources.tables import STORE_SALES_SCHEMA, read_book_sales, read_store_sales


def test_csv_feed_reads_with_declared_schema(spark, tmp_path):
    # made-up feed lines, columns in a different order than the schema
    text = ("store_nbr,family,id,date,sales,onpromotion,ingested_at\n"
            "1,BREAD,7,2017-03-01,5.5,,2017-03-02 01:02:03.000004\n"
            "2,MILK,8,2017-03-01,NaN,3,2017-03-02 05:00:00\n")
    path = tmp_path / "feed.csv"
    path.write_text(text)
    df = read_store_sales(spark, str(path), fmt="csv")
    assert df.schema == STORE_SALES_SCHEMA
    rows = {r.id: r for r in df.collect()}
    assert rows[7].store_nbr == 1 and rows[7].onpromotion is None and rows[7].sales == 5.5
    assert rows[7].ingested_at == dt.datetime(2017, 3, 2, 1, 2, 3, 4)
    assert rows[8].sales != rows[8].sales  # NaN


def test_csv_round_trip(spark, tmp_path):
    # Made-up records with all that a careless dialect would change.
    families = [None, "", " ", 'A "B", C', "line\nbreak\r\nand\rmore", "back\\slash\\", " outer ", "É\t'x'", "null", '"', '\\"', "\n"]
    rows = [(i, dt.date(2017, 1, 1), 5, name, [None, float("nan"), 0.1 + 0.2, 1e-300, -0.0][i % 5], i if i % 2 else None,
             dt.datetime(2017, 1, 2, 3, 4, 5, i)) for i, name in enumerate(families)]
    df = spark.createDataFrame(rows, STORE_SALES_SCHEMA)
    path = str(tmp_path / "store_sales.csv")
    write_csv(df.where("id < 5").repartition(2), path)
    write_csv(df.where("id >= 5").select(*sorted(df.columns)), path, mode="append")
    again = read_store_sales(spark, path, fmt="csv")
    assert again.schema == STORE_SALES_SCHEMA
    assert [*map(repr, again.orderBy("id").collect())] == [*map(repr, df.orderBy("id").collect())]
    current, other = ingest_store_sales(spark, str(tmp_path)).collect(), current_sales(df).collect()
    assert sorted(map(repr, current)) == sorted(map(repr, other)) and current


@pytest.mark.parametrize("line", ["x,2017-01-01,5", "1,someday,5", "1,2017-01-01,oops", "1,2017-01-01,5,6", "1,2017-01-01"])
def test_csv_with_a_wrong_value_fails(spark, tmp_path, line):
    path = tmp_path / "book_sales.csv"
    path.write_text(f"hardcover,date,paperback\n1,2017-01-01,5\n{line}\n")
    with pytest.raises(Exception):
        read_book_sales(spark, str(path), fmt="csv").collect()


def test_partial_date_bounds(spark):
    assert period_bounds("2017") == (dt.date(2017, 1, 1), dt.date(2017, 12, 31))
    assert period_bounds("2016-02") == (dt.date(2016, 2, 1), dt.date(2016, 2, 29))
    days = spark.createDataFrame([(dt.date(2016, 12, 31),), (dt.date(2017, 1, 1),), (dt.date(2017, 12, 31),),
                                  (dt.date(2018, 1, 1),)], "date date")
    assert [r.date.year for r in slice_time(days, "date", "2017", "2017").collect()] == [2017, 2017]


def test_split_last_n(spark):
    rows = [("a", dt.date(2017, 1, d)) for d in range(1, 6)] + [("b", dt.date(2017, 1, 1))]
    df = split_last_n(spark.createDataFrame(rows, "k string, date date"), ["k"], "date", 2)
    got = sorted((r.k, r.date.day, r.split) for r in df.collect())
    assert [s for k, _, s in got if k == "a"] == ["train", "train", "train", "valid", "valid"]
    assert [s for k, _, s in got if k == "b"] == ["valid"]


def test_log_error_refuses_negative_values(spark):
    ok = spark.createDataFrame([(1.0, 2.0), (0.0, 0.0)], "p double, y double")
    assert ok.agg(rmsle(F.col("p"), F.col("y"))).first()[0] == pytest.approx(((1.0986 - 0.6931) ** 2 / 2) ** 0.5,
                                                                                rel=1e-3)
    bad = spark.createDataFrame([(1.0, -2.0)], "p double, y double")
    with pytest.raises(Exception):
        bad.agg(rmsle(F.col("p"), F.col("y"))).collect()
