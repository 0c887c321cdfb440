"""Held-out accuracy of the submission model on the feed's last 16 days."""

import os

import numpy as np
from pyspark.sql import functions as F

from panelcast.operators.level import log_level_forecast, series_levels
from panelcast.plans import common as C

KEY = ["store_nbr", "family"]


def rmsle(df, pred):
    vals = df.select(F.col(pred).alias("p"), "sales").toPandas()
    return float(np.sqrt(np.mean((np.log1p(vals.p.astype(float)) - np.log1p(vals.sales.astype(float))) ** 2)))


def test_level_model_beats_trend_and_zero_on_holdout(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    panel = C.daily_panel(spark, tables).cache()
    cut = "2017-07-30"
    history = panel.where(F.col("date") <= cut)
    actual = panel.where((F.col("date") > cut) & (F.col("date") <= "2017-08-15"))
    fc = log_level_forecast(series_levels(C.current(spark, tables), KEY, cut),
                            actual.select(*KEY, "date", "onpromotion", "sales"), KEY, "family")
    assert fc.count() == actual.count()
    assert fc.where(F.col("forecast").isNull() | F.isnan("forecast") | (F.col("forecast") < 0)).count() == 0
    level_err = rmsle(fc, "forecast")
    zero_err = rmsle(actual.withColumn("z", F.lit(0.0)), "z")
    # linear trend per series over 2017 through the cut, extended by days
    from pyspark.sql import Window
    ranged = history.where(F.col("date") >= "2017-01-01")
    ranged = ranged.withColumn("t", F.row_number().over(Window.partitionBy(*KEY).orderBy("date")))
    lines = ranged.groupBy(*KEY).agg(F.regr_slope("sales", "t").alias("b"), F.regr_intercept("sales", "t").alias("a"),
                                     F.max("t").alias("n"), F.max("date").alias("last"))
    trend = actual.join(lines, KEY, "left").withColumn(
        "tr", F.greatest(F.lit(0.0), F.coalesce(F.col("a") + F.col("b") * (F.col("n") + F.datediff("date", "last")),
                                                F.lit(0.0))))
    trend_err = rmsle(trend, "tr")
    panel.unpersist()
    assert level_err < trend_err
    assert level_err < zero_err


def test_days_without_rows_count_as_no_sales(spark):
    rows = [(1, "A", "2017-01-01", 50.0, 0), (1, "A", "2017-01-03", 7.0, 2), (2, "A", "2017-07-29", 9.0, None)]
    history = spark.createDataFrame(rows, "store_nbr long, family string, date string, sales double, onpromotion long") \
        .withColumn("date", F.to_date("date"))
    levels = series_levels(history, KEY, "2017-07-30", half_life=10)
    found = {r.store_nbr: r for r in levels.collect()}
    weights = 0.5 ** (np.arange(211)[::-1] / 10)
    sales = np.zeros(211)
    sales[[0, 2]] = 50, 7
    assert np.isclose(found[1].level, np.average(np.log1p(sales), weights=weights))
    assert np.isclose(found[1].w1, weights[2]) and np.isclose(found[1].w0, weights.sum() - weights[2])
    future = spark.createDataFrame([(1, "A", 0), (2, "A", 0), (3, "A", 1), (3, "B", None)],
                                   "store_nbr long, family string, onpromotion long")
    forecast = {(r.store_nbr, r.family): r.forecast for r in log_level_forecast(levels, future, KEY, "family").collect()}
    assert forecast[1, "A"] < 0.1 < forecast[2, "A"] and forecast[3, "B"] == 0
