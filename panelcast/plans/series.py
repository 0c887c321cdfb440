"""Jobs on single aggregated series: the daily average of all current rows,
monthly retail sales, book sales and the two undated autoregressive series.

Each of these series has one row per period, so its length is bounded by
the calendar, not by the data; windows over it need no partition key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators.linalg import dot_literal, least_squares_pooled
from panelcast.operators.regression import dependence_label, pair_correlation
from panelcast.operators.trend import polynomial_forecast
from panelcast.operators.windows import lag_of, position, rolling
from panelcast.plans import common as C


def _whole():
    """The whole (aggregated, calendar-bounded) series as one window."""
    return Window.partitionBy()


def daily_average_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sales and promotions over all current store-family rows of each day."""
    return C.average_series(spark, tables_dir).select("date", "sales", "onpromotion")


def _time_trend(df: DataFrame, value: str) -> DataFrame:
    numbered = df.select("date", F.col(value).cast("double").alias(value),
                         position([], "date", 0).alias("time"))
    slope = F.regr_slope(value, "time").over(_whole())
    intercept = F.regr_intercept(value, "time").over(_whole())
    return numbered.select("date", "time", value,
                           (intercept + slope * F.col("time")).alias("fitted"))


def average_sales_time_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average daily sales fitted on a 0-based time step; the line for every day."""
    return _time_trend(C.average_series(spark, tables_dir), "sales")


def book_sales_time_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hardcover book sales fitted on a 0-based time step; the line for every day."""
    return _time_trend(C.book_sales(spark, tables_dir), "hardcover")


def average_sales_lag_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average daily sales regressed on the previous observed day's value."""
    avg = C.average_series(spark, tables_dir)
    lagged = avg.select("date", "sales", lag_of("sales", 1, [], "date").alias("lag_1")) \
        .where(F.col("lag_1").isNotNull())
    slope = F.regr_slope("sales", "lag_1").over(_whole())
    intercept = F.regr_intercept("sales", "lag_1").over(_whole())
    return lagged.select("date", "lag_1", "sales",
                         (intercept + slope * F.col("lag_1")).alias("fitted"))


def ar_serial_dependence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag-one slope, intercept and correlation of each undated series, with a label."""
    ar = C.ar_series(spark, tables_dir)
    long = ar.select("t", F.inline(F.array(
        F.struct(F.lit("ar1").alias("series"), F.col("ar1").alias("value")),
        F.struct(F.lit("ar2").alias("series"), F.col("ar2").alias("value")))))
    pairs = long.select("series", "value", lag_of("value", 1, ["series"], "t").alias("prev"))
    y, x = F.col("value"), F.col("prev")
    fit = pairs.groupBy("series").agg(
        F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
        pair_correlation(y, x).alias("correlation"))
    return fit.select("series", "slope", "intercept", "correlation",
                      dependence_label(F.col("slope")).alias("label"))


def retail_moving_average_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve-month centred moving average of food and beverage sales (6 values at least)."""
    monthly = C.retail_monthly(spark, tables_dir)
    return monthly.select("month", "food_and_beverage",
                          rolling("food_and_beverage", "mean", -6, 5, [], "month",
                                  min_count=6).alias("trend"))


def average_sales_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """365-day centred moving average of average daily sales (183 rows at least)."""
    avg = C.average_series(spark, tables_dir)
    return avg.select("date", "sales",
                      rolling("sales", "mean", -182, 182, [], "date", min_count=183).alias("trend"))


def cubic_trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cubic time trend of average daily sales, fitted and extended 90 days (unclipped)."""
    return polynomial_forecast(C.materialize_small(C.average_series(spark, tables_dir)), "date", "sales", 3,
                               C.TREND_HORIZON)


def order11_trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-11 polynomial trend of average daily sales, fitted and extended 90 days.

    Up to 12 days the curve passes through every point and says nothing about later ones.
    """
    return polynomial_forecast(C.materialize_small(C.average_series(spark, tables_dir)), "date", "sales", 11,
                               C.TREND_HORIZON, min_points=13)


def trend_shape_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear, quadratic and exponential trends of monthly food sales ranked by RMSE."""
    monthly = C.retail_monthly(spark, tables_dir).where(F.col("food_and_beverage").isNotNull())
    rows = C.materialize_small(monthly.select(F.col("food_and_beverage").alias("y"),
                                              position([], "month", 1).cast("double").alias("t"))
                               .select("y", "t", F.lit(1.0).alias("const"), (F.col("t") * F.col("t")).alias("t2"),
                                       F.when(F.col("y") > 0, F.log("y")).alias("log_y")))
    results = []
    for model, feats in (("linear", ["const", "t"]), ("quadratic", ["const", "t", "t2"])):
        beta, _, _, _ = least_squares_pooled(rows, feats, "y")
        err = F.sqrt(F.avg(F.pow(F.col("y") - dot_literal(beta[:, 0], feats), 2)))
        results.append(rows.agg(err.alias("rmse")).select(F.lit(model).alias("model"), "rmse"))
    beta, _, _, _ = least_squares_pooled(rows, ["const", "t"], "log_y")
    exp_fit = F.exp(dot_literal(beta[:, 0], ["const", "t"]))
    exp_err = F.when(F.min("y") > 0, F.sqrt(F.avg(F.pow(F.col("y") - exp_fit, 2))))
    results.append(rows.agg(exp_err.alias("rmse")).select(F.lit("exponential").alias("model"), "rmse"))
    table = results[0].unionByName(results[1]).unionByName(results[2])
    rank = F.rank().over(Window.orderBy(F.col("rmse").asc_nulls_last()))
    return table.select("model", "rmse",
                        F.when(F.col("rmse").isNotNull(), rank).cast("int").alias("rank"))
