"""Jobs on the family panel: mean sales and promotions across stores per
product family and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import clip_lower
from panelcast.operators.panel import first_labels, pivot_wide, unpivot_long
from panelcast.operators.regression import line_fit, ridge_line
from panelcast.operators.windows import lag_of, lead_of, position, rolling
from panelcast.plans import common as C

KEY = ["family"]


def family_daily_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average sales and promotions across stores for each product family and day."""
    return C.family_panel(spark, tables_dir).select("family", "date", "sales", "onpromotion")


def _ranged_with_t(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = C.in_range(C.family_panel(spark, tables_dir))
    return rows.select("family", "date", "sales", "onpromotion", position(KEY, "date", 1).alias("t"))


def family_trend_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per family: actual sales, the clipped linear trend and its 90-day extension.

    The trend is ``sales ~ a + b t`` on the family's 2017 rows (``t`` = 1..n by
    position). The fit is a window aggregate over the family's partition, so
    position, fit and scoring share one shuffle and need no join; each row
    then emits its curve points in one ``inline``, the last row of a family
    also its 90 forecast days.
    """
    rows = _ranged_with_t(spark, tables_dir)
    whole = Window.partitionBy(*KEY)
    fitted = rows.select(
        "*",
        F.regr_slope("sales", "t").over(whole).alias("b"),
        F.regr_intercept("sales", "t").over(whole).alias("a"),
        F.count(F.lit(1)).over(whole).alias("n"))

    def line(t):
        return clip_lower(F.col("a") + F.col("b") * t)

    points = F.array(
        F.struct(F.col("date"), F.lit("actual").alias("kind"), F.col("sales").alias("value")),
        F.struct(F.col("date"), F.lit("fitted").alias("kind"), line(F.col("t")).alias("value")))
    horizon = F.transform(
        F.sequence(F.lit(1), F.lit(C.TREND_HORIZON)),
        lambda h: F.struct(F.date_add(F.col("date"), h).alias("date"),
                           F.lit("forecast").alias("kind"),
                           line(F.col("n") + h).alias("value")))
    empty = F.array_repeat(points.getItem(0), 0)
    tail = F.when(F.col("t") == F.col("n"), horizon).otherwise(empty)
    return fitted.select("family", F.inline(F.concat(points, tail)))


def family_trend_forecast_90d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each family's 2017 linear trend and clipped 90-day extension, written as the curve table."""
    return C.publish(spark, family_trend_curves(spark, tables_dir), "family_trend_curves")


def trend_coefficient_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-family intercept ('const') and slope ('trend') of the 2017 linear sales trend."""
    fit = line_fit(_ranged_with_t(spark, tables_dir), KEY, "t", "sales")
    return fit.select("family", F.inline(F.array(
        F.struct(F.lit("const").alias("term"), F.col("intercept").alias("estimate")),
        F.struct(F.lit("trend").alias("term"), F.col("slope").alias("estimate")))))


def ridge_trend_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-family 2017 trend with an L2 penalty (alpha = 1) on the slope only."""
    fit = ridge_line(_ranged_with_t(spark, tables_dir), KEY, "t", "sales", alpha=1.0)
    return fit.select("family", "intercept", "slope")


def family_label_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable 0-based integer code per family, in code-point order of its text."""
    return C.family_codes(spark, tables_dir).select("family", "code")


def first_six_families_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2017 panel rows of the first six families in label order, for review."""
    rows = C.in_range(C.family_panel(spark, tables_dir))
    chosen = first_labels(rows, "family", 6)
    return rows.join(F.broadcast(chosen), KEY, "left_semi").select("family", "date", "sales", "onpromotion")


def family_panel_unpivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip of the family panel through its wide per-date layout.

    The wide layout has a column of sales and one of promotions per family,
    named by the family's position in the list; unpivoting it drops cells
    where both are empty. The family list is a small fixed dimension, read once.
    """
    panel = C.family_panel(spark, tables_dir)
    families = [r[0] for r in panel.select("family").distinct().orderBy("family").collect()]
    measures = ["sales", "onpromotion"]
    wide = pivot_wide(panel, "family", "date", measures, families)
    return unpivot_long(wide, "family", "date", measures, families)


def family_rolling_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leak-free rolling sales statistics and centred weekly windows per family.

    mean_7, median_14 and std_7 look only at earlier rows, so changing later
    rows never changes them; promo_sum_7 and ma_7 are centred on the row.
    """
    panel = C.family_panel(spark, tables_dir)
    return panel.select(
        "family", "date",
        rolling("sales", "mean", -7, -1, KEY, "date").alias("mean_7"),
        rolling("sales", "median", -14, -1, KEY, "date").alias("median_14"),
        rolling("sales", "std", -7, -1, KEY, "date").alias("std_7"),
        rolling("onpromotion", "sum", -3, 3, KEY, "date").cast("double").alias("promo_sum_7"),
        rolling("sales", "mean", -3, 3, KEY, "date").alias("ma_7"))


def lag_lead_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lags 1-4, the previous and next promotion value, per family and day."""
    panel = C.family_panel(spark, tables_dir)
    return panel.select(
        "family", "date",
        *[lag_of("sales", k, KEY, "date").alias(f"sales_lag_{k}") for k in range(1, 5)],
        lag_of("onpromotion", 1, KEY, "date").alias("promo_lag_1"),
        F.col("onpromotion"),
        lead_of("onpromotion", 1, KEY, "date").alias("promo_lead_1"))


def forecast_task_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per family of the promotion plan: forecast origin, lead time and horizon."""
    planned = C.plan(spark, tables_dir).groupBy("family").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.countDistinct("date").cast("int").alias("horizon"))
    origin = C.family_panel(spark, tables_dir).groupBy("family").agg(F.max("date").alias("origin"))
    return planned.join(F.broadcast(origin), KEY, "left").select(
        "family", "origin", "first_date", "last_date",
        F.datediff("first_date", "origin").cast("int").alias("lead_time"), "horizon")
