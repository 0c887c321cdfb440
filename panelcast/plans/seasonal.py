"""Seasonal and holiday jobs over the 2017 modelling range.

The seasonal design has a constant, a linear trend (``t = 1..n`` by
position), six weekly dummies counted by position and four sine/cosine
pairs of the month cycle. Holiday indicators are national and regional
events in the range, one 0/1 column per exact description.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.calendar import FOURIER_TERMS, SEASONAL_TERMS, WEEKLY_TERMS, seasonal_terms
from panelcast.functions.numeric import clip_lower, rmsle
from panelcast.operators.design import (
    event_names, indicator_columns, project, with_event_indicators, with_seasonal_design,
)
from panelcast.operators.diagnostics import partial_autocorrelation as pacf_table
from panelcast.operators.diagnostics import periodogram
from panelcast.operators.linalg import dot_literal, least_squares_pooled
from panelcast.operators.panel import split_last_n
from panelcast.operators.series_fit import TOLERANCE, orthogonal_columns
from panelcast.operators.windows import lag_of, lead_of, position
from panelcast.plans import common as C

DESIGN_WITH_NEW_YEAR = [*SEASONAL_TERMS, "new_year"]


def _average_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = C.in_range(C.average_series(spark, tables_dir)).select("date", "sales")
    return C.materialize_small(with_seasonal_design(rows.withColumn("t", position([], "date", 1))))


def _family_in_range(spark: SparkSession, tables_dir: str, new_year: bool) -> DataFrame:
    rows = C.in_range(C.family_panel(spark, tables_dir)).select("family", "date", "sales", "onpromotion")
    return C.materialize_small(with_seasonal_design(rows.withColumn("t", position(["family"], "date", 1)),
                                                    extra_new_year=new_year))


def range_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National and regional events dated inside the modelling range (any type)."""
    ev = C.events(spark, tables_dir)
    return C.in_range(ev.where(F.col("locale").isin(*C.EVENT_LOCALES)))


def seasonal_fit_2017(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend + weekly + monthly fit of 2017 average sales, with the deseasonalised remainder."""
    fitted = project(_average_in_range(spark, tables_dir), [], SEASONAL_TERMS, "sales")
    return fitted.select("date", "sales", "fitted", (F.col("sales") - F.col("fitted")).alias("deseasonalized"))


def holiday_seasonal_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2017 seasonal fit of average sales with one indicator per holiday name added."""
    ev = range_events(spark, tables_dir)
    names = event_names(ev)
    rows = with_event_indicators(_average_in_range(spark, tables_dir), ev, names)
    fitted = project(rows, [], [*SEASONAL_TERMS, *indicator_columns(names)], "sales")
    return fitted.select("date", "sales", "fitted")


def collinear_term_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which seasonal terms (plus new_year) add rank to the 2017 average design, left to right."""
    rows = _average_in_range(spark, tables_dir).withColumn(
        "new_year", (F.dayofyear("date") == 1).cast("double"))
    # One row per day of the range.
    _, _, kept = orthogonal_columns(rows.select(*DESIGN_WITH_NEW_YEAR).toPandas().to_numpy(float))
    spark_rows = [(i + 1, term, i in kept) for i, term in enumerate(DESIGN_WITH_NEW_YEAR)]
    report = spark.createDataFrame(spark_rows, "position int, term string, kept boolean")
    return report


def calendar_design_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deterministic features for the 2017 average-series dates and the next 90 days."""
    rows = C.in_range(C.average_series(spark, tables_dir)).select("date")
    numbered = rows.select("date", F.lit("in_sample").alias("kind"), position([], "date", 1).alias("t"))
    last = numbered.agg(F.max("date").alias("last"), F.count(F.lit(1)).alias("n"))
    future = last.where(F.col("last").isNotNull()).select(
        "last", "n", F.explode(F.sequence(F.lit(1), F.lit(C.TREND_HORIZON))).alias("h")).select(
        F.date_add("last", F.col("h")).alias("date"), F.lit("future").alias("kind"),
        (F.col("n") + F.col("h")).cast("long").alias("t"))
    both = numbered.unionByName(future)
    terms = seasonal_terms(F.col("t"), F.col("date"))
    return both.select(
        "date", "kind", "t",
        *[terms[s].cast("int").alias(s) for s in WEEKLY_TERMS],
        *[terms[f].alias(f) for f in FOURIER_TERMS],
        (F.dayofyear("date") == 1).alias("new_year"),
        F.dayofmonth("date").cast("int").alias("day_of_month"))


def observed_holiday_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct national and regional event names in the 2017 range, compared exactly."""
    return range_events(spark, tables_dir).select("description").distinct()


def holiday_indicator_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0/1 indicator of each observed holiday name on each 2017 average-series date."""
    ev = range_events(spark, tables_dir)
    names = event_names(ev)
    dates = C.in_range(C.average_series(spark, tables_dir)).select("date")
    rows = with_event_indicators(dates, ev, names)
    cells = F.array(*[F.struct(F.lit(nm).alias("description"), F.col(c).cast("int").alias("indicator"))
                      for nm, c in zip(names, indicator_columns(names))])
    if not names:
        return rows.select("date", F.lit(None).cast("string").alias("description"),
                           F.lit(None).cast("int").alias("indicator")).where(F.lit(False))
    return rows.select("date", F.inline(cells))


def periodogram_before_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periodogram of 2017 average sales and of its deseasonalised remainder."""
    fit = seasonal_fit_2017(spark, tables_dir)
    long = fit.select("date", F.inline(F.array(
        F.struct(F.lit("sales").alias("series"), F.col("sales").alias("value")),
        F.struct(F.lit("deseasonalized").alias("series"), F.col("deseasonalized").alias("value")))))
    return periodogram(long, ["series"], "date", "value").select("series", "k", "frequency", "power")


def deseasonalized_family_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each family's 2017 sales minus its trend, weekly, monthly and new-year fit."""
    rows = _family_in_range(spark, tables_dir, new_year=True)
    fitted = project(rows, ["family"], DESIGN_WITH_NEW_YEAR, "sales", bounded_keys=True)
    return fitted.select("family", "date", "sales",
                         (F.col("sales") - F.col("fitted")).alias("deseasonalized"))


def holiday_effect_by_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal plus holiday regression fitted separately for every family over 2017."""
    ev = range_events(spark, tables_dir)
    names = event_names(ev)
    rows = with_event_indicators(_family_in_range(spark, tables_dir, new_year=False), ev, names)
    fitted = project(rows, ["family"], [*SEASONAL_TERMS, *indicator_columns(names)], "sales",
                     bounded_keys=True)
    return fitted.select("family", "date", "sales", "fitted")


def family_periodogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periodogram of every family's deseasonalised 2017 sales."""
    des = deseasonalized_family_panel(spark, tables_dir)
    return periodogram(des, ["family"], "date", "deseasonalized").select("family", "k", "frequency", "power")


def partial_autocorrelation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial autocorrelation of each family's 2017 sales for lags 1 to 8."""
    rows = C.in_range(C.family_panel(spark, tables_dir))
    return pacf_table(rows, ["family"], "date", "sales", 8)


def supplies_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-day-ahead supplies forecast from the deseasonalised lag and promotions.

    The family's 2017 sales are deseasonalised with the seasonal design plus
    new_year; the forecast regresses raw sales, without intercept, on the
    previous deseasonalised value, the previous, current and next promotion
    level. The last 30 complete rows are held out.
    """
    fam = C.in_range(C.family_panel(spark, tables_dir)).where(F.col("family") == C.SUPPLIES_FAMILY)
    rows = C.materialize_small(with_seasonal_design(fam.select("date", "sales", "onpromotion")
                                                    .withColumn("t", position([], "date", 1)), extra_new_year=True))
    des = project(rows, [], DESIGN_WITH_NEW_YEAR, "sales", out="season")
    feats = ["deseason_lag_1", "promo_lag_1", "onpromotion", "promo_lead_1"]
    framed = des.withColumn("deseason", F.col("sales") - F.col("season")).select(
        "date", "sales", "onpromotion",
        lag_of("deseason", 1, [], "date").alias("deseason_lag_1"),
        lag_of("onpromotion", 1, [], "date").alias("promo_lag_1"),
        lead_of("onpromotion", 1, [], "date").alias("promo_lead_1")).dropna(subset=feats)
    split = split_last_n(framed, [], "date", C.HOLDOUT_ROWS)
    beta, _, _, _ = least_squares_pooled(split.where(F.col("split") == "train"), feats, "sales")
    return split.select("date", "split", "sales",
                        clip_lower(dot_literal(beta[:, 0], feats)).alias("prediction"))


LAG_PROMO_FEATURES = ["deseason_lag_1", "promo_lag_1", "onpromotion", "promo_lead_1"]
#: A deseasonalised value below this share of the largest sales is rounding error.
ROUNDING = 1e-9


def lag_promo_forecast(family: pd.DataFrame) -> pd.DataFrame:
    """One family's one-day-ahead forecast, from its 2017 rows with the seasonal terms.

    The least-squares solution of least length is taken where several fit equally well, as when a
    family has no promotions. 30 kept rows or fewer leave nothing to train on: all are held out,
    without prediction.
    """
    rows = family.sort_values("date", ignore_index=True)
    q, _, _ = orthogonal_columns(rows[DESIGN_WITH_NEW_YEAR].to_numpy(float))
    sales = rows["sales"].to_numpy(float)
    rest = sales - q @ (q.T @ sales)
    rest[abs(rest) <= ROUNDING * sales.max()] = 0
    promo = rows["onpromotion"].astype(float)
    rows = rows.assign(deseason_lag_1=pd.Series(rest).shift(1), promo_lag_1=promo.shift(1), onpromotion=promo,
                       promo_lead_1=promo.shift(-1)).dropna(subset=LAG_PROMO_FEATURES)
    n_train = max(len(rows) - C.HOLDOUT_ROWS, 0)
    out = rows[["family", "date", "sales"]].assign(split=np.where(np.arange(len(rows)) < n_train, "train", "valid"))
    x = rows[LAG_PROMO_FEATURES].to_numpy(float)
    if not n_train:
        return out.assign(prediction=None, split_rmsle=None)
    coef = np.linalg.lstsq(x[:n_train], out["sales"].to_numpy()[:n_train], rcond=TOLERANCE)[0]
    out["prediction"] = np.maximum(x @ coef, 0)
    squares = (np.log1p(out["prediction"]) - np.log1p(out["sales"])) ** 2
    out["split_rmsle"] = np.sqrt(squares.groupby(out["split"]).transform("mean"))
    return out


def family_lag_promo_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every family's sales a day ahead from its deseasonalised lag and promotions, with a 30-day holdout.

    A family's rows, one a day, are fitted in one task by themselves.
    """
    rows = _family_in_range(spark, tables_dir, new_year=True)
    return rows.groupBy("family").applyInPandas(
        lag_promo_forecast, "family string, date date, split string, sales double, prediction double, split_rmsle double")


def supplies_lag_promo_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """School and office supplies: one-day-ahead forecast with a 30-day holdout."""
    return supplies_forecast(spark, tables_dir)


def supplies_holdout_rmsle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root mean squared log error of the supplies forecast on train and holdout rows."""
    fc = supplies_forecast(spark, tables_dir)
    return fc.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"),
                                   rmsle(F.col("prediction"), F.col("sales")).alias("rmsle"))


def curve_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual, smoothed, cubic-trend and seasonal curves of average daily sales, one long table."""
    from panelcast.plans.series import average_sales_moving_average, cubic_trend_forecast

    avg = C.average_series(spark, tables_dir)
    parts = [
        avg.select("date", F.lit("actual").alias("kind"), F.col("sales").alias("value")),
        average_sales_moving_average(spark, tables_dir).select(
            "date", F.lit("moving_average").alias("kind"), F.col("trend").alias("value")),
        cubic_trend_forecast(spark, tables_dir).select(
            "date", F.concat(F.lit("cubic_"), F.col("kind")).alias("kind"), "value"),
        seasonal_fit_2017(spark, tables_dir).select(
            "date", F.lit("seasonal").alias("kind"), F.col("fitted").alias("value")),
        holiday_seasonal_fit(spark, tables_dir).select(
            "date", F.lit("seasonal_holiday").alias("kind"), F.col("fitted").alias("value")),
    ]
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part)
    return table.where(F.col("value").isNotNull())


def forecast_curve_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chart curves of average daily sales, written as one long table."""
    return C.publish(spark, curve_table(spark, tables_dir), "forecast_curves")


def seasonal_coefficient_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-term estimates of the 2017 seasonal fit of average sales.

    Terms that add no rank (tested left to right) get estimate 0 and
    ``kept = false``, so the table is unique even for collinear designs.
    """
    rows = _average_in_range(spark, tables_dir)
    beta, kept, _, _ = least_squares_pooled(rows, SEASONAL_TERMS, "sales")
    data = [(i + 1, term, float(beta[i, 0]), bool(kept[i])) for i, term in enumerate(SEASONAL_TERMS)]
    return spark.createDataFrame(data, "position int, term string, estimate double, kept boolean")


def holiday_effect_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per family, the estimated effect of each holiday name in its seasonal plus holiday fit.

    Names that add no rank for a family (for instance a holiday falling on a
    day the family did not sell) get a null effect.
    """
    from panelcast.operators.linalg import least_squares_per_label

    ev = range_events(spark, tables_dir)
    names = event_names(ev)
    rows = with_event_indicators(_family_in_range(spark, tables_dir, new_year=False), ev, names)
    feats = [*SEASONAL_TERMS, *indicator_columns(names)]
    fits = least_squares_per_label(rows, "family", feats, "sales")
    offset = len(SEASONAL_TERMS)
    data = [(fam, name, float(beta[offset + j]) if kept[offset + j] else None)
            for fam, (beta, kept, _, _) in sorted(fits.items()) for j, name in enumerate(names)]
    return spark.createDataFrame(data, "family string, description string, effect double")
