"""Closed-form line fits as JVM aggregates (no Python worker involved)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def line_fit(df: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """Per key, least-squares ``y = intercept + slope * x`` over rows where both exist.

    Slope and intercept are null when ``x`` is constant (including one row).
    """
    return df.groupBy(*keys).agg(
        F.regr_count(F.col(y), F.col(x)).alias("n"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"))


def ridge_line(df: DataFrame, keys: list[str], x: str, y: str, alpha: float) -> DataFrame:
    """Per key, the line minimising squared error plus ``alpha * slope^2``.

    The intercept is not penalised: with centred sums, ``slope = Sxy / (Sxx +
    alpha)`` and ``intercept = mean(y) - slope * mean(x)``.
    """
    slope = F.try_divide(F.regr_sxy(F.col(y), F.col(x)), F.regr_sxx(F.col(y), F.col(x)) + F.lit(alpha))
    return df.groupBy(*keys).agg(
        F.regr_count(F.col(y), F.col(x)).alias("n"),
        slope.alias("slope"),
        F.regr_avgy(F.col(y), F.col(x)).alias("_my"),
        F.regr_avgx(F.col(y), F.col(x)).alias("_mx"),
    ).select(*keys, "n", "slope", (F.col("_my") - F.col("slope") * F.col("_mx")).alias("intercept"))


def pair_correlation(y: Column, x: Column) -> Column:
    """Pearson correlation of the pairs; null when either side is constant."""
    denom = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    return F.when(denom > 0, F.try_divide(F.regr_sxy(y, x), denom))


def dependence_label(slope: Column) -> Column:
    """'persistent' for a positive lag weight, 'oscillating' for a negative one."""
    return (F.when(slope > 0, F.lit("persistent"))
             .when(slope < 0, F.lit("oscillating"))
             .otherwise(F.lit(None).cast("string")))
