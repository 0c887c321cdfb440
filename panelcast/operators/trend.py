"""Polynomial time trends fitted by least squares and extended into the future."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.calendar import with_legendre_terms
from panelcast.operators.linalg import dot_literal, least_squares_pooled


def scaled_position(t: Column, n: Column) -> Column:
    """Map positions ``1..n`` onto [-1, 1]; positions past ``n`` land beyond 1."""
    return F.when(n > 1, (2.0 * t - (n + 1)) / (n - 1)).otherwise(F.lit(0.0))


def polynomial_forecast(series: DataFrame, time: str, value: str, order: int,
                        steps: int, min_points: int | None = None) -> DataFrame:
    """Fit ``value`` on ``1, t, ..., t^order`` and extend it ``steps`` days.

    ``series`` is one aggregated series (one row per ``time``), numbered
    ``t = 1..n`` in time order. The fit uses Legendre terms of the scaled
    position, which span the same space as the raw powers, so fitted values
    and forecasts are those of the exact least-squares polynomial even at high
    order. Returns ``(time, kind, value)`` rows: kind 'fitted' per input row
    and kind 'forecast' for ``h = 1..steps`` at ``t = n + h``. When the
    polynomial is not unique (fewer distinct rows than terms) forecasts are
    null and fitted values equal the data.
    """
    from panelcast.operators.windows import position

    p = order + 1
    numbered = series.select(time, F.col(value).cast("double").alias("y"),
                             position([], time, 1).alias("t"))
    stats = numbered.agg(F.count(F.lit(1)).alias("n"), F.max(time).alias("last")).first()
    n, last = int(stats["n"]), stats["last"]
    terms = [f"_p{k}" for k in range(p)]
    x = scaled_position(F.col("t").cast("double"), F.lit(float(n)))
    design = with_legendre_terms(numbered.withColumn("_x", x), "_x", order)
    beta, _, rank, _ = least_squares_pooled(design, terms, "y")
    unique = rank == p and n >= (min_points or p)
    fitted_value = dot_literal(beta[:, 0], terms) if unique else F.col("y")
    fitted = design.select(time, F.lit("fitted").alias("kind"), fitted_value.alias("value"))
    if last is None:
        return fitted
    spark = series.sparkSession
    future = spark.range(1, steps + 1).select(F.col("id").cast("int").alias("h"))
    fx = scaled_position((F.lit(n) + F.col("h")).cast("double"), F.lit(float(n)))
    future = with_legendre_terms(future.withColumn("_x", fx), "_x", order)
    fut_value = dot_literal(beta[:, 0], terms) if unique else F.lit(None).cast("double")
    forecast = future.select(F.date_add(F.lit(last), F.col("h")).alias(time),
                             F.lit("forecast").alias("kind"), fut_value.alias("value"))
    return fitted.unionByName(forecast)
