"""Design matrices: the seasonal design, holiday indicators, and projection
of a target onto a design (single series or one fit per key)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.calendar import SEASONAL_TERMS, new_year, seasonal_terms
from panelcast.operators.linalg import (
    coefficient_lookup, dot, dot_literal, least_squares, least_squares_per_label, least_squares_pooled, predict,
)


def with_seasonal_design(df: DataFrame, t: str = "t", time: str = "date",
                         extra_new_year: bool = False) -> DataFrame:
    """Add the seasonal terms (and optionally ``new_year``) for position ``t`` and ``time``."""
    terms = seasonal_terms(F.col(t), F.col(time))
    cols = [terms[name].alias(name) for name in SEASONAL_TERMS]
    if extra_new_year:
        cols.append(new_year(F.col(time)).cast("double").alias("new_year"))
    return df.select("*", *cols)


def event_names(events: DataFrame) -> list[str]:
    """Distinct event descriptions, compared exactly, in code-point order.

    The calendar is a small dimension table, so its names are read once to
    lay out one indicator column per name.
    """
    return [r[0] for r in events.select("description").distinct().orderBy("description").collect()]


def indicator_columns(names: list[str]) -> list[str]:
    return [f"h_{i}" for i in range(len(names))]


def event_indicators(events: DataFrame, names: list[str], time: str = "date") -> DataFrame:
    """One row per event date with a 0/1 column per name (several events on a date, several 1s)."""
    cols = [F.max(F.when(F.col("description") == F.lit(nm), 1.0).otherwise(0.0)).alias(c)
            for nm, c in zip(names, indicator_columns(names))]
    if not cols:
        return events.select(time).distinct()
    return events.groupBy(time).agg(*cols)


def with_event_indicators(df: DataFrame, events: DataFrame, names: list[str],
                          time: str = "date") -> DataFrame:
    """Left-join the indicators on ``time`` (broadcast: the calendar is small); absent dates get 0."""
    ind = event_indicators(events, names, time)
    joined = df.join(F.broadcast(ind), time, "left")
    return joined.fillna(0.0, subset=indicator_columns(names))


def project(df: DataFrame, keys: list[str], features: list[str], target: str,
            out: str = "fitted", bounded_keys: bool = False) -> DataFrame:
    """Add ``out`` = least-squares projection of ``target`` on ``features``, per key.

    Without keys the single fit is solved from its summed cross products on
    the driver and inlined as literals. With one key that is a small fixed
    dimension (``bounded_keys``, such as product family) the per-label sums
    are solved on the driver and applied through a literal map, so scoring
    needs no join. Otherwise every key is fitted in one distributed pass and
    the model joins back on the keys (see ``linalg``).
    """
    if not keys:
        beta, _, _, _ = least_squares_pooled(df, features, target)
        return df.withColumn(out, dot_literal(beta[:, 0], features))
    if bounded_keys and len(keys) == 1:
        fits = least_squares_per_label(df, keys[0], features, target)
        with_coef = df.withColumn("_coef", coefficient_lookup(fits, keys[0]))
        return with_coef.withColumn(out, dot(F.col("_coef"), features)).drop("_coef")
    model = least_squares(df, keys, features, target)
    return predict(df, model, keys, features, out, broadcast_model=bounded_keys).drop("_rank")
