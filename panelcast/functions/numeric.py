"""Numeric helpers: clipping, guarded window aggregates, error metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip_lower(c: Column, lower: float = 0.0) -> Column:
    """Floor at ``lower``; a null stays null (``greatest`` would turn it into the floor)."""
    return F.when(c < lower, F.lit(lower)).otherwise(c)


def guarded(value: Column, count: Column, min_count: int) -> Column:
    """``value`` only when ``count`` (non-null values in the frame) reaches ``min_count``."""
    return F.when(count >= min_count, value)


def log_error_sq(prediction: Column, actual: Column) -> Column:
    """Squared log error; fails the job on a negative input instead of returning null."""
    bad = (prediction < 0) | (actual < 0)
    checked_pred = F.when(bad, F.raise_error(F.lit("negative value in a log error"))).otherwise(prediction)
    return F.pow(F.log1p(checked_pred) - F.log1p(actual), 2)


def rmsle(prediction: Column, actual: Column) -> Column:
    """Root mean squared log error aggregate."""
    return F.sqrt(F.avg(log_error_sq(prediction, actual)))


def rmse(prediction: Column, actual: Column) -> Column:
    """Root mean squared error aggregate."""
    return F.sqrt(F.avg(F.pow(prediction - actual, 2)))
