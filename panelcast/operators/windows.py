"""Window features over series: positions, lags, leads and rolling statistics.

Offsets count rows, not days: the previous row is the previous observed
date. Every window is partitioned by the series keys, so one series sits in
one task; series are bounded by the calendar, while the number of series
grows with the data and spreads across tasks. Several features defined on
the same window are computed in one ``select`` and share one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.functions.numeric import guarded


def series_window(keys: list[str], time: str) -> WindowSpec:
    """Rows of one series in time order. With no keys the whole (aggregated) series."""
    w = Window.partitionBy(*keys) if keys else Window
    return w.orderBy(time)


def position(keys: list[str], time: str, start: int = 0) -> Column:
    """Position of the row in its series: ``start``, ``start + 1``, ..."""
    return (F.row_number().over(series_window(keys, time)) - 1 + start).cast("long")


def lag_of(col: str, k: int, keys: list[str], time: str) -> Column:
    """Value of ``col`` ``k`` rows earlier in the series."""
    return F.lag(col, k).over(series_window(keys, time))


def lead_of(col: str, k: int, keys: list[str], time: str) -> Column:
    """Value of ``col`` ``k`` rows later in the series."""
    return F.lead(col, k).over(series_window(keys, time))


def rolling(col: str, how: str, lo: int, hi: int, keys: list[str], time: str,
            min_count: int | None = None) -> Column:
    """Aggregate ``how`` of ``col`` over rows ``lo..hi`` relative to the current one.

    Null unless the frame holds at least ``min_count`` non-null values (default:
    the frame size). ``how`` is one of mean, sum, std (divisor n - 1) or
    median (interpolated, the mean of the two middle values).
    """
    frame = series_window(keys, time).rowsBetween(lo, hi)
    size = hi - lo + 1
    need = size if min_count is None else min_count
    c = F.col(col)
    if how == "mean":
        value = F.avg(c)
    elif how == "sum":
        value = F.sum(c)
    elif how == "std":
        value = F.stddev_samp(c)
    elif how == "median":
        value = F.percentile(c, F.lit(0.5))
    else:
        raise ValueError(f"unknown rolling aggregate {how!r}")
    return guarded(value.over(frame), F.count(c).over(frame), need)


def add_lags(df: DataFrame, col: str, lags: list[int], keys: list[str], time: str,
             name: str = "{col}_lag_{k}") -> DataFrame:
    """Add ``col`` lagged by each of ``lags`` rows as columns."""
    return df.select("*", *[lag_of(col, k, keys, time).alias(name.format(col=col, k=k))
                            for k in lags])


def add_step_targets(df: DataFrame, col: str, steps: int, keys: list[str], time: str,
                     name: str = "y_step_{h}") -> DataFrame:
    """Add one target per forecast step; step 1 is the row itself, step h is ``h - 1`` rows later."""
    if steps < 1:
        raise ValueError("steps must be at least 1")
    return df.select("*", *[(F.col(col) if h == 1 else lead_of(col, h - 1, keys, time))
                            .alias(name.format(h=h)) for h in range(1, steps + 1)])
