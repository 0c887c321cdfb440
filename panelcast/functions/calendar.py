"""Deterministic calendar terms: trend powers, weekly dummies, monthly Fourier.

All are built-in column expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the seasonal design terms, in design order: a constant, a linear
# trend, six weekly dummies (the first weekday is the baseline) and four
# sine/cosine pairs of the month cycle.
WEEKLY_TERMS = [f"s_{j}" for j in range(2, 8)]
FOURIER_ORDER = 4
FOURIER_TERMS = [name for k in range(1, FOURIER_ORDER + 1) for name in (f"sin_{k}", f"cos_{k}")]
SEASONAL_TERMS = ["const", "trend", *WEEKLY_TERMS, *FOURIER_TERMS]


def month_fraction(date: Column) -> Column:
    """``(day of month - 1) / days in that month``: where the day sits in its month."""
    return (F.dayofmonth(date) - 1).cast("double") / F.dayofmonth(F.last_day(date)).cast("double")


def fourier_terms(date: Column, order: int = FOURIER_ORDER) -> dict[str, Column]:
    """``sin(2 pi k r)`` and ``cos(2 pi k r)`` for ``k = 1..order`` of the month fraction."""
    r = month_fraction(date)
    terms: dict[str, Column] = {}
    for k in range(1, order + 1):
        angle = r * (2.0 * math.pi * k)
        terms[f"sin_{k}"] = F.sin(angle)
        terms[f"cos_{k}"] = F.cos(angle)
    return terms


def weekly_dummy(t: Column, j: int, period: int = 7) -> Column:
    """1 when the 1-based position ``t`` falls on slot ``j`` of the weekly cycle.

    The cycle is positional: slot ``j`` means ``(t - 1) mod period == j - 1``,
    so a series with gaps keeps counting rows rather than weekdays.
    """
    return F.when(F.pmod(t - 1, F.lit(period)) == j - 1, 1).otherwise(0)


def seasonal_terms(t: Column, date: Column) -> dict[str, Column]:
    """The full seasonal design for 1-based position ``t`` on calendar ``date``."""
    terms: dict[str, Column] = {
        "const": F.lit(1.0),
        "trend": t.cast("double"),
    }
    for j in range(2, 8):
        terms[f"s_{j}"] = weekly_dummy(t, j).cast("double")
    terms.update(fourier_terms(date))
    return terms


def new_year(date: Column) -> Column:
    """True on the first day of the year."""
    return F.dayofyear(date) == 1


def with_legendre_terms(df, x: str, order: int, prefix: str = "_p"):
    """Add Legendre polynomials ``P_0..P_order`` of column ``x`` as columns.

    On ``x`` in [-1, 1] they span the same space as ``1, t, ..., t^order`` but
    keep the normal equations well conditioned, so a high-order trend fit is
    the exact least-squares polynomial rather than round-off. The terms come
    from the three-term recurrence folded over an array, one small
    expression whatever the order.
    """
    xc = F.col(x).cast("double")
    seed = F.array(F.lit(1.0), xc)

    def step(acc, k):
        kd = k.cast("double")
        nxt = ((2.0 * kd + 1.0) * xc * F.element_at(acc, k + 1) - kd * F.element_at(acc, k)) / (kd + 1.0)
        return F.concat(acc, F.array(nxt))

    if order >= 2:
        terms = F.aggregate(F.sequence(F.lit(1), F.lit(order - 1)), seed, step)
    else:
        terms = F.slice(seed, 1, order + 1)
    out = df.withColumn("_legendre", terms)
    return out.select("*", *[F.col("_legendre").getItem(k).alias(f"{prefix}{k}")
                             for k in range(order + 1)]).drop("_legendre")
