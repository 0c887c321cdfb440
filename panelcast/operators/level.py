"""Log-level forecasts: a recent level per series plus a pooled promotion effect.

For a skewed, zero-heavy sales series scored by log error, a mean of
``log(1 + sales)`` that favours recent days is a strong level. On top of it,
the mean log residual of each (family, on promotion or not) group captures
the promotion lift shared by all stores. One aggregate per series holds all
that the level, the effects and the family levels need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numeric import clip_lower

#: Days after which a day of history counts half.
HALF_LIFE_DAYS = 28


def series_levels(history: DataFrame, keys: list[str], end: str | Column, half_life: float = HALF_LIFE_DAYS,
                  promo: str = "onpromotion") -> DataFrame:
    """Weighted sums of log sales per series, over all days from its first one to ``end``.

    Returns ``keys``, the weights and log sums of promoted (``w1``, ``s1``) and other days
    (``w0``, ``s0``), and ``level``, the mean of all. A day without a row is an unpromoted day
    without sales; the sum of such weights has a closed form, so no row is made for it.
    """
    decay = 0.5 ** (1 / half_life)
    age = F.datediff(F.to_date(F.lit(end)), "date")  # F.lit leaves a column as it is.
    weight = F.pow(F.lit(decay), age)
    logged = F.log1p(F.greatest(F.col("sales"), F.lit(0.0))) * weight
    promoted = F.coalesce(F.col(promo), F.lit(0)) > 0
    sums = history.where(age >= 0).groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(promoted, weight)), F.lit(0.0)).alias("w1"),
        F.coalesce(F.sum(F.when(promoted, logged)), F.lit(0.0)).alias("s1"),
        F.coalesce(F.sum(F.when(~promoted, logged)), F.lit(0.0)).alias("s0"),
        ((1 - F.pow(F.lit(decay), F.max(age) + 1)) / (1 - decay)).alias("whole"))
    return sums.select(*keys, F.greatest(F.col("whole") - F.col("w1"), F.lit(0.0)).alias("w0"), "s0", "w1", "s1",
                       ((F.col("s0") + F.col("s1")) / F.col("whole")).alias("level"))


def log_level_forecast(levels: DataFrame, future: DataFrame, keys: list[str], group: str | list[str],
                       promo: str = "onpromotion", out: str = "forecast") -> DataFrame:
    """Forecast ``future`` rows from ``levels``, the result of ``series_levels``.

    ``future`` holds ``keys``, ``date`` and ``promo``. Series without history
    fall back to their ``group``'s level, then to zero. The result is never
    null, NaN or negative.
    """
    effect = [F.try_divide(F.sum(F.col(f"s{i}") - F.col("level") * F.col(f"w{i}")), F.sum(f"w{i}")).alias(f"effect{i}")
              for i in (0, 1)]
    group = [group] if isinstance(group, str) else group
    groups = levels.groupBy(*group).agg(
        F.try_divide(F.sum(F.col("s0") + F.col("s1")), F.sum(F.col("w0") + F.col("w1"))).alias("group_level"), *effect)
    scored = (future.join(levels.select(*keys, "level"), keys, "left")
                    .join(F.broadcast(groups), group, "left"))
    lift = F.when(F.coalesce(F.col(promo), F.lit(0)) > 0, F.col("effect1")).otherwise(F.col("effect0"))
    value = F.expm1(F.coalesce("level", "group_level", F.lit(0.0)) + F.coalesce(lift, F.lit(0.0)))
    return scored.withColumn(out, F.coalesce(clip_lower(F.nanvl(value, F.lit(0.0))), F.lit(0.0))) \
        .drop("level", "group_level", "effect0", "effect1")


def promotion_lift(history: DataFrame, keys: list[str], group: str, end: str, window_days: int,
                   promo: str = "onpromotion") -> DataFrame:
    """Per ``group``: mean log sales above each series' own level on promoted and other days.

    ``lift`` is the promoted effect minus the unpromoted one: roughly the log
    of the sales ratio a promotion brings, net of which stores promote.
    """
    end_date = F.to_date(F.lit(end))
    recent = history.where((F.col("date") > F.date_sub(end_date, window_days)) & (F.col("date") <= end_date)) \
        .select(*keys, F.log1p(F.greatest(F.col("sales"), F.lit(0.0))).alias("lg"),
                (F.coalesce(F.col(promo), F.lit(0)) > 0).alias("promoted"))
    base = recent.groupBy(*keys).agg(F.avg("lg").alias("base"))
    resid = recent.join(base, keys).withColumn("res", F.col("lg") - F.col("base"))
    summary = resid.groupBy(group).agg(
        F.count(F.when(F.col("promoted"), 1)).alias("n_promoted"),
        F.count(F.when(~F.col("promoted"), 1)).alias("n_other"),
        F.avg(F.when(F.col("promoted"), F.col("res"))).alias("promoted_effect"),
        F.avg(F.when(~F.col("promoted"), F.col("res"))).alias("other_effect"))
    return summary.withColumn("lift", F.col("promoted_effect") - F.col("other_effect"))
