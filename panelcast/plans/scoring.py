"""How good the 16-day forecasts are: replayed from past days, and against the sales that followed.

Three forecasts of every store and family are scored by root mean squared log error: ``naive``, the
sales of the latest same weekday; ``submission``, the weighted log level with promotion effects; and
``hybrid``, the trend with a pooled model of what it misses.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.regression import Regressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import clip_lower, rmsle
from panelcast.operators.cleaning import current_sales
from panelcast.operators.level import log_level_forecast, series_levels
from panelcast.operators.panel import fill_calendar, label_codes
from panelcast.operators.windows import position
from panelcast.plans import common as C
from panelcast.plans.store_family import (
    KEY, forecast_submission, holdout_trends, hybrid_forecast, lines, on_lines, store_family_hybrid_forecast,
    store_family_trend_forecast,
)

ORIGINS = ["2017-06-28", "2017-07-14", "2017-07-30"]
FORECASTS = ["naive", "submission", "hybrid"]


def with_naive(future: DataFrame, current: DataFrame, end: str | Column) -> DataFrame:
    """Add ``naive``: the series' sales on the latest day up to ``end`` of the date's weekday, 0 if unreported."""
    end = F.to_date(F.lit(end))
    back = F.date_sub("date", (F.ceil(F.datediff("date", end) / 7) * 7).cast("int"))
    past = current.select(*KEY, F.col("date").alias("_back"), F.col("sales").alias("naive"))
    return future.withColumn("_back", back).join(past, [*KEY, "_back"], "left").drop("_back").fillna(0.0, ["naive"])


def last_week(current: DataFrame, end: str) -> DataFrame:
    """The rows since the week before ``end``, all that ``with_naive`` needs for this or later ends."""
    return current.where(F.col("date") > F.date_sub(F.to_date(F.lit(end)), 7))


def errors() -> list[Column]:
    """The error of each forecast."""
    return [rmsle(F.col(name), F.col("actual")).alias(f"{name}_rmsle") for name in FORECASTS]


def panel_in_range(sold: DataFrame) -> DataFrame:
    """The calendar-complete panel of ``sold`` in the modelling range, without filling the days before it.

    Of the history before the range only matters that there is one, so it counts as one day.
    """
    start, date = F.to_date(F.lit(C.RANGE_START)), F.col("date")
    begun = sold.where(date < start).select(*KEY).distinct().withColumns(
        {"date": F.date_sub(start, 1), "sales": F.lit(0.0), "onpromotion": F.lit(0).cast("long")})
    return C.in_range(fill_calendar(sold.where(date >= start).unionByName(begun), KEY, "date", {"sales": 0.0, "onpromotion": 0}))


def backtest(current: DataFrame, origins: list[str], regressor: Regressor | None = None) -> DataFrame:
    """The three forecasts and ``actual`` sales of all series for the 16 days after each of ``origins``.

    ``current`` has a row per store, family and day and is read several times. The levels of all
    origins come from one pass, whose forecasts are kept for the hybrid to add its own; that is
    trained for each origin. Of the days after an origin the models see promotions only.
    """
    keys, date = ["origin", *KEY], F.col("date")
    recent = last_week(current, min(origins))
    origin_dates = F.array(*[F.to_date(F.lit(x)) for x in origins])
    history = current.select(*KEY, "date", "sales", "onpromotion", F.explode(origin_dates).alias("origin")).where(
        date <= F.col("origin"))
    levels = series_levels(history, keys, F.col("origin"))
    days = F.explode(F.sequence(F.date_add("origin", 1), F.date_add("origin", C.MULTISTEP_STEPS))).alias("date")
    followed = recent.select(*KEY, "date", F.col("sales").alias("actual"), "onpromotion")
    future = (levels.select(*keys, days).join(followed, [*KEY, "date"], "left").fillna(0, ["actual", "onpromotion"]))
    scored = C.publish(current.sparkSession, with_naive(
        log_level_forecast(levels, future, keys, ["origin", "family"], out="submission"), recent, F.col("origin")),
        "backtest_forecasts")

    def with_hybrid(origin: str) -> DataFrame:
        seen = current.select(*KEY, "date", "sales", "onpromotion").where(date <= F.to_date(F.lit(origin)))
        rows = panel_in_range(seen).withColumn("t", position(KEY, "date", 1))
        here = on_lines(scored.where(F.col("origin") == F.to_date(F.lit(origin))), lines(rows))
        return hybrid_forecast(rows, here, label_codes(seen, "family"), regressor)

    # A fit is a row of small jobs, which those of other origins can fill the gaps of.
    with ThreadPoolExecutor(len(origins)) as pool:
        parts = list(pool.map(with_hybrid, origins))
    return reduce(DataFrame.unionByName, parts).withColumnRenamed("forecast", "hybrid")


def forecast_backtest(spark: SparkSession, tables_dir: str, regressor: Regressor | None = None) -> DataFrame:
    """Errors of the 16-day forecasts made anew at three past days, per family."""
    current = C.publish(spark, C.current(spark, tables_dir), "backtest_sales")
    return backtest(current, ORIGINS, regressor).groupBy("origin", "family").agg(
        F.count(F.lit(1)).alias("n_rows"), *errors())


def plan_forecast_score(spark: SparkSession, tables_dir: str, regressor: Regressor | None = None) -> DataFrame:
    """Errors of the forecasts for the promotion plan against the sales reported since, per family.

    A plan row without a valid record sold nothing.
    """
    # The submission takes the cores that the small jobs of the hybrid's fit leave idle.
    with ThreadPoolExecutor(1) as pool:
        made = pool.submit(forecast_submission, spark, tables_dir)
        hybrid, submission = store_family_hybrid_forecast(spark, tables_dir, regressor), made.result()
    plan = C.plan(spark, tables_dir).select("id", *KEY, "date")
    reported = current_sales(C.next_feed(spark, tables_dir)).select(*KEY, "date", F.col("sales").alias("reported"))
    scored = (with_naive(plan, last_week(C.current(spark, tables_dir), C.RANGE_END), C.RANGE_END)
              .join(submission.withColumnRenamed("sales", "submission"), "id")
              .join(hybrid.withColumnRenamed("forecast", "hybrid"), "id")
              .join(reported, [*KEY, "date"], "left").withColumn("actual", F.coalesce("reported", F.lit(0.0))))
    return scored.groupBy("family").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("reported").alias("n_reported"), *errors())


def exact_quantiles(rows: DataFrame, group: str, value: str, shares: list[float]) -> DataFrame:
    """``group``, ``n`` and ``q_0``, ``q_1`` ... : the exact quantiles of ``value`` for each of ``shares``.

    Equal values are counted first, then sorted over all tasks, so neither a large group nor a
    common value fills one. The ranks of a value follow from the counts before it, in its part and
    in earlier ones. Between two ranks the quantile is interpolated.
    """
    counts = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("size")).repartitionByRange(group, value)
    parted = C.publish(rows.sparkSession, counts.withColumn("part", F.spark_partition_id()), f"ordered_{value}")
    of_group = Window.partitionBy(group)
    parts = parted.groupBy(group, "part").agg(F.sum("size").alias("whole")).select(
        group, "part", (F.sum("whole").over(of_group.orderBy("part")) - F.col("whole")).alias("before"),
        F.sum("whole").over(of_group).alias("n"))
    inside = F.sum("size").over(Window.partitionBy(group, "part").orderBy(value))
    ranked = parted.withColumn("past", inside).join(parts, [group, "part"]).withColumn("past", F.col("past") + F.col("before"))

    def weight(rank: Column, share: Column) -> Column:
        return F.when((rank < F.col("past")) & (rank >= F.col("past") - F.col("size")), share).otherwise(0.0)

    found = []
    for i, share in enumerate(shares):
        place = F.lit(share) * (F.col("n") - 1)
        rest = place - F.floor(place)
        found.append(F.sum(F.col(value) * (weight(F.floor(place), 1 - rest) + weight(F.floor(place) + 1, rest))).alias(f"q_{i}"))
    return ranked.groupBy(group).agg(F.max("n").alias("n"), *found)


def plan_forecast_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A low and a high forecast of every plan row, exceeded downwards and upwards one time in ten.

    The trend forecast is widened by how far its family's trends missed on the holdout days.
    """
    missed = (holdout_trends(spark, tables_dir).where((F.col("split") == "valid") & F.col("prediction").isNotNull())
              .select("family", (F.log1p("sales") - F.log1p("prediction")).alias("error")))
    spread = exact_quantiles(missed, "family", "error", [0.1, 0.9])
    rows = store_family_trend_forecast(spark, tables_dir).join(spread, "family", "left")
    low, high = (clip_lower((1 + F.col("forecast")) * F.exp(f"q_{i}") - 1).alias(name) for i, name in enumerate(("low", "high")))
    return rows.select("id", "forecast", low, high, F.coalesce("n", F.lit(0)).cast("long").alias("n_errors"))
