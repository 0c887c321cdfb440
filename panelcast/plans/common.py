"""Shared inputs of the named jobs: the current table, the average series and
the panels, plus the modelling calendar.

The modelling range, holdout cutoff and horizons are the job's calendar: the
last full stretch of the feed (2017 through 15 August), validated after
1 July, forecast 16 days ahead from the promotion plan and 90 days for trend
curves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.cleaning import current_sales, valid_rows
from panelcast.operators.panel import fill_calendar, label_codes, mean_by_period, slice_time, split_at
from panelcast.session import path_exists, stored_bytes
from panelcast.sources.tables import (
    read_ar_series, read_book_sales, read_holiday_events, read_promo_plan,
    read_retail_monthly, read_store_sales, read_stores, table_path,
)

RANGE_START = "2017-01-01"
RANGE_END = "2017-08-15"
HOLDOUT_CUTOFF = "2017-07-01"
TREND_HORIZON = 90
MULTISTEP_STEPS = 16
MULTISTEP_LAGS = 4
EVENT_LOCALES = ["National", "Regional"]
SUPPLIES_FAMILY = "SCHOOL AND OFFICE SUPPLIES"
HOLDOUT_ROWS = 30


def _table(read: Callable[..., DataFrame], spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder, from ``<name>.csv`` if the folder has no ``<name>.parquet``."""
    path, text = table_path(tables_dir, name), table_path(tables_dir, name, "csv")
    if not path_exists(spark, path) and path_exists(spark, text):
        return read(spark, text, fmt="csv")
    return read(spark, path)


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(read_store_sales, spark, tables_dir, "store_sales")


def next_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed of the days that the promotion plan covers, delivered after it was made."""
    return _table(read_store_sales, spark, tables_dir, "next_sales")


def plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(read_promo_plan, spark, tables_dir, "promo_plan")


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(read_holiday_events, spark, tables_dir, "holiday_events")


def stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(read_stores, spark, tables_dir, "stores")


def retail_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(read_retail_monthly, spark, tables_dir, "retail_monthly")


def book_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(read_book_sales, spark, tables_dir, "book_sales")


def ar_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(read_ar_series, spark, tables_dir, "ar_series")


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest valid record per store, family and sales day."""
    return current_sales(feed(spark, tables_dir))


def average_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sales and promotions over all current rows of each day: ``(date, sales, onpromotion)``."""
    return mean_by_period(current(spark, tables_dir), [], "date", ["sales", "onpromotion"])


def family_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sales and promotions across stores per family and day."""
    return mean_by_period(current(spark, tables_dir), ["family"], "date", ["sales", "onpromotion"])


def in_range(df: DataFrame, time: str = "date") -> DataFrame:
    return slice_time(df, time, RANGE_START, RANGE_END)


#: Stored bytes of the feed whose series make up one task. Filled up, they take some 100 MB of memory.
SERIES_TASK_BYTES = 1_000_000


def by_series(spark: SparkSession, tables_dir: str, rows: DataFrame) -> DataFrame:
    """Deal rows made from the feed by store and family, into more tasks the larger the feed is.

    A filled calendar has several times the rows that were shuffled for it, so tasks sized by the
    shuffle alone would need memory that grows with the feed.
    """
    size = sum(stored_bytes(spark, table_path(tables_dir, "store_sales", fmt)) for fmt in ("parquet", "csv"))
    tasks = max(spark.sparkContext.defaultParallelism, size // SERIES_TASK_BYTES)
    return rows.repartition(tasks, "store_nbr", "family")


def daily_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-complete store and family series; unreported days are zero sales.

    Two shuffles on purpose: the latest-record aggregate drops copies
    map-side (a record repeated many times stays cheap), then the series
    window moves only deduplicated rows, at most one per series and day.
    """
    cur = current(spark, tables_dir).select("store_nbr", "family", "date", "sales", "onpromotion")
    return fill_calendar(by_series(spark, tables_dir, cur), ["store_nbr", "family"], "date",
                         {"sales": 0.0, "onpromotion": 0})


def daily_panel_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar-complete store-family panel restricted to the modelling range.

    Equal to ``in_range(daily_panel(...))`` without building the panel over
    the whole history: each series' first and last current dates come from a
    small partial aggregate over the valid rows, and the latest-record
    selection runs only on rows dated in the range (the date bound reaches
    the scan). One marker row per series at the start of its span inside the
    range joins those rows in a single window pass, which fills every gap up
    to the next row, or to the span's end inside the range after the last.
    """
    from pyspark.sql import Window

    keys = ["store_nbr", "family"]
    lo_date, hi_date = F.to_date(F.lit(RANGE_START)), F.to_date(F.lit(RANGE_END))
    spans = valid_rows(feed(spark, tables_dir)).groupBy(*keys).agg(
        F.min("date").alias("f0"), F.max("date").alias("l0"))
    lo, hi = F.greatest(F.col("f0"), lo_date), F.least(F.col("l0"), hi_date)
    markers = spans.where(lo <= hi).select(
        *keys, lo.alias("date"), F.lit(None).cast("double").alias("sales"),
        F.lit(None).cast("long").alias("onpromotion"), F.lit(False).alias("obs"), hi.alias("hi"))
    cur = in_range(current(spark, tables_dir)).select(
        *keys, "date", "sales", "onpromotion", F.lit(True).alias("obs"), F.lit(None).cast("date").alias("hi"))
    rows = by_series(spark, tables_dir, cur.unionByName(markers))
    ordered = Window.partitionBy(*keys).orderBy("date", F.col("obs").desc())
    whole = Window.partitionBy(*keys)
    # a marker on a day that already has a row adds nothing
    rows = rows.withColumn("_prev", F.lag("date").over(ordered)).withColumn("hi", F.max("hi").over(whole)) \
        .where(F.col("obs") | F.col("_prev").isNull() | (F.col("_prev") != F.col("date")))
    rows = rows.withColumn("_next", F.lead("date").over(ordered))
    last = F.coalesce(F.date_sub(F.col("_next"), 1), F.col("hi"))
    filled = rows.withColumn("_day", F.explode(F.sequence(F.col("date"), F.greatest(last, F.col("date")))))
    observed = F.col("obs") & (F.col("_day") == F.col("date"))
    return filled.select(*keys, F.col("_day").alias("date"),
                         F.when(observed, F.col("sales")).otherwise(F.lit(0.0)).alias("sales"),
                         F.when(observed, F.col("onpromotion")).otherwise(F.lit(0).cast("long")).alias("onpromotion"),
                         observed.alias("observed"))


def family_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(family, code)``: 0-based code in code-point order of every current family.

    A family is current if it has a valid record, so the latest ones needn't be found.
    """
    return label_codes(valid_rows(feed(spark, tables_dir)), "family")


def cutoff_split(time: str = "date"):
    """'train' through the holdout cutoff, 'valid' after it."""
    return split_at(time, HOLDOUT_CUTOFF)


def publish(spark: SparkSession, df: DataFrame, name: str,
            partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as the job's table and return the table as written.

    The table lives in the session's checkpoint folder; a rerun replaces it.
    Reading it back cuts the lineage for whatever consumes it next.
    """
    from panelcast.session import job_folder
    from panelcast.sources.sinks import write_table

    path = job_folder(spark, name)
    write_table(df, path, partition_by)
    out = spark.read.parquet(path)
    return out.select(*df.columns)


def materialize_small(df: DataFrame) -> DataFrame:
    """Compute a family- or day-level table once and cut its lineage.

    For tables bounded by families x days (never by stores or raw rows),
    jobs that fit and then score would otherwise recompute them from the raw
    feed on every pass. A reliable checkpoint in the shared checkpoint folder
    is cheap at that size and survives the loss of an executor.
    """
    from panelcast.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
