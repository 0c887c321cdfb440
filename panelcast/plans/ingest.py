"""Loading jobs: the current sales table, quarantine, restatement merges and
the small dimension tables, each read with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators.cleaning import CURRENT_COLUMNS, current_sales, duplicate_keys, quarantine
from panelcast.plans import common as C
from panelcast.session import job_folder
from panelcast.sources.sinks import write_table

QUARANTINE_COLUMNS = ["id", "store_nbr", "family", "date", "sales", "onpromotion", "ingested_at", "reason"]
UPSERT_STANDIN_CUTOFF = "2017-06-01 00:00:00"


def load_current_table(feed: DataFrame, current_path: str, quarantine_path: str) -> None:
    """Write the current table (partitioned by sales day) and the quarantine table.

    Both are pure functions of the feed, so a rerun on the same input
    rewrites the same tables.
    """
    write_table(quarantine(feed), quarantine_path)
    write_table(current_sales(feed), current_path, partition_by="date")


def merge_batch(spark: SparkSession, current_path: str, batch: DataFrame) -> None:
    """Merge raw records into the current table at ``current_path`` in place.

    Only the sales days that hold a valid batch record are read (their
    partition folders, found by one directory listing) and rewritten
    (dynamic partition overwrite); every other day stays as it is. The merged
    days are checkpointed first so the write does not read the folder it
    replaces. Replaying a batch gives back the same rows.
    """
    from panelcast.streaming.jobs import merge_into_current

    merge_into_current(spark, batch, current_path)


def ingest_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed to current table: one valid, latest record per store, family and day."""
    base = job_folder(spark, "ingest")
    raw = C.feed(spark, tables_dir)
    load_current_table(raw, f"{base}/current", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/current").select(*CURRENT_COLUMNS)


def quarantine_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invalid feed record, once per id, with the first rule it breaks."""
    path = job_folder(spark, "quarantine")
    write_table(quarantine(C.feed(spark, tables_dir)), path)
    return spark.read.parquet(path).select(*QUARANTINE_COLUMNS)


def upsert_sales_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge late and restated records into an existing current table without rebuilding it.

    The existing table is built from records that arrived before 1 June 2017;
    everything that arrived later is merged in as one batch.
    """
    raw = C.feed(spark, tables_dir)
    cutoff = F.to_timestamp_ntz(F.lit(UPSERT_STANDIN_CUTOFF))
    base = job_folder(spark, "upsert")
    write_table(current_sales(raw.where(F.col("ingested_at") < cutoff)), f"{base}/current",
                partition_by="date")
    merge_batch(spark, f"{base}/current", raw.where(F.col("ingested_at") >= cutoff))
    return spark.read.parquet(f"{base}/current").select(*CURRENT_COLUMNS)


def ingest_promo_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The promotion plan, flagged with whether each store-family pair has sales history."""
    pairs = (C.current(spark, tables_dir).select("store_nbr", "family").distinct()
             .withColumn("has_history", F.lit(True)))
    flagged = (C.plan(spark, tables_dir).join(pairs, ["store_nbr", "family"], "left")
               .select("id", "date", "store_nbr", "family", "onpromotion",
                       F.coalesce("has_history", F.lit(False)).alias("has_history")))
    return C.publish(spark, flagged, "promo_plan")


def ingest_holiday_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event calendar, unchanged: no row merged, trimmed or dropped."""
    return C.publish(spark, C.events(spark, tables_dir), "holiday_events")


def checked_retail_monthly(monthly: DataFrame) -> DataFrame:
    """Valid monthly rows; evaluating the result fails if any month repeats."""
    repeats = F.count(F.lit(1)).over(Window.partitionBy("month"))
    guard = F.when(repeats > 1, F.raise_error(F.concat(F.lit("month repeats: "),
                                                       F.col("month").cast("string"))))
    checked = monthly.where(F.col("month").isNotNull()).select(
        F.coalesce(guard.cast("date"), F.col("month")).alias("month"),
        "food_and_beverage", "general_merchandise", "clothing")
    return checked.where((F.col("month") == F.trunc("month", "month"))
                         & F.col("food_and_beverage").isNotNull())


def ingest_retail_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly retail series with its declared schema, checked to be one row per month."""
    return C.publish(spark, checked_retail_monthly(C.retail_monthly(spark, tables_dir)),
                     "retail_monthly")


def panel_key_uniqueness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw store, family and day keys delivered more than once."""
    return duplicate_keys(C.feed(spark, tables_dir)).select(
        "store_nbr", "family", "date", "n_rows", "n_ids")
