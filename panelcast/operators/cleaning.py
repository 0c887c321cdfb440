"""Validation, quarantine and latest-record selection for the sales feed.

The feed repeats records, restates earlier ones with a later arrival and
carries invalid values. The current table holds, per store, family and
sales day, the valid record that arrived last (ties go to the larger id).

Selecting that record is an aggregate, not a window: ``max`` over a struct
led by ``(ingested_at, id)`` picks the winner and carries its values, and
because ``max`` is associative Spark combines map-side before the shuffle.
The result therefore ignores row order and repeats, and merging more rows
later gives the same table as recomputing from everything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SERIES_KEY = ["store_nbr", "family", "date"]
# Schema of the current table as stored (partitioned by date, so the date comes last).
CURRENT_STORED_SCHEMA = (
    "store_nbr bigint, family string, sales double, onpromotion bigint, id bigint, "
    "ingested_at timestamp_ntz, date date")
CURRENT_COLUMNS = ["store_nbr", "family", "date", "sales", "onpromotion", "id", "ingested_at"]
FEED_COLUMNS = ["id", "store_nbr", "family", "date", "sales", "onpromotion", "ingested_at"]



def rules() -> list[tuple[str, Column]]:
    """Validation rules, checked in this order; a record is filed under the first it breaks."""
    return [
        ("family_missing", F.col("family").isNull()),
        ("sales_missing", F.col("sales").isNull() | F.isnan("sales")),
        ("sales_negative", F.col("sales") < 0),
        ("promotion_negative", F.col("onpromotion") < 0),
    ]


def rejection_reason() -> Column:
    """Name of the first broken rule, or null for a valid record."""
    expr = None
    for reason, broken in rules():
        expr = F.when(broken, F.lit(reason)) if expr is None else expr.when(broken, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def is_valid() -> Column:
    """True for a record that breaks no rule."""
    ok = F.lit(True)
    for _, broken in rules():
        ok = ok & ~F.coalesce(broken, F.lit(False))
    return ok


def valid_rows(feed: DataFrame) -> DataFrame:
    """Records that pass validation (repeats still present)."""
    return feed.where(is_valid())


def quarantine(feed: DataFrame) -> DataFrame:
    """Invalid records, once per id, with the first rule each breaks."""
    return (feed.where(~is_valid())
                .dropDuplicates(["id"])
                .select(*FEED_COLUMNS, rejection_reason().alias("reason")))


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per store, family and date: the latest arrival, ties to the larger id.

    Copies and superseded records are dropped map-side before the shuffle, so
    even one record repeated many times costs only one row per partition.
    """
    winner = F.max(F.struct("ingested_at", "id", "sales", "onpromotion")).alias("w")
    return (rows.groupBy(*SERIES_KEY).agg(winner)
                .select(*SERIES_KEY, "w.sales", "w.onpromotion", "w.id", "w.ingested_at"))


def current_sales(feed: DataFrame) -> DataFrame:
    """The current table: latest valid record per store, family and sales day."""
    return latest_per_key(valid_rows(feed))


def merge_current(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw records into a current table.

    Invalid batch rows change nothing; a valid row replaces the table's row
    for its key when it arrived later (ties: larger id) and is inserted when
    the key is new. Merging the same batch twice gives the same table.
    """
    return latest_per_key(existing.select(*CURRENT_COLUMNS)
                          .unionByName(valid_rows(batch).select(*CURRENT_COLUMNS)))


def duplicate_keys(feed: DataFrame) -> DataFrame:
    """Store, family and day keys delivered more than once, with row and id counts."""
    return (feed.groupBy(*SERIES_KEY)
                .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("id").alias("n_ids"))
                .where(F.col("n_rows") > 1))
