"""Approximate per-family statistics over the current table.

Both use mergeable sketches (quantile summaries, HyperLogLog++), so partial
sketches are built per partition and only those are shuffled: a family that
holds a large share of the rows costs one small sketch per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.plans import common as C

# Rank error of the quantile sketch is at most n / accuracy.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_family_sales_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily store sales per family."""
    cur = C.current(spark, tables_dir)
    q = F.percentile_approx("sales", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return cur.groupBy("family").agg(q.alias("q")).select(
        "family", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))


def approx_active_stores_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct stores selling each family in each month."""
    cur = C.current(spark, tables_dir)
    return cur.groupBy("family", F.trunc("date", "month").alias("month")).agg(
        F.approx_count_distinct("store_nbr", DISTINCT_RSD).alias("active_stores"))
