"""Removal of repeated lines, judged three lines at a time.

A single repeated line is often harmless; three in a row are boilerplate or a copied block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import merged_runs, read_table, staged

#: A line break before a line with something visible on it; blank lines stay with the line above.
LINE_BREAK = r"\n(?=[^\n]*\S)"


def repeated_lines(lines: DataFrame, window: int = 3) -> DataFrame:
    """Merged runs of lines that repeat an earlier block: doc_id and ``spans``.

    ``lines`` has doc_id and the array ``lines``. Every ``window`` consecutive lines, without
    the white space around each, are hashed to 128 bits. All but the first occurrence in
    (doc_id, position) order are covered, and overlapping or touching covers merge. ``spans``
    holds structs of first (from 0) and ``past`` the last line.
    """
    trimmed = F.transform("lines", lambda line: F.regexp_replace(line, r"^\s+|\s+$", ""))
    blocks = lines.select("doc_id", trimmed.alias("lines")).where(F.size("lines") >= window)
    at = lambda i: [F.get("lines", i + k) for k in range(window)]
    hashed = F.transform(F.sequence(F.lit(0), F.size("lines") - window), lambda i: F.struct(
        i.alias("line"), F.xxhash64(*at(i)).alias("name"), F.xxhash64(F.lit("again"), *at(i)).alias("name2")))
    blocks = staged(blocks.select("doc_id", F.inline(hashed)), "line-blocks")
    first = (blocks.groupBy("name", "name2").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    starts = (blocks.join(first, ["name", "name2"]).where(F.struct("doc_id", "line") > F.col("first"))
              .groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("starts")))
    return starts.select("doc_id", merged_runs("starts", window).alias("spans"))


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """doc_id, n_lines, n_removed and the kept ``text`` of every document.

    Null text stays null and has no lines. Rows without doc_id, and texts of fewer than
    ``window`` lines, stay whole. Blank lines go or stay with the line above them.
    """
    lines = docs.select("doc_id", F.split("text", LINE_BREAK).alias("lines"))
    spans = repeated_lines(lines.where("doc_id IS NOT NULL"), window)
    covered = lambda i: F.exists("spans", lambda s: (s["first"] <= i) & (i < s["past"]))
    kept = F.when(F.col("spans").isNull(), F.col("lines")).otherwise(F.filter("lines", lambda _, i: ~covered(i)))
    return (lines.join(spans, "doc_id", "left").withColumn("kept", kept)
            .select("doc_id", F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
                    F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).alias("n_removed"),
                    F.when(F.col("lines").isNotNull(), F.array_join("kept", "\n")).alias("text")))


def line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the three-line blocks that an earlier place already holds."""
    return remove_repeated_lines(read_table(spark, tables, "documents"))
