"""Selecting documents that resemble a clean target set, by importance resampling.

Two generative models over hashed n-grams of bytes, which need no word breaks, one of target text
and one of the whole corpus, give each passage a log importance weight: how much likelier it is as target text. A document weighs
as much as its worst passage, so one bad passage isn't outweighed by pages of common words.
Documents are then drawn without replacement in proportion to their sharpened weights: adding
Gumbel noise to log weights and taking the largest does that in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_table, staged, without

#: Hash buckets of an n-gram model.
BUCKETS = 1 << 18
#: Bytes of an n-gram; one starts at every byte.
GRAM_BYTES = 5
#: N-grams in a passage.
PASSAGE = 32
#: Documents of each model that every bucket is given in advance; rare n-grams then say little.
PRIOR = 0.5


def grams(text: str | None) -> np.ndarray:
    """The bucket of the n-gram at every byte, in order; none for white space alone."""
    if not text or text.isspace():
        return np.zeros(0, np.int64)
    codes = np.maximum(np.frombuffer(text.encode() + b" " * (GRAM_BYTES - 1), np.uint8), 32).astype(np.uint64)
    size = len(codes) - GRAM_BYTES + 1
    found = codes[:size]
    for i in range(1, GRAM_BYTES):
        found = found * np.uint64(257) + codes[i:size + i]
    return (found * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)).astype(np.int64)


def _document_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents with each n-gram: all of them, and those of the target set."""
    counts = np.zeros((2, BUCKETS + 1), np.int64)
    last = np.zeros(BUCKETS, np.int64)
    for frame in frames:
        for text, target in zip(frame.text, frame.target):
            found = grams(text)
            places = np.arange(len(found))
            last[found] = places
            seen = np.append(found[last[found] == places], BUCKETS)
            counts[0, seen] += 1
            if target:
                counts[1, seen] += 1
    used = np.flatnonzero(counts[0])
    yield pd.DataFrame({"bucket": used, "corpus": counts[0, used], "target": counts[1, used]})


def log_ratios(docs: DataFrame, targets: DataFrame) -> np.ndarray:
    """Log ratio of the target model to the corpus model for every bucket.

    ``targets`` has the doc_ids of the target set and must be small enough to broadcast.
    """
    marked = docs.select("doc_id", "text").join(
        F.broadcast(targets.select("doc_id", F.lit(True).alias("target"))), "doc_id", "left")
    counts = (marked.select("text", F.coalesce("target", F.lit(False)).alias("target"))
              .mapInPandas(_document_counts, "bucket long, corpus long, target long")
              .groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).toPandas())
    corpus, target = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    corpus[counts.bucket], target[counts.bucket] = counts.corpus, counts.target
    expected = corpus[:-1] * target[-1] / max(corpus[-1], 1)
    return np.log((target[:-1] + PRIOR) / (expected + PRIOR))


def log_weights(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """doc_id and ``log_weight``, the least sum over ``PASSAGE`` consecutive n-grams; 0 without any."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def weigh(text: str | None) -> float:
        sums = np.concatenate([[0.0], np.cumsum(shared.value[grams(text)])])
        size = min(PASSAGE, len(sums) - 1)
        return float((sums[size:] - sums[:len(sums) - size]).min())

    @F.pandas_udf("double")
    def weights(texts: pd.Series) -> pd.Series:
        return pd.Series([weigh(text) for text in texts], dtype="float64")

    return docs.select("doc_id", weights("text").alias("log_weight"))


def _uniform(*keys: Column) -> Column:
    """A number between 0 and 1, never either, that depends on the keys alone."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """A bound that exactly ``k`` values reach, or more if the k-th value is tied.

    The range that holds the k-th value is cut into a thousand cells until it is found; only the
    cells' counts reach the driver.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0
    while high > low:
        width = (high - low) / 1000
        cell = F.least(F.floor((F.col(column) - low) / width), F.lit(999))
        cells = (rows.where(F.col(column).between(low, high)).groupBy(cell.alias("cell"))
                 .agg(F.count("*"), F.min(column), F.max(column)).orderBy(F.desc("cell")).collect())
        for _, count, least, most in cells:
            if above + count >= k:
                break
            above += count
        if above + count == k or (least, most) == (low, high):
            return least
        low, high = least, most
    return low


def gumbel_top_k(weighted: DataFrame, k: int, sharpness: float, seed: int) -> DataFrame:
    """Mark ``k`` rows as ``kept``, drawn in proportion to exp(sharpness * log_weight)."""
    noise = -F.log(-F.log(_uniform(F.col("doc_id"), F.lit(seed))))
    keyed = weighted.withColumn("draw", F.col("log_weight") * sharpness + noise)
    return keyed.withColumn("kept", F.col("draw") >= kth_largest(keyed, "draw", k)).drop("draw")


def select_quality(docs: DataFrame, labels: DataFrame, keep_share: float = 0.998, most_labels: int = 200_000,
                   sharpness: float = 10.0, seed: int = 0) -> DataFrame:
    """doc_id, log_weight and ``kept`` of every document.

    ``labels`` has doc_id, quality and toxic; documents of quality 1 and toxic 0 are the target.
    At most ``most_labels`` labelled documents are used, chosen by a hash of doc_id: half for
    the target model, half to set how many documents are drawn, which is as many as weigh no
    less than the share ``keep_share`` of held-out target documents. Corpus counts cover all
    documents. Null and empty texts weigh 1 (log 0). Without target labels all are kept.
    """
    spread = F.xxhash64("doc_id", F.lit(seed))
    clean = (labels.where("quality = 1 AND toxic = 0 AND doc_id IS NOT NULL").select("doc_id").distinct()
             .orderBy(spread, "doc_id").limit(most_labels).withColumn("fit", F.pmod(F.shiftright(spread, 7), F.lit(2)) == 0))
    clean = staged(clean, "target-labels")
    weighted = staged(log_weights(docs, log_ratios(docs, clean.where("fit"))), "weights")
    held_out = weighted.join(F.broadcast(clean.where("NOT fit")), "doc_id")
    bound = held_out.agg(F.percentile("log_weight", F.lit(1 - keep_share))).first()[0]
    if bound is None:
        return weighted.withColumn("kept", F.lit(True))
    k = weighted.where(F.col("log_weight") >= bound).count()
    return gumbel_top_k(weighted, k, sharpness, seed)


def quality_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, but for those that ``select_quality`` doesn't draw."""
    return without(docs, staged(select_quality(docs, labels), "selection").where("NOT kept"))


def quality_selection(spark: SparkSession, tables: str) -> DataFrame:
    """The documents drawn as clean text from all documents, with their log importance weights."""
    return (select_quality(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
            .where("kept").select("doc_id", "log_weight"))
