"""Near-duplicate documents by SimHash fingerprints, found with ring-wise pigeonhole filtering.

A fingerprint is cut into one segment more than the bits that may differ. If two fingerprints
are that close, then going round the ring of segments from some start, every chain of
consecutive segments keeps within its share of the differences: the first segment is equal,
the first two differ in at most one bit, and so on. The first two segments together make the
join key, so candidates meet on a key twice as long as plain segment matching would allow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_table, staged, without
from panelcast.llm.components import components

BITS = 64
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64 bits, each set if most shingle hashes have it set; 0 for a text without words."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and ``fingerprint`` (a signed 64-bit integer) of every row of ``docs``.

    Shingles are runs of ``shingle_words`` words, A-Z lower-cased; shorter texts count as one.
    """
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [fingerprint(text, shingle_words) for text in frame.text]
            yield pd.DataFrame({"doc_id": frame.doc_id.astype("Int64"), "fingerprint": pd.Series(found, dtype="int64")})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(rows, "doc_id long, fingerprint long")


def _turned(value: Column, bits: int) -> Column:
    """``value`` rotated left, so that the segment ``bits`` from the top comes first."""
    return value if bits == 0 else F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, BITS - bits))


def close_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs of different fingerprints that differ in 1 to ``max_bits`` bits.

    ``prints`` has one row per ``fingerprint`` and its ``doc_id``; the result has the doc_ids as
    ``left_id`` and ``right_id``, and a pair may come more than once.
    """
    segments = max_bits + 1
    cuts = [round(BITS * i / segments) for i in range(2 * segments + 1)]
    keyed, probes = [], []
    for i in range(segments):
        first, both = cuts[i + 1] - cuts[i], cuts[i + 2] - cuts[i]
        turned = _turned(F.col("fingerprint"), cuts[i])
        key = F.shiftrightunsigned(turned, BITS - both) if both < BITS else turned
        keyed.append(F.struct(F.lit(i).alias("segment"), key.alias("key"), turned.alias("ring")))
        flips = [0] + [1 << bit for bit in range(both - first)]
        probes.extend(F.struct(F.lit(i).alias("segment"), key.bitwiseXOR(F.lit(flip).cast("long")).alias("key"),
                               turned.alias("ring")) for flip in flips)
    index = prints.select(F.col("doc_id").alias("left_id"), F.inline(F.array(*keyed))).withColumnRenamed("ring", "left_ring")
    query = prints.select(F.col("doc_id").alias("right_id"), F.inline(F.array(*probes))).withColumnRenamed("ring", "right_ring")
    differ = F.col("left_ring").bitwiseXOR(F.col("right_ring"))
    within = F.bit_count(differ) <= max_bits
    for i in range(segments):
        for chain in range(3, segments):
            bits = cuts[i + chain] - cuts[i]
            within &= (F.col("segment") != i) | (F.bit_count(F.shiftrightunsigned(differ, BITS - bits)) < chain)
    # Each fingerprint becomes dozens of rows, which its file's size doesn't show: without the hint
    # a small file would be taken for a table to broadcast.
    return (index.hint("merge").join(query, ["segment", "key"])
            .where((F.col("left_ring") < F.col("right_ring")) & within)
            .select("left_id", "right_id"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """doc_id, ``fingerprint`` and ``component_id`` of every document.

    Documents link when their fingerprints differ in at most ``max_bits`` bits; component_id is
    the smallest doc_id reachable by links. Equal fingerprints are compared once, however many
    documents share them. A text without words has fingerprint 0 and links like any other. A row
    without doc_id gets the component of its fingerprint, null if no other row is in it.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    groups = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "classes")
    joined = components(close_pairs(groups.where("first_id IS NOT NULL").withColumnRenamed("first_id", "doc_id"),
                                    max_bits), "left_id", "right_id")
    classes = groups.join(joined, F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs``, all columns, but for those with a near duplicate of smaller doc_id."""
    groups = staged(near_duplicates(docs, shingle_words, max_bits), "groups")
    return without(docs, groups.where("doc_id > component_id"))


def simhash_near_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of all documents: 3-word shingles, at most 3 bits apart."""
    return near_duplicates(read_table(spark, tables, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
