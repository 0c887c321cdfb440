"""Minimal perfect hashing of 64-bit keys, and vectors indexed by it that Spark sums as a tree."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of a level for each key that reaches it.
SPARE = 2
#: Entries of a vector in one row, and rows that one task of a tree sum adds up.
CHUNK = 1 << 16
FAN_IN = 32


@dataclass
class PerfectHash:
    """Numbers distinct keys from 0 without gaps, in about six bits a key.

    Keys that share a slot of one level go on to the next. ``keys`` tells members from others.
    """

    keys: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]] = field(init=False, default_factory=list)

    def __post_init__(self) -> None:
        rest, numbered = np.unique(self.keys.astype(np.int64)), 0
        everything = rest
        while len(rest):
            words = -(-SPARE * len(rest) // 64)
            slots = self._slots(rest, len(self.levels), words)
            alone = np.bincount(slots, minlength=64 * words) == 1
            bits = np.packbits(alone, bitorder="little").view("<u8")
            ones = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((bits, numbered + np.cumsum(ones) - ones))
            numbered += int(ones.sum())
            rest = rest[~alone[slots]]
        self.keys = np.zeros(len(everything), np.int64)
        self.keys[self._numbers(everything)] = everything

    @staticmethod
    def _slots(keys: np.ndarray, level: int, words: int) -> np.ndarray:
        mixed = (keys.view(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(64 * words)).astype(np.int64)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        rest = np.arange(len(keys))
        for level, (bits, before) in enumerate(self.levels):
            slots = self._slots(keys[rest], level, len(bits))
            word, place = bits[slots >> 6], (slots & 63).astype(np.uint64)
            alone = (word >> place & np.uint64(1)).astype(bool)
            lower = np.bitwise_count(word & (np.uint64(1) << place) - np.uint64(1))
            found[rest[alone]] = (before[slots >> 6] + lower)[alone]
            rest = rest[~alone]
        return found

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for one that isn't a member."""
        found = self._numbers(np.ascontiguousarray(keys, np.int64))
        return np.where((found >= 0) & (self.keys[found] == keys), found, -1) if len(self.keys) else found


def dense_counts(counted: DataFrame, index: PerfectHash) -> np.ndarray:
    """The sum of ``n`` for every key of ``index``, by its number.

    ``counted`` has rows of ``key`` and ``n``. Every task fills a vector of its own; the vectors
    are added in groups, level by level, so that no task reads more than ``FAN_IN`` of them.
    """
    shared = counted.sparkSession.sparkContext.broadcast(index)

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(shared.value.keys), np.int64)
        for frame in frames:
            np.add.at(total, shared.value.find(frame.key.to_numpy()), frame.n.to_numpy())
        chunks = range(0, len(total), CHUNK)
        yield pd.DataFrame({"chunk": np.arange(len(chunks)), "counts": [total[i:i + CHUNK].tobytes() for i in chunks]})

    def add(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.int64) for x in frame.counts)
        return pd.DataFrame({"part": [key[1]], "chunk": [key[0]], "counts": [total.tobytes()]})

    parts = counted.rdd.getNumPartitions()
    vectors = (counted.select("key", "n").mapInPandas(fill, "chunk long, counts binary")
               .select(F.spark_partition_id().cast("long").alias("part"), "chunk", "counts"))
    while True:
        vectors = (vectors.groupBy("chunk", F.floor(F.col("part") / FAN_IN).alias("part"))
                   .applyInPandas(add, "part long, chunk long, counts binary"))
        parts = -(-parts // FAN_IN)
        if parts <= 1:
            break
    return np.frombuffer(b"".join(bytes(row.counts) for row in vectors.orderBy("chunk").collect()), np.int64)
