"""Removal of long passages that an earlier document already holds.

Windows of words are compared by length, shortest first. A window repeated at one length alone
is extended to twice that length, so most of the corpus leaves after the first, sparse
comparison; the last extension stops at the window length asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import broadcast_if_small, merged_runs, read_table, staged, without

SEEDS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
FINISH = np.uint64(0xD6E8FEB86659FD93)
ROWS_PER_FRAME = 200_000


def levels(min_words: int, shortest: int = 20) -> list[int]:
    """Window lengths from the first comparison to ``min_words``, each at most twice the last."""
    lengths = [min_words]
    while lengths[0] >= 2 * shortest:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _pair(left: np.ndarray, right: np.ndarray, seed: np.uint64) -> np.ndarray:
    """Hash of two adjoining windows from their own hashes; the order counts."""
    mixed = left * seed + right
    mixed ^= mixed >> np.uint64(32)
    mixed *= FINISH
    return mixed ^ (mixed >> np.uint64(29))


def window_hashes(words: list[bytes], length: int, seed: np.uint64) -> np.ndarray:
    """A 64-bit hash of every window of ``length`` consecutive words, by doubling."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    power = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    whole, covered, size = None, 0, 1
    while True:
        if length & size:
            whole = power if whole is None else _pair(whole[:len(words) - covered - size + 1],
                                                      power[covered:], seed)
            covered += size
        if covered == length:
            return whole
        power = _pair(power[:-size], power[size:], seed)
        size *= 2


def level_hashes(words: list[bytes], lengths: list[int], seed: np.uint64) -> np.ndarray:
    """Hashes of the windows of ``lengths[-1]`` words, extended from each length to the next."""
    hashes = window_hashes(words, lengths[0], seed)
    for length, longer in zip(lengths, lengths[1:]):
        count = max(0, len(words) - longer + 1)
        hashes = _pair(hashes[:count], hashes[longer - length:][:count], seed)
    return hashes


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` over every run of ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return best(values[:-rest], values[rest:]) if rest else values


def anchors(hashes: np.ndarray, reach: int) -> np.ndarray:
    """Positions whose hash is the least of some ``reach`` neighbouring windows.

    The choice depends on the words alone, so two copies of a passage that is ``reach`` - 1
    words longer than a window share at least one anchor.
    """
    if len(hashes) < reach:
        return np.empty(0, np.int64)
    lowest = _sliding(np.minimum, hashes, reach)
    edge = np.zeros(reach - 1, np.uint64)
    return np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, lowest, edge]), reach) == hashes)


def _frames(rows: Iterator[dict[str, np.ndarray]]) -> Iterator[pd.DataFrame]:
    """Join small column groups into frames of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(next(iter(row.values())))
        if size >= ROWS_PER_FRAME:
            yield pd.DataFrame({k: np.concatenate([x[k] for x in held]) for k in row})
            held, size = [], 0
    if held:
        yield pd.DataFrame({k: np.concatenate([x[k] for x in held]) for k in held[0]})


def _split(text: str | None) -> list[bytes]:
    return text.encode().split() if text else []


def _anchor_rows(length: int, reach: int):
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def each():
            for frame in frames:
                for doc_id, text in zip(frame.doc_id, frame.text):
                    hashes = window_hashes(_split(text), length, SEEDS[0])
                    found = np.unique(hashes[anchors(hashes, reach)]).view(np.int64)
                    yield {"doc_id": np.full(len(found), doc_id), "name": found}
        return _frames(each())
    return rows


def _holding(hashes: np.ndarray, names: np.ndarray, count: int) -> np.ndarray:
    """Whether any of ``count`` consecutive windows is among ``names``, for each first window."""
    found = np.isin(hashes, np.asarray(names, np.int64).view(np.uint64))
    sums = np.concatenate([[0], np.cumsum(found)])
    return sums[count:] > sums[:-count]


def _longer_windows(lengths: list[int], longer: int):
    """Rows of every window of ``longer`` words that holds a repeated one of ``lengths[-1]``."""
    length = lengths[-1]

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def each():
            for frame in frames:
                for doc_id, text, names, later in zip(frame.doc_id, frame.text, frame.names, frame.later):
                    words = _split(text)
                    if len(words) < longer:
                        continue
                    short, second = (level_hashes(words, lengths, seed) for seed in SEEDS)
                    repeated, again = (_holding(short, x, longer - length + 1) for x in (names, later))
                    starts = np.flatnonzero(repeated)
                    yield {"doc_id": np.full(len(starts), doc_id), "start": starts.astype(np.int32),
                           "later": again[starts]} | {
                        name: _pair(x[starts], x[starts + longer - length], seed).view(np.int64)
                        for name, x, seed in (("name", short, SEEDS[0]), ("name2", second, SEEDS[1]))}
        return _frames(each())
    return rows


def _shared(names: DataFrame, keys: list[str]) -> DataFrame:
    """Windows that at least two documents hold, with the smallest doc_id.

    Staged, so that a join with it has a shuffle of its own, whose hot windows can be split.
    """
    return staged(names.groupBy(*keys).agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
                  .where("first_id < last_id").drop("last_id"), "shared")


def repeated_windows(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Words covered by windows of ``min_words`` words that a smaller doc_id also holds.

    ``docs`` has an integer ``doc_id`` and ``text``; the result has ``doc_id`` and ``spans``,
    merged runs of word positions (first, from 0, and past), for documents that have any.
    Windows are named by 128-bit hashes.
    """
    lengths = levels(min_words)
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    first = lengths[0]
    reach = (lengths[1] if len(lengths) > 1 else first) - first + 1
    names = staged(texts.mapInPandas(_anchor_rows(first, reach), "doc_id long, name long"), "anchors")
    keys = ["name"]
    for level, longer in enumerate(lengths[1:] or [first], 1):
        wanted = staged(names.join(_shared(names, keys), keys).groupBy("doc_id").agg(
            F.collect_set("name").alias("names"),
            F.collect_set(F.when(F.col("doc_id") > F.col("first_id"), F.col("name"))).alias("later")), "repeated")
        held = texts.join(broadcast_if_small(wanted.select("doc_id"), 1_000_000), "doc_id", "left_semi")
        names = staged(held.join(wanted, "doc_id").mapInPandas(
            _longer_windows(lengths[:level], longer), "doc_id long, start int, later boolean, name long, name2 long"),
            "windows")
        keys = ["name", "name2"]
    return (names.where("later").join(_shared(names, keys), keys).where("doc_id > first_id")
            .groupBy("doc_id").agg(F.array_sort(F.collect_set("start")).alias("starts"))
            .select("doc_id", merged_runs("starts", min_words).alias("spans")))


def exact_copies(docs: DataFrame) -> DataFrame:
    """doc_ids of the texts that a smaller doc_id has word for word and space for space."""
    names = staged(docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("name"), F.xxhash64(F.lit("again"), "text").alias("name2")), "text-names")
    return (names.join(_shared(names, ["name", "name2"]), ["name", "name2"])
            .where("doc_id > first_id").select("doc_id").distinct())


def remove_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Documents without the words that a repeated window of ``min_words`` words covers.

    A window counts as repeated when its words also start, in the same order, in a document
    with a smaller doc_id; windows are judged on the input. Returns doc_id, n_words, n_removed
    and ``kept_text`` (the words left, joined by one space). Copies of a whole text are found
    first, as all their windows repeat. Null text has no words; a row without doc_id keeps all
    its words; rows that repeat a doc_id and text repeat its result.
    """
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sizes, removed, kept = [], [], []
            for text, spans, copy in zip(frame.text, frame.spans, frame.copy_of_text):
                words = _split(text)
                left, at = [], 0
                if copy and len(words) >= min_words:
                    at = len(words)
                elif spans is not None:
                    for span in spans:
                        left += words[at:span["first"]]
                        at = span["past"]
                left += words[at:]
                sizes.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left).decode())
            yield pd.DataFrame({"doc_id": frame.doc_id.astype("Int64"), "n_words": sizes,
                                "n_removed": removed, "kept_text": kept})

    docs = docs.select("doc_id", "text")
    copies = staged(exact_copies(docs), "copies")
    spans = staged(repeated_windows(without(docs, copies), min_words), "spans")
    covered = (spans.withColumn("copy_of_text", F.lit(False))
               .unionByName(copies.withColumn("copy_of_text", F.lit(True)), allowMissingColumns=True))
    return (docs.join(broadcast_if_small(covered, 500_000), "doc_id", "left")
            .mapInPandas(cut, "doc_id long, n_words long, n_removed long, kept_text string"))


def substring_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with passages of 50 words or more kept only where they come first."""
    return remove_repeats(read_table(spark, tables, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
