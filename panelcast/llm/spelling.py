"""Grouping spelling variants: words one edit apart, led by the far more frequent one.

One inserted, deleted or replaced letter changes a word's letter counts by a squared distance of
at most two. A matrix product of the counts gives that distance for a whole block of words at
once, and only pairs within two are compared letter by letter. Words are put in blocks by how many
letters of a few groups they have, so a word meets its own block and those one edit away.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_table, staged

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Distinct words that a task counts before it hands them on.
WORDS_AT_ONCE = 500_000
#: Letters of similar frequency in European languages; all others make up one more group.
LETTER_GROUPS = ("esdcf", "tirum", "anhlg")
#: What one edit adds to the letters of each group, up to the direction of the edit.
STEPS = [(0, 0, 0, 0), *[tuple(int(i == k) for i in range(4)) for k in range(4)],
         *[tuple((i == k) - (i == j) for i in range(4)) for k, j in combinations(range(4), 2)]]
#: Words of one block that are compared at once; fewer if they are long.
TILE = 2048
#: Columns of the letter counts; letters may share one, which only lets more pairs through.
LETTERS = 32


def word_counts(docs: DataFrame, least_letters: int, misprint_every: int | None = None) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts, for words of ``least_letters`` or more.

    Words are the longest runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased. With
    ``misprint_every``, about one in that many words of a document loses a letter wherever it
    stands there; a checksum of doc_id and word decides which, so results repeat. Null has no words.
    """
    runs = re.compile(f"[a-zÀ-ÿ]{{{least_letters},}}")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[str] = Counter()
        for frame in frames:
            for doc_id, text in zip(frame.doc_id, frame.text):
                found = Counter(runs.findall((text or "").encode().translate(LOWER).decode()))
                if misprint_every:
                    lead = zlib.crc32(f"{doc_id}:".encode())
                    for word in [x for x in found if zlib.crc32(x.encode(), lead) % misprint_every == 0]:
                        n, place = found.pop(word), zlib.crc32(word.encode(), lead) % len(word)
                        if len(word) > least_letters:
                            total[word[:place] + word[place + 1:]] += n
                total.update(found)
                if len(total) > WORDS_AT_ONCE:
                    yield pd.DataFrame({"word": list(total), "n": list(total.values())})
                    total.clear()
        yield pd.DataFrame({"word": pd.Series(list(total), dtype=object), "n": pd.Series(list(total.values()), dtype="int64")})

    return (docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _codes(words: list[str]) -> np.ndarray:
    """A row of code points for each word; all have the same length."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    places = np.arange(len(codes))[:, None] * LETTERS + codes % LETTERS
    return np.bincount(places.ravel(), minlength=len(codes) * LETTERS).reshape(-1, LETTERS).astype(np.float32)


def one_edit_apart(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``left`` and ``right`` that are exactly one edit apart.

    Both hold code points; those of ``right`` have the same length or one more.
    """
    counts = _letter_counts(left), _letter_counts(right)
    squares = [(x * x).sum(1) for x in counts]
    a, b = np.nonzero(squares[0][:, None] + squares[1] - 2 * counts[0] @ counts[1].T <= 2)
    length = left.shape[1]
    near = np.zeros(len(a), bool)
    step = max(1, 2_000_000 // length)
    for i in range(0, len(a), step):
        x, y = left[a[i:i + step]], right[b[i:i + step]]
        if right.shape[1] == length:
            near[i:i + step] = (x != y).sum(1) == 1
        else:
            ahead = np.logical_and.accumulate(x == y[:, :-1], 1).sum(1)
            behind = np.logical_and.accumulate((x == y[:, 1:])[:, ::-1], 1).sum(1)
            near[i:i + step] = ahead + behind >= length
    return a[near], b[near]


def _nearest(asking: pd.DataFrame, others: pd.DataFrame, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """For rows ``a`` of ``asking``: how many ``others`` they meet in ``b``, and the most frequent of them."""
    order = np.array(sorted(range(len(others)), key=lambda i: (-others.n.iat[i], others.word.iat[i])), np.int64)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    best = np.full(len(asking), len(order))
    np.minimum.at(best, a, rank[b])
    met = np.unique(a)
    form = others.iloc[order[best[met]]]
    return pd.DataFrame({"word": asking.word.to_numpy()[met], "n_near": np.bincount(a, minlength=len(asking))[met],
                         "form_n": form.n.to_numpy(), "form": form.word.to_numpy()})


def _compare(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
    """Near words of one tile; a step of 0 compares a block with itself, so one side suffices."""
    left, right = block[block.asks], block[~block.asks]
    a, b = one_edit_apart(_codes(left.word.tolist()), _codes(right.word.tolist())) if len(left) and len(right) else ([], [])
    if not len(a):
        return pd.DataFrame(columns=["word", "n_near", "form_n", "form"], dtype=object)
    found = _nearest(left, right, a, b)
    return found if key[1] == 0 else pd.concat([found, _nearest(right, left, b, a)])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, n_near (how many others are one edit away), and ``form`` and form_n, the most frequent of those.

    ``words`` has distinct words and their ``n``. Ties go to the first in code-point order. A large
    block is cut into tiles, and every tile of one block meets every tile of the next, so no task
    gets more than two of them. Words without a near one are absent.
    """
    groups = [F.length("word") - F.length(F.translate("word", letters, "")) for letters in LETTER_GROUPS]
    block = F.array(*groups, F.length("word") - sum(groups[1:], groups[0]))
    keyed = words.select("word", "n", block.alias("block"))
    sizes = keyed.groupBy("block").agg(
        F.ceil(F.sum(1 + F.length("word") / 64) / TILE).cast("int").alias("tiles"))

    def moved(step: tuple[int, ...], sign: int) -> Column:
        return F.array(*[F.col("block")[i] + sign * x for i, x in enumerate(step)])

    meetings = [F.struct(F.lit(i).alias("step"), F.lit(sign > 0).alias("asks"), moved(step, sign).alias("other"),
                         (F.col("block") if sign > 0 else moved(step, sign)).alias("first"))
                for i, step in enumerate(STEPS) for sign in (1, -1)]
    other = sizes.withColumnsRenamed({"block": "other", "tiles": "other_tiles"})
    placed = (keyed.join(sizes, "block")
              .withColumn("tile", F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int"))
              .select("word", "n", "tile", F.inline(F.array(*meetings))).join(other, "other")
              .select("word", "n", "step", "asks", "first", "tile",
                      F.explode(F.sequence(F.lit(0), F.col("other_tiles") - 1)).alias("other_tile")))
    return (placed.select("word", "n", "asks", F.array_join("first", ",").alias("first"), "step",
                          F.when(F.col("asks"), F.col("tile")).otherwise(F.col("other_tile")).alias("left_tile"),
                          F.when(F.col("asks"), F.col("other_tile")).otherwise(F.col("tile")).alias("right_tile"))
            .groupBy("first", "step", "left_tile", "right_tile")
            .applyInPandas(_compare, "word string, n_near long, form_n long, form string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("word"))).alias("best"))
            .select("word", "n_near", F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n")))


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """``word``, ``form``, ``root``, n, n_near and form_n of all ``words``.

    A word's ``form`` is its most frequent near word if that occurs at least ``times`` as often,
    else null. ``root`` follows the forms to the last; it is the word itself without one.
    """
    words = staged(words.select("word", "n"), "words")
    near = words.join(near_words(words), "word", "left")
    leads = F.col("form_n") >= times * F.col("n")
    found = staged(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                               F.when(leads, F.col("form")).alias("form"), F.when(leads, F.col("form_n")).alias("form_n")),
                   "variants")
    # Every step multiplies n, which bounds the steps to a root; each round doubles those taken.
    least, most = found.agg(F.min("n"), F.max("n")).first()
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    taken = 1
    while most and least * times ** (taken + 1) <= most:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = staged(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        taken *= 2
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Variants among the words of all documents with 6 letters and 5 occurrences or more.

    One word in 199 of each document is misprinted first, which gives rare misspellings to find.
    """
    words = word_counts(read_table(spark, tables, "documents"), least_letters=6, misprint_every=199)
    return spelling_variants(words.where("n >= 5"))
