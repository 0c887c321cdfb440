"""Near-duplicate embeddings, found with spherical-cap filters from a product code.

Filter directions come from two small random codebooks, one for each half of a randomly turned
vector; every pair of codewords is a direction, and its score is the sum of two inner products.
That sum is what lets a vector list all directions above a bound without trying each. A vector
is stored under the direction it scores highest on and looks for others under all directions
that score nearly as high as its best, so two close vectors meet exactly once each way. Every
pair that meets is checked by its cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import broadcast_if_small, read_table, staged
from panelcast.llm.components import components

#: Codewords for each half; directions are the square of it. At most 63, as a bit mask lists them.
CODEWORDS = 32
#: Vectors on either side of one comparison; fuller filters are split into blocks of this size.
BLOCK = 2000
BLOCK_KEYS = ["label", "dims", "cell", "stored_part", "asking_part"]


@lru_cache(maxsize=8)
def _code(dims: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random turn of the space and the codebooks of its halves, the same in every task."""
    random = np.random.default_rng(dims)
    turn = np.linalg.qr(random.normal(size=(dims, dims)))[0]
    books = [random.normal(size=(size, CODEWORDS)) for size in (dims // 2, dims - dims // 2)]
    return turn, *(book / np.maximum(np.linalg.norm(book, axis=0), 1e-300) for book in books)


def _unit(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length in double precision, each divided by its norm."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _filters(slack: float):
    """Where each vector is stored (cell, spot) and where it looks: cells with a mask of spots."""
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for dims, part in frame.groupby("dims"):
                turn, first, second = _code(dims)
                turned = _unit(part.embedding) @ turn
                by_cell, by_spot = turned[:, :dims // 2] @ first, turned[:, dims // 2:] @ second
                least = by_cell.max(1) + by_spot.max(1) - slack
                near = by_cell[:, :, None] + by_spot[:, None, :] >= least[:, None, None]
                masks = near @ (1 << np.arange(CODEWORDS, dtype=np.int64))
                yield part.assign(cell=by_cell.argmax(1), spot=by_spot.argmax(1), near=[
                    [{"cell": c, "spots": m[c]} for c in np.flatnonzero(m)] for m in masks])
    return rows


def _compare(threshold: float):
    """Links between the stored and the asking vectors of one block.

    For each asking vector the number of vectors it links to, and for each linked vector the
    smallest id that links of this block reach: enough to join components, without all pairs.
    """
    def block(frame: pd.DataFrame) -> pd.DataFrame:
        stored, asking = frame[~frame.asks], frame[frame.asks]
        if stored.empty or asking.empty:
            return pd.DataFrame({"vec_id": [], "n_links": [], "root": []})
        links = _unit(asking.embedding) @ _unit(stored.embedding).T >= threshold
        links &= (asking.spots.to_numpy()[:, None] >> stored.spots.to_numpy()[None, :]) & 1 == 1
        links &= asking.vec_id.to_numpy()[:, None] != stored.vec_id.to_numpy()[None, :]
        links = links[rows := links.any(1)][:, columns := links.any(0)]
        a, b = asking.vec_id.to_numpy()[rows], stored.vec_id.to_numpy()[columns]
        counts = links @ stored.copies.to_numpy()[columns]
        low_a, low_b, none = a, b, np.iinfo(np.int64).max
        while len(a):
            next_a = np.minimum(low_a, np.where(links, low_b[None, :], none).min(1))
            next_b = np.minimum(low_b, np.where(links, next_a[:, None], none).min(0))
            if (next_a == low_a).all() and (next_b == low_b).all():
                break
            low_a, low_b = next_a, next_b
        return pd.DataFrame({"vec_id": np.concatenate([a, b]), "root": np.concatenate([low_a, low_b]),
                             "n_links": np.concatenate([counts, np.zeros(len(b), np.int64)])})
    return block


def _in_blocks(coded: DataFrame) -> DataFrame:
    """Stored and asking vectors, dealt to blocks so that each pair of parts of a cell meets once."""
    keys = ["label", "dims", "cell"]
    stored = coded.select("label", "dims", "cell", F.lit(False).alias("asks"), F.col("spot").cast("long").alias("spots"),
                          "vec_id", "copies", "embedding")
    asking = coded.select("label", "dims", F.inline("near"), F.lit(True).alias("asks"), "vec_id", "copies", "embedding")
    parts = [(side.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name)))
             for side, name in ((stored, "stored_parts"), (asking, "asking_parts"))]
    grid = broadcast_if_small(staged(parts[0].join(parts[1], keys), "blocks"), 100_000)
    dealt = []
    for side, own, other in ((stored, "stored", "asking"), (asking, "asking", "stored")):
        placed = side.join(grid, keys).withColumn(f"{own}_part", F.pmod(F.xxhash64("vec_id"), f"{own}_parts").cast("int"))
        dealt.append(placed.withColumn(f"{other}_part", F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)))
                     .select(*BLOCK_KEYS, "asks", "spots", "vec_id", "copies", "embedding"))
    return dealt[0].unionByName(dealt[1])


def near_duplicates(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id and ``kept`` of every row of ``vectors``.

    ``vectors`` has vec_id, embedding and label. Vectors link if their labels are equal and not
    null and their cosine, in double precision, is at least ``threshold``. component_id is the
    smallest vec_id reachable by links and ``kept`` marks it. Equal vectors are compared once and
    counted as often as they come. Vectors that are null, empty or zero, or hold null or
    non-finite numbers, vectors of other lengths and rows without vec_id link with nothing.
    Two vectors right at the threshold miss each other less than once in a million pairs.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", F.when(usable, F.col("label")).alias("label"))
    classes = staged(rows.where("label IS NOT NULL").groupBy("label", "embedding")
                     .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    kind = dict(classes.dtypes)
    coded = staged(classes.withColumn("dims", F.size("embedding")).mapInPandas(
        _filters(math.sqrt(2 - 2 * threshold)),
        f"label {kind['label']}, embedding {kind['embedding']}, vec_id long, copies long, dims int, cell int, "
        "spot int, near array<struct<cell: int, spots: long>>"), "filters")
    met = staged(_in_blocks(coded).groupBy(*BLOCK_KEYS).applyInPandas(
        _compare(threshold), "vec_id long, n_links long, root long"), "links")
    counts = met.groupBy("vec_id").agg(F.sum("n_links").alias("others"))
    found = (classes.join(counts, "vec_id", "left")
             .join(components(met, "vec_id", "root"), F.col("vec_id") == F.col("node"), "left")
             .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    return (rows.join(found, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def embedding_near_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all embeddings of one label at cosine 0.98."""
    return near_duplicates(read_table(spark, tables, "embeddings"))
