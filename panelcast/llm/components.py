"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import staged


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point neighbours of every node at the smallest node among them and itself.

    With ``larger_only`` each node re-points the neighbours above it (a large star);
    otherwise those below it, and itself (a small star).
    """
    down = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    if larger_only:
        around = down.unionByName(down.select(F.col("near").alias("node"), F.col("node").alias("near")))
    else:
        around = down
    least = (around.groupBy("node").agg(F.min("near").alias("low"))
             .select("node", F.least("node", "low").alias("root")))
    # Compressed files of links look small enough to broadcast long after they no longer are.
    moved = around.join(least.hint("merge"), "node")
    if larger_only:
        moved = moved.where("near > node").select(F.col("near").alias("a"), F.col("root").alias("b"))
    else:
        moved = (moved.select(F.col("near").alias("a"), F.col("root").alias("b"))
                 .unionByName(least.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    return moved.where("a <> b").distinct()


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The component of every linked node: columns ``node`` and ``component``.

    ``component`` is the smallest node reachable by links. Nodes without a link to another
    node are absent; null ends are ignored. Every round is one aggregation and one join, and
    the number of rounds grows with the logarithm of the longest chain. No component is
    gathered in one place: a node of many links is a join key that adaptive execution splits.
    """
    edges = staged(links.select(F.col(left).alias("a"), F.col(right).alias("b"))
                   .where("a <> b").distinct(), "links")
    seen = None
    while True:
        edges = staged(_stars(_stars(edges, True), False), "stars")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
