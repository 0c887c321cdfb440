"""Mixing sources to target weights by dependent rounding of copy numbers.

Every document of a source is due the same, mostly fractional, number of copies. Rounding each
alone would let a source's total drift; here documents meet in pairs and one passes words to the
other at random until one of them has all or none of its extra copy. Each block of documents
leaves one undecided, and these meet again, block by block, until one is left per source. Long
documents meet first, so that the last one tends to be short. What its rounding adds or leaves out
is made up by as many shorter documents as it takes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.common import broadcast_if_small, read_table, staged, words

UNDECIDED = "struct<size: bigint, doc_id: bigint, mass: double>"
DECIDED = "array<struct<doc_id: bigint, size: bigint, extra: int>>"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_copies: int = 3) -> DataFrame:
    """source, source_size and ``target``, the words the mix should take from each source.

    ``sizes`` has a row per document with ``source`` and ``size``. Sources in code point order,
    null last, take ``weights`` in turn and share the size of the whole corpus. No target
    exceeds ``most_copies`` times its source; what a full source can't take goes to the others
    by weight. A source fills up if its limit for each unit of weight is below the common level.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
               .withColumn("limit", F.col("source_size") * most_copies))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (sources.withColumn("level", (F.sum("source_size").over(everything) - filled) / open_weight)
            .withColumn("target", F.least(F.col("limit").cast("double"),
                                          F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def _draw(*keys: Column, seed: int) -> Column:
    """A number from 0 to 1 that depends on the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(*keys, F.lit(seed)), 11) / F.lit(float(1 << 53))


def _meet(state: Column, other: Column, seed: int) -> Column:
    """Let the undecided document of ``state`` meet ``other``; one of them is decided.

    Masses are the words due beyond whole copies. The draw keeps each document's expected mass,
    and the sum of both stays as it is.
    """
    one = state["open"]
    total = one["mass"] + other["mass"]
    up = F.least(one["size"] - one["mass"], other["mass"])
    down = F.least(one["mass"], other["size"] - other["mass"])
    to_one = _draw(one["doc_id"], other["doc_id"], seed=seed) * (up + down) < down

    def passed(gains: Column, gives: Column) -> Column:
        full = total >= gains["size"]
        left = F.when(full, gives).otherwise(gains)
        done = F.when(full, gains).otherwise(gives)
        return F.struct(
            F.struct(left["size"].alias("size"), left["doc_id"].alias("doc_id"),
                     F.when(full, total - gains["size"]).otherwise(total).alias("mass")).alias("open"),
            F.array_append(state["done"], F.struct(
                done["doc_id"].alias("doc_id"), done["size"].alias("size"),
                full.cast("int").alias("extra"))).alias("done"))

    first = F.struct(other.alias("open"), state["done"].alias("done"))
    return F.when(one.isNull(), first).when(to_one, passed(one, other)).otherwise(passed(other, one))


def rounded(due: DataFrame, block: int = 256, seed: int = 0) -> DataFrame:
    """Round the extra copy of every document so that each source keeps its total of words.

    ``due`` has doc_id, source, size (words, at least 1) and ``mass`` (words due, from 0 to
    size). Returns source, doc_id, size and ``extra``, 0 or 1. The last undecided document of a
    source goes to the side that the others can make up for, or else the nearer one, and ``settled``
    evens out the difference. Blocks hold about
    ``block`` documents, however large the source.
    """
    largest = due.groupBy("source").count().agg(F.max("count")).first()[0] or 1
    rounds = max(1, math.ceil(math.log(largest, block)))
    spread = F.xxhash64("doc_id", F.lit(seed))
    level = due.select("source", F.struct("size", "doc_id", "mass").cast(UNDECIDED).alias("open"), spread.alias("place"))
    results = []
    for left in range(rounds - 1, -1, -1):
        start = F.struct(F.lit(None).cast(UNDECIDED).alias("open"), F.array().cast(DECIDED).alias("done"))
        met = staged(
            level.groupBy("source", F.pmod("place", F.lit(block ** left)).alias("place"))
            .agg(F.sort_array(F.collect_list("open"), asc=False).alias("each"))
            .select("source", "place", F.aggregate("each", start, lambda s, x: _meet(s, x, seed)).alias("met")),
            "rounding")
        results.append(met.select("source", F.inline("met.done")))
        level = met.select("source", "met.open", "place")
    decided = results[0]
    for result in results[1:]:
        decided = decided.unionByName(result)
    others = decided.groupBy(F.col("source").alias("from")).agg(*[
        F.sum(F.when(F.col("extra") == extra, F.col("size")).otherwise(0)).alias(name) for extra, name in ((0, "free"), (1, "used"))])
    over = F.col("open.size") - F.col("open.mass")
    miss = lambda words, others: F.struct(F.greatest(words - F.coalesce(others, F.lit(0)), F.lit(0.0)), words)
    last = staged(level.join(others, F.col("source").eqNullSafe(F.col("from")), "left").select(
        "source", "open", (miss(over, F.col("used")) <= miss(F.col("open.mass"), F.col("free"))).cast("int").alias("extra")), "last")
    return settled(decided.unionByName(last.select("source", "open.doc_id", "open.size", "extra")),
                   last.select("source", (F.col("open.mass") - F.col("extra") * F.col("open.size")).alias("due")), seed)


def _picked(left: Column, groups: Column) -> Column:
    """What to change to use up ``left`` words: ``left`` after that, and ``changes``.

    Whole groups are taken from the largest down while they fit, then the shortest documents of
    the other groups. A change without doc_id stands for the whole group.
    """
    change = "array<struct<cell: bigint, only: bigint>>"
    start = F.struct(left.alias("left"), F.array().cast(change).alias("changes"),
                     F.array().cast("array<struct<size: bigint, doc_id: bigint, cell: bigint>>").alias("others"))

    def take(done: Column, size: Column, cell: Column, only: Column, others: Column) -> Column:
        return F.struct((done["left"] - size).alias("left"), F.array_append(done["changes"], F.struct(
            cell.alias("cell"), only.cast("long").alias("only"))).alias("changes"), others.alias("others"))

    by_group = F.aggregate(F.sort_array(groups, asc=False), start, lambda done, x: F.when(
        x["size"] <= done["left"], take(done, x["size"], x["cell"], F.lit(None), done["others"])).otherwise(F.struct(
            done["left"].alias("left"), done["changes"].alias("changes"), F.array_append(done["others"], F.struct(
                x["least"]["size"].alias("size"), x["least"]["doc_id"].alias("doc_id"), x["cell"].alias("cell"))).alias("others"))))
    return F.aggregate(F.array(by_group), start, lambda _, first: F.aggregate(
        F.sort_array(first["others"], asc=False), first, lambda done, x: F.when(
            x["size"] <= done["left"], take(done, x["size"], x["cell"], x["doc_id"], done["others"])).otherwise(done)))


def settled(decided: DataFrame, due: DataFrame, seed: int, choices: int = 8) -> DataFrame:
    """Give or take back the extra copy of some documents, so that each source gets its total.

    ``due`` has the words that each ``source`` lacks, negative if it has too many. This goes on
    until no document that could change is as short as what is left. Documents are grouped by
    size and at random, each group half as likely as the one before, so that few groups hold all
    documents and their sums add up to any total. Rows that repeat a doc_id change together.
    """
    lacking = due.select(F.col("source").alias("short"), F.abs("due").alias("left"), (F.col("due") < 0).cast("int").alias("from"))
    while True:
        seed += 1
        rarity = F.floor(-F.log2(1 - _draw(F.col("doc_id"), seed=seed)))
        cell = (F.floor(F.log2("size")) * 64 + rarity) * choices + F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(choices))
        could = F.col("doc_id").isNotNull() & (F.col("extra") == F.col("from")) & (F.col("size") <= F.col("left"))
        marked = staged(decided.join(broadcast_if_small(lacking, 100_000), F.col("source").eqNullSafe(F.col("short")), "left")
                        .select("source", "doc_id", "size", "extra", "left", "from", F.when(could, cell).alias("cell")), "marked")
        groups = (marked.where("cell IS NOT NULL").groupBy("source", "left", "from", "cell")
                  .agg(F.sum("size").alias("size"), F.min(F.struct("size", "doc_id")).alias("least"))
                  .groupBy("source", "left", "from").agg(F.collect_list(F.struct("size", "cell", "least")).alias("groups")))
        picked = staged(groups.select(F.col("source").alias("short"), "from", _picked(F.col("left"), F.col("groups")).alias("picked")), "picked")
        if picked.isEmpty():
            return marked.select("source", "doc_id", "size", "extra")
        changes = picked.select("short", F.inline("picked.changes").alias("in_cell", "only"))
        same = F.col("source").eqNullSafe(F.col("short")) & (F.col("cell") == F.col("in_cell"))
        changed = F.col("in_cell").isNotNull() & (F.col("only").isNull() | (F.col("only") == F.col("doc_id")))
        decided = (marked.join(broadcast_if_small(changes, 1_000_000), same, "left")
                   .select("source", "doc_id", "size", F.when(changed, 1 - F.col("extra")).otherwise(F.col("extra")).alias("extra")))
        lacking = picked.select("short", "picked.left", "from")


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_copies: int = 3, seed: int = 0) -> DataFrame:
    """doc_id, source, size, source_size, target, ``copies`` and ``taken`` of every document.

    ``size`` counts the words of ``text`` (null: 0), ``taken`` is size times copies. Documents
    without words get no copies. The same rows and ``seed`` give the same mix. Rows that repeat
    a doc_id count as documents of their own.
    """
    sizes = staged(docs.select(F.col("doc_id").cast("long"), "source", F.size(words(F.col("text"))).cast("long").alias("size")), "sizes")
    targets = staged(source_targets(sizes, weights, most_copies), "targets")
    rates = targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    same = sizes["source"].eqNullSafe(rates["source"])
    due = (sizes.join(F.broadcast(rates) if targets.count() <= 100_000 else rates, same)
           .drop(rates["source"]).where("size > 0")
           .withColumn("mass", (F.col("rate") - F.floor("rate")) * F.col("size")))
    extra = rounded(due, seed=seed).unionByName(
        sizes.where("size = 0").select("source", "doc_id", "size", F.lit(0).alias("extra")))
    return (extra.join(rates.withColumnRenamed("source", "from"), F.col("source").eqNullSafe(F.col("from")))
            .withColumn("copies", F.when(F.col("size") > 0, F.floor("rate") + F.col("extra")).otherwise(0))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_copies: int = 3, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    copies = (mix(docs, weights, most_copies, seed).where("copies > 0")
              .groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("mixed_copies")))
    return (docs.join(copies, docs["doc_id"].eqNullSafe(copies["mixed_id"]))
            .withColumn("mixed_copy", F.explode(F.sequence(F.lit(1), F.col("mixed_copies").cast("int"))))
            .select(*[docs[name] for name in docs.columns]))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2, 1 in turn."""
    return mix(read_table(spark, tables, "documents"))
