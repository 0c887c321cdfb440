"""Benchmark passages in training text, found with a positional inverted index.

The index holds every place of every benchmark word in the corpus. A phrase is looked up by its
two rarest words: their place lists, moved back by each word's offset in the phrase, are
intersected, and only what is left is checked against the lists of all the phrase's words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import broadcast_if_small, read_table, staged, without

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Between words: ASCII characters other than digits and lower-case letters.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rows up to which a table made from the benchmark is broadcast; larger ones are shuffled.
BROADCAST_ROWS = 500_000
#: Listed at each document's end, so the index also holds the number of words.
END = ""


def terms(text: Column) -> Column:
    """Words of digits, letters and other non-ASCII characters; A-Z lower-cased."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, GAPS), "")


def item_terms(benchmark: DataFrame) -> DataFrame:
    """Distinct benchmark texts with words: item_id, ``item`` (a key of its own) and ``terms``."""
    items = benchmark.select("item_id", terms(F.col("text")).alias("terms")).where(F.size("terms") > 0).distinct()
    return staged(items.withColumn("item", F.xxhash64("item_id", "terms")), "items")


def postings(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The index: term, doc_id and ``place`` (from 0) of every vocabulary word in ``docs``.

    ``vocabulary`` has distinct ``term``s. The term ``END`` is listed after each last word.
    """
    placed = docs.select("doc_id", F.posexplode(F.array_append(terms(F.col("text")), END)).alias("place", "term"))
    wanted = vocabulary.unionByName(vocabulary.sparkSession.createDataFrame([(END,)], "term string"))
    return staged(placed.join(broadcast_if_small(wanted, BROADCAST_ROWS), "term"), "postings")


def rarest_pairs(items: DataFrame, index: DataFrame, phrase: int) -> DataFrame:
    """For every phrase of an item, the offsets and terms of its two rarest words in the corpus.

    A phrase is ``phrase`` consecutive words, or the whole item if it is shorter. Words that the
    corpus lacks are the rarest of all.
    """
    counts = index.where(F.col("term") != END).groupBy("term").agg(F.count("*").alias("n"))
    placed = (items.select("item", F.size("terms").alias("size"), F.posexplode("terms").alias("offset", "term"))
              .join(counts, "term", "left"))
    ranked = (placed.groupBy("item", "size").agg(F.sort_array(F.collect_list(F.struct(
        "offset", F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("words")))
    starts = F.sequence(F.lit(1), F.greatest(F.col("size") - phrase + 1, F.lit(1)))
    by_count = F.transform(starts, lambda i: F.array_sort(F.transform(
        F.slice("words", i, phrase), lambda w: F.struct(w["n"], w["offset"].alias("offset"), w["term"].alias("term")))))
    return (ranked.select("item", F.explode(by_count).alias("rare"))
            .select("item", F.get("rare", 0).alias("first"), F.coalesce(F.get("rare", 1), F.get("rare", 0)).alias("second"))
            .where("first.n > 0")
            .select("item", F.col("first.term").alias("term"), F.col("first.offset").alias("offset"),
                    F.col("second.term").alias("term2"), F.col("second.offset").alias("offset2")).distinct())


def alignments(index: DataFrame, pairs: DataFrame, slack: int) -> DataFrame:
    """Where an item may lie in a document: doc_id, item, ``shift`` and ``near``.

    ``shift`` is the place of the item's first word. The second word of the pair is in its own
    place, or, where ``near`` is true, up to ``slack`` words off it.
    """
    first = (index.join(broadcast_if_small(pairs, BROADCAST_ROWS), "term")
             .select("doc_id", "item", (F.col("place") - F.col("offset")).alias("shift"), F.col("term2").alias("term"),
                     "offset2", F.explode(F.sequence(F.lit(-slack), F.lit(slack))).alias("drift"))
             .withColumn("place", F.col("shift") + F.col("offset2") + F.col("drift")))
    second = index.join(broadcast_if_small(pairs.select(F.col("term2").alias("term")).distinct(), BROADCAST_ROWS), "term")
    return (first.join(second, ["doc_id", "term", "place"])
            .groupBy("doc_id", "item", "shift").agg(F.min(F.col("drift") != 0).alias("near")))


def _covers(offsets: Column, shift: Column, size: Column) -> Column:
    """Covered stretches of a document, from the sorted item offsets whose words are in place."""
    opens = F.filter(offsets, lambda x, i: F.get(offsets, i + size - 1) == x + size - 1)
    return F.transform(opens, lambda x: F.struct((shift + x).alias("first"), (shift + x + size).alias("past")))


def phrase_matches(items: DataFrame, index: DataFrame, found: DataFrame, phrase: int) -> DataFrame:
    """Alignments that hold a whole phrase: doc_id, item and ``spans`` of covered words."""
    exact = found.where("NOT near").select("doc_id", "item", "shift")
    words = (exact.join(broadcast_if_small(items.select("item", "terms"), BROADCAST_ROWS), "item")
             .select("doc_id", "item", "shift", F.least(F.size("terms"), F.lit(phrase)).alias("size"),
                     F.posexplode("terms").alias("offset", "term"))
             .withColumn("place", F.col("shift") + F.col("offset")))
    held = index.join(broadcast_if_small(exact.select("doc_id").distinct(), BROADCAST_ROWS), "doc_id", "left_semi")
    return (words.join(held, ["doc_id", "term", "place"])
            .groupBy("doc_id", "item", "shift", "size").agg(F.array_sort(F.collect_set("offset")).alias("offsets"))
            .select("doc_id", "item", _covers(F.col("offsets"), F.col("shift"), F.col("size")).alias("spans"))
            .where(F.size("spans") > 0))


def _covered(spans: Column) -> Column:
    """How many words a sorted array of stretches covers, overlaps counted once."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("past"))
    return F.aggregate(spans, start, lambda done, s: F.struct(
        (done["n"] + F.greatest(s["past"] - F.greatest(s["first"], done["past"]), F.lit(0))).alias("n"),
        F.greatest(s["past"], done["past"]).alias("past")), lambda done: done["n"])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, phrase: int = 10, slack: int = 2) -> DataFrame:
    """What each document shares with the benchmark.

    Returns doc_id, n_words, n_hit (words in phrases of ``phrase`` benchmark words), items
    (their item_ids) and near_items: items of which only the two rarest words of some phrase
    were found, at most ``slack`` words from their places. Null texts have no words; items
    without words match nothing. Rows that repeat a doc_id and text repeat its result; rows
    without doc_id only get n_words.
    """
    items = item_terms(benchmark)
    index = postings(docs.select("doc_id", "text"), items.select(F.explode("terms").alias("term")).distinct())
    found = staged(alignments(index, staged(rarest_pairs(items, index, phrase), "pairs"), slack), "alignments")
    names = broadcast_if_small(items.select("item", "item_id"), BROADCAST_ROWS)
    matches = (phrase_matches(items, index, found, phrase).join(names, "item").groupBy("doc_id")
               .agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"), F.collect_set("item_id").alias("items")))
    near = found.join(names, "item").groupBy("doc_id").agg(F.collect_set("item_id").alias("close"))
    none = F.array().cast(f"array<{dict(items.dtypes)['item_id']}>")
    exact = F.coalesce("items", none)
    return (index.where(F.col("term") == END).select("doc_id", F.col("place").alias("n_words"))
            .join(matches, "doc_id", "left").join(near, "doc_id", "left")
            .select("doc_id", F.col("n_words").cast("long"), F.coalesce(_covered(F.col("spans")), F.lit(0)).cast("long").alias("n_hit"),
                    exact.alias("items"), F.array_except(F.coalesce("close", none), exact).alias("near_items")))


def clean_documents(docs: DataFrame, benchmark: DataFrame, phrase: int = 10) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no phrase of the benchmark."""
    return without(docs, staged(benchmark_overlap(docs, benchmark, phrase).where("n_hit > 0").select("doc_id"), "hits"))


def benchmark_decontamination(spark: SparkSession, tables: str) -> DataFrame:
    """Words of all documents that lie in ten-word phrases of the benchmark."""
    listed = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return benchmark_overlap(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))
