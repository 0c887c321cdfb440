"""Finding credentials in text through an inverted index of three-letter sequences.

Most rules can match only where certain trigrams occur. These are derived from the rule's regular
expression and looked up in the index, and only the documents in the intersection are searched
with it. A rule without a mandatory trigram is run over every document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_table
from panelcast.llm.trigrams import trigram_query


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    ``any_case`` lets A-Z match a-z too. Matches whose ``group`` is shorter than ``least``
    characters are dropped after matching.
    """

    kind: str
    pattern: str
    any_case: bool = False
    group: int = 0
    least: int = 0

    def trigram_query(self) -> list[list[str]]:
        """Alternatives, each a list of lower-case trigrams that must all be present; none if any text may match."""
        return trigram_query(self.pattern)

    def regex(self) -> str:
        return f"(?i){self.pattern}" if self.any_case else self.pattern


#: Passwords and keys in assignments, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         any_case=True, group=2, least=12),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Tokens with a fixed lead and private key headers.
TOKEN_RULES = (
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def trigram_postings(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The index: a row of ``trigram`` and doc_id for every trigram the rules ask for."""
    asked = sorted({t for rule in rules for query in rule.trigram_query() for t in query})
    lowered = docs.select("doc_id", F.lower("text").alias("text"))
    present = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in asked]))
    return lowered.select("doc_id", F.explode(present).alias("trigram"))


def candidates(postings: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """doc_id and ``kinds``, the indexed rules whose trigram query a document satisfies."""
    queries = [(rule.kind, i, trigram, len(query)) for rule in rules
               for i, query in enumerate(rule.trigram_query()) for trigram in query]
    asked = postings.sparkSession.createDataFrame(queries, "kind string, branch int, trigram string, needed int")
    return (postings.join(F.broadcast(asked), "trigram").groupBy("doc_id", "kind", "branch", "needed")
            .agg(F.count_distinct("trigram").alias("present")).where("present = needed")
            .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def _spans(rule: Rule, order: int) -> Column:
    """Places of a rule's leftmost non-overlapping matches in ``text``.

    The pieces between matches and the matches themselves give the places by their lengths.
    """
    pattern = F.lit(rule.regex())
    found = F.regexp_extract_all("text", pattern, F.lit(0))
    sized = F.regexp_extract_all("text", pattern, F.lit(rule.group)) if rule.group else found
    steps = F.zip_with(F.zip_with(F.split("text", pattern), found, lambda gap, hit: F.struct(
        F.length(gap).alias("gap"), F.length(hit).alias("hit"))), sized, lambda x, part: F.struct(
            x["gap"].alias("gap"), x["hit"].alias("hit"), F.length(part).alias("size")))
    span = "struct<start: int, order: int, end: int, kind: string>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def add(done: Column, step: Column) -> Column:
        begin = done["at"] + step["gap"]
        end = begin + F.coalesce(step["hit"], F.lit(0))
        here = F.struct(begin.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(step["size"] >= rule.least, F.array_append(done["spans"], here))
                        .otherwise(done["spans"]).alias("spans"))

    return F.aggregate(steps, start, add, lambda done: done["spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + TOKEN_RULES) -> DataFrame:
    """doc_id and ``spans`` of all secrets in every document, sorted by start, then rule.

    Spans are structs of start, order (of the rule), end and kind; places count code points
    from 0 and ``end`` is exclusive. Null text has no secrets. Rows without doc_id are searched
    for every rule, as the index can't name them.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    indexed = tuple(rule for rule in rules if rule.trigram_query())
    named = texts.where("doc_id IS NOT NULL")
    hits = candidates(trigram_postings(named, indexed), indexed)
    found = texts.join(hits, "doc_id", "left")
    none = F.array().cast("array<struct<start: int, order: int, end: int, kind: string>>")
    spans = []
    for order, rule in enumerate(rules):
        possible = (F.coalesce(F.array_contains("kinds", rule.kind), F.col("doc_id").isNull()) if rule in indexed
                    else F.rlike("text", F.lit(rule.regex())))
        spans.append(F.when(possible, _spans(rule, order)).otherwise(none))
    return found.select("doc_id", F.array_sort(F.concat(*spans)).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of the secrets in all documents."""
    base = F.filter("spans", lambda s: s["order"] < len(BASE_RULES))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(read_table(spark, tables, "documents")).select(
        "doc_id", *[count(rule.kind) for rule in BASE_RULES], F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"))
