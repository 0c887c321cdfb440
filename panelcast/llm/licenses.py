"""Licences that texts state, in notices and in identifier tags.

One automaton finds all notice phrases and tags in a single pass over the words of a text. What
follows an ``SPDX-License-Identifier:`` tag is an expression such as ``MIT OR (GPL-2.0-only WITH
Classpath-exception-2.0 AND BSD-3-Clause)``, which a shunting-yard parser evaluates to how freely
the text may be used: a choice is as free as its freest part, a combination as its strictest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_table

#: Phrases that state a licence on their own, and their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Further names and opening words of licences.
MORE_PHRASES = {
    "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd", "cc by sa": "cc-by-sa", "cc by nc nd": "cc-by-nc-nd",
    "cc by nc sa": "cc-by-nc-sa", "cc0": "cc0", "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc", "creative commons attribution sharealike": "cc-by-sa",
    "lesser general public license": "lgpl", "affero general public license": "agpl",
    "mozilla public license": "mpl", "eclipse public license": "epl", "apache license": "apache",
    "mit license": "mit", "isc license": "isc", "bsd license": "bsd", "boost software license": "bsl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
PHRASES = BASE_PHRASES | MORE_PHRASES
#: The words of the tag that precedes an expression.
TAG = "spdx license identifier"
#: How freely text under a licence may be used, by the start of its label: 1 without conditions,
#: 0.9 with attribution, less if changes must be shared, little if changes or trade are excluded.
FREEDOM = {
    "cc0": 1.0, "unlicense": 1.0, "0bsd": 1.0, "mit": 0.9, "apache": 0.9, "bsd": 0.9, "isc": 0.9, "zlib": 0.9,
    "bsl": 0.9, "cc-by": 0.9, "mpl": 0.6, "epl": 0.6, "lgpl": 0.6, "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3,
    "cc-by-nd": 0.2, "cc-by-nc": 0.1, "reserved": 0.0,
}
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
TOKEN = re.compile(r"[^\S\n]*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
#: A letter or digit, A-Z lower-cased, or a part of a character beyond ASCII; all else is a space.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@lru_cache(maxsize=4096)
def freedom(label: str) -> float:
    """What ``FREEDOM`` says of the longest start of ``label``; 0 for an unknown licence."""
    return FREEDOM[max((x for x in FREEDOM if label.startswith(x)), key=len, default="reserved")]


def _is_license(token: str) -> bool:
    """Whether a token names a licence rather than going on with prose."""
    return any(token.lower().startswith(x) for x in FREEDOM) or bool(re.search("[A-Z0-9]", token))


@dataclass(frozen=True)
class Expression:
    """The licences that an expression names, in lower case, and how freely it lets a text be used."""

    labels: tuple[str, ...]
    freedom: float


def parse_expression(text: str, place: int = 0) -> Expression | None:
    """The longest licence expression at ``place``, within its line; None without one.

    ``with`` binds closest, then ``and``, then ``or``. An exception halves what its licence
    restricts. Brackets left open close at the end, and an operator without a second side is dropped.
    """
    labels: list[str] = []
    values: list[float] = []
    waiting: list[str] = []

    def apply() -> None:
        operator = waiting.pop()
        if operator != "(":
            right, left = values.pop(), values.pop()
            values.append({"or": max, "and": min, "with": lambda x, _: (1 + x) / 2}[operator](left, right))

    after_value = False
    while match := TOKEN.match(text, place):
        token = match[1]
        name = token.lower().rstrip(".:-")
        if after_value and name in PRECEDENCE:
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[name]:
                apply()
            waiting.append(name)
            after_value = False
        elif after_value and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif not after_value and token == "(":
            waiting.append(token)
        elif not after_value and token != ")" and name not in PRECEDENCE and _is_license(token):
            if not waiting or waiting[-1] != "with":
                labels.append(name)
            values.append(freedom(name))
            after_value = True
        else:
            break
        place = match.end()
    while not after_value and waiting:
        after_value = waiting.pop() != "("
    while waiting:
        apply()
    return Expression(tuple(labels), values[0]) if values else None


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    """Finds phrases and tags between spaces."""
    automaton = ahocorasick.Automaton()
    for phrase in [*PHRASES, TAG]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan(text: str | None) -> tuple[int, list[dict], float]:
    """Number of words, notices and score of one text."""
    text = text or ""
    words = text.encode().translate(WORD_BYTES).split()
    # One character a byte: the automaton needs a string, and the phrases are ASCII.
    joined = f" {b' '.join(words).decode('latin-1')} "
    notices, tags, grades = [], [], []
    word = place = 0
    for end, phrase in sorted(_automaton().iter(joined), key=lambda x: (x[0] - len(x[1]), -x[0])):
        start = end - len(phrase) - 1
        word += joined.count(" ", place, start)
        place = start
        if phrase == TAG:
            tags.append(word)
            continue
        notices.append({"word": word, "found": phrase, "label": PHRASES[phrase]})
        grades.append((start, end, freedom(PHRASES[phrase])))
    # A phrase inside a longer one, such as "cc by" in "cc by nc", says nothing more.
    furthest, scores = -1, [1.0]
    for start, end, grade in grades:
        if end > furthest:
            scores.append(grade)
            furthest = end
    if tags:
        ends = [m.end() for m in WORD.finditer(text)]
        for word in tags:
            after = ends[word + 2]
            found = parse_expression(text, after + 1) if text.startswith(":", after) else None
            if found:
                notices += [{"word": word, "found": TAG, "label": label} for label in found.labels]
                scores.append(found.freedom)
    return len(words), notices, min(scores)


def find_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, ``notices`` and ``score`` of every document.

    Words are runs of letters, digits and characters beyond ASCII. A notice has the place of its
    first word, counted from 0, the phrase or tag found and the licence's label; phrases may
    overlap. The score is how freely the strictest notice lets the text be used, from 0 (all
    rights reserved, or an unknown licence) to 1 (no notice restricts it). Null and empty texts
    have no notices.
    """
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts, notices, scores = zip(*map(scan, frame.text)) if len(frame) else ([], [], [])
            yield pd.DataFrame({"doc_id": frame.doc_id.astype("Int64"), "n_words": counts,
                                "notices": notices, "score": scores})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        rows, "doc_id long, n_words long, notices array<struct<word: long, found: string, label: string>>, score double")


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices and tags in all documents, with the places of the basic phrases."""
    base = F.filter("notices", lambda x: x["found"].isin(*BASE_PHRASES))

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda x: x["label"]))), ",")

    places = F.transform(base, lambda x: x["word"])
    return find_licenses(read_table(spark, tables, "documents")).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), labels(base).alias("base_labels"),
        labels(F.col("notices")).alias("labels"), "score")
