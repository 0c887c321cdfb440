"""The three-letter sequences that every match of a regular expression must contain."""

from __future__ import annotations

import re
from itertools import product
from re import _constants as C
from re import _parser as parser

#: Spellings of a part of a pattern that are followed one by one; a part with more counts as unknown.
MOST_SPELLINGS = 64


def _spellings(node: tuple) -> set[str] | None:
    """All texts that one node of a parsed pattern matches; None if they are too many."""
    kind, value = node
    if kind is C.LITERAL:
        return {chr(value)}
    if kind is C.AT:
        return {""}
    if kind is C.SUBPATTERN:
        return _sequence(value[3])
    if kind is C.BRANCH:
        return _union([_sequence(branch) for branch in value[1]])
    if kind is C.IN:
        if any(part not in (C.LITERAL, C.RANGE) for part, _ in value):
            return None
        ranges = [(x, x) if part is C.LITERAL else x for part, x in value]
        if sum(last - first + 1 for first, last in ranges) > MOST_SPELLINGS // 4:
            return None
        return {chr(x) for first, last in ranges for x in range(first, last + 1)}
    if kind in (C.MAX_REPEAT, C.MIN_REPEAT, C.POSSESSIVE_REPEAT):
        least, most, part = value
        once = _sequence(part)
        if once is None or most > 4:
            return None
        return _union([_joined([once] * n) for n in range(least, most + 1)])
    return None


def _union(parts: list[set[str] | None]) -> set[str] | None:
    return None if None in parts or sum(map(len, parts)) > MOST_SPELLINGS else set().union(*parts)


def _joined(parts: list[set[str] | None]) -> set[str] | None:
    found = {""}
    for part in parts:
        if part is None or len(found) * len(part) > MOST_SPELLINGS:
            return None
        found = {a + b for a, b in product(found, part)}
    return found


def _sequence(nodes: object) -> set[str] | None:
    return _joined([_spellings(node) for node in nodes])


def _stretches(nodes: object) -> list[set[str]]:
    """The stretches of a pattern whose spellings are known; every match holds one spelling of each."""
    found, current = [], {""}
    for node in nodes:
        kind, value = node
        longer = _joined([current, _spellings(node)])
        if longer is not None:
            current = longer
            continue
        found.append(current)
        current = _spellings(node) or {""}
        if current != {""}:
            continue
        if kind is C.SUBPATTERN:
            found += _stretches(value[3])
        elif kind in (C.MAX_REPEAT, C.MIN_REPEAT, C.POSSESSIVE_REPEAT) and value[0] > 0:
            found += _stretches(value[2])
    return [*found, current]


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives, each a list of lower-case trigrams, of which every match satisfies one in full.

    Of all stretches of known text the one whose shortest spelling is longest is asked for. The
    result is empty if a match needs no trigram, or if the pattern has syntax that only Spark knows.
    """
    try:
        stretches = _stretches(parser.parse(pattern))
    except re.error:
        return []
    longest = max(stretches, key=lambda spellings: min(map(len, spellings)))
    if min(map(len, longest)) < 3:
        return []
    needs = {frozenset(x[i:i + 3] for i in range(len(x) - 2)) for x in map(str.lower, longest)}
    # An alternative that asks for all of another's trigrams and more adds nothing.
    return sorted(sorted(x) for x in needs if not any(y < x for y in needs))
