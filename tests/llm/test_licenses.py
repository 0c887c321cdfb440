"""Licence notices against a plain search by words, and expressions by hand. All texts are made up."""

import random
import re

import pytest

from panelcast.llm.licenses import BASE_PHRASES, PHRASES, find_licenses, freedom, parse_expression


def expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), sorted((i, phrase, PHRASES[phrase]) for i in range(len(words)) for phrase in PHRASES
                              if words[i:i + phrase.count(" ") + 1] == phrase.split())


def test_notices_equal_plain_search(texts):
    rng = random.Random(2)
    parts = ["CC", "by", "BY", "nc", "All", "rights", "reserved", "general", "public", "License", "lesser", "é", "cc0", "x"]
    rows = [None, "", "--", "cc by", "CC-BY cc_by ccby by", "all rights reserved" * 2, "GENERAL public licenſe",
            "éCC BY", "all rights reserved " * 20_000]
    rows += ["".join(rng.choice(parts) + rng.choice([" ", "-", "\n", ". "]) for _ in range(60)) for _ in range(300)]
    found = find_licenses(texts([*enumerate(rows), (None, "cc by")])).collect()
    assert len(found) == len(rows) + 1
    for row in found:
        text = "cc by" if row.doc_id is None else rows[row.doc_id]
        assert (row.n_words, sorted(map(tuple, row.notices))) == expected(text)
        labels = [x.label for x in row.notices]
        assert min([1.0, *map(freedom, labels)]) <= row.score <= 1
        assert bool(labels) == (row.score < 1) or set(labels) <= {"cc0"}
    assert set(BASE_PHRASES) <= {x.found for row in found for x in row.notices}
    assert find_licenses(texts([])).collect() == []


@pytest.mark.parametrize(("text", "labels", "grade"), [
    (" MIT", ["mit"], 0.9),
    ("MIT OR GPL-3.0-only AND reserved", ["mit", "gpl-3.0-only", "reserved"], 0.9),
    ("(MIT OR GPL-3.0-only) AND AGPL-3.0", ["mit", "gpl-3.0-only", "agpl-3.0"], 0.3),
    ("GPL-2.0-only WITH Classpath-exception-2.0 */", ["gpl-2.0-only"], 0.7),
    ("MIT AND GPL-2.0 WITH Linux-syscall-note OR CC0-1.0", ["mit", "gpl-2.0", "cc0-1.0"], 1.0),
    ("((Apache-2.0 or MIT", ["apache-2.0", "mit"], 0.9),
    ("MIT and other words", ["mit"], 0.9),
    ("MIT OR (", ["mit"], 0.9),
    ("LicenseRef-Own", ["licenseref-own"], 0.0),
])
def test_expressions(text, labels, grade):
    found = parse_expression(text)
    assert (list(found.labels), round(found.freedom, 6)) == (labels, grade)


def test_no_expression():
    assert [parse_expression(x) for x in ("", ")", "(", "of the text", "AND MIT", "\nMIT")] == [None] * 6


def test_tags(texts):
    rows = [(1, "# SPDX-License-Identifier: MIT OR GPL-3.0-only\nAll else is code"), (2, "é spdx-license-identifier:"),
            (3, "SPDX-License-Identifier: CC-BY-NC-4.0 <!-- x -->\nsee CC BY")]
    found = {r.doc_id: ([(x.word, x.label) for x in r.notices], r.score) for r in find_licenses(texts(rows)).collect()}
    assert found == {1: ([(0, "mit"), (0, "gpl-3.0-only")], 0.9), 2: ([], 1.0),
                     3: ([(3, "cc-by-nc"), (3, "cc-by"), (10, "cc-by"), (0, "cc-by-nc-4.0")], 0.1)}
