"""Spelling variants against a comparison of all pairs. All words are made up."""

import random
import re
import zlib
from collections import Counter

from panelcast.llm.spelling import spelling_variants, word_counts


def edits(a, b):
    """One inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts):
    forms, near = {}, {}
    for word, n in counts.items():
        close = [x for x in counts if edits(word, x)]
        near[word] = len(close)
        best = min(close, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 5 * n:
            forms[word] = best
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        yield word, form, root, n, near[word], counts.get(form)


def test_variants_equal_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    words = {"".join(rng.choices("aabeést", k=rng.randrange(3, 7))) for _ in range(700)} | {"ßtraße", "x" * 70_000, "x" * 70_001}
    counts = {word: 5 ** rng.randrange(1, 7) + rng.randrange(2) for word in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert sorted(spelling_variants(table).collect(), key=lambda r: r.word) == sorted(brute_force(counts))
    monkeypatch.setattr("panelcast.llm.spelling.TILE", 7)
    assert sorted(spelling_variants(table).collect(), key=lambda r: r.word) == sorted(brute_force(counts))
    assert spelling_variants(table.limit(0)).collect() == []


def test_words_and_misprints(texts):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choice(["Planet", "GRÜSSEN", "übergröße", "ab", "seven-eleven", "İstanbul", "orbit×s", "comets2moons"])
                         for _ in range(40))) for i in range(200)] + [(300, None), (301, "")]
    expected = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 7 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            expected[run] += len(run) >= 5
    found = {r.word: r.n for r in word_counts(texts(rows), 5, misprint_every=7).collect()}
    assert found == +expected
    assert word_counts(texts([]), 5).collect() == []
