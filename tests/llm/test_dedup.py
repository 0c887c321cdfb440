"""Duplicate removal against brute force over small made-up texts."""

import re
import random

import numpy as np
import pytest
import xxhash

from panelcast.llm import embedding_dedup, line_dedup, simhash, substring_dedup
from panelcast.llm.components import components

NONE = [(1, None), (2, ""), (3, " \n\t ")]


def passages(seed: int, copies: int) -> list[tuple[int, str | None]]:
    """Random words around shared passages of several lengths, one copied text and odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice("ab cde fghi é ß x1 zz".split()) + str(rng.randrange(40))
    shared = [[word() for _ in range(n)] for n in (49, 50, 51, 120)]
    rows = []
    for i in range(copies):
        parts = [word() for _ in range(rng.randrange(30))] + rng.choice(shared) + [word() for _ in range(rng.randrange(30))]
        rows.append((100 - i, rng.choice([" ", "\n"]).join(parts)))
    return rows + [(200, rows[0][1]), (201, "a " * 300), (202, "a " * 70), (203, "a b"), *NONE]


def kept_by_brute_force(rows, size):
    seen, result = {}, {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        covered = [False] * len(words)
        for i in range(len(words) - size + 1):
            window = tuple(words[i:i + size])
            if seen.setdefault(window, doc_id) < doc_id:
                covered[i:i + size] = [True] * size
        result[doc_id] = b" ".join(w for w, c in zip(words, covered) if not c).decode()
    return result


@pytest.mark.parametrize("size", [7, 50, 90])
def test_repeated_passages_are_cut(texts, size):
    rows = passages(size, 25)
    found = substring_dedup.remove_repeats(texts(rows), size).collect()
    assert {r.doc_id: r.kept_text for r in found} == kept_by_brute_force(rows, size)
    assert all(r.n_removed == r.n_words - len(r.kept_text.split()) for r in found)


def test_repeated_rows_and_empty_tables(texts, spark):
    twice = [(1, "w " * 60), (2, "w " * 60), (2, "w " * 60)]
    assert [r.n_removed for r in substring_dedup.remove_repeats(texts(twice)).orderBy("doc_id").collect()] == [0, 60, 60]
    nothing = texts([(1, "a")]).limit(0)
    assert substring_dedup.remove_repeats(nothing).count() == 0
    assert simhash.near_duplicates(nothing).count() == 0
    assert line_dedup.remove_repeated_lines(nothing).count() == 0


def test_later_line_blocks_go(texts):
    block = "one\ntwo\n\nthree"
    rows = [(1, f"a\n{block}\nb"), (2, f"c\n {block}\nfour\nd"), (3, "one\ntwo"), (4, None), (5, "")]
    found = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in line_dedup.remove_repeated_lines(texts(rows)).collect()}
    assert found == {1: (5, 0, rows[0][1]), 2: (6, 3, "c\nfour\nd"), 3: (2, 0, "one\ntwo"), 4: (0, 0, None), 5: (1, 0, "")}


def test_close_fingerprints_all_meet(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    near = [b ^ np.bitwise_or.reduce(np.uint64(1) << rng.choice(64, k, replace=False).astype(np.uint64))
            for b in base for k in (1, 2, 3, 4)]
    prints = np.unique(np.concatenate([base, near])).astype(np.uint64)
    rows = [(i, int(x)) for i, x in enumerate(prints.view(np.int64))]
    found = simhash.close_pairs(spark.createDataFrame(rows, "doc_id long, fingerprint long")).distinct().collect()
    differ = np.bitwise_count(prints[:, None] ^ prints[None, :])
    assert {frozenset(r) for r in found} == {frozenset(map(int, p)) for p in np.argwhere((differ > 0) & (differ <= 3))}


def test_comparing_fingerprints_broadcasts_nothing(spark, tmp_path):
    """Every fingerprint is looked up under dozens of keys, too many for one machine even if its file is small."""
    spark.range(1000).selectExpr("id AS doc_id", "xxhash64(id) AS fingerprint").write.parquet(f"{tmp_path}/prints")
    pairs = simhash.close_pairs(spark.read.parquet(f"{tmp_path}/prints"))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_documents_without_words_are_one_group(texts):
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(texts([*NONE, (4, "A b c"), (5, "a B  c")])).collect()}
    assert [found[i] for i in (1, 2, 3)] == [(0, 1)] * 3
    assert found[4] == found[5] and found[5][1] == 4
    assert {r.doc_id for r in simhash.one_per_group(texts([*NONE, (4, "A b c"), (5, "a B  c")])).collect()} == {1, 4}


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert all(found.get(i, 0) == 0 for i in range(41))
    assert found[101] == found[102] == 100 and 7 in found


def test_vectors_link_by_cosine(spark):
    rng = np.random.default_rng(5)
    centre = rng.normal(size=(6, 16))
    vectors = np.repeat(centre, 20, axis=0) + rng.normal(size=(120, 16)) * 0.12
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], None), (202, [0.0] * 16, 0), (203, None, 0),
             (204, [float("nan")] * 16, 0), (205, [None] * 16, 0), (206, [1.0, 2.0], 0)]
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    usable = [r for r in rows if r[0] <= 200]
    unit = np.array([r[1] for r in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in usable])
    links = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    assert [found[r[0]].n_links for r in usable] == (links.sum(1) - 1).tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in range(201, 207))
    assert found[200].component_id == found[0].component_id and links.sum() > 400


def test_fingerprints_equal_bit_counts():
    # Made-up texts; a shingle's hash is xxh64 with seed 42.
    rng = random.Random(21)
    for text in [None, "", " \t", "One", "one TWO", *(" ".join(rng.choices(["A", "b", "É", "x\x0by", " ", "a\n b"], k=n)) for n in range(3, 60))]:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(3, len(words))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + size]).encode(), 42) for i in range(len(words) - size + 1)] if words else []
        expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, 3) % (1 << 64) == expected
