"""Token alignment against a plain count over all pairs of occurrences. All texts are made up."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from panelcast.llm.perfect_hash import PerfectHash, dense_counts
from panelcast.llm.token_alignment import Aligner, align_tokens

TEXTS = [None, "", " ", "plain words, plainly put", "  two  spaces \n\n and\tlines\r\n end ", "Ünïcödé 😀😀 漢字かな。　次",
         "a<s>b </s> <|endoftext|> <unk>", "kept ▁ not", "nul \x00 byte", "x y z\x1c w\x85", "\nstarts below", "plain words",
         "plain words", "é ﬁ ㍿", "tail \t ", "don't we'll THE_end;\r", "word " * 3000]


@pytest.fixture(scope="module")
def files(tokenizer_file):
    return tokenizer_file, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokens(texts, files):
    """Per text: ids and end bytes of both tokenizers, or None."""
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    byte_of = {chr(c): b for b, c in zip([*range(33, 127), *range(161, 173), *range(174, 256)],
                                         [*range(33, 127), *range(161, 173), *range(174, 256)])}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if chr(b) not in byte_of)}
    for text in texts:
        if not text:
            yield None
            continue
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        spell_a = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        spell_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        whole = (" " + text).encode()
        same = b"".join(spell_a) == whole == b"".join(spell_b)
        yield (a, b, np.cumsum([len(x) for x in spell_a]), np.cumsum([len(x) for x in spell_b])) if same else None


def brute_force(texts, files):
    coded = list(tokens(texts, files))
    links = [[(i, j) for i, p in zip(x[0], x[2]) for j in [dict(zip(x[3], x[1])).get(p)] if j is not None] if x else []
             for x in coded]
    counts = Counter(pair for found in links for pair in found)
    highest = {}
    for (_, j), n in counts.items():
        highest[j] = max(n, highest.get(j, 0))
    for x, found in zip(coded, links):
        if not x:
            yield 0, 0, 0, 0, 0, 0, ""
            continue
        cuts = [0, *sorted(set(x[2]) & set(x[3]))]
        groups = ["|".join(",".join(str(i) for i, end in zip(x[k], x[k + 2]) if low < end <= high) for k in (0, 1))
                  for low, high in zip(cuts, cuts[1:])]
        yield (len(x[0]), len(x[1]), len(groups), len(found), sum(counts[p] == highest[p[1]] for p in found),
               sum(counts[p] for p in found), ";".join(groups))


def test_units_are_forgotten(files, monkeypatch):
    monkeypatch.setattr("panelcast.llm.token_alignment.KEPT_UNITS", 5)
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        aligner = Aligner(a.read(), b.read())
    for text, expected in zip(TEXTS * 2, list(brute_force(TEXTS, files)) * 2):
        units = aligner.units([text])[0]
        assert ";".join(aligner.groups[i] for i in units) == expected[-1]
        assert tuple(aligner.sums[units].sum(0)) == expected[:3]
        assert len(aligner.pairs) == aligner.sums[:, 2].sum()


def test_alignment_equals_brute_force(texts, files):
    rng = random.Random(4)
    parts = ["ab", "the", " ", "  ", "\n", "\t", "ing", "é", "\r", "漢", ".", "'s", "12", "　", "X", "▁"]
    rows = TEXTS + ["".join(rng.choices(parts, [4, 9, 9, 2, 1, 1, 5, 1, 1, 1, 2, 1, 1, 1, 1, 0.1], k=30)) for _ in range(200)]
    found = align_tokens(texts(list(enumerate(rows))).repartition(3), *files).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in found] == list(brute_force(rows, files))


def test_alignment_without_texts(texts, files):
    assert align_tokens(texts([]), *files).collect() == []
    rows = align_tokens(texts([(None, None), (None, "a"), (1, "")]), *files).collect()
    assert sorted((row.n_a, row.n_b, row.groups) for row in rows) == [(0, 0, ""), (0, 0, ""), (1, 1, rows[1].groups)]


def test_perfect_hash_and_tree_sum(spark):
    keys = np.unique(np.random.default_rng(0).integers(-2**62, 2**62, 70_000))
    index = PerfectHash(keys)
    assert (np.sort(index.find(keys)) == np.arange(len(keys))).all()
    assert (index.find(keys + 1)[~np.isin(keys + 1, keys)] == -1).all()
    counted = spark.range(0, len(keys) * 2, 1, 70).selectExpr("id", "id % 3 AS n")
    rows = counted.toPandas()
    table = spark.createDataFrame(rows.assign(key=np.tile(keys, 2)[rows.id])[["key", "n"]]).repartition(70)
    expected = np.zeros(len(keys), int)
    np.add.at(expected, index.find(np.tile(keys, 2)[rows.id]), rows.n)
    assert (dense_counts(table, index) == expected).all()
