"""Aligning the tokens of two tokenizers over the same texts, and which of them correspond.

Both cut a text into pieces of bytes. Where a piece of each ends at the same byte, the two are
linked, and the links cut the text into groups that hold the same bytes in either coding. How
often a pair of ids is linked over the whole corpus tells the usual counterpart of an id.

The first pass over the documents finds the distinct pairs of ids, which get numbers from a
minimal perfect hash; counts are dense vectors by that number. The second pass aligns the
documents again and looks the counts up. Of two linked pieces the shorter one ends the longer
one, so there can be no more pairs than bytes in both vocabularies: the index always fits.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelcast.llm.common import UNIT, arrow_slices, read_table, staged
from panelcast.llm.perfect_hash import PerfectHash, dense_counts

#: Distinct units that a worker remembers, and bytes of text it aligns at once.
KEPT_UNITS = 400_000
BYTES_AT_ONCE = 2_000_000
#: New units that are encoded together.
UNITS_AT_ONCE = 10_000
#: Units that make up one text for that; short texts are quicker than long ones.
UNITS_IN_A_TEXT = 200
#: Bits of a pair's key that hold the second id.
ID_BITS = 32

Score = Callable[[np.ndarray], np.ndarray]


def _byte_level_spelling(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every id of a byte-level vocabulary.

    Such a vocabulary writes visible Latin-1 characters as themselves and the other bytes, in
    order, as the characters from 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [x for x in range(256) if x not in visible]
    byte_of = {chr(x): x for x in visible} | {chr(256 + i): x for i, x in enumerate(others)}
    vocabulary = tokenizer.get_vocab()
    spelled = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        spelled[i] = bytes(byte_of[x] for x in token) if all(x in byte_of for x in token) else token.encode()
    return spelled


def _piece_spelling(model: SentencePieceProcessor) -> list[bytes]:
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)]


class Aligner:
    """Aligns texts through their distinct units, each of which is encoded once while it is remembered.

    ``sums`` has a row per unit: ids of either tokenizer, groups, and what ``score`` gives for
    its links, summed. Units whose bytes a tokenizer changes are marked in ``changed``.
    """

    def __init__(self, byte_level: str, piece_model: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.first = Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=piece_model)
        self.spelled = _byte_level_spelling(self.first), _piece_spelling(self.second)
        self.lengths = [np.fromiter(map(len, x), np.int64) for x in self.spelled]
        # Ids as they are written inside a group, and at the end of its part of either coding.
        self.names = [np.array([[f"{i}{x}" for i in range(len(spelled))] for x in marks], object)
                      for spelled, marks in zip(self.spelled, (",|", ",;"))]
        self.start()

    def start(self, score: Score = lambda pairs: np.zeros((len(pairs), 0), np.int64)) -> Aligner:
        """Begin anew, with another score of links."""
        self.score = score
        self.forget()
        return self

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.kept = 0
        self.groups: list[str] = []
        self.changed = np.zeros(0, bool)
        self.pairs = np.zeros(0, np.int64)
        self.sums = np.zeros((0, 3 + self.score(self.pairs).shape[1]), np.int64)

    def _encode(self, units: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of either tokenizer for units in a row; None if one of them changes their bytes.

        The letter that is put first, and its piece taken off again, stands for what precedes.
        """
        texts = ["".join(units[i:i + UNITS_IN_A_TEXT]) for i in range(0, len(units), UNITS_IN_A_TEXT)]
        ids = (list(chain.from_iterable(x.ids for x in self.first.encode_batch_fast(texts, add_special_tokens=False))),
               list(chain.from_iterable(x[1:] for x in self.second.encode(["a" + x for x in texts], num_threads=1))))
        written = "".join(units).encode()
        if any(b"".join(map(spelled.__getitem__, x)) != written for spelled, x in zip(self.spelled, ids)):
            return None
        return np.array(ids[0], np.int64), np.array(ids[1], np.int64)

    def _learn(self, units: list[str]) -> None:
        """Align new units, joined to one text; one by one if that would change them."""
        ids = self._encode(units) if len(units) == 1 or not any(x[-1].isspace() for x in units) else None
        if ids is None and len(units) > 1:
            odd = [x for x in units if x[-1].isspace() or "▁" in x]
            plain = [x for x in units if not (x[-1].isspace() or "▁" in x)]
            for part in [plain] * bool(plain and odd) + [[x] for x in (odd or plain)]:
                self._learn(part)
            return
        changed, ids = ids is None, ids or (np.zeros(0, np.int64), np.zeros(0, np.int64))
        ends = [np.cumsum(lengths[x]) for lengths, x in zip(self.lengths, ids)]
        shared, *last = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        unit_ends = np.cumsum([0] + [0 if changed else len(x.encode()) for x in units])
        sizes = [np.diff(np.searchsorted(x, unit_ends, "right")) for x in (*ends, shared)]
        pairs = ids[0][last[0]] << ID_BITS | ids[1][last[1]]
        scores = np.concatenate([np.zeros((1, self.sums.shape[1] - 3), np.int64), np.cumsum(self.score(pairs), 0)])
        past = np.cumsum(sizes[2])
        self.known |= zip(units, range(len(self.known), len(self.known) + len(units)))
        self.groups += self._groups(ids, last, past)
        self.changed = np.append(self.changed, np.full(len(units), changed))
        self.pairs = np.append(self.pairs, pairs)
        self.sums = np.concatenate([self.sums, np.column_stack([*sizes, scores[past] - scores[past - sizes[2]]])])

    def _groups(self, ids: tuple[np.ndarray, ...], last: list[np.ndarray], past: np.ndarray) -> list[str]:
        """The groups of each unit, written out; ``last`` has the last id of every group in either coding."""
        written = np.empty(len(ids[0]) + len(ids[1]), object)
        sizes = [np.diff(x, prepend=-1) for x in last]
        before = np.repeat(last[1] + 1 - sizes[1], sizes[0]), np.repeat(last[0] + 1, sizes[1])
        for names, found, ends, shift in zip(self.names, ids, last, before):
            here = names[0][found]
            here[ends] = names[1][found[ends]]
            written[np.arange(len(found)) + shift] = here
        lengths = np.cumsum([0, *map(len, written)])
        cuts = lengths[np.concatenate([[0], (last[0] + last[1] + 2)])[np.concatenate([[0], past])]].tolist()
        whole = "".join(written)
        return [whole[a:b - 1] for a, b in zip(cuts, cuts[1:])]

    def _settle(self) -> None:
        """Forget the units learnt since the first ``KEPT_UNITS`` were; common ones come early."""
        self.kept = self.kept or len(self.known)
        for unit in list(islice(reversed(self.known), len(self.known) - self.kept)):
            del self.known[unit]
        del self.groups[self.kept:]
        self.changed, self.sums = self.changed[:self.kept], self.sums[:self.kept]
        self.pairs = self.pairs[:self.sums[:, 2].sum()]

    def units(self, texts: list[str | None]) -> list[np.ndarray]:
        """The number of every unit of each text; none for a text without tokens."""
        split = [UNIT.findall(" " + text) if text else [] for text in texts]
        if len(self.known) > KEPT_UNITS:
            self._settle()
        new = list(set().union(*split).difference(self.known))
        for i in range(0, len(new), UNITS_AT_ONCE):
            self._learn(new[i:i + UNITS_AT_ONCE])
        numbers = [np.fromiter(map(self.known.__getitem__, x), np.int64, len(x)) for x in split]
        return [x[:0] if self.changed[x].any() else x for x in numbers]

    def pair_counts(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs linked in these units, repeats included, and how often each is."""
        uses = np.repeat(np.bincount(units, minlength=len(self.sums)), self.sums[:, 2])
        return _summed(self.pairs[uses > 0], uses[uses > 0])


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(at, counts, len(distinct)).astype(np.int64)


class PairScores:
    """For linked pairs: whether their count is the second id's highest, and the count."""

    def __init__(self, index: PerfectHash, counts: np.ndarray) -> None:
        seconds = index.keys & (1 << ID_BITS) - 1
        highest = np.zeros(int(seconds.max(initial=0)) + 1, np.int64)
        np.maximum.at(highest, seconds, counts)
        self.index = index
        self.scores = np.column_stack([counts == highest[seconds], counts]).astype(np.int64)

    def __call__(self, pairs: np.ndarray) -> np.ndarray:
        return self.scores[self.index.find(pairs)] if len(pairs) else np.zeros((0, 2), np.int64)


@lru_cache(maxsize=1)
def _aligner(byte_level: str, piece_model: bytes) -> Aligner:
    """Kept while the Python worker lives."""
    return Aligner(byte_level, piece_model)


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """How the tokens of every document correspond.

    ``byte_level_file`` is a byte-level BPE file of the tokenizers library, which encodes the
    text after a space; ``piece_file`` is a sentencepiece BPE model that adds that space itself.
    Both are read where the job is started. Strings of special tokens count as plain text.

    Returns doc_id, n_a and n_b (ids of either), n_groups, n_links, n_best (links whose pair is
    as frequent as any of the second id), count_sum (the pairs' counts, summed over links) and
    ``groups``: ``a1,a2|b1;a3|b2,b3`` with the ids in order. A text that is null or empty, or
    whose bytes a tokenizer changes, has no tokens: zeros and empty ``groups``. Repeated rows
    are aligned, and counted, each.
    """
    with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        models = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, keys, counts = _aligner(*models.value).start(), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in arrow_slices(batches, "text", BYTES_AT_ONCE):
            found = aligner.pair_counts(np.concatenate(aligner.units(batch.column("text").to_pylist())))
            keys, counts = _summed(np.append(keys, found[0]), np.append(counts, found[1]))
        yield pa.record_batch([pa.array(keys), pa.array(counts)], ["key", "n"])

    counted = staged(docs.select("text").mapInArrow(count, "key long, n long"), "linked-pairs")
    index = PerfectHash(counted.select("key").distinct().toPandas().key.to_numpy())
    scores = docs.sparkSession.sparkContext.broadcast(PairScores(index, dense_counts(counted, index)))
    numbers = ["n_a", "n_b", "n_groups", "n_best", "count_sum"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*models.value).start(scores.value)
        for batch in arrow_slices(batches, "text", BYTES_AT_ONCE):
            units = aligner.units(batch.column("text").to_pylist())
            sums = np.array([aligner.sums[x].sum(0) for x in units])
            groups = [";".join([aligner.groups[i] for i in x.tolist()]) for x in units]
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, sums.T), pa.array(groups, pa.string())],
                                  ["doc_id", *numbers, "groups"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        align, f"doc_id long, {', '.join(f'{x} long' for x in numbers)}, groups string")
    return found.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best",
                        "count_sum", "groups")


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in a 50k byte-level and a 32k piece vocabulary, with a digest of their groups."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, tables, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"))
    return aligned.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")
