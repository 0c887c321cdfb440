"""Token-id files: texts as byte-coded token ids that numpy decodes by table lookup.

Ids are renumbered by how often they occur, so common tokens take one byte. A document's codes
are two byte strings: ``control`` holds four 2-bit lengths a byte, ``data`` the 1 to 4
little-endian bytes of each rank. Rows sit in Parquet files in ascending doc_id order, which
every store that Spark writes to can hold and whose commit survives lost executors.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm.common import UNIT, arrow_slices, read_table, staged
from panelcast.session import job_folder

#: Distinct units of text whose ids a worker keeps, and bytes of text it encodes at once.
KEPT_UNITS = 400_000
#: New units that are encoded as one text; short texts are quicker than one long one.
UNITS_AT_ONCE = 200
BYTES_AT_ONCE = 2_000_000
#: Documents that are packed together.
ROWS_AT_ONCE = 1_000
#: For every control byte, the byte lengths of its four values.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1
#: Bits of a value by its byte length.
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


class Numbered(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class UnitEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct unit once.

    Common units come early, so the first ones are kept and later ones forgotten after use.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        # A character of a byte-level token stands for one byte; added tokens are written as they are.
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.known = Numbered()
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _learn(self, units: list[str]) -> None:
        """Encode new units: those that go on after a word as one text, the others each alone."""
        alone = [i for i, x in enumerate(units) if not x[0].isspace() or x[-1].isspace()]
        apart = [units[i] for i in alone]
        for i in alone:
            units[i] = ""
        joined = ["".join(units[i:i + UNITS_AT_ONCE]) for i in range(0, len(units), UNITS_AT_ONCE)]
        found = [np.array(x.ids, np.uint32)
                 for x in self.tokenizer.encode_batch_fast(joined + apart, add_special_tokens=False)]
        whole, others = np.concatenate(found[:len(joined)]), found[len(joined):]
        ends = np.searchsorted(np.cumsum(self.lengths[whole]), np.cumsum([len(x.encode()) for x in units]), "right")
        places = np.repeat(ends[alone], [len(x) for x in others])
        sizes = np.diff(ends, prepend=0)
        sizes[alone] = [len(x) for x in others]
        self.ids = np.concatenate([self.ids, np.insert(whole, places, np.concatenate([whole[:0], *others]))])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; null counts as empty."""
        before = len(self.known)
        split = [UNIT.findall(text or "") for text in texts]
        numbers = [np.fromiter(map(self.known.__getitem__, units), np.int64, len(units)) for units in split]
        new = list(islice(reversed(self.known), len(self.known) - before))[::-1]
        if new:
            self._learn(new.copy())
        found = [self._ids(x) for x in numbers]
        if len(self.known) > KEPT_UNITS:
            for unit in new:
                del self.known[unit]
            self.ends = self.ends[:before + 1]
            self.ids = self.ids[:self.ends[-1]]
        return found

    def _ids(self, units: np.ndarray) -> np.ndarray:
        starts = self.ends[units]
        sizes = self.ends[units + 1] - starts
        past = np.cumsum(sizes)
        return self.ids[np.repeat(starts - past + sizes, sizes) + np.arange(past[-1] if len(past) else 0)]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> UnitEncoder:
    """Kept while the Python worker lives."""
    return UnitEncoder(tokenizer_json)


def encode_texts(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """doc_id, n_tokens and ``ids``, the token ids of the whole text as unsigned integers.

    Ids take two little-endian bytes each, or four if the vocabulary needs them. ``end_id`` closes
    each document; null text counts as empty. ``tokenizer_file`` is a byte-level BPE file of the tokenizers library, read where the job is started.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        kind = np.dtype("<u2" if max(len(encoder.lengths), end_id + 1) <= 1 << 16 else "<u4")
        end = np.array([end_id], kind).tobytes()
        for batch in arrow_slices(batches, "text", BYTES_AT_ONCE):
            ids = [x.astype(kind).tobytes() + end for x in encoder.encode(batch.column("text").to_pylist())]
            sizes = pa.array([len(x) // kind.itemsize for x in ids], pa.int64())
            yield pa.record_batch([batch.column("doc_id"), sizes, pa.array(ids, pa.binary())],
                                  ["doc_id", "n_tokens", "ids"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(encode, "doc_id long, n_tokens long, ids binary"))


def _values(ids: bytes, count: int) -> np.ndarray:
    return np.frombuffer(ids, f"<u{len(ids) // count}")


def _cut(whole: bytes, sizes: np.ndarray) -> list[bytes]:
    """Consecutive parts of ``whole`` of the given ``sizes``."""
    ends = np.cumsum(sizes).tolist()
    return [whole[a:b] for a, b in zip([0, *ends], ends)]


def pack(values: np.ndarray, counts: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Control and data bytes of documents whose unsigned 32-bit values follow each other."""
    sizes = 1 + (values > 0xFF).view(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    groups = -(-counts // 4)
    codes = np.zeros(4 * groups.sum(), np.uint8)
    codes[_places(counts, groups)] = sizes - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    as_bytes = values.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < sizes[:, None]]
    before = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    ends = np.cumsum(counts)
    return _cut(control.tobytes(), groups), _cut(as_bytes.tobytes(), before[ends] - before[ends - counts])


def _places(counts: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Where the values of each document go if every document begins with a new control byte."""
    shift = np.cumsum(4 * groups - counts) - (4 * groups - counts)
    return np.arange(counts.sum()) + np.repeat(shift, counts)


def unpack(control: Iterable[bytes], data: Iterable[bytes], counts: np.ndarray) -> np.ndarray:
    """The values that ``pack`` coded, ``counts`` of them for each document."""
    sizes = LENGTHS[np.frombuffer(b"".join(control), np.uint8)].ravel()[_places(counts, -(-counts // 4))]
    whole = b"".join([*data, bytes(3)])
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    four_bytes = np.ndarray(len(whole) - 3, "<u4", whole, strides=(1,))
    return four_bytes[starts] & MASKS[sizes]


def _token_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(0, np.int64)
    for frame in frames:
        for i in range(0, len(frame), 500):
            part = frame[i:i + 500]
            counts = np.bincount(_values(b"".join(part.ids), part.n_tokens.sum()), minlength=len(total))
            counts[:len(total)] += total
            total = counts
    yield pd.DataFrame({"token_id": np.flatnonzero(total), "n": total[total > 0]})


def _ranked(ranks: DataFrame) -> np.ndarray:
    """Token ids by rank; no more rows than the tokenizer's vocabulary."""
    return ranks.orderBy("rank").toPandas().token_id.to_numpy(np.uint32)


def write_token_files(encoded: DataFrame, path: str) -> None:
    """Write documents of ``encode_texts`` under ``path``, in ascending doc_id order.

    ``path`` must be new. It gets ``ranks`` (rank, token_id) and ``documents``: doc_id, shard,
    shard_start (ids before the document in its shard), n_tokens, control and data.
    """
    spark = encoded.sparkSession
    counts = (encoded.select("ids", "n_tokens").mapInPandas(_token_counts, "token_id long, n long")
              .groupBy("token_id").agg(F.sum("n").alias("n")))
    (counts.select((F.row_number().over(Window.orderBy(F.desc("n"), "token_id")) - 1).alias("rank"), "token_id")
     .coalesce(1).write.parquet(f"{path}/ranks"))
    by_rank = _ranked(spark.read.parquet(f"{path}/ranks"))
    rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    shared = spark.sparkContext.broadcast(rank_of)

    def code(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start = 0
        for frame in (whole[i:i + ROWS_AT_ONCE] for whole in frames for i in range(0, len(whole), ROWS_AT_ONCE)):
            sizes = frame.n_tokens.to_numpy()
            control, data = pack(shared.value[_values(b"".join(frame.ids), sizes.sum())], sizes)
            yield pd.DataFrame({"doc_id": frame.doc_id.astype("Int64"), "shard": frame.shard,
                                "shard_start": start + np.cumsum(sizes) - sizes, "n_tokens": sizes,
                                "control": control, "data": data})
            start += int(sizes.sum())

    (encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .withColumn("shard", F.spark_partition_id())
     .mapInPandas(code, "doc_id long, shard int, shard_start long, n_tokens long, control binary, data binary")
     .write.option("compression", "zstd").parquet(f"{path}/documents"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens, and ``ids`` as they were encoded."""
    files = spark.read.parquet(f"{path}/documents")
    shared = spark.sparkContext.broadcast(_ranked(spark.read.parquet(f"{path}/ranks")))

    @F.pandas_udf("binary")
    def decode(control: pd.Series, data: pd.Series, n_tokens: pd.Series) -> pd.Series:
        ids = []
        for i in range(0, len(n_tokens), ROWS_AT_ONCE):
            here, counts = slice(i, i + ROWS_AT_ONCE), n_tokens[i:i + ROWS_AT_ONCE].to_numpy()
            ids += _cut(shared.value[unpack(control[here], data[here], counts)].tobytes(), 4 * counts)
        return pd.Series(ids, dtype=object)

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (files.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
              .select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base")))
    return (files.join(shards, "shard")
            .select("doc_id", (F.col("base") + F.col("shard_start")).alias("start"), "n_tokens",
                    decode("control", "data", "n_tokens").alias("ids")))


def token_files(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write the token files of ``docs`` to the shared job folder and list what they hold.

    Returns doc_id, start, n_tokens and ids_crc32 of every document, read from the files.
    """
    spark = docs.sparkSession
    path = job_folder(spark, f"text/token-files-{uuid.uuid4().hex}")
    write_token_files(staged(encode_texts(docs, tokenizer_file, end_id), "ids"), path)

    @F.pandas_udf("long")
    def checksum(ids: pd.Series) -> pd.Series:
        return ids.map(zlib.crc32).astype("int64")

    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32"))


def corpus_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Token files of all documents, coded with the 50k byte-level vocabulary; id 2 ends each."""
    return token_files(read_table(spark, tables, "documents"),
                       os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2)
