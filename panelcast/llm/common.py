"""Helpers that several text operators share."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import job_folder

#: Between words: a space or one of the ASCII control characters from tab to carriage return.
SPACE_RUN = r"[\x20\x09-\x0D]+"
#: Parts of a text that begin at a space or line break after a visible character. No token of the
#: usual vocabularies spans such a place, so each part has the same ids wherever it stands.
UNIT = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared checkpoint area and read it back.

    This cuts the lineage, so an intermediate result that is read more than once is
    computed once, and a lost executor costs a re-read instead of a recomputation.
    """
    spark = df.sparkSession
    path = job_folder(spark, f"text/{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text: its longest runs without ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), "")


def arrow_slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, cut so that ``column`` has few bytes in a slice.

    A slice exceeds ``most_bytes`` by less than one value, so memory is bounded by the longest.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        past = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // most_bytes)) + 1
        for start, end in zip([0, *past.tolist()], [*past.tolist(), batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)


def merged_runs(starts: str, width: int) -> Column:
    """Runs of ``width`` from each of the sorted ``starts``, merged where they touch or overlap.

    An array of structs with ``first`` and ``past``, the place after the last.
    """
    opens = F.filter(starts, lambda x, i: (i == 0) | (F.get(starts, i - 1) + width < x))
    closes = F.filter(starts, lambda x, i: (i == F.size(starts) - 1) | (F.get(starts, i + 1) > x + width))
    return F.zip_with(opens, closes, lambda a, b: F.struct(a.alias("first"), (b + width).alias("past")))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast of ``df`` when a count shows at most ``max_rows`` rows.

    A larger table is returned as it is and joined by a shuffle.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose doc_id is not in ``ids``; null ids stay."""
    return docs.join(broadcast_if_small(ids.select("doc_id"), 1_000_000), "doc_id", "left_anti").select(docs.columns)
