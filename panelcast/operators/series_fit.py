"""Least squares on each series' own rows, by orthogonal columns.

Sums of cross products square the condition of a design, which costs half the digits when a series
is short or its terms nearly collinear. Here a series' rows are gathered in one array, bounded by
the calendar, and its design is made orthogonal column by column. Series with the same design,
which is the rule when it depends on dates alone, share that work.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.workers import ship_by_value

#: A column adds rank if this share of its length is left after taking off the columns before it.
TOLERANCE = 1e-10


def orthogonal_columns(x: np.ndarray, tol: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(q, r, kept)``: the columns of ``x`` that add rank, left to right, as ``x[:, kept] = q @ r``."""
    n, p = x.shape
    q, r, kept = np.zeros((n, min(n, p))), np.zeros((min(n, p), min(n, p))), []
    for j in range(p):
        k, length = len(kept), np.linalg.norm(x[:, j])
        if k == n or length == 0:
            continue
        rest = x[:, j] / length
        # The second time takes off what rounding left of the columns before.
        parts = np.zeros(k)
        for _ in range(2):
            part = q[:, :k].T @ rest
            rest = rest - q[:, :k] @ part
            parts += part
        left = np.linalg.norm(rest)
        if left > tol:
            q[:, k], r[:k, k], r[k, k] = rest / left, parts * length, left * length
            kept.append(j)
    k = len(kept)
    return q[:, :k], r[:k, :k], np.array(kept, int)


def gathered(rows: DataFrame, keys: list[str], time: str, columns: list[str]) -> DataFrame:
    """One row per series: ``keys``, ``time`` and every column as an array in order of time."""
    series = rows.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(time, *columns))).alias("rows"))
    return series.select(*keys, *[F.col(f"rows.{c}").alias(c) for c in (time, *columns)])


def design(columns: list[str]) -> Column:
    """The array columns of ``gathered`` rows as one array, term after term."""
    return F.flatten(F.array(*[F.col(c).cast("array<double>") for c in columns]))


def fit_series(series: DataFrame, target: str, x: str, tol: float = TOLERANCE) -> DataFrame:
    """Add ``coef`` and ``fitted`` to rows with a series' ``target`` and design ``x``; drops ``x``.

    ``x`` has the values of the first term, then the second, and so on. A term that adds no rank
    has a null coefficient; fitted values are the projection on all terms either way.
    """
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, solved = None, None
        for batch in batches:
            coefs, fits = [], []
            for y, terms in zip(batch.column(target), batch.column(x)):
                y, terms = (np.asarray(part.values, float) for part in (y, terms))
                if last is None or len(y) != len(solved[0]) or not np.array_equal(terms, last):
                    last, solved = terms, orthogonal_columns(terms.reshape(-1, len(y)).T, tol)
                q, r, kept = solved
                along = q.T @ y
                coef = np.full(len(terms) // len(y), None, object)
                coef[kept] = np.linalg.solve(r, along).tolist()
                coefs.append(coef.tolist())
                fits.append((q @ along).tolist())
            others = [name for name in batch.schema.names if name != x]
            yield pa.record_batch([*map(batch.column, others), pa.array(coefs, pa.list_(pa.float64())),
                                   pa.array(fits, pa.list_(pa.float64()))], [*others, "coef", "fitted"])

    doubles = T.ArrayType(T.DoubleType())
    kept_fields = [field for field in series.schema.fields if field.name != x]
    return series.mapInArrow(fit, T.StructType([*kept_fields, T.StructField("coef", doubles), T.StructField("fitted", doubles)]))


ship_by_value(sys.modules[__name__])
