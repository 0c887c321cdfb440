"""Many small least-squares fits in one distributed pass.

MLlib fits one model per call, which cannot serve thousands of series.
Instead, the cross products ``z_i * z_j`` of the design and target columns
are summed per series key in one JVM aggregate (map-side partial sums, one
shuffle row per key and partition). Each key's normal equations are then a
few hundred numbers, solved in a vectorised Python task that receives only
those sums, never the series' rows. Fitted values come back as a plain
column expression after a join on the keys.

The solve scales every column to unit length and sweeps left to right,
dropping a column whose squared residual norm, relative to its own, falls
below ``tol`` once projected on the columns already kept (an all-zero
column is never kept). Fitted values are then the projection of the target
on the design's column space, which is unique even when terms are collinear
or the series is shorter than the design.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.workers import ship_by_value

DEFAULT_TOL = 1e-10


def _pairs(m: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(m) for j in range(i, m)]


def gram(df: DataFrame, keys: list[str], features: list[str], targets: list[str]) -> DataFrame:
    """Per key: row count ``n`` and the packed upper triangle of ``Z'Z``, ``Z = [X | Y]``.

    Rows with a null in any feature or target are left out, so every sum
    covers the same rows.
    """
    cols = [*features, *targets]
    complete = df.dropna(subset=cols)
    z = [f"CAST(`{c}` AS DOUBLE)" for c in cols]
    # One SQL expression for all sums: hundreds of Column objects would each
    # cost driver round trips to build, for the same plan.
    sums = ", ".join(f"sum({z[i]} * {z[j]})" for i, j in _pairs(len(cols)))
    return complete.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                       F.expr(f"array({sums})").alias("zz"))


def unpack(packed, m: int) -> np.ndarray:
    """Symmetric ``m x m`` matrix from its packed upper triangle."""
    full = np.zeros((m, m))
    iu = np.triu_indices(m)
    full[iu] = np.asarray(packed, dtype=float)
    return full + np.triu(full, 1).T


def solve_normal_equations(g: np.ndarray, b: np.ndarray, tol: float = DEFAULT_TOL):
    """Least-squares coefficients from ``X'X`` (p x p) and ``X'Y`` (p x q).

    Returns ``(beta, kept, rank)``: dropped columns get coefficient 0.
    """
    p = g.shape[0]
    diag = np.clip(np.diag(g), 0.0, None)
    norm = np.sqrt(diag)
    scale = np.divide(1.0, norm, out=np.zeros(p), where=norm > 0)
    a = g * np.outer(scale, scale)
    chol = np.zeros((p, p))
    kept: list[int] = []
    for j in range(p):
        if norm[j] <= 0:
            continue
        k = len(kept)
        if k:
            y = np.linalg.solve(chol[:k, :k], a[kept, j])
            resid = a[j, j] - float(y @ y)
        else:
            y = np.empty(0)
            resid = a[j, j]
        if resid > tol:
            chol[k, :k] = y
            chol[k, k] = np.sqrt(resid)
            kept.append(j)
    beta = np.zeros((p, b.shape[1]))
    rank = len(kept)
    if rank:
        lk = chol[:rank, :rank]
        rhs = b[kept] * scale[kept][:, None]
        w = np.linalg.solve(lk.T, np.linalg.solve(lk, rhs))
        beta[kept] = w * scale[kept][:, None]
    mask = np.zeros(p, dtype=bool)
    mask[kept] = True
    return beta, mask, rank


def _solver(p: int, q: int, tol: float, key_names: list[str]):
    m = p + q

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            coefs, kept, ranks = [], [], []
            for packed in pdf["zz"]:
                full = unpack(packed, m)
                beta, mask, rank = solve_normal_equations(full[:p, :p], full[:p, p:], tol)
                coefs.append(beta.T.ravel().tolist())
                kept.append(mask.tolist())
                ranks.append(rank)
            out = pdf[key_names + ["n"]].copy()
            out["rank"] = ranks
            out["coef"] = coefs
            out["kept"] = kept
            yield out

    return solve


def least_squares(df: DataFrame, keys: list[str], features: list[str], targets: list[str] | str,
                  tol: float = DEFAULT_TOL) -> DataFrame:
    """Fit every key's targets on ``features``; one row per key.

    Output: the keys, ``n`` (rows used), ``rank``, ``coef`` (``q * p`` doubles,
    target-major) and ``kept`` (which features add rank).
    """
    targets = [targets] if isinstance(targets, str) else list(targets)
    g = gram(df, keys, features, targets)
    key_fields = [g.schema[k] for k in keys]
    schema = T.StructType([*key_fields,
                           T.StructField("n", T.LongType()),
                           T.StructField("rank", T.IntegerType()),
                           T.StructField("coef", T.ArrayType(T.DoubleType())),
                           T.StructField("kept", T.ArrayType(T.BooleanType()))])
    return g.mapInPandas(_solver(len(features), len(targets), tol, keys), schema)


def least_squares_pooled(df: DataFrame, features: list[str], targets: list[str] | str,
                         tol: float = DEFAULT_TOL):
    """One pooled fit over all rows; returns ``(beta (p x q), kept, rank, n)`` on the driver.

    Only the packed sums reach the driver: ``(p + q)^2 / 2`` numbers, whatever
    the row count. Useful to inline a pooled model as literal coefficients.
    """
    targets = [targets] if isinstance(targets, str) else list(targets)
    row = gram(df, [], features, targets).first()
    p, q = len(features), len(targets)
    if row is None or row["n"] == 0:
        return np.zeros((p, q)), np.zeros(p, dtype=bool), 0, 0
    full = unpack(row["zz"], p + q)
    beta, mask, rank = solve_normal_equations(full[:p, :p], full[:p, p:], tol)
    return beta, mask, rank, int(row["n"])


def least_squares_per_label(df: DataFrame, key: str, features: list[str], target: str,
                            tol: float = DEFAULT_TOL) -> dict:
    """Fit per value of ``key`` when ``key`` is a small fixed dimension (such as family).

    The per-key sums are computed distributed; the few rows of sums (one per
    label, ``(p + 1)^2 / 2`` numbers each) are solved on the driver, which
    avoids a Python worker for a handful of tiny systems. Returns
    ``{label: (beta, kept, rank, n)}``.
    """
    p = len(features)
    fits = {}
    for row in gram(df, [key], features, [target]).collect():
        full = unpack(row["zz"], p + 1)
        beta, mask, rank = solve_normal_equations(full[:p, :p], full[:p, p:], tol)
        fits[row[key]] = (beta[:, 0], mask, rank, int(row["n"]))
    return fits


def _sql_double(value: float) -> str:
    value = float(value)
    if value != value or value in (float("inf"), float("-inf")):
        return f"CAST('{value}' AS DOUBLE)"
    return f"{value!r}D"


def _sql_string(value: str) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def coefficient_lookup(fits: dict, key: str) -> Column:
    """The row's coefficient array, looked up by its label in a literal map.

    The map is written as one SQL expression (a few hundred literals built
    as Column objects would each cost a driver round trip).
    """
    if not fits:
        return F.lit(None).cast("array<double>")
    entries = ", ".join(f"{_sql_string(label)}, array({', '.join(_sql_double(b) for b in beta)})"
                        for label, (beta, *_rest) in fits.items())
    return F.expr(f"try_element_at(map({entries}), `{key}`)")


def dot(coef: Column, features: list[str], offset: int = 0) -> Column:
    """``sum_i coef[offset + i] * feature_i`` as one column expression."""
    total = None
    for i, f in enumerate(features):
        term = coef.getItem(offset + i) * F.col(f).cast("double")
        total = term if total is None else total + term
    return total


def dot_literal(beta, features: list[str | Column]) -> Column:
    """Linear combination with coefficients known on the driver."""
    total = F.lit(0.0)
    for b, f in zip(beta, features):
        c = F.col(f) if isinstance(f, str) else f
        total = total + F.lit(float(b)) * c.cast("double")
    return total


def predict(df: DataFrame, model: DataFrame, keys: list[str], features: list[str],
            out: str = "fitted", broadcast_model: bool = False) -> DataFrame:
    """Add ``out`` = the key's linear combination of ``features`` (null without a model).

    ``broadcast_model`` is for models keyed by a bounded dimension (such as
    product family); otherwise adaptive execution sizes the join at run time.
    """
    m = model.select(*keys, F.col("coef").alias("_coef"), F.col("rank").alias("_rank"))
    if broadcast_model:
        m = F.broadcast(m)
    joined = df.join(m, keys, "left")
    return joined.withColumn(out, dot(F.col("_coef"), features)).drop("_coef")


ship_by_value(sys.modules[__name__])
