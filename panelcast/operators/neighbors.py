"""Exact k-nearest-neighbour regression against a family-level pool.

The pool (the training residuals of a family-level panel) is dealt out by group, and every query
row meets each group in a task of its own, which keeps the k nearest rows. The k best of all
groups are then averaged. Distances are plain Euclidean on unscaled features; ties go to the pool
row that comes first in the given order.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.workers import ship_by_value

QUERY_BLOCK = 256


def _nearest(q: np.ndarray, pool_x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices and squared distances of the ``k`` nearest pool rows per query row.

    A stable sort keeps equal distances in pool order, which is the tie rule.
    """
    d2 = np.zeros((len(q), len(pool_x)))
    for j in range(q.shape[1]):
        diff = q[:, j:j + 1] - pool_x[None, :, j]
        d2 += diff * diff
    idx = np.argsort(d2, axis=1, kind="stable")[:, :k]
    return idx, np.take_along_axis(d2, idx, axis=1)


def _candidates(keys: list[str], features: list[str], order: list[str], k: int):
    """Per query row, the ``k`` nearest rows of one group, with distance and tie order."""
    def search(queries: pd.DataFrame, pool: pd.DataFrame) -> pd.DataFrame:
        pool = pool.sort_values([f"_o{j}" for j in range(len(order))], kind="stable")
        take = min(k, len(pool))
        x, q = pool[features].to_numpy(float), queries[features].to_numpy(float)
        blocks = [_nearest(q[i:i + QUERY_BLOCK], x, take) for i in range(0, len(q), QUERY_BLOCK)]
        idx, d2 = (np.concatenate([b[i] for b in blocks]).ravel() if blocks else np.empty(0, int) for i in (0, 1))
        found = queries[keys].loc[queries.index.repeat(take)].reset_index(drop=True)
        near = pool.iloc[idx].reset_index(drop=True)
        return found.assign(_d2=d2, _y=near["_y"], **{f"_o{j}": near[f"_o{j}"] for j in range(len(order))})

    return search


def knn_mean(queries: DataFrame, pool: DataFrame, features: list[str], target: str, group: str,
             order: list[str], query_keys: list[str], k: int = 5, out: str = "knn") -> DataFrame:
    """Add ``out`` = mean ``target`` of the ``k`` pool rows nearest to each query row.

    ``group`` is a column of the pool with few distinct values, such as the product family, and
    not null. ``order`` sorts pool rows for the tie rule. ``query_keys`` identify a query row.
    Query rows keep their other columns; features must be non-null on both sides. An empty pool
    gives null.
    """
    groups = [row[0] for row in pool.select(group).distinct().collect()]
    kind = pool.schema[group].dataType
    numbers = [F.col(f).cast("double").alias(f) for f in features]
    asked = queries.select(*query_keys, *numbers, F.explode(
        F.array(*map(F.lit, groups)).cast(T.ArrayType(kind))).alias("_group"))
    held = pool.select(F.col(group).alias("_group"), *numbers, F.col(target).cast("double").alias("_y"),
                       *[F.col(c).alias(f"_o{j}") for j, c in enumerate(order)])
    schema = T.StructType([queries.schema[c] for c in query_keys]
                          + [T.StructField("_d2", T.DoubleType()), T.StructField("_y", T.DoubleType())]
                          + [T.StructField(f"_o{j}", pool.schema[c].dataType) for j, c in enumerate(order)])
    candidates = (asked.groupBy("_group").cogroup(held.groupBy("_group"))
                  .applyInPandas(_candidates(query_keys, features, order, k), schema))
    rank = F.row_number().over(Window.partitionBy(*query_keys).orderBy("_d2", *[f"_o{j}" for j in range(len(order))]))
    best = candidates.withColumn("_rank", rank).where(F.col("_rank") <= k).groupBy(*query_keys).agg(F.avg("_y").alias(out))
    return queries.drop(*features).join(best, query_keys, "left")


ship_by_value(sys.modules[__name__])
