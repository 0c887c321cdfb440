"""Series diagnostics: periodogram and partial autocorrelation, as aggregates."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.series_fit import gathered
from panelcast.workers import ship_by_value


def periodogram(df: DataFrame, keys: list[str], time: str, value: str) -> DataFrame:
    """Power at each Fourier frequency ``k / n`` of every series (``k = 1..n // 2``).

    ``z`` is the series minus its mean and ``j`` the 0-based position. Every
    row adds its ``z cos(2 pi k j / n)`` and ``z sin(2 pi k j / n)`` to each
    frequency's sums; the sums are an ordinary grouped aggregate, so series
    and frequencies spread over tasks. Power is ``2 (C^2 + S^2) / n^2``, not
    doubled at ``k = n / 2``; the powers add up to the population variance.
    Series with fewer than two rows give no rows.
    """
    part = Window.partitionBy(*keys) if keys else Window.partitionBy()
    ordered = part.orderBy(time)
    rows = df.select(*keys, (F.row_number().over(ordered) - 1).alias("j"),
                     F.count(F.lit(1)).over(part).alias("n"),
                     (F.col(value) - F.avg(value).over(part)).alias("z"))
    rows = rows.where(F.col("n") >= 2)
    spread = rows.select(*keys, "j", "n", "z",
                         F.explode(F.sequence(F.lit(1), (F.col("n") / 2).cast("int"))).alias("k"))
    angle = 2.0 * math.pi * F.col("k") * F.col("j") / F.col("n")
    sums = spread.groupBy(*keys, "k", "n").agg(F.sum(F.col("z") * F.cos(angle)).alias("c"),
                                                F.sum(F.col("z") * F.sin(angle)).alias("s"))
    factor = F.when(2 * F.col("k") == F.col("n"), 1.0).otherwise(2.0)
    power = factor * (F.col("c") * F.col("c") + F.col("s") * F.col("s")) / (F.col("n") * F.col("n"))
    return sums.select(*keys, F.col("k").cast("int").alias("k"),
                       (F.col("k") / F.col("n")).alias("frequency"), power.alias("power"))


def partial_autocorrelation(df: DataFrame, keys: list[str], time: str, value: str,
                            max_lag: int) -> DataFrame:
    """Yule-Walker partial autocorrelations for lags ``1..max_lag`` (``k < n``) per series.

    Autocovariances (series minus its mean, divisor ``n``) are one grouped
    aggregate of lagged products. The Durbin-Levinson recursion then runs as
    column arithmetic on that single row per series, entirely in the JVM.
    A constant series gets null. ``significant`` flags ``|pacf| > 1.96 / sqrt(n)``.
    """
    part = Window.partitionBy(*keys) if keys else Window.partitionBy()
    ordered = part.orderBy(time)
    varies = F.min(value).over(part) < F.max(value).over(part)
    z = F.when(varies, F.col(value) - F.avg(value).over(part)).otherwise(0.0)
    rows = df.select(*keys, time, z.alias("z"))
    lagged = rows.select(*keys, "z", *[F.lag("z", k).over(ordered).alias(f"z{k}")
                                       for k in range(1, max_lag + 1)])
    acov = lagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col("z") * (F.col("z") if k == 0 else F.col(f"z{k}"))).alias(f"g{k}")
          for k in range(0, max_lag + 1)])
    r = {k: F.try_divide(F.coalesce(F.col(f"g{k}"), F.lit(0.0)), F.col("g0")) for k in range(1, max_lag + 1)}
    # Durbin-Levinson: phi[k][k] is the partial autocorrelation at lag k.
    stage = acov.select(*keys, "n", *[r[k].alias(f"r{k}") for k in r])
    for k in range(1, max_lag + 1):
        if k == 1:
            pkk = F.col("r1")
        else:
            num = F.col(f"r{k}")
            den = F.lit(1.0)
            for j in range(1, k):
                num = num - F.col(f"phi{k - 1}_{j}") * F.col(f"r{k - j}")
                den = den - F.col(f"phi{k - 1}_{j}") * F.col(f"r{j}")
            pkk = F.try_divide(num, den)
        cols = [pkk.alias(f"phi{k}_{k}")]
        for j in range(1, k):
            cols.append((F.col(f"phi{k - 1}_{j}") - pkk * F.col(f"phi{k - 1}_{k - j}")).alias(f"phi{k}_{j}"))
        stage = stage.select("*", *cols)
    lags = F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"phi{k}_{k}").alias("pacf"))
                     for k in range(1, max_lag + 1)])
    out = stage.select(*keys, "n", F.inline(lags)).where(F.col("lag") < F.col("n"))
    bound = 1.96 / F.sqrt(F.col("n").cast("double"))
    return out.select(*keys, F.col("lag").cast("int").alias("lag"), "pacf",
                      (F.abs("pacf") > bound).alias("significant"))


def strongest_cycles(df: DataFrame, keys: list[str], time: str, value: str, top: int) -> DataFrame:
    """The ``top`` Fourier frequencies of largest power per series, by FFT.

    Same power definition as ``periodogram`` (demeaned series, ``k = 1..n // 2``,
    not doubled at ``k = n / 2``). A series is one row of its values in order,
    bounded by the calendar, and series of one length are transformed together;
    the row-by-frequency expansion of ``periodogram`` would grow with the square
    of the length. Ties in power go to the lower frequency. Series with fewer
    than two rows or with missing values give no rows.
    """
    cycle = T.StructType([T.StructField("rank", T.IntegerType()), T.StructField("k", T.IntegerType()),
                          T.StructField("frequency", T.DoubleType()), T.StructField("power", T.DoubleType())])
    series = gathered(df.select(*keys, time, F.col(value).cast("double").alias("_v")), keys, time, ["_v"])
    whole = series.where((F.size("_v") >= 2) & ~F.exists("_v", lambda x: x.isNull() | F.isnan(x)))
    schema = T.StructType([*[df.schema[k] for k in keys], T.StructField("cycles", T.ArrayType(cycle))])
    return whole.select(*keys, "_v").mapInArrow(_top_cycles(top), schema).select(*keys, F.inline("cycles"))


def _top_cycles(top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("_v")
            sizes = values.value_lengths().to_numpy()
            flat, starts = values.flatten().to_numpy(), np.cumsum(sizes) - sizes
            found = np.empty(len(sizes), object)
            for n in np.unique(sizes):
                at = np.flatnonzero(sizes == n)
                z = flat[starts[at, None] + np.arange(n)]
                power = 2.0 * np.abs(np.fft.rfft(z - z.mean(axis=1, keepdims=True))[:, 1:n // 2 + 1]) ** 2 / n ** 2
                if n % 2 == 0:
                    power[:, -1] /= 2.0
                best = np.argsort(-power, axis=1, kind="stable")[:, :top]
                for i, ks, powers in zip(at, (best + 1).tolist(), np.take_along_axis(power, best, 1).tolist()):
                    found[i] = [{"rank": rank, "k": k, "frequency": k / int(n), "power": p}
                                for rank, (k, p) in enumerate(zip(ks, powers), 1)]
            kind = pa.list_(pa.struct([("rank", pa.int32()), ("k", pa.int32()), ("frequency", pa.float64()), ("power", pa.float64())]))
            keys = [name for name in batch.schema.names if name != "_v"]
            yield pa.record_batch([*map(batch.column, keys), pa.array(found.tolist(), kind)], [*keys, "cycles"])

    return run


ship_by_value(sys.modules[__name__])
