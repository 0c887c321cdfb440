"""Panels: averages per period, calendar filling, reshaping and label codes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def mean_by_period(df: DataFrame, keys: list[str], time: str, cols: list[str]) -> DataFrame:
    """Mean of each measure over all rows sharing ``keys`` and ``time``.

    Nulls are skipped; a period whose values are all null gets null. Spark
    computes partial sums per input partition before the shuffle, so a hot
    key costs one small partial row per partition.
    """
    return (df.groupBy(*keys, time)
              .agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]))


def period_bounds(label: str) -> tuple[dt.date, dt.date]:
    """First and last day of a partial date: '2017', '2017-07' or '2017-07-01'."""
    parts = [int(p) for p in label.split("-")]
    if len(parts) == 1:
        return dt.date(parts[0], 1, 1), dt.date(parts[0], 12, 31)
    if len(parts) == 2:
        first = dt.date(parts[0], parts[1], 1)
        nxt = dt.date(parts[0] + (parts[1] == 12), parts[1] % 12 + 1, 1)
        return first, nxt - dt.timedelta(days=1)
    day = dt.date(*parts)
    return day, day


def slice_time(df: DataFrame, time: str, start: str | None, end: str | None) -> DataFrame:
    """Rows whose ``time`` lies from the start of ``start`` to the end of ``end``.

    Bounds may be partial dates: ``slice_time(df, "date", "2017", "2017")`` is
    the whole year. Either end may be open. The bounds are literal dates, so
    on a stored column they reach the Parquet scan as pushed filters.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(time) >= F.lit(period_bounds(start)[0]))
    if end is not None:
        cond = cond & (F.col(time) <= F.lit(period_bounds(end)[1]))
    return df.where(cond)


def split_last_n(df: DataFrame, keys: list[str], time: str, n: int, out: str = "split") -> DataFrame:
    """Label the last ``n`` rows of each series 'valid' and the rest 'train' (no shuffling)."""
    from panelcast.operators.windows import series_window

    back = F.row_number().over(series_window(keys, time).orderBy(F.col(time).desc())) \
        if keys else F.row_number().over(Window.orderBy(F.col(time).desc()))
    return df.withColumn(out, F.when(back <= n, F.lit("valid")).otherwise(F.lit("train")))


def split_at(time: str, cutoff: str) -> "F.Column":
    """'train' through ``cutoff`` inclusive, 'valid' after it."""
    return F.when(F.col(time) <= F.lit(period_bounds(cutoff)[1]), F.lit("train")).otherwise(F.lit("valid"))


def fill_calendar(current: DataFrame, keys: list[str], time: str = "date",
                  measures: dict[str, object] | None = None) -> DataFrame:
    """Calendar-complete daily rows per series, from its first to its last date.

    One shuffle on ``keys``: each observed row looks up the next observed date
    of its series and emits itself plus the missing days before that date.
    Observed rows keep their values (nulls included); filled days take the
    values in ``measures`` and ``observed = false``.
    """
    measures = measures or {}
    w = Window.partitionBy(*keys).orderBy(time)
    with_next = current.withColumn("_next", F.lead(time).over(w))
    last_day = F.coalesce(F.date_sub(F.col("_next"), 1), F.col(time))
    expanded = with_next.withColumn("_day", F.explode(F.sequence(F.col(time), last_day)))
    observed = F.col("_day") == F.col(time)
    cols = [F.col(k) for k in keys]
    for name in current.columns:
        if name in keys or name == time:
            continue
        if name in measures:
            fill = F.lit(measures[name]).cast(current.schema[name].dataType)
            cols.append(F.when(observed, F.col(name)).otherwise(fill).alias(name))
    out = expanded.select(*cols, F.col("_day").alias(time), observed.alias("observed"))
    return out


def pivot_wide(df: DataFrame, key: str, time: str, measures: list[str], values: list[str]) -> DataFrame:
    """Long to wide: one row per ``time``, a column ``<position>|<measure>`` per key value.

    Positions count from 0 in ``values``, the key values to spread. Columns are named by them, as
    Spark doesn't tell apart names that differ only in case. Absent cells are null.
    """
    position = F.array_position(F.lit(values), F.col(key)) - 1
    cells = [F.first(F.when(F.col("_at") == i, F.col(m)), ignorenulls=True).alias(f"{i}|{m}")
             for i in range(len(values)) for m in measures]
    return df.withColumn("_at", position).groupBy(time).agg(*cells) if cells else df.select(time).distinct()


def unpivot_long(wide: DataFrame, key: str, time: str, measures: list[str], values: list[str]) -> DataFrame:
    """Wide to long: one row per ``time`` and key value with any non-null measure."""
    structs = [F.struct(F.lit(v).alias(key), *[F.col(f"`{i}|{m}`").alias(m) for m in measures])
               for i, v in enumerate(values)]
    return (wide.select(time, F.inline(F.array(*structs)))
            .dropna("all", subset=measures)
            .select(key, time, *measures))


def label_codes(df: DataFrame, col: str, code: str = "code") -> DataFrame:
    """0-based codes for the distinct values of ``col`` in ascending code-point order.

    Spark compares strings by UTF-8 bytes, which orders them by code point.
    The window runs over the distinct labels only (a small dimension).
    """
    labels = df.select(col).where(F.col(col).isNotNull()).distinct()
    return labels.select(col, (F.row_number().over(Window.orderBy(col)) - 1).cast("int").alias(code))


def first_labels(df: DataFrame, col: str, n: int) -> DataFrame:
    """The first ``n`` distinct values of ``col`` in label order (not by any measure)."""
    return df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col).limit(n)
