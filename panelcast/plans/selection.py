"""Choosing a model for each series by how it did on held-out days."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.calendar import SEASONAL_TERMS
from panelcast.operators.design import with_seasonal_design
from panelcast.operators.series_fit import gathered
from panelcast.plans import common as C
from panelcast.plans.store_family import KEY

#: Errors this close count as equal; the simpler model, named first, is then taken.
SAME_ERROR = 1e-6


def mean_sales(y: np.ndarray, x: np.ndarray, new_x: np.ndarray) -> np.ndarray:
    return np.full(len(new_x), y.mean())


def last_week(y: np.ndarray, x: np.ndarray, new_x: np.ndarray) -> np.ndarray:
    """Sales of the latest known day with the same weekday; ``x`` has a row for every day."""
    ahead = new_x[:, 1] - x[-1, 1]
    return y[(len(y) - 1 + ahead - 7 * np.ceil(ahead / 7)).astype(int)]


def least_squares(terms: int) -> Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
    """A fit on the first ``terms`` terms of the seasonal design, which begins with a line."""
    return lambda y, x, new_x: new_x[:, :terms] @ np.linalg.lstsq(x[:, :terms], y, rcond=None)[0]


#: Models from simple to complex, each with the train rows it needs.
MODELS = {"mean": (1, mean_sales), "last_week": (7, last_week), "trend": (2, least_squares(2)),
          "seasonal": (60, least_squares(len(SEASONAL_TERMS)))}


def choose(y: np.ndarray, x: np.ndarray, new_x: np.ndarray, n_train: int) -> tuple[str | None, float | None, np.ndarray]:
    """The best model's name, its error after the first ``n_train`` days, and its forecast for ``new_x``."""
    if not len(y):
        return None, None, np.full(len(new_x), np.nan)
    name, error = "mean", None
    if 0 < n_train < len(y):
        errors = {}
        for model, (needed, predict) in MODELS.items():
            if n_train >= needed:
                guess = np.maximum(predict(y[:n_train], x[:n_train], x[n_train:]), 0)
                errors[model] = float(np.sqrt(np.mean((np.log1p(guess) - np.log1p(y[n_train:])) ** 2)))
        name = next(model for model, x in errors.items() if x <= min(errors.values()) + SAME_ERROR)
        error = errors[name]
    return name, error, np.maximum(MODELS[name][1](y, x, new_x), 0)


def _forecasts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        parts = []
        for row in frame.itertuples():
            sales, known = np.array(row.sales, float), np.array(row.known, bool)
            x = np.column_stack([np.array(getattr(row, term), float) for term in SEASONAL_TERMS])
            name, error, values = choose(sales[known], x[known], x[~known], int(np.sum(row.train)))
            parts.append(pd.DataFrame({"id": np.array(row.id)[~known].astype("int64"), "model": name,
                                       "valid_rmsle": error, "forecast": values}))
        for part in parts:
            yield part.astype({"model": object}).replace({np.nan: None})


def best_model_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every plan row's forecast by the model that did best for its store and family after 1 July 2017.

    The days of a series and of its plan, bounded by the calendar, are fitted together in one row.
    """
    panel = C.daily_panel_in_range(spark, tables_dir).select(*KEY, "date", "sales", F.lit(None).cast("long").alias("id"))
    planned = C.plan(spark, tables_dir).select(*KEY, "date", F.lit(None).cast("double").alias("sales"), "id")
    first = panel.groupBy(*KEY).agg(F.min("date").alias("first"))
    rows = (panel.unionByName(planned).join(first, KEY, "left")
            .withColumn("t", F.coalesce(F.datediff("date", "first") + 1, F.lit(1)).cast("long"))
            .withColumns({"known": F.col("id").isNull(), "train": F.col("id").isNull() & (C.cutoff_split() == "train")}))
    series = gathered(with_seasonal_design(rows), KEY, "date", ["sales", "id", "known", "train", *SEASONAL_TERMS])
    chosen = series.drop(*KEY, "date").mapInPandas(_forecasts, "id long, model string, valid_rmsle double, forecast double")
    out = C.plan(spark, tables_dir).select("id", *KEY, "date").join(chosen, "id")
    return C.publish(spark, out, "best_model_forecast")
