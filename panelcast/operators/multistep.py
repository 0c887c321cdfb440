"""Multistep forecasting: supervised frames and linear step models.

The training frame pools every series: four lags of the value and sixteen
step targets (step 1 is the row itself). All linear strategies are fitted
from one pooled cross-product matrix of ``[const, lags, code, y_1..y_16]``,
so the whole family of step models costs one pass over the data:

* direct: one least-squares model per step on the base features;
* DirRec: model ``h`` also sees the true steps ``1..h-1`` when trained and
  the earlier models' predictions when scoring;
* recursive: the step-1 model rolled forward on its own output.

Because each model is linear, a chained or recursive prediction is itself a
linear function of the base features; its effective coefficients are
computed once on the driver and scoring is a single projection.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numeric import clip_lower
from panelcast.operators.linalg import gram, solve_normal_equations, unpack
from panelcast.operators.windows import add_lags, add_step_targets


def lag_names(lags: int) -> list[str]:
    return [f"sales_lag_{k}" for k in range(1, lags + 1)]


def step_names(steps: int) -> list[str]:
    return [f"y_step_{h}" for h in range(1, steps + 1)]


def multistep_frame(panel: DataFrame, keys: list[str], time: str, value: str,
                    lags: int, steps: int) -> DataFrame:
    """Lags ``1..lags`` and step targets ``1..steps`` per row; only complete rows.

    Offsets count rows of each series. A series with ``n`` rows yields
    ``max(0, n - lags - steps + 1)`` rows.
    """
    base = panel.select(*keys, time, value)
    framed = add_step_targets(add_lags(base, value, list(range(1, lags + 1)), keys, time,
                                       name="sales_lag_{k}"),
                              value, steps, keys, time)
    return framed.drop(value).dropna(subset=[*lag_names(lags), *step_names(steps)])


def pooled_cross_products(df: DataFrame, cols: list[str]) -> np.ndarray:
    """``Z'Z`` of the listed columns over all complete rows, as a driver-side matrix."""
    row = gram(df, [], cols, []).first()
    if row is None or not row["n"]:
        return np.zeros((len(cols), len(cols)))
    return unpack(row["zz"], len(cols))


def direct_coefficients(zz: np.ndarray, p: int, steps: int) -> list[np.ndarray]:
    """One least-squares model per step on the first ``p`` columns."""
    beta, _, _ = solve_normal_equations(zz[:p, :p], zz[:p, p:p + steps])
    return [beta[:, h] for h in range(steps)]


def dirrec_coefficients(zz: np.ndarray, p: int, steps: int) -> list[np.ndarray]:
    """Effective base coefficients of the DirRec chain.

    Model ``h`` is fitted on the base columns plus the true steps ``1..h-1``.
    Feeding it the earlier predictions instead makes its output linear in the
    base columns with coefficients ``b_h + sum_j c_hj * gamma_j``.
    """
    gammas: list[np.ndarray] = []
    for h in range(steps):
        feats = list(range(p)) + [p + j for j in range(h)]
        target = p + h
        beta, _, _ = solve_normal_equations(zz[np.ix_(feats, feats)], zz[np.ix_(feats, [target])])
        b = beta[:, 0]
        gamma = b[:p].copy()
        for j in range(h):
            gamma = gamma + b[p + j] * gammas[j]
        gammas.append(gamma)
    return gammas


def recursive_coefficients(beta: np.ndarray, lag_slots: list[int], steps: int) -> list[np.ndarray]:
    """Effective base coefficients of a one-step model rolled forward ``steps`` times.

    ``beta`` weighs the base columns; ``lag_slots`` are the positions of lags
    1..k in that base. Each prediction becomes lag 1 and older lags shift.
    """
    p = len(beta)
    lags = [np.eye(p)[slot] for slot in lag_slots]
    out = []
    for _ in range(steps):
        pred = np.zeros(p)
        for i in range(p):
            pred = pred + beta[i] * (lags[lag_slots.index(i)] if i in lag_slots else np.eye(p)[i])
        out.append(pred)
        lags = [pred] + lags[:-1]
    return out


def linear_value(coef: np.ndarray, cols: list[str]) -> Column:
    total = F.lit(0.0)
    for b, c in zip(coef, cols):
        total = total + F.lit(float(b)) * F.col(c).cast("double")
    return total


def step_rows(coefs: list[np.ndarray], base: list[str], with_target: bool) -> Column:
    """Array of ``(step, [target,] prediction)`` structs, prediction clipped at 0."""
    items = []
    for h, coef in enumerate(coefs, start=1):
        fields = [F.lit(h).alias("step")]
        if with_target:
            fields.append(F.col(f"y_step_{h}").alias("target"))
        fields.append(clip_lower(linear_value(coef, base)).alias("prediction"))
        items.append(F.struct(*fields))
    return F.array(*items)
