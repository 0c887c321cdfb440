"""Multistep jobs: the pooled training table and the 16-step forecasters."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import Regressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators.multistep import (
    dirrec_coefficients, direct_coefficients, lag_names, multistep_frame, pooled_cross_products,
    recursive_coefficients, step_names, step_rows,
)
from panelcast.functions.numeric import clip_lower, rmsle
from panelcast.operators.panel import label_codes
from panelcast.operators.trees import FittedModel, fit_regressor, fit_regressors
from panelcast.operators.windows import lag_of, lead_of
from panelcast.plans import common as C

LAGS = C.MULTISTEP_LAGS
STEPS = C.MULTISTEP_STEPS
BASE = ["const", *lag_names(LAGS), "family_code"]
TABLE_COLUMNS = ["family", "family_code", "date", *lag_names(LAGS), *step_names(STEPS)]


def _ranged_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.in_range(C.family_panel(spark, tables_dir)).select("family", "date", "sales")


def training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four sales lags, sixteen step targets and the family code per family and day.

    Codes rank the families that have rows in the modelling range; the code
    table is one row per family, a small fixed dimension, and is broadcast.
    """
    panel = _ranged_panel(spark, tables_dir)
    codes = label_codes(panel, "family", "family_code")
    framed = multistep_frame(panel, ["family"], "date", "sales", LAGS, STEPS)
    return C.materialize_small(framed.join(F.broadcast(codes), "family").select(*TABLE_COLUMNS))


def multistep_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled table of four sales lags and sixteen step targets per family and day."""
    return training_table(spark, tables_dir)


def feature_table_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, features and steps of the multistep training table per family."""
    table = training_table(spark, tables_dir)
    return table.groupBy("family").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "family", "n_rows", F.lit(LAGS + 1).alias("n_features"), F.lit(STEPS).alias("n_steps"))


# Named supervised-window cases: (steps, lags, lead time).
WINDOW_CASES = [
    ("steps3_lags4_lead2", 3, 4, 2),
    ("steps1_lags3_lead1", 1, 3, 1),
    ("steps3_lags4_lead1", 3, 4, 1),
]


def lead_time_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supervised windows for each named (steps, lags, lead time) case, as long rows."""
    panel = _ranged_panel(spark, tables_dir)
    max_lag = max(lead + lags - 1 for _, _, lags, lead in WINDOW_CASES)
    max_step = max(steps for _, steps, _, _ in WINDOW_CASES)
    key = ["family"]
    shifted = panel.select(
        "family", "date",
        *[lag_of("sales", m, key, "date").alias(f"b{m}") for m in range(1, max_lag + 1)],
        *[(F.col("sales") if h == 0 else lead_of("sales", h, key, "date")).alias(f"f{h}")
          for h in range(0, max_step)])
    pieces = []
    for name, steps, lags, lead in WINDOW_CASES:
        items = [F.struct(F.lit(name).alias("case"), F.lit("step").alias("kind"),
                          F.lit(h).alias("offset"), F.col(f"f{h - 1}").alias("value"))
                 for h in range(1, steps + 1)]
        items += [F.struct(F.lit(name).alias("case"), F.lit("lag").alias("kind"),
                           F.lit(m).alias("offset"), F.col(f"b{m}").alias("value"))
                  for m in range(lead, lead + lags)]
        complete = F.lit(True)
        for h in range(1, steps + 1):
            complete = complete & F.col(f"f{h - 1}").isNotNull()
        for m in range(lead, lead + lags):
            complete = complete & F.col(f"b{m}").isNotNull()
        pieces.append(F.when(complete, F.array(*items)).otherwise(F.array_repeat(items[0], 0)))
    return shifted.select("family", "date", F.inline(F.concat(*pieces))).select(
        "family", "date", "case", "kind", F.col("offset").cast("int").alias("offset"), "value")


def _with_const(table: DataFrame) -> DataFrame:
    return table.withColumn("const", F.lit(1.0))


def direct_multistep_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen independent pooled least-squares models, one per step, scored in-sample."""
    table = _with_const(training_table(spark, tables_dir))
    zz = pooled_cross_products(table, [*BASE, *step_names(STEPS)])
    coefs = direct_coefficients(zz, len(BASE), STEPS)
    return table.select("family", "date", F.inline(step_rows(coefs, BASE, with_target=True)))


def dirrec_linear_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The DirRec chain with least-squares models, scored in-sample on every table row."""
    table = _with_const(training_table(spark, tables_dir))
    zz = pooled_cross_products(table, [*BASE, *step_names(STEPS)])
    coefs = dirrec_coefficients(zz, len(BASE), STEPS)
    return table.select("family", "date", F.inline(step_rows(coefs, BASE, with_target=False)))


def last_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per family with at least four rows in the range: its last four sales values and code."""
    panel = _ranged_panel(spark, tables_dir)
    codes = label_codes(panel, "family", "family_code")
    back = F.row_number().over(Window.partitionBy("family").orderBy(F.col("date").desc()))
    recent = panel.withColumn("_back", back).where(F.col("_back") <= LAGS)
    lags = recent.groupBy("family").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.max(F.when(F.col("_back") == k, F.col("sales"))).alias(f"sales_lag_{k}")
          for k in range(1, LAGS + 1)])
    return lags.where(F.col("_n") == LAGS).join(F.broadcast(codes), "family").drop("_n")


def future_dates(step: F.Column) -> F.Column:
    return F.date_add(F.to_date(F.lit(C.RANGE_END)), step)


def recursive_multistep_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pooled one-step model rolled forward 16 days past the data on its own output."""
    table = _with_const(training_table(spark, tables_dir))
    zz = pooled_cross_products(table, [*BASE, "y_step_1"])
    beta = direct_coefficients(zz, len(BASE), 1)[0]
    slots = [BASE.index(n) for n in lag_names(LAGS)]
    coefs = recursive_coefficients(beta, slots, STEPS)
    start = _with_const(last_lags(spark, tables_dir))
    rows = start.select("family", F.inline(step_rows(coefs, BASE, with_target=False)))
    return rows.select("family", future_dates(F.col("step")).alias("date"),
                       F.col("step").cast("int").alias("step"), "prediction")


TREE_BASE = [*lag_names(LAGS), "family_code"]


def _chain_features(h: int) -> list[str]:
    return [*TREE_BASE, *[f"c_{j}" for j in range(1, h)]]


def fit_dirrec(table: DataFrame, regressor: Regressor | None = None) -> list[FittedModel]:
    """Sixteen models; model h sees the base features and the true steps 1..h-1.

    ``regressor`` is any estimator of ``pyspark.ml.regression``; boosted trees by default.
    """
    train = table.select("*", *[F.col(f"y_step_{j}").alias(f"c_{j}") for j in range(1, STEPS)])
    specs = [(_chain_features(h), f"y_step_{h}") for h in range(1, STEPS + 1)]
    return fit_regressors(train, specs, regressor)


def score_chain(models, rows: DataFrame) -> DataFrame:
    """Feed each model the earlier models' predictions in place of the true steps."""
    scored = rows
    for h, model in enumerate(models, start=1):
        scored = model.transform(scored, f"p_{h}").withColumn(f"c_{h}", F.col(f"p_{h}"))
    return scored


def dirrec_chain_forecast(spark: SparkSession, tables_dir: str, regressor: Regressor | None = None) -> DataFrame:
    """Sixteen chained boosted step models, scored in-sample on every table row."""
    table = training_table(spark, tables_dir)
    models = fit_dirrec(table, regressor)
    scored = score_chain(models, table.select("family", "date", *TREE_BASE, *step_names(STEPS)))
    items = F.array(*[F.struct(F.lit(h).alias("step"), F.col(f"y_step_{h}").alias("target"),
                               clip_lower(F.col(f"p_{h}")).alias("prediction"))
                      for h in range(1, STEPS + 1)])
    return scored.select("family", "date", F.inline(items))


def future_multistep_forecast(spark: SparkSession, tables_dir: str, regressor: Regressor | None = None) -> DataFrame:
    """Each family's next 16 days from the chained boosted step models and its last four values."""
    models = fit_dirrec(training_table(spark, tables_dir), regressor)
    scored = score_chain(models, last_lags(spark, tables_dir))
    items = F.array(*[F.struct(F.lit(h).alias("step"), clip_lower(F.col(f"p_{h}")).alias("prediction"))
                      for h in range(1, STEPS + 1)])
    rows = scored.select("family", F.inline(items))
    return rows.select("family", future_dates(F.col("step")).alias("date"), "step", "prediction")


def direct_tree_forecast(spark: SparkSession, tables_dir: str, regressor: Regressor | None = None) -> DataFrame:
    """Sixteen independent boosted step models on lags and family code, scored in-sample."""
    table = training_table(spark, tables_dir)
    models = fit_regressors(table, [(TREE_BASE, f"y_step_{h}") for h in range(1, STEPS + 1)], regressor)
    scored = table
    for h, model in enumerate(models, start=1):
        scored = model.transform(scored, f"p_{h}")
    items = F.array(*[F.struct(F.lit(h).alias("step"), F.col(f"y_step_{h}").alias("target"),
                               clip_lower(F.col(f"p_{h}")).alias("prediction"))
                      for h in range(1, STEPS + 1)])
    return scored.select("family", "date", F.inline(items))


def roll_forward(model: FittedModel, rows: DataFrame) -> DataFrame:
    """Add ``p_1`` to ``p_16``: a one-step model's predictions, each fed back as the newest lag."""
    state, lags = rows, lag_names(LAGS)
    for h in range(1, STEPS + 1):
        state = model.transform(state, f"p_{h}")
        shifted = [F.col(f"p_{h}").alias(lags[0])] + [F.col(lags[k - 1]).alias(lags[k]) for k in range(1, LAGS)]
        keep = [c for c in state.columns if c not in lags]
        state = state.select(*keep, *shifted)
    return state


def recursive_tree_forecast(spark: SparkSession, tables_dir: str, regressor: Regressor | None = None) -> DataFrame:
    """One boosted one-step model rolled forward 16 days on its own unclipped output."""
    model = fit_regressor(training_table(spark, tables_dir), TREE_BASE, "y_step_1", regressor)
    state = roll_forward(model, last_lags(spark, tables_dir))
    items = F.array(*[F.struct(F.lit(h).alias("step"), clip_lower(F.col(f"p_{h}")).alias("prediction"))
                      for h in range(1, STEPS + 1)])
    rows = state.select("family", F.inline(items))
    return rows.select("family", future_dates(F.col("step")).alias("date"), "step", "prediction")


def compare_strategies(train: DataFrame, valid: DataFrame, regressor: Regressor | None = None) -> DataFrame:
    """Error of each strategy at every step of the ``valid`` rows, with models that saw ``train`` only.

    At the first step all strategies use the same model.
    """
    direct = fit_regressors(train, [(TREE_BASE, f"y_step_{h}") for h in range(1, STEPS + 1)], regressor)
    each = valid
    for h, model in enumerate(direct, start=1):
        each = model.transform(each, f"p_{h}")
    scored = {"direct": each, "recursive": roll_forward(direct[0], valid), "dirrec": score_chain(fit_dirrec(train, regressor), valid)}
    steps = F.inline(F.array(*[F.struct(F.lit(h).alias("step"), F.col(f"y_step_{h}").alias("sales"),
                                        clip_lower(F.col(f"p_{h}")).alias("prediction")) for h in range(1, STEPS + 1)]))
    long = [rows.select(F.lit(name).alias("strategy"), steps) for name, rows in scored.items()]
    return reduce(DataFrame.unionAll, long).groupBy("strategy", "step").agg(
        F.count(F.lit(1)).alias("n_rows"), rmsle(F.col("prediction"), F.col("sales")).alias("rmsle"))


def multistep_strategy_comparison(spark: SparkSession, tables_dir: str, regressor: Regressor | None = None) -> DataFrame:
    """Errors of direct, recursive and chained 16-step forecasts on days after 1 July 2017.

    Rows whose last target lies beyond that day are kept out of training.
    """
    ahead = _ranged_panel(spark, tables_dir).select(
        "family", "date", lead_of("date", STEPS - 1, ["family"], "date").alias("last_target"))
    table = C.materialize_small(training_table(spark, tables_dir).join(ahead, ["family", "date"]))
    cutoff = F.to_date(F.lit(C.HOLDOUT_CUTOFF))
    return compare_strategies(table.where(F.col("last_target") <= cutoff), table.where(F.col("date") > cutoff), regressor)
