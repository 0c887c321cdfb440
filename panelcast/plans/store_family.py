"""Jobs on the calendar-complete store and family panel.

Here the number of series grows with the number of stores, so nothing is
broadcast on series keys: fits are grouped aggregates, windows partition by
``(store_nbr, family)`` and model tables join back on those keys with
shuffles that adaptive execution may turn into broadcasts when they are
measured small at run time.
"""

from __future__ import annotations

from pyspark.ml.regression import Regressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import SEASONAL_TERMS
from panelcast.functions.numeric import clip_lower, guarded, rmsle
from panelcast.operators.cleaning import valid_rows
from panelcast.operators.design import with_seasonal_design
from panelcast.operators.level import log_level_forecast, promotion_lift, series_levels
from panelcast.operators.multistep import lag_names, multistep_frame, step_names
from panelcast.operators.panel import fill_calendar
from panelcast.operators.regression import dependence_label, pair_correlation
from panelcast.operators.series_fit import design, fit_series, gathered
from panelcast.operators.trees import fit_regressor
from panelcast.operators.windows import lag_of, lead_of, position, rolling
from panelcast.plans import common as C
from panelcast.session import job_folder
from panelcast.sources.sinks import write_single_csv

KEY = ["store_nbr", "family"]
PANEL_COLUMNS = ["store_nbr", "family", "date", "sales", "onpromotion", "observed"]


def store_family_daily_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-complete daily series per store and family, written partitioned by date."""
    return C.publish(spark, C.daily_panel(spark, tables_dir).select(*PANEL_COLUMNS),
                     "store_family_panel", partition_by="date")


def _ranged(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = C.daily_panel_in_range(spark, tables_dir).select(*KEY, "date", "sales", "onpromotion")
    return rows.withColumn("t", position(KEY, "date", 1))


def lines(rows: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Per series: least-squares line of sales on ``t``, its length and last date."""
    return rows.groupBy(*keys).agg(
        F.regr_slope("sales", "t").alias("b"), F.regr_intercept("sales", "t").alias("a"),
        F.count(F.lit(1)).alias("n"), F.max("date").alias("last"))


def on_lines(future: DataFrame, fitted: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Add ``trend``, the unclipped value of the series' line on the row's date; null without a line."""
    value = F.when(F.col("n") >= 2, F.col("a") + F.col("b") * (F.col("n") + F.datediff("date", "last")))
    return future.join(fitted, keys, "left").withColumn("trend", value).drop("a", "b", "n", "last")


def plan_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plan row with its series' trend value."""
    planned = C.plan(spark, tables_dir).select("id", *KEY, "date", "onpromotion")
    return on_lines(planned, lines(_ranged(spark, tables_dir)))


def store_family_trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear trend per store and family over 2017, extended to every promotion-plan row."""
    out = plan_trend(spark, tables_dir).select("id", *KEY, "date", clip_lower(F.col("trend")).alias("forecast"))
    return C.publish(spark, out, "store_family_trend_forecast")


def store_family_seasonal_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal trend fit and residual for every store and family series over 2017."""
    series = gathered(with_seasonal_design(_ranged(spark, tables_dir)), KEY, "date", ["sales", *SEASONAL_TERMS])
    fits = fit_series(series.select(*KEY, "date", "sales", design(SEASONAL_TERMS).alias("x")), "sales", "x")
    return (fits.select(*KEY, F.inline(F.arrays_zip("date", "sales", "fitted")))
            .withColumn("residual", F.col("sales") - F.col("fitted")))


def store_events(events: DataFrame, stores: DataFrame) -> DataFrame:
    """store_nbr, ``description`` and ``date`` of the events that a store keeps.

    Those are the national ones, those of its province and those of its city, compared exactly.
    """
    ev = events.select("locale", "locale_name", "description", "date").distinct()
    place = F.when(F.col("locale") == "Regional", F.col("state")).when(F.col("locale") == "Local", F.col("city"))
    here = (F.col("locale") == "National") | (F.col("locale_name") == place)
    return stores.join(F.broadcast(ev), here).select("store_nbr", "description", "date").distinct()


def store_family_holiday_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each national, regional and local holiday moved the 2017 sales of every store and family.

    Every series has its own design: the seasonal terms, then an indicator for each event name of
    its store. The effect is null where that adds no rank, as when another name has the same days.
    """
    series = gathered(with_seasonal_design(_ranged(spark, tables_dir)), KEY, "date", ["sales", *SEASONAL_TERMS])
    sites = series.select("store_nbr").distinct().join(C.stores(spark, tables_dir), "store_nbr", "left")
    days = (store_events(C.in_range(C.events(spark, tables_dir)), sites)
            .groupBy("store_nbr", "description").agg(F.collect_set("date").alias("dates"))
            .groupBy("store_nbr").agg(F.array_sort(F.collect_list(F.struct("description", "dates"))).alias("events")))
    indicators = F.transform("events", lambda event: F.transform(
        "date", lambda day: F.array_contains(event["dates"], day).cast("double")))
    rows = (series.join(days, "store_nbr").withColumn("indicators", indicators)
            .select(*KEY, "sales", F.col("events.description").alias("description"),
                    F.transform("indicators", lambda x: F.aggregate(x, F.lit(0.0), lambda a, b: a + b).cast("long"))
                    .alias("n_days"), F.concat(design(SEASONAL_TERMS), F.flatten("indicators")).alias("x")))
    effect = F.slice("coef", len(SEASONAL_TERMS) + 1, F.size("description")).alias("effect")
    return (fit_series(rows, "sales", "x").select(*KEY, "description", "n_days", effect)
            .select(*KEY, F.inline(F.arrays_zip("description", "n_days", "effect"))))


#: Days before a forecast that its recent-sales features cover, and the hour at which it is made.
RECENT_DAYS = 7
FORECAST_HOUR = 12


def known_sales(feed: DataFrame) -> DataFrame:
    """The current sales of every store, family and day, and what was known of them on the days after.

    ``known_1`` to ``known_7`` are the sales of the latest valid record that had arrived by the
    forecast time that many days later; null if none had. All are maxima over records, so copies
    and old versions collapse before the shuffle.
    """
    record = F.struct("ingested_at", "id", "sales")
    known = []
    for k in range(1, RECENT_DAYS + 1):
        made = F.date_add("date", k).cast("timestamp_ntz") + F.expr(f"INTERVAL {FORECAST_HOUR} HOURS")
        known.append(F.max(F.when(F.col("ingested_at") < made, record))["sales"].alias(f"known_{k}"))
    return valid_rows(feed).groupBy(*KEY, "date").agg(F.max(record)["sales"].alias("sales"), *known)


def point_in_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent sales of every series and day as known when it was forecast, beside the final figures.

    Records that arrived after noon of the day change none of the known features, so a model
    trained on them sees what it will see in use.
    """
    names = [f"known_{k}" for k in range(1, RECENT_DAYS + 1)]
    days = C.by_series(spark, tables_dir, known_sales(C.feed(spark, tables_dir)).fillna(0.0, names))
    panel = fill_calendar(days, KEY, "date", dict.fromkeys(["sales", *names], 0.0))
    series = Window.partitionBy(*KEY).orderBy("date")
    before = [(F.lag(name, k).over(series), F.lag("sales", k).over(series)) for k, name in enumerate(names, 1)]
    whole = before[-1][0].isNotNull()
    return panel.select(
        *KEY, "date", F.when(whole, before[0][0]).alias("known_lag_1"),
        (sum(known for known, _ in before) / RECENT_DAYS).alias("known_mean_7"),
        (sum(final for _, final in before) / RECENT_DAYS).alias("final_mean_7"),
        sum((known != final).cast("int") for known, final in before).alias("n_changed"))


def store_family_rolling_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leak-free rolling sales statistics and centred promotion sums per store and family."""
    panel = C.daily_panel(spark, tables_dir)
    return panel.select(
        *KEY, "date",
        rolling("sales", "mean", -7, -1, KEY, "date").alias("mean_7"),
        rolling("sales", "median", -14, -1, KEY, "date").alias("median_14"),
        rolling("sales", "std", -7, -1, KEY, "date").alias("std_7"),
        rolling("onpromotion", "sum", -3, 3, KEY, "date").cast("long").alias("promo_sum_7"))


def holdout_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel rows with their ``split`` at 1 July 2017 and the clipped trend fitted before it."""
    rows = _ranged(spark, tables_dir).withColumn("split", C.cutoff_split())
    whole = Window.partitionBy(*KEY)
    y = F.when(F.col("split") == "train", F.col("sales"))
    slope = F.regr_slope(y, F.col("t")).over(whole)
    intercept = F.regr_intercept(y, F.col("t")).over(whole)
    return rows.withColumn("prediction", clip_lower(intercept + slope * F.col("t")))


def store_family_holdout_rmsle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout RMSLE of a linear trend per store and family, split at 1 July 2017."""
    return holdout_trends(spark, tables_dir).groupBy(*KEY, "split").agg(
        F.count(F.lit(1)).alias("n_rows"), rmsle(F.col("prediction"), F.col("sales")).alias("rmsle"))


def serial_dependence_by_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag-one slope, correlation and label for every store and family series.

    All three are null with fewer than two pairs, or if either side of the pairs is constant.
    """
    panel = C.daily_panel(spark, tables_dir)
    pairs = panel.select(*KEY, "sales", lag_of("sales", 1, KEY, "date").alias("prev"))
    y, x = F.col("sales"), F.col("prev")
    fit = pairs.groupBy(*KEY).agg(F.regr_count(y, x).alias("n_pairs"),
                                  F.regr_slope(y, x).alias("slope"),
                                  pair_correlation(y, x).alias("correlation"))
    defined = (F.col("n_pairs") >= 2) & F.col("correlation").isNotNull()
    return fit.select(*KEY, "n_pairs", F.when(defined, F.col("slope")).alias("slope"), "correlation") \
        .withColumn("label", dependence_label(F.col("slope")))


def store_family_multistep_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four lags and sixteen step targets per store and family series, pooled."""
    rows = C.daily_panel_in_range(spark, tables_dir).select(*KEY, "date", "sales")
    framed = multistep_frame(rows, KEY, "date", "sales", C.MULTISTEP_LAGS, C.MULTISTEP_STEPS)
    codes = C.family_codes(spark, tables_dir).withColumnRenamed("code", "family_code")
    return framed.join(F.broadcast(codes), "family").select(
        *KEY, "family_code", "date", *lag_names(C.MULTISTEP_LAGS), *step_names(C.MULTISTEP_STEPS))


def future_covariate_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promotion lag, lead and centred weekly sum for every plan row, history included.

    Offsets count rows, so a plan row can reach back at most three rows into
    its series' history: only each series' last three panel rows (and any
    rows dated inside the plan) are kept, by a window on the panel's existing
    store-family clustering, before they are combined with the plan, instead
    of re-shuffling the whole panel.
    """
    panel = C.daily_panel(spark, tables_dir)
    planned = C.plan(spark, tables_dir).select(*KEY, "date", "onpromotion", "id")
    first_planned = planned.agg(F.min("date")).first()[0]
    back = F.row_number().over(Window.partitionBy(*KEY).orderBy(F.col("date").desc()))
    keep = F.col("_back") <= 3
    if first_planned is not None:
        keep = keep | (F.col("date") >= F.lit(first_planned))
    tail = panel.withColumn("_back", back).where(keep).select(
        *KEY, "date", "onpromotion", F.lit(None).cast("long").alias("id"))
    both = tail.unionByName(planned)
    frame = Window.partitionBy(*KEY).orderBy("date").rowsBetween(-3, 3)
    full = (F.count(F.lit(1)).over(frame) == 7) & (F.count("onpromotion").over(frame) == 7)
    feats = both.select(
        "id", lag_of("onpromotion", 1, KEY, "date").alias("promo_lag_1"), "onpromotion",
        lead_of("onpromotion", 1, KEY, "date").alias("promo_lead_1"),
        F.when(full, F.sum("onpromotion").over(frame)).cast("long").alias("promo_sum_7"))
    return feats.where(F.col("id").isNotNull())


STAGE2 = ["promo_feature", "family_code", "day_of_month"]


def hybrid_forecast(rows: DataFrame, future: DataFrame, codes: DataFrame, regressor: Regressor | None = None) -> DataFrame:
    """``future`` with ``forecast``: its ``trend`` plus what one pooled model says the trends miss.

    The second stage is trained on the panel ``rows`` with a known promotion level, from
    promotions, family and day of month. ``codes`` numbers the families.
    """
    def features(df: DataFrame, promo: Column) -> DataFrame:
        return df.join(F.broadcast(codes.withColumnRenamed("code", "family_code")), "family", "left").withColumns({
            "family_code": F.coalesce("family_code", F.lit(-1)), "promo_feature": promo.cast("double"),
            "day_of_month": F.dayofmonth("date")})

    whole = Window.partitionBy(*KEY)
    line = F.regr_intercept("sales", "t").over(whole) + F.regr_slope("sales", "t").over(whole) * F.col("t")
    # The line uses every panel row of the series; the second stage only those with a known promotion.
    missed = rows.withColumn("residual", F.col("sales") - F.coalesce(line, F.lit(0.0)))
    known = features(missed.where(F.col("onpromotion").isNotNull()), F.col("onpromotion"))
    model = fit_regressor(known, STAGE2, "residual", regressor)
    scored = model.transform(features(future, F.coalesce("onpromotion", F.lit(0))), "stage2")
    value = clip_lower(F.coalesce(F.coalesce("trend", F.lit(0.0)) + F.col("stage2"), F.lit(0.0)))
    return scored.select(*future.columns, value.alias("forecast"))


def hybrid_plan_forecast(spark: SparkSession, tables_dir: str, regressor: Regressor | None = None) -> DataFrame:
    """Trend per series plus one pooled boosted model of what it misses, for every plan row."""
    out = hybrid_forecast(_ranged(spark, tables_dir), plan_trend(spark, tables_dir), C.family_codes(spark, tables_dir),
                          regressor)
    return out.select("id", "forecast")


def store_family_hybrid_forecast(spark: SparkSession, tables_dir: str, regressor: Regressor | None = None) -> DataFrame:
    """Trend-plus-boosted-residual forecast for every plan row, written keyed by plan id."""
    return C.publish(spark, hybrid_plan_forecast(spark, tables_dir, regressor), "store_family_hybrid_forecast")


def forecast_submission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-sales forecast for every plan row, written as one ``id,sales`` file.

    Model: each series' mean log sales over its whole history, in which a day
    counts half as much as one four weeks later, plus the family's mean log
    lift on promoted and other days, using the plan's promotions. A series
    that stopped selling fades to zero. On a holdout of the feed's last 16
    days it beats both the extrapolated linear trend and a zero forecast in
    RMSLE. Every plan id gets a finite, non-negative value, also pairs
    without history.
    """
    levels = C.publish(spark, series_levels(C.current(spark, tables_dir), KEY, C.RANGE_END), "series_levels")
    planned = C.plan(spark, tables_dir).select("id", *KEY, "date", "onpromotion")
    fc = log_level_forecast(levels, planned, KEY, "family")
    table = C.publish(spark, fc.select("id", F.col("forecast").alias("sales")), "submission_table")
    write_single_csv(table, job_folder(spark, "submission"))
    return table


# Cycles reported per series.
TOP_CYCLES = 3


def store_family_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three strongest remaining cycles of every store-family series after its 2017 seasonal fit.

    Power per Fourier frequency of the residual of ``store_family_seasonal_fit``
    (a periodogram, as for families), ranked within each series; a cycle the
    weekly and monthly terms did not absorb shows up as a high-power frequency.
    """
    from panelcast.operators.diagnostics import strongest_cycles

    residual = store_family_seasonal_fit(spark, tables_dir)
    return strongest_cycles(residual, KEY, "date", "residual", TOP_CYCLES)


# Days of history behind the promotion lift.
LIFT_WINDOW_DAYS = 56


def promotion_lift_by_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log sales lift on promoted days per family over the feed's last eight weeks.

    Mean log sales above the series' own level on promoted days, on other
    days, and their difference.
    """
    history = C.daily_panel_in_range(spark, tables_dir)
    lift = promotion_lift(history, KEY, "family", C.RANGE_END, LIFT_WINDOW_DAYS)
    return lift.select("family", "n_promoted", "n_other", "promoted_effect", "other_effect", "lift")


def plan_promotion_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales that the promotion plan is expected to add, per family and day.

    The submission's model forecasts every plan row as planned and without its promotion; both
    use the same level, so rows without promotion add nothing.
    """
    levels = C.publish(spark, series_levels(C.current(spark, tables_dir), KEY, C.RANGE_END), "uplift_levels")
    planned = C.plan(spark, tables_dir).select(*KEY, "date", "onpromotion")
    both = log_level_forecast(levels, planned, KEY, "family", out="planned")
    both = log_level_forecast(levels, both.withColumn("none", F.lit(0)), KEY, "family", promo="none", out="unpromoted")
    promoted = F.coalesce(F.col("onpromotion"), F.lit(0)) != 0
    return (both.groupBy("family", "date")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(promoted).alias("n_promoted"),
                 F.sum("planned").alias("planned"), F.sum("unpromoted").alias("unpromoted"),
                 F.sum(F.col("planned") - F.col("unpromoted")).alias("uplift")))


#: Days between a day and the one it is compared with: the same weekday a year before.
YEAR_OF_WEEKS = 364


def comparable_store_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales growth over the year before per month, province and family, apart from that by new stores.

    A store is comparable on a day if it also sold anything on the same weekday a year before;
    other stores' sales are given beside.
    """
    days = F.to_date(F.lit(C.RANGE_START)), F.to_date(F.lit(C.RANGE_END))
    now = C.current(spark, tables_dir).select(*KEY, "date", "sales")
    sides = now.select("store_nbr", "family", "sales", F.inline(F.array(
        F.struct(F.col("date").alias("day"), F.lit(True).alias("later")),
        F.struct(F.date_add("date", YEAR_OF_WEEKS).alias("day"), F.lit(False).alias("later"))))).where(
            F.col("day").between(*days))
    # One row per store, day and family, so whether a store is comparable needs a small window only.
    sold = sides.groupBy("store_nbr", "day", "family").agg(
        F.coalesce(F.sum(F.when(F.col("later"), F.col("sales"))), F.lit(0.0)).alias("after"),
        F.coalesce(F.sum(F.when(~F.col("later"), F.col("sales"))), F.lit(0.0)).alias("before"),
        F.max("later").alias("has_after"), F.max(~F.col("later")).alias("has_before"))
    store_day = Window.partitionBy("store_nbr", "day")
    known = sold.withColumn("comparable", F.max("has_after").over(store_day) & F.max("has_before").over(store_day))
    places = C.stores(spark, tables_dir).select("store_nbr", "state")
    sums = [F.coalesce(F.sum(F.when(F.col("comparable") == same, F.col(side))), F.lit(0.0)).alias(name)
            for name, side, same in (("sales", "after", True), ("sales_before", "before", True),
                                     ("other_sales", "after", False), ("other_before", "before", False))]
    return (known.groupBy("store_nbr", F.trunc("day", "month").alias("month"), "family").agg(*sums)
            .join(places, "store_nbr", "left").groupBy("month", "state", "family")
            .agg(*[F.sum(x).alias(x) for x in ("sales", "sales_before", "other_sales", "other_before")])
            .withColumn("growth", F.try_divide("sales", "sales_before") - 1))


#: Days from a row to the newest sales its features use, so the last plan day has them too.
FEATURE_AGE = 16


def sales_features(age: int) -> list[Column]:
    """Statistics of the series' sales up to ``age`` days before each row: that day's, and of 7 or 14 days.

    The rows need a ``day`` number. They may repeat a day as long as only one of its rows has
    ``sales``. Statistics are null until all their days have sales.
    """
    def over(value: Column, days: int) -> Column:
        frame = Window.partitionBy(*KEY).orderBy("day").rangeBetween(1 - age - days, -age)
        return guarded(value.over(frame), F.count("sales").over(frame), days)

    return [over(F.max("sales"), 1).alias(f"lag_{age}"), over(F.avg("sales"), 7).alias("mean_7"),
            over(F.percentile("sales", F.lit(0.5)), 14).alias("median_14"), over(F.stddev_samp("sales"), 7).alias("std_7")]


def event_distances(events: DataFrame, stores: DataFrame, days: DataFrame) -> DataFrame:
    """store_nbr, date, days_to_event and days_since_event for every store and each of ``days``.

    Days and events are calendar-sized, so a store's events meet its days as one array.
    """
    dates = store_events(events, stores).groupBy("store_nbr").agg(F.collect_set("date").alias("events"))
    near = dates.join(F.broadcast(days.agg(F.sort_array(F.collect_set("date")).alias("days")))).select(
        "store_nbr", "events", F.explode("days").alias("date"))
    ahead = F.array_min(F.filter("events", lambda x: x >= F.col("date")))
    before = F.array_max(F.filter("events", lambda x: x < F.col("date")))
    return near.select("store_nbr", "date", F.datediff(ahead, "date").alias("days_to_event"),
                       F.datediff("date", before).alias("days_since_event"))


def plan_horizon_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History and promotion plan in one feature table, from sales known 16 days ahead.

    A model trained on the rows of history can forecast every plan day at once. History and plan
    are dealt by series once; what is known of stores and days is small and joined to them there.
    """
    panel = C.publish(spark, C.daily_panel(spark, tables_dir).select(*KEY, "date", "sales", "onpromotion"), "feature_panel")
    planned = C.plan(spark, tables_dir).select(*KEY, "date", "onpromotion", F.col("id").alias("plan_id"))
    # A series that ended early sold nothing since.
    end = F.to_date(F.lit(C.RANGE_END))
    ended = panel.groupBy(*KEY).agg(F.max("date").alias("last")).where(F.col("last") < end).select(
        *KEY, F.explode(F.sequence(F.date_add("last", 1), end)).alias("date"), F.lit(0.0).alias("sales"), F.lit(True).alias("ended"))
    rows = panel.unionByName(planned, allowMissingColumns=True).unionByName(ended, allowMissingColumns=True)
    recent = C.by_series(spark, tables_dir, rows).withColumn("day", F.unix_date("date")).select(
        *rows.columns, *sales_features(FEATURE_AGE)).where(F.col("ended").isNull())
    # Stores of one city keep the same events, so one of them stands for all; a store that isn't listed has no city.
    stores = C.stores(spark, tables_dir).withColumn("site", F.min("store_nbr").over(Window.partitionBy("state", "city")))
    unlisted = spark.range(1).select(*[F.lit(None).cast(kind).alias(name) for name, kind in
                                       (("site", "long"), ("state", "string"), ("city", "string"))])
    sites = stores.select("site", "state", "city").distinct().unionByName(unlisted).withColumnRenamed("site", "store_nbr")
    days = panel.select("date").union(planned.select("date")).distinct()
    events = event_distances(C.events(spark, tables_dir), sites, days).withColumnsRenamed({"store_nbr": "at", "date": "on"})
    out = (recent.join(stores.select("store_nbr", "type", "cluster", "site"), "store_nbr", "left")
           .join(F.broadcast(events), F.col("site").eqNullSafe(F.col("at")) & (F.col("date") == F.col("on")), "left"))
    return C.publish(spark, out.select(
        *KEY, "date", "plan_id", "sales", "onpromotion", "lag_16", "mean_7", "median_14", "std_7", "days_to_event",
        "days_since_event", "type", "cluster"), "plan_horizon_features")
