"""Backtesting: expanding-window folds, fold metrics, model choice and holdouts.

Baseline models are scored without copying training rows into each fold: a
single window pass over each series gives, at every row, the expanding mean
and spread, the last value and the next ``horizon`` values.  A fold is just
the row where its training window ends.  Fitted models are refitted per fold
on whole series, many at a time (see ``models``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercast.functions.stats import interval_z
from ordercast.operators.forecasting import (
    ALL_MODELS, BASELINE_MODELS, anchor_columns, baseline_steps)
from ordercast.functions.expressions import round_half_even

FOLD_COLUMNS = ["fold_id", "train_end", "test_start", "test_end", "train_size"]
METRIC_COLUMNS = ["mape", "smape", "mae", "rmse"]


# Error metrics as aggregate expressions over (actual, forecast) pairs ---------

def mape(a: Column, f: Column) -> Column:
    """100 x mean |(a - f) / a| over nonzero actuals; NULL if there are none."""
    return F.avg(F.when(a != 0, F.abs((a - f) / a))) * 100


def smape(a: Column, f: Column) -> Column:
    """100 x mean |a - f| / ((|a| + |f|) / 2), skipping zero denominators."""
    d = (F.abs(a) + F.abs(f)) / 2
    return F.avg(F.when(d != 0, F.abs(a - f) / d)) * 100


def mae(a: Column, f: Column) -> Column:
    return F.avg(F.abs(a - f))


def rmse(a: Column, f: Column) -> Column:
    return F.sqrt(F.avg((a - f) * (a - f)))


def fold_anchors(anchors: DataFrame, initial_train_size: int, horizon: int, step: int,
                 max_folds: int | None) -> DataFrame:
    """Keep the rows where a fold's training window ends; add the fold columns.

    Fold i trains on the first ``initial + i * step`` rows and tests on the
    next ``horizon``; only complete folds exist and a cap keeps the earliest.
    """
    pos = F.col("pos")
    fold = ((pos - initial_train_size) / step).cast("int")
    keep = ((pos >= initial_train_size) & (((pos - initial_train_size) % step) == 0)
            & (pos + horizon <= F.col("n")))
    if max_folds is not None:
        keep = keep & (fold < max_folds)
    return anchors.where(keep).select(
        "*", fold.alias("fold_id"), F.col("week0").alias("train_end"),
        F.col("week_1").alias("test_start"), F.col(f"week_{horizon}").alias("test_end"),
        pos.cast("int").alias("train_size"))


def make_folds(series: DataFrame, initial_train_size: int = 100, horizon: int = 4, step: int = 4,
               max_folds: int | None = None, key: str = "category_id",
               time: str = "order_week", value: str = "units_sold") -> DataFrame:
    """One row per series and fold: training end, test window and training size."""
    anchors = anchor_columns(series, key, time, value, horizon, 52)
    return fold_anchors(anchors, initial_train_size, horizon, step, max_folds).select(
        key, *FOLD_COLUMNS)


def score_steps(steps: DataFrame, key: str) -> DataFrame:
    """Fold metrics from one row per (series, model, fold, step) with actual and yhat."""
    a, f = F.col("actual"), F.col("yhat")
    return (steps.groupBy(key, "model", *FOLD_COLUMNS, "error")
            .agg(mape(a, f).alias("mape"), smape(a, f).alias("smape"), mae(a, f).alias("mae"),
                 rmse(a, f).alias("rmse"))
            .select(key, "model", *FOLD_COLUMNS, *METRIC_COLUMNS, "error"))


def baseline_fold_steps(series: DataFrame, models: tuple[str, ...] = BASELINE_MODELS,
                        initial_train_size: int = 100, horizon: int = 4, step: int = 4,
                        max_folds: int | None = None, key: str = "category_id",
                        time: str = "order_week", value: str = "units_sold",
                        interval_width: float = 0.8) -> DataFrame:
    """Each baseline's forecast and the actual value for every test week of every fold."""
    anchors = anchor_columns(series.where(F.col(value).isNotNull()), key, time, value, horizon, 52)
    folds = fold_anchors(anchors, initial_train_size, horizon, step, max_folds)
    return baseline_steps(folds, key, horizon, interval_z(interval_width), models,
                          extra=tuple(FOLD_COLUMNS))


def cross_validate(series: DataFrame, models: tuple[str, ...] = BASELINE_MODELS,
                   initial_train_size: int = 100, horizon: int = 4, step: int = 4,
                   max_folds: int | None = None, key: str = "category_id",
                   time: str = "order_week", value: str = "units_sold",
                   interval_width: float = 0.8) -> DataFrame:
    """Refit each model per series and fold and score the fold's test values.

    Baselines are native; fitted models run per series in pandas, where a
    failed fit keeps its row with NULL metrics and an ``error`` message.
    """
    series = series.where(F.col(value).isNotNull())
    parts = []
    base = tuple(m for m in models if m in BASELINE_MODELS)
    if base:
        steps = baseline_fold_steps(series, base, initial_train_size, horizon, step, max_folds,
                                    key, time, value, interval_width)
        parts.append(score_steps(steps.withColumn("error", F.lit(None).cast("string")), key))
    fitted_names = [m for m in models if m not in BASELINE_MODELS]
    if fitted_names:
        from ordercast.operators import models as fitted
        for m in fitted_names:
            if m not in fitted.FITTERS:
                raise KeyError(f"unknown forecasting model: {m!r}")
        parts.append(fitted.cross_validate_grouped(
            series, fitted_names, initial_train_size, horizon, step, max_folds, key, time, value,
            interval_width))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def summarize_cv(cv: DataFrame, key: str = "category_id") -> DataFrame:
    """Per series and model: mean and median MAPE, mean sMAPE, MAE, RMSE, folds scored."""
    return cv.groupBy(key, "model").agg(
        F.avg("mape").alias("mean_mape"),
        F.median("mape").alias("median_mape"),
        F.avg("smape").alias("mean_smape"),
        F.avg("mae").alias("mean_mae"),
        F.avg("rmse").alias("mean_rmse"),
        F.count("mape").alias("n_folds"))


def model_comparison(summary: DataFrame, models: tuple[str, ...] = BASELINE_MODELS,
                     key: str = "category_id") -> DataFrame:
    """Median MAPE rounded to one decimal (half to even), one column per model."""
    return (summary.groupBy(key).pivot("model", list(models))
            .agg(F.first(round_half_even(F.col("median_mape"), 1), ignorenulls=True))
            .select(key, *[F.col(m).cast("double").alias(m) for m in models]))


def best_model(comparison: DataFrame, models: tuple[str, ...] = BASELINE_MODELS,
               key: str = "category_id", baseline: str = "naive") -> DataFrame:
    """The model with the lowest rounded score; ties go to the earlier model in ``models``.

    A NULL score never wins.  ``vs_naive`` and ``vs_naive_pct`` compare the
    winner with the baseline.
    """
    cands = F.filter(F.array(*[F.struct(F.col(m).alias("score"), F.lit(i).alias("priority"),
                                        F.lit(m).alias("model")) for i, m in enumerate(models)]),
                     lambda s: s["score"].isNotNull())
    best = F.array_min(cands)
    base = F.col(baseline) if baseline in models else F.lit(None).cast("double")
    return (comparison.select(key, best.alias("_b"), base.alias("_base"))
            .where(F.col("_b").isNotNull())
            .select(key, F.col("_b.model").alias("best_model"),
                    round_half_even(F.col("_b.score"), 1).alias("best_mape"),
                    round_half_even(F.col("_b.score") - F.col("_base"), 1).alias("vs_naive"),
                    round_half_even(F.try_divide((F.col("_b.score") - F.col("_base")) * 100,
                                                 F.nullif(F.col("_base"), F.lit(0.0))), 1)
                    .alias("vs_naive_pct")))


def best_forecasts(series: DataFrame, best: DataFrame, horizon: int = 4,
                   key: str = "category_id", time: str = "order_week",
                   value: str = "units_sold", interval_width: float = 0.8,
                   models: tuple[str, ...] = ALL_MODELS) -> DataFrame:
    """Refit each series' winning model on all its rows; unrounded forecasts.

    ``models`` are the candidates the winners were chosen from.  Baselines for
    every series come from one window pass; fitted models run only on the
    series they won (a semi join on the winners).
    """
    z = interval_z(interval_width)
    series = series.where(F.col(value).isNotNull())
    anchors = anchor_columns(series, key, time, value, horizon, 52)
    last = anchors.where(F.col("pos") == F.col("n"))
    base = baseline_steps(last, key, horizon, z, BASELINE_MODELS).select(
        key, "model", F.col("step").cast("int").alias("step"),
        (F.col("week0") + F.make_dt_interval(days=F.col("step") * 7)).alias("week"),
        "yhat", "yhat_lower", "yhat_upper")
    winners = best.select(key, F.col("best_model").alias("model"))
    out = base.join(winners, [key, "model"])
    fitted_names = [m for m in models if m not in BASELINE_MODELS]
    from ordercast.operators import models as fitted
    for m in fitted_names:
        chosen = series.join(winners.where(F.col("model") == m).select(key), key, "left_semi")
        fc = fitted.forecast_grouped(chosen, fitted.FITTERS[m], horizon, key, time, value,
                                     interval_width=interval_width)
        out = out.unionByName(fc.withColumn("model", F.lit(m)).select(out.columns))
    return out.withColumnRenamed("model", "best_model")


def best_model_forecast(forecasts: DataFrame, key: str = "category_id") -> DataFrame:
    """Forecast table for export: one decimal, half to even."""
    return forecasts.select(
        "week", key, "best_model",
        round_half_even(F.col("yhat"), 1).alias("forecast_units"),
        round_half_even(F.col("yhat_lower"), 1).alias("lower_80"),
        round_half_even(F.col("yhat_upper"), 1).alias("upper_80")).orderBy(key, "week")


def forecast_whole_units(forecasts: DataFrame, key: str = "category_id") -> DataFrame:
    """Whole, non-negative units per week (half to even); NULL stays NULL."""
    def whole(c: str) -> Column:
        x = F.col(c)
        return F.when(x.isNotNull(), F.bround(F.greatest(F.lit(0.0), x), 0)).cast("double")
    return forecasts.select("week", whole("yhat").alias("forecast_units"),
                            whole("yhat_lower").alias("lower_80"),
                            whole("yhat_upper").alias("upper_80"), key).orderBy(key, "week")


def holdout_split(series: DataFrame, weeks: int = 8, key: str = "category_id",
                  time: str = "order_week") -> DataFrame:
    """Mark the last ``weeks`` rows of each series as test and the rest as train."""
    back = F.row_number().over(Window.partitionBy(key).orderBy(F.col(time).desc()))
    return series.select("*", F.when(back <= weeks, "test").otherwise("train").alias("split"))


def holdout_forecasts(split: DataFrame, model: str = "naive", weeks: int = 8,
                      key: str = "category_id", time: str = "order_week",
                      value: str = "units_sold", clip: bool = True) -> DataFrame:
    """Forecast each series' test rows from its train rows; one row per test step.

    ``weeks`` is the holdout size the split was made with (the most test
    rows a series can have).  Series need at least one train and one test
    row.  Columns: key, step, actual, yhat and error, the reason where a fit failed.
    """
    if model in BASELINE_MODELS:
        anchors = anchor_columns(split.select(key, time, value, "split"), key, time, value,
                                 weeks, 52)
        # The anchor is the last train row; the ``weeks`` rows after it are the test rows.
        last_train = anchors.where((F.col("n") > weeks) & (F.col("pos") == F.col("n") - weeks))
        steps = baseline_steps(last_train, key, weeks, interval_z(0.8), (model,))
        return steps.select(key, "step", "actual", "yhat", F.lit(None).cast("string").alias("error"))
    from ordercast.operators import models as fitted
    if callable(model):
        return fitted.holdout_grouped(split, model, key, time, value, clip=clip)
    if model not in fitted.FITTERS:
        raise KeyError(f"unknown forecasting model: {model!r}")
    return fitted.holdout_grouped(split, fitted.FITTERS[model], key, time, value, clip=clip)


def holdout_accuracy(split: DataFrame, model: str = "naive", weeks: int = 8,
                     key: str = "category_id",
                     time: str = "order_week", value: str = "units_sold") -> DataFrame:
    """Per series: holdout MAPE (one decimal), mean actual and mean forecast (whole units)."""
    steps = holdout_forecasts(split, model, weeks, key, time, value)
    a, f = F.col("actual"), F.col("yhat")
    return steps.groupBy(key).agg(
        round_half_even(mape(a, f), 1).alias("mape"),
        round_half_even(F.avg(a), 0).alias("avg_actual"),
        round_half_even(F.avg(f), 0).alias("avg_forecast"))


def holdout_backtest(split: DataFrame, models: tuple = ("additive", "sarima"),
                     weeks: int = 8, key: str = "category_id", time: str = "order_week",
                     value: str = "units_sold") -> DataFrame:
    """Holdout MAPE of two models on unclipped forecasts and the winner per series.

    ``models`` holds two model names, or (label, fitter) pairs.  The first
    model wins only when strictly better; an undefined score never wins.
    """
    pairs = [m if isinstance(m, tuple) else (m, m) for m in models]
    (first, _), (second, _) = pairs
    scores = []
    for label, m in pairs:
        steps = holdout_forecasts(split, m, weeks, key, time, value, clip=False)
        scores.append(steps.groupBy(key).agg(
            mape(F.col("actual"), F.col("yhat")).alias(f"{label}_mape")))
    both = scores[0].join(scores[1], key, "full")
    a, b = F.col(f"{first}_mape"), F.col(f"{second}_mape")
    winner = (F.when(a.isNotNull() & (b.isNull() | (a < b)), F.lit(first))
              .when(b.isNotNull(), F.lit(second)))
    return both.select(key, round_half_even(a, 1).alias(f"{first}_mape"),
                       round_half_even(b, 1).alias(f"{second}_mape"), winner.alias("winner"))
