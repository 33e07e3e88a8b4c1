"""Forecasters over many weekly series at once.

The two baselines are native Spark plans: a window over each series gives the
last value, the expanding mean and spread, and the value one season back, so
no Python runs.  The model-based forecasters (``additive``, ``sarima``) and
user-supplied functions run per series through ``applyInPandas``; see
:mod:`ordercast.operators.models`.

Inputs are regular weekly series, one row per grid week as
:func:`ordercast.operators.series.fill_weekly_gaps` produces, so "the week
52 weeks back" is the row 52 positions back.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercast.functions.stats import interval_z
from ordercast.operators.series import latest_as_of

FORECAST_COLUMNS = ["step", "week", "yhat", "yhat_lower", "yhat_upper"]
BASELINE_MODELS = ("naive", "seasonal_naive")
ALL_MODELS = ("naive", "seasonal_naive", "additive", "sarima")


def bounds(yhat: F.Column, spread: F.Column, z: float) -> tuple[F.Column, F.Column]:
    """Band of ``z`` spreads around the point; only the lower bound is floored at 0.

    A NULL spread (fewer than two training values) gives NULL bounds rather
    than a zero-width band.
    """
    ok = spread.isNotNull() & yhat.isNotNull()
    lower = F.when(ok, F.greatest(F.lit(0.0), yhat - F.lit(z) * spread))
    upper = F.when(ok, yhat + F.lit(z) * spread)
    return lower, upper


def expanding_frame(key: str, time: str) -> Window:
    return (Window.partitionBy(key).orderBy(time)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def anchor_columns(series: DataFrame, key: str, time: str, value: str, horizon: int,
                   season: int) -> DataFrame:
    """Per row, what a baseline fitted on the series up to that row needs.

    ``pos`` and ``n`` locate the row; ``cmean`` and ``csd`` are the mean and
    sample std of the values so far; ``seasonal_k`` is the value one season
    before forecast step k (NULL when the series is too short); ``actual_k``
    and ``week_k`` are the k-th later row, used as test values in backtests.
    """
    w = Window.partitionBy(key).orderBy(time)
    grow = expanding_frame(key, time)
    v = F.col(value)
    cols = [key, F.col(time).alias("week0"), v.alias("last_value"),
            F.row_number().over(w).alias("pos"),
            F.count(F.lit(1)).over(Window.partitionBy(key)).alias("n"),
            F.avg(v).over(grow).alias("cmean"),
            F.stddev_samp(v).over(grow).alias("csd")]
    for k in range(1, horizon + 1):
        back = season - k
        cols.append((F.lag(v, back).over(w) if back > 0 else v).alias(f"seasonal_{k}"))
        cols.append(F.lead(v, k).over(w).alias(f"actual_{k}"))
        cols.append(F.lead(F.col(time), k).over(w).alias(f"week_{k}"))
    return series.select(*cols)


def baseline_steps(anchors: DataFrame, key: str, horizon: int, z: float,
                   models: tuple[str, ...] = BASELINE_MODELS,
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """Explode anchor rows into one row per model and step with yhat and bounds."""
    per_model = []
    for m in models:
        if m == "naive":
            points = [F.col("last_value")] * horizon
        elif m == "seasonal_naive":
            points = [F.coalesce(F.col(f"seasonal_{k}"), F.col("cmean"))
                      for k in range(1, horizon + 1)]
        else:
            raise KeyError(f"not a baseline model: {m}")
        steps = [F.struct(F.lit(k).alias("step"), points[k - 1].cast("double").alias("yhat"),
                          F.col(f"actual_{k}").cast("double").alias("actual"))
                 for k in range(1, horizon + 1)]
        per_model.append(F.struct(F.lit(m).alias("model"), F.array(*steps).alias("steps")))
    exploded = (anchors.select(key, "week0", "csd", *extra, F.explode(F.array(*per_model)).alias("m"))
                .select(key, "week0", "csd", *extra, F.col("m.model").alias("model"),
                        F.explode("m.steps").alias("s"))
                .select(key, "week0", "csd", *extra, "model", F.col("s.step").alias("step"),
                        F.col("s.yhat").alias("yhat"), F.col("s.actual").alias("actual")))
    lower, upper = bounds(F.col("yhat"), F.col("csd"), z)
    return exploded.select("*", lower.alias("yhat_lower"), upper.alias("yhat_upper"))


def _future_week(week0: F.Column, step: F.Column) -> F.Column:
    return week0 + F.make_dt_interval(days=step * 7)


def forecast_baseline(series: DataFrame, model: str, horizon: int = 4, key: str = "category_id",
                      time: str = "order_week", value: str = "units_sold", season: int = 52,
                      interval_width: float = 0.8) -> DataFrame:
    """Forecast every series with a baseline fitted on all its rows."""
    z = interval_z(interval_width)
    anchors = anchor_columns(series.where(F.col(value).isNotNull()), key, time, value,
                             horizon, season)
    last = anchors.where(F.col("pos") == F.col("n"))
    steps = baseline_steps(last, key, horizon, z, (model,))
    return steps.select(key, F.col("step").cast("int").alias("step"),
                        _future_week(F.col("week0"), F.col("step")).alias("week"),
                        "yhat", "yhat_lower", "yhat_upper")


def forecast_naive(series: DataFrame, horizon: int = 4, key: str = "category_id",
                   time: str = "order_week", value: str = "units_sold") -> DataFrame:
    """Repeat the last value; the band is 1.282 sample std of all values, at every step."""
    return forecast_baseline(series, "naive", horizon, key, time, value)


def forecast_seasonal_naive(series: DataFrame, horizon: int = 4, season: int = 52,
                            key: str = "category_id", time: str = "order_week",
                            value: str = "units_sold") -> DataFrame:
    """The latest value at least one season before each target week, else the series mean.

    The series may miss weeks; the band is that of the naive forecast.
    """
    known = series.where(F.col(value).isNotNull())
    fits = known.groupBy(key).agg(F.max(time).alias("_last"), F.avg(value).alias("_mean"),
                                  F.stddev_samp(value).alias("_sd"))
    steps = fits.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    steps = (steps.withColumn("week", _future_week(F.col("_last"), F.col("step")))
             .withColumn("_season_before", _future_week(F.col("week"), F.lit(-season))))
    found = latest_as_of(steps, known, "_season_before", time, value, key)
    found = found.withColumn("yhat", F.coalesce(F.col(value), F.col("_mean")).cast("double"))
    lower, upper = bounds(F.col("yhat"), F.col("_sd"), interval_z(0.8))
    return found.select(key, "step", "week", "yhat", lower.alias("yhat_lower"), upper.alias("yhat_upper"))


def forecast(series: DataFrame, model: str | Callable, horizon: int = 4,
             key: str = "category_id", time: str = "order_week", value: str = "units_sold",
             **options) -> DataFrame:
    """Run a named or user-supplied forecaster on every series at once.

    ``model`` is one of ``naive``, ``seasonal_naive``, ``additive``, ``sarima``,
    or a function ``f(history: pandas.DataFrame, horizon) -> pandas.DataFrame``
    taking columns ``week, value`` and returning ``step, yhat, yhat_lower,
    yhat_upper``.  An unknown name raises ``KeyError``.
    """
    if isinstance(model, str):
        if model in BASELINE_MODELS:
            return forecast_baseline(series, model, horizon, key, time, value, **options)
        from ordercast.operators import models as fitted
        if model not in fitted.FITTERS:
            raise KeyError(f"unknown forecasting model: {model!r}")
        return fitted.forecast_grouped(series, fitted.FITTERS[model], horizon, key, time, value,
                                       **options)
    from ordercast.operators import models as fitted
    return fitted.forecast_grouped(series, model, horizon, key, time, value, **options)
