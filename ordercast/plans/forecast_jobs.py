"""Jobs over a data folder for demand series, forecasting, backtests and inventory risk.

Each job takes a session and the folder holding ``weekly_category_export``,
``stock_counts`` and ``order_item_feed`` and returns a DataFrame.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.operators import backtest as bt
from ordercast.operators import forecasting as fc
from ordercast.operators import inventory as inv
from ordercast.operators import series as ser
from ordercast.operators.models import fit_sarima_seasonal_ma
from ordercast.plans.models import Warehouse
from ordercast.session import work_folder
from ordercast.sources.stock import read_stock_counts
from ordercast.sources.tables import export_csv, table_path
from ordercast.sources.weekly_export import load_weekly_demand as load_export

EXPORT_TABLE = "weekly_category_export"

# Settings of the published backtest: 104 initial weeks, horizon 4, step 4, 8 folds.
BACKTEST = dict(initial_train_size=104, horizon=4, step=4, max_folds=8)


def weekly_demand(spark: SparkSession, root: str) -> DataFrame:
    """The typed weekly demand table: the warehouse table if registered, else the export file."""
    return load_export(spark, table_path(root, EXPORT_TABLE), table=EXPORT_TABLE)


def filled_series(spark: SparkSession, root: str) -> DataFrame:
    """The export's weekly series, each on its own regular 7-day grid."""
    return ser.fill_weekly_gaps(weekly_demand(spark, root))


def feed_category_series(spark: SparkSession, root: str) -> DataFrame:
    """Weekly category series built from the order feed, units as doubles, on a regular grid."""
    demand = ser.weekly_demand(Warehouse.from_folder(spark, root).agg_weekly_orders)
    return ser.fill_weekly_gaps(demand.withColumn("units_sold", F.col("units_sold").cast("double")))


def product_series(spark: SparkSession, root: str) -> DataFrame:
    """Weekly product series from the fact, on each product's own regular grid."""
    demand = ser.weekly_demand_by_product(Warehouse.from_folder(spark, root).fct_orders)
    return ser.fill_weekly_gaps(demand, key="product_id")


def load_weekly_demand(spark, root):
    """The typed weekly demand table."""
    return weekly_demand(spark, root)


def top_series(spark, root):
    """Rows of the five categories with the highest net sales."""
    return ser.top_series(weekly_demand(spark, root), k=5)


def fill_weekly_gaps(spark, root):
    """Weekly series regularised onto their own grids."""
    return filled_series(spark, root)


def series_stats(spark, root):
    """Length, mean, median, spread, range and zero weeks per series."""
    return ser.series_stats(filled_series(spark, root))


def coefficient_of_variation(spark, root):
    """Sample std over mean per series."""
    return ser.coefficient_of_variation(filled_series(spark, root))


def outlier_counts(spark, root):
    """Outlying weeks per series by z-score and by quartile fences."""
    return ser.outlier_counts(filled_series(spark, root), k=3.0)


def structural_break(spark, root):
    """Level shift between series halves with a Welch test."""
    return ser.structural_break(filled_series(spark, root), min_n=20)


def diagnose_series(spark, root):
    """One diagnostic row per series with its labels."""
    return ser.diagnose(filled_series(spark, root))


def feed_series_diagnosis(spark, root):
    """Diagnosis of the category series built from the feed."""
    return ser.diagnose(feed_category_series(spark, root))


# Forecasts -------------------------------------------------------------------

def forecast_naive(spark, root):
    """Four-week naive forecast for every series."""
    return fc.forecast_naive(filled_series(spark, root), horizon=4)


def forecast_seasonal_naive(spark, root):
    """Four-week seasonal naive forecast for every series."""
    return fc.forecast_seasonal_naive(filled_series(spark, root), horizon=4, season=52)


def forecast_additive(spark, root):
    """Four-week additive trend and seasonality forecast for every series."""
    return fc.forecast(filled_series(spark, root), "additive", horizon=4)


def forecast_sarima(spark, root):
    """Four-week seasonal ARIMA forecast for every series."""
    return fc.forecast(filled_series(spark, root), "sarima", horizon=4)


def forecast_missing_weeks(spark, root):
    """Four-week seasonal ARIMA forecast that takes missing weeks as unknown, not as zero demand."""
    seen = weekly_demand(spark, root).select("category_id", "order_week").distinct()
    series = filled_series(spark, root).join(seen, ["category_id", "order_week"], "left_semi")
    return fc.forecast(series, "sarima_exact", horizon=4)


def trailing_mean(history: pd.DataFrame, horizon: int, interval_width: float = 0.8,
                  clip: bool = True, weeks: int = 4) -> pd.DataFrame:
    """A user-style forecaster: the mean of the last four weeks, with a band of their spread."""
    tail = history["value"].to_numpy(dtype=float)[-weeks:]
    mean = float(np.mean(tail))
    sd = float(np.std(tail, ddof=1)) if len(tail) > 1 else float("nan")
    z = 1.282
    lower = max(0.0, mean - z * sd) if np.isfinite(sd) else np.nan
    return pd.DataFrame({"step": np.arange(1, horizon + 1, dtype="int32"), "yhat": mean,
                         "yhat_lower": lower, "yhat_upper": mean + z * sd})


def forecast_any_model(spark, root):
    """A user-supplied forecaster run on every series through the generic entry point."""
    return fc.forecast(filled_series(spark, root), trailing_mean, horizon=4)


# Backtests -------------------------------------------------------------------

def make_folds(spark, root):
    """Backtest folds: 104 initial weeks, horizon 4, step 4, at most 8."""
    return bt.make_folds(filled_series(spark, root), **BACKTEST)


def _kept(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a result once so later steps read it instead of refitting."""
    path = work_folder(spark, name) + "/table"
    df.write.parquet(path)
    return spark.read.parquet(path)


def _run_backtest(spark: SparkSession, root: str, models: tuple[str, ...]) -> DataFrame:
    """Backtest the models once and keep the result for the steps that follow."""
    return _kept(spark, bt.cross_validate(filled_series(spark, root), models, **BACKTEST), "backtest")


def cross_validate_baselines(spark, root):
    """Fold metrics of the two baselines, stored as a table."""
    return _run_backtest(spark, root, fc.BASELINE_MODELS)


def cross_validate_all_models(spark, root):
    """Fold metrics of all four models, stored as a table."""
    return _run_backtest(spark, root, fc.ALL_MODELS)


def product_baseline_backtest(spark, root):
    """Baseline backtest of every product's weekly series."""
    cv = bt.cross_validate(product_series(spark, root), fc.BASELINE_MODELS, key="product_id",
                           **BACKTEST)
    return cv


def feed_category_backtest(spark, root):
    """Baseline backtest of the category series built from the feed."""
    return bt.cross_validate(feed_category_series(spark, root), fc.BASELINE_MODELS, **BACKTEST)


def _baseline_summary(spark, root) -> DataFrame:
    """Per series and model summary of the baseline backtest."""
    return bt.summarize_cv(cross_validate_baselines(spark, root))


def summarize_cv(spark, root):
    """Mean and median errors per series and model."""
    return _baseline_summary(spark, root)


def model_comparison(spark, root):
    """Rounded median MAPE per series, one column per baseline."""
    return bt.model_comparison(_baseline_summary(spark, root), fc.BASELINE_MODELS)


def best_model(spark, root):
    """Each series' best baseline and its gain over naive."""
    return bt.best_model(model_comparison(spark, root), fc.BASELINE_MODELS)


def _best_forecasts(spark, root) -> DataFrame:
    """Unrounded four-week forecasts of each series' winning baseline."""
    series = filled_series(spark, root)
    best = best_model(spark, root)
    return bt.best_forecasts(series, best, horizon=4, models=fc.BASELINE_MODELS)


def _exported(spark: SparkSession, df: DataFrame, name: str, order: list) -> DataFrame:
    """Compute a result once: keep it as Parquet, export it in ``order`` as CSV, return it."""
    kept = _kept(spark, df, name).orderBy(*order)
    export_csv(kept, work_folder(spark, "exports") + f"/{name}")
    return kept


def best_model_forecast(spark, root):
    """The winners' four-week forecast, exported as a CSV file with a header row."""
    return _exported(spark, bt.best_model_forecast(_best_forecasts(spark, root)), "forecast_4w",
                     ["category_id", "week"])


def forecast_whole_units(spark, root):
    """The winners' forecasts in whole non-negative units."""
    return bt.forecast_whole_units(_best_forecasts(spark, root))


def holdout_split(spark, root):
    """Series rows marked train or (last eight weeks) test."""
    return bt.holdout_split(filled_series(spark, root), weeks=8)


def holdout_accuracy(spark, root):
    """Naive holdout MAPE, mean actual and mean forecast per series."""
    return bt.holdout_accuracy(bt.holdout_split(filled_series(spark, root), weeks=8),
                               model="naive", weeks=8)


def holdout_backtest(spark, root):
    """Additive versus seasonal ARIMA on the eight-week holdout."""
    return bt.holdout_backtest(bt.holdout_split(filled_series(spark, root), weeks=8),
                               models=("additive", "sarima"), weeks=8)


# Inventory -------------------------------------------------------------------

def estimate_stock(spark, root):
    """Stand-in stock: 1.5 times the mean of the last four weeks."""
    return inv.estimate_stock(filled_series(spark, root), weeks=4, factor=1.5)


def latest_stock_counts(spark, root):
    """Latest usable stock count per category at the end of the data."""
    counts = read_stock_counts(spark, table_path(root, "stock_counts"))
    return inv.latest_stock_counts(counts, as_of="2022-01-31 23:59:59")


def risk_table(spark, root):
    """Risk from the winners' forecasts and the stand-in stock, exported as CSV."""
    series = filled_series(spark, root)
    table = inv.risk_table(_best_forecasts(spark, root), inv.estimate_stock(series))
    return _exported(spark, table, "stockout_risk_scores",
                     [F.col("stockout_prob_current").desc_nulls_last(), "category_id"])


def risk_table_counted_stock(spark, root):
    """Stock-out risk table driven by counted stock."""
    counted = latest_stock_counts(spark, root).select(
        "category_id", F.col("units_on_hand").cast("double").alias("current_stock"))
    return inv.risk_table(_best_forecasts(spark, root), counted)


def stockout_risk_backtest(spark, root):
    """How well past orders for 5, 10 and 20% stock-out risk would have kept that risk."""
    steps = bt.baseline_fold_steps(filled_series(spark, root), fc.BASELINE_MODELS, **BACKTEST)
    return inv.replay_risk(steps)


def inventory_health(spark, root):
    """Stock-out, overstock or OK per series."""
    series = filled_series(spark, root)
    whole = bt.forecast_whole_units(_best_forecasts(spark, root))
    return inv.inventory_health(whole, inv.estimate_stock(series))


def days_of_cover(spark, root):
    """Days of demand covered by stock, lowest first."""
    return inv.days_of_cover(inventory_health(spark, root), days=28)


def shortfall_summary(spark, root):
    """Total forecast demand, stock and gap."""
    return inv.shortfall_summary(inventory_health(spark, root))


# Whole runs ------------------------------------------------------------------

def weekly_forecast_run(spark, root):
    """Load and fill the series, diagnose, backtest four models, choose, refit, score risk.

    The backtest table is written once and every later step reads it; the
    forecast, risk and diagnosis tables are exported as CSV files.  Returns the
    risk table.
    """
    out = work_folder(spark, "forecast_run")
    series = _kept(spark, filled_series(spark, root), "filled_series")
    diagnosis = ser.diagnose(series)
    cv = bt.cross_validate(series, fc.ALL_MODELS, **BACKTEST)
    cv.write.parquet(f"{out}/cv_results")
    cv = spark.read.parquet(f"{out}/cv_results")
    comparison = bt.model_comparison(bt.summarize_cv(cv), fc.ALL_MODELS)
    best = bt.best_model(comparison, fc.ALL_MODELS)
    forecasts = bt.best_forecasts(series, best, horizon=4)
    forecasts.write.parquet(f"{out}/forecasts")
    forecasts = spark.read.parquet(f"{out}/forecasts")
    risk = inv.risk_table(forecasts, inv.estimate_stock(series))
    export_csv(diagnosis, f"{out}/diagnostics")
    export_csv(comparison, f"{out}/model_comparison")
    export_csv(bt.best_model_forecast(forecasts), f"{out}/forecast_4w")
    export_csv(risk, f"{out}/stockout_risk_scores")
    return risk


def holdout_forecast_run(spark, root):
    """Older run: top five series, additive vs SARIMA on an 8-week holdout, whole-unit
    additive forecasts and an inventory health table (returned)."""
    out = work_folder(spark, "holdout_run")
    series = ser.fill_weekly_gaps(ser.top_series(weekly_demand(spark, root), k=5))
    series = _kept(spark, series, "top_series")
    split = bt.holdout_split(series, weeks=8)
    # The older run's seasonal ARIMA uses seasonal order (0,1,1,52).
    older = ("additive", ("sarima", fit_sarima_seasonal_ma))
    export_csv(bt.holdout_backtest(split, older, weeks=8), f"{out}/model_accuracy")
    forecasts = fc.forecast(series, "additive", horizon=4)
    whole = bt.forecast_whole_units(forecasts)
    export_csv(whole, f"{out}/forecast_4w")
    health = inv.inventory_health(whole, inv.estimate_stock(series))
    export_csv(health, f"{out}/inventory_health")
    return health
