"""Stock on hand, stock-out risk and reorder quantities per series."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercast.functions.stats import interval_z, normal_quantile, normal_sf

RISK_BANDS = [(0.05, "LOW (<5%)"), (0.20, "MEDIUM (5-20%)"), (0.50, "HIGH (20-50%)")]
TOP_BAND = "CRITICAL (>50%)"
MIN_SIGMA = 1e-6


def estimate_stock(series: DataFrame, weeks: int = 4, factor: float = 1.5,
                   key: str = "category_id", time: str = "order_week",
                   value: str = "units_sold") -> DataFrame:
    """Stand-in stock on hand: ``factor`` times the mean of the last ``weeks`` rows."""
    back = F.row_number().over(Window.partitionBy(key).orderBy(F.col(time).desc()))
    return (series.select(key, value, back.alias("_back")).where(F.col("_back") <= weeks)
            .groupBy(key).agg((F.avg(value) * factor).alias("current_stock")))


def latest_stock_counts(counts: DataFrame, as_of: str | datetime = "2022-01-31 23:59:59",
                        key: str = "category_id") -> DataFrame:
    """The most recent usable count per category at or before ``as_of``.

    Counts without units or after ``as_of`` are ignored and repeated rows
    count once.  Ties on count time go to the latest entry, then the highest
    id.  The pick is an aggregate (``max_by``), combined map-side, so a
    category with a very large share of the counts is not gathered in one task.
    """
    usable = counts.where(F.col("units_on_hand").isNotNull()
                          & (F.col("counted_at") <= F.lit(as_of).cast("timestamp_ntz")))
    order = F.struct("counted_at", "recorded_at", "count_id")
    picked = usable.groupBy(key).agg(
        F.max_by(F.struct("units_on_hand", "counted_at", "count_id"), order).alias("_c"))
    return picked.select(key, F.col("_c.units_on_hand").alias("units_on_hand"),
                         F.col("_c.counted_at").alias("counted_at"),
                         F.col("_c.count_id").alias("count_id"))


def forecast_totals(forecasts: DataFrame, key: str = "category_id") -> DataFrame:
    """Point and bounds summed over the horizon (bounds summed as if fully correlated)."""
    return forecasts.groupBy(key).agg(F.sum("yhat").alias("point"),
                                      F.sum("yhat_lower").alias("lower"),
                                      F.sum("yhat_upper").alias("upper"))


def demand_sigma(lower: Column, upper: Column, ci_width: float = 0.8) -> Column:
    """Normal sigma implied by a central interval, at least 1e-6."""
    z = interval_z(ci_width)
    half = (upper - lower) / 2 / z
    return F.when(half.isNotNull(), F.greatest(half, F.lit(MIN_SIGMA)))


def demand_distribution(totals: DataFrame, ci_width: float = 0.8,
                        key: str = "category_id") -> DataFrame:
    """Normal demand per series from horizon totals: mean is the point, sigma from the band."""
    return totals.select(key, F.col("point").alias("mean"),
                         demand_sigma(F.col("lower"), F.col("upper"), ci_width).alias("sigma"))


def stockout_probability(point: Column, sigma: Column, stock: Column) -> Column:
    """P(demand > stock) for normal demand: 1 - Phi((stock - point) / sigma)."""
    return normal_sf((stock - point) / sigma)


def recommended_order_quantity(point: Column, sigma: Column, stock: Column,
                               target_risk: float) -> Column:
    """Whole units to order so the stock-out risk falls to ``target_risk``; NULL when the
    forecast or the stock is unknown."""
    short = point + sigma * F.lit(normal_quantile(1 - target_risk)) - stock
    return F.when(short.isNotNull(), F.ceil(F.greatest(F.lit(0.0), short))).cast("double")


def risk_band(p: Column) -> Column:
    out = None
    for upto, label in RISK_BANDS:
        out = F.when(p <= upto, label) if out is None else out.when(p <= upto, label)
    return out.when(p.isNotNull(), TOP_BAND)


def risk_column_name(risk: float) -> str:
    return f"order_qty_at_{int(round(risk * 100))}pct_risk"


def risk_table(forecasts: DataFrame, stock: DataFrame, stock_column: str = "current_stock",
               target_risks: tuple[float, ...] = (0.05, 0.10, 0.20), ci_width: float = 0.8,
               key: str = "category_id") -> DataFrame:
    """Stock-out probability, order quantities per target risk and a risk band, riskiest first.

    A series with no stock row has stock 0.  Counts for series without a
    forecast are ignored.
    """
    totals = forecast_totals(forecasts, key)
    joined = totals.join(stock.select(key, F.col(stock_column).cast("double").alias("_stock")),
                         key, "left")
    s = F.coalesce(F.col("_stock"), F.lit(0.0))
    sigma = demand_sigma(F.col("lower"), F.col("upper"), ci_width)
    point = F.col("point")
    p = stockout_probability(point, F.col("_sigma"), F.col("current_stock_units"))
    base = joined.select(key, point.alias("forecast_4w_units"),
                         F.col("lower").alias("forecast_lower_80"),
                         F.col("upper").alias("forecast_upper_80"),
                         s.alias("current_stock_units"), sigma.alias("_sigma"), "point")
    out = base.select("*", p.alias("stockout_prob_current"))
    qty = [recommended_order_quantity(F.col("point"), F.col("_sigma"),
                                      F.col("current_stock_units"), r).alias(risk_column_name(r))
           for r in target_risks]
    return out.select(key, "forecast_4w_units", "forecast_lower_80", "forecast_upper_80",
                      "current_stock_units", "stockout_prob_current", *qty,
                      risk_band(F.col("stockout_prob_current")).alias("risk_band")
                      ).orderBy(F.col("stockout_prob_current").desc_nulls_last(),
                                F.col(key).asc_nulls_last())


def replay_risk(steps: DataFrame, target_risks: tuple[float, ...] = (0.05, 0.10, 0.20),
                ci_width: float = 0.8, key: str = "category_id") -> DataFrame:
    """How often past demand exceeded the order quantity meant for each target risk.

    ``steps`` has a row per series, model, fold and test week with the forecast, its bounds and
    the actual units.  Each fold orders from an empty stock.  Returns, per model and target
    risk: folds, stockouts, observed_risk, and the units short and left over in all.
    """
    folds = steps.groupBy(key, "model", "fold_id").agg(
        F.sum("yhat").alias("point"), F.sum("yhat_lower").alias("lower"),
        F.sum("yhat_upper").alias("upper"), F.sum("actual").alias("demand"))
    sigma = demand_sigma(F.col("lower"), F.col("upper"), ci_width)
    levels = F.array(*[F.struct(F.lit(float(r)).alias("target_risk"), recommended_order_quantity(
        F.col("point"), sigma, F.lit(0.0), r).alias("level")) for r in target_risks])
    short = F.col("demand") - F.col("level")
    return (folds.select("model", "demand", F.inline(levels)).groupBy("model", "target_risk")
            .agg(F.count(F.lit(1)).alias("folds"), F.count_if(short > 0).alias("stockouts"),
                 F.avg((short > 0).cast("double")).alias("observed_risk"),
                 F.sum(F.greatest(short, F.lit(0.0))).alias("short_units"),
                 F.sum(F.greatest(-short, F.lit(0.0))).alias("left_units"))
            .orderBy("model", "target_risk"))


def inventory_health(whole_units: DataFrame, stock: DataFrame, key: str = "category_id",
                     overstock_factor: float = 3.0) -> DataFrame:
    """Flag stock-out risk (forecast above stock), overstock risk (stock above 3x forecast) or OK.

    The flag compares unrounded stock with the whole-unit forecast total; the
    reported columns are rounded to whole units (half to even).
    """
    f = whole_units.groupBy(key).agg(F.sum("forecast_units").alias("_f"))
    j = f.join(stock.select(key, F.col("current_stock").alias("_s")), key, "left")
    fc, st = F.col("_f"), F.coalesce(F.col("_s"), F.lit(0.0))
    flag = (F.when(fc > st, "STOCK-OUT RISK").when(st > overstock_factor * fc, "OVERSTOCK RISK")
            .otherwise("OK"))
    out = j.select(key, F.bround(st, 0).cast("bigint").alias("current_stock"),
                   F.bround(fc, 0).cast("bigint").alias("forecast_4w"), flag.alias("flag"))
    return out.select(key, "current_stock", "forecast_4w",
                      (F.col("forecast_4w") - F.col("current_stock")).alias("gap"), "flag")


def days_of_cover(health: DataFrame, days: int = 28, key: str = "category_id") -> DataFrame:
    """Stock divided by daily forecast demand, lowest cover first."""
    cover = F.try_divide(F.col("current_stock").cast("double"),
                         F.nullif(F.col("forecast_4w"), F.lit(0)) / F.lit(float(days)))
    return (health.select(key, "current_stock", "forecast_4w", cover.alias("days_of_cover"))
            .orderBy(F.col("days_of_cover").asc_nulls_last(), F.col(key).asc_nulls_last()))


def shortfall_summary(health: DataFrame) -> DataFrame:
    """Total forecast demand, stock and gap over all series (0 each when empty)."""
    return health.agg(F.coalesce(F.sum("forecast_4w"), F.lit(0)).cast("bigint").alias("total_forecast"),
                      F.coalesce(F.sum("current_stock"), F.lit(0)).cast("bigint").alias("total_stock"),
                      F.coalesce(F.sum("gap"), F.lit(0)).cast("bigint").alias("total_gap"))
