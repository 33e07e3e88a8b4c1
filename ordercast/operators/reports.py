"""Dashboard presets, KPI tables and the shared report filter."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercast.functions.expressions import (
    WHOLE, exact_int_mean, exact_pct, money_sum, month_start, round_half_up)


def ordered_between(fct: DataFrame, first: str | date | None, last: str | date | None) -> DataFrame:
    """Fact rows ordered from ``first`` to ``last``; None leaves a side open.

    A written fact is split by ``order_month``: only the months in question are read.
    """
    for bound, keeps in ((first, F.Column.__ge__), (last, F.Column.__le__)):
        if bound is not None:
            day = F.lit(bound).cast("date")
            fct = fct.where(keeps(F.col("order_date"), day))
            if "order_month" in fct.columns:
                fct = fct.where(keeps(F.col("order_month"), month_start(day)))
    return fct


def slice_orders(fct: DataFrame, dim_prod: DataFrame | None = None,
                 date_from: str | date | None = None, date_to: str | date | None = None,
                 regions: list[str] | None = None, segments: list[str] | None = None,
                 modes: list[str] | None = None, categories: list[str] | None = None) -> DataFrame:
    """Fact rows within a date range and optional value lists; absent means unrestricted.

    Filters stay declarative so they reach the scan.  A category filter is a
    semi join on the products carrying one of the names, so no fact column
    is added and repeats are kept.  NULL never matches a given filter.
    """
    df = ordered_between(fct, date_from, date_to).drop("order_month")
    for column, values in (("region", regions), ("customer_segment", segments),
                           ("shipping_mode", modes)):
        if values is not None:
            df = df.where(F.col(column).isin(list(values)))
    if categories is not None:
        if dim_prod is None:
            raise ValueError("a category filter needs the product dimension")
        wanted = (dim_prod.where(F.col("category_name").isin(list(categories)))
                  .select("product_id"))
        df = df.join(wanted, "product_id", "left_semi")
    return df


def _top(df: DataFrame, by: str, k: int, tie: str) -> DataFrame:
    return df.orderBy(F.col(by).desc_nulls_last(), F.col(tie).asc_nulls_last()).limit(k)


def revenue_by_category(fct: DataFrame, dim_prod: DataFrame, k: int = 10) -> DataFrame:
    """The k category names with the highest net revenue (rounded to whole units)."""
    per_product = fct.groupBy("product_id").agg(money_sum("net_sales").alias("_rev"))
    g = (per_product.join(dim_prod.select("product_id", "category_name"), "product_id")
         .groupBy("category_name").agg(F.sum("_rev").alias("_rev")))
    return _top(g, "_rev", k, "category_name").select(
        "category_name", round_half_up(F.col("_rev"), 0).alias("revenue"))


def late_rate_by_mode(fct: DataFrame, year: int | None = None) -> DataFrame:
    """Late-delivery percentage per shipping mode, optionally for one order year."""
    df = fct if year is None else ordered_between(fct, f"{year}-01-01", f"{year}-12-31")
    g = df.groupBy("shipping_mode").agg(exact_pct("is_late_flag").alias("_late"))
    return g.select("shipping_mode", round_half_up(F.col("_late"), 1).alias("pct_late")).orderBy(
        F.col("pct_late").desc_nulls_last(), F.col("shipping_mode").asc_nulls_last())


def weekly_order_volume(agg_weekly: DataFrame) -> DataFrame:
    """Weekly orders summed over the category aggregate (an order counts once per category)."""
    return agg_weekly.groupBy("order_week").agg(F.sum("orders").alias("orders")).orderBy(
        "order_week")


def top_regions(fct: DataFrame, k: int = 10) -> DataFrame:
    """The k order regions with the highest net revenue."""
    g = fct.groupBy("region").agg(money_sum("net_sales").alias("_rev"))
    return _top(g, "_rev", k, "region").select(
        "region", round_half_up(F.col("_rev"), 0).alias("revenue"))


KPI_NAMES = ["Total Orders", "Total Revenue", "On-Time %", "Avg Delay Days"]


def operations_kpis(fct: DataFrame) -> DataFrame:
    """Four headline metrics as (metric, value) rows: lines, gross revenue, on-time %, delay."""
    one = fct.agg(
        F.count(F.lit(1)).cast("double").alias("Total Orders"),
        money_sum("gross_sales").cast("double").alias("Total Revenue"),
        exact_pct("is_on_time_flag").cast("double").alias("On-Time %"),
        exact_int_mean("shipping_delay_days").cast("double").alias("Avg Delay Days"))
    return one.unpivot([], KPI_NAMES, "metric", "value")


def kpis_year_over_year(fct: DataFrame) -> DataFrame:
    """The headline KPIs per order year with changes against the previous present year."""
    g = fct.groupBy(F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("gross_sales").alias("_rev"),
        exact_pct("is_on_time_flag").alias("_on_time"),
        exact_int_mean("shipping_delay_days").alias("_delay"))
    w = Window.orderBy("year")

    def prev(c: str):
        return F.lag(c, 1).over(w)

    def pct_change(c: str):
        return F.try_divide((F.col(c) - prev(c)) * 100.0, F.nullif(prev(c), F.lit(0.0)))

    yearly = g.select(F.col("year").cast("int").alias("year"), "orders",
                      F.col("_rev").cast("double").alias("revenue"),
                      F.col("_on_time").cast("double").alias("on_time_pct"),
                      F.col("_delay").cast("double").alias("avg_delay_days"))
    return yearly.select(
        "*",
        pct_change("orders").cast("double").alias("orders_change_pct"),
        pct_change("revenue").alias("revenue_change_pct"),
        (F.col("on_time_pct") - prev("on_time_pct")).alias("on_time_change_pts"),
        (F.col("avg_delay_days") - prev("avg_delay_days")).alias("avg_delay_change"),
    ).orderBy("year")


def on_time_vs_target(fct: DataFrame, dim_prod: DataFrame, target: float = 0.95,
                      window: int = 4) -> DataFrame:
    """Weekly unweighted mean of category on-time rates, its moving average, and the target."""
    per_product = fct.groupBy("order_week", "product_id").agg(
        F.sum("is_on_time_flag").alias("_on_time"), F.count("is_on_time_flag").alias("_n"))
    cat = (per_product.join(dim_prod.select("product_id", "category_id"), "product_id")
           .groupBy("order_week", "category_id")
           .agg((F.sum("_on_time") / F.sum("_n")).alias("rate")))
    weekly = cat.groupBy("order_week").agg(F.avg("rate").alias("on_time_rate"))
    w = Window.orderBy("order_week").rowsBetween(-(window - 1), 0)
    return weekly.select("order_week", "on_time_rate",
                         F.avg("on_time_rate").over(w).alias("on_time_rate_4w_ma"),
                         F.lit(float(target)).alias("target")).orderBy("order_week")


def shipping_mode_status(fct: DataFrame, late_below: float = 70,
                         on_track_from: float = 90) -> DataFrame:
    """Per mode: lines, on-time %, delay, late lines and a Late / Watch / On Track status."""
    g = fct.groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("order_count"),
        round_half_up(exact_pct("is_on_time_flag"), 1).alias("on_time_percent"),
        round_half_up(exact_int_mean("shipping_delay_days"), 1).alias("avg_delay_days"),
        F.sum("is_late_flag").cast("bigint").alias("late_orders"))
    status = (F.when(F.col("on_time_percent") < late_below, "Late")
              .when(F.col("on_time_percent") >= on_track_from, "On Track")
              .when(F.col("on_time_percent").isNotNull(), "Watch"))
    return g.select("*", status.alias("status")).orderBy(F.col("shipping_mode").asc_nulls_last())


def late_rate_by_region(scorecard: DataFrame) -> DataFrame:
    """Late rate per region from the scorecard, each lane weighted by its line count."""
    g = scorecard.groupBy("region").agg(
        F.sum("line_items").alias("line_items"),
        F.sum(F.col("line_items").cast(WHOLE) * F.col("pct_late").cast("decimal(10,1)"))
        .alias("_weighted"))
    # The weighted sum is exact; the unrounded ratio is taken in double precision.
    return g.select("region", "line_items",
                    F.try_divide(F.col("_weighted").cast("double"),
                                 F.col("line_items").cast("double")).alias("pct_late")
                    ).orderBy(F.col("region").asc_nulls_last())


def worst_lanes(scorecard: DataFrame, k: int = 10) -> DataFrame:
    """The k mode-region lanes with the highest stored late percentage."""
    return (scorecard.orderBy(F.col("pct_late").desc_nulls_last(),
                              F.col("shipping_mode").asc_nulls_last(),
                              F.col("region").asc_nulls_last()).limit(k)
            .select("shipping_mode", "region", "line_items", "pct_late"))


def shipping_mode_share(fct: DataFrame) -> DataFrame:
    """Each mode's share of all lines and of late lines (each share sums to 100)."""
    g = fct.groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("line_items"),
        F.count_if(F.col("is_late_flag") == 1).alias("late_items"))
    every = Window.partitionBy(F.lit(0))
    all_lines, all_late = F.sum("line_items").over(every), F.sum("late_items").over(every)
    return g.select(
        "shipping_mode", "line_items", "late_items",
        (F.col("line_items") * 100.0 / all_lines).alias("pct_of_lines"),
        F.try_divide(F.col("late_items") * 100.0, F.nullif(all_late, F.lit(0)))
        .alias("pct_of_late")).orderBy(F.col("shipping_mode").asc_nulls_last())


def top_categories_by_profit(fct: DataFrame, dim_prod: DataFrame, year: int = 2021,
                             k: int = 5) -> DataFrame:
    """The k most profitable category names in one order year."""
    per_product = (ordered_between(fct, f"{year}-01-01", f"{year}-12-31").groupBy("product_id")
                   .agg(money_sum("profit").alias("_profit"), money_sum("net_sales").alias("_rev")))
    g = (per_product.join(dim_prod.select("product_id", "category_name"), "product_id")
         .groupBy("category_name").agg(F.sum("_profit").alias("_profit"),
                                       F.sum("_rev").alias("_rev")))
    return _top(g, "_profit", k, "category_name").select(
        "category_name", F.col("_profit").cast("double").alias("profit"),
        F.col("_rev").cast("double").alias("revenue"))


def monthly_late_trend(fct: DataFrame, mode: str = "Standard Class") -> DataFrame:
    """Late rate per order month for one shipping mode (matched exactly)."""
    g = (fct.where(F.col("shipping_mode") == mode)
         .groupBy(month_start("order_date").alias("month_start"))
         .agg(F.count(F.lit(1)).alias("line_items"), exact_pct("is_late_flag").alias("_late")))
    return g.select("month_start", "line_items",
                    round_half_up(F.col("_late"), 1).alias("pct_late")).orderBy("month_start")
