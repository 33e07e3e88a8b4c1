"""The six business analyses over the order-item fact.

Revenue is the sum of ``net_sales``.  Sums of money are exact decimals, so
each rounded figure is the correctly rounded value of the exact total, on any
partitioning.  Windows without a partition key run only over aggregated rows
(weeks, categories, segments, regions), never over the fact itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercast.functions.expressions import (
    WHOLE, exact_int_mean, exact_mean, exact_pct, money_sum, quarter_start, round_half_up)
from ordercast.operators.distinct import with_id_counts


def on_time_trend(fct: DataFrame, window: int = 4) -> DataFrame:
    """Weekly on-time rate with a moving average and week-over-week change.

    Both windows read the rounded percentage and step over present weeks
    (missing weeks are skipped, not zero-filled).
    """
    weekly = fct.groupBy("order_week").agg(
        F.count(F.lit(1)).alias("orders"),
        F.round(exact_pct("is_on_time_flag"), 2).alias("_pct"),
        round_half_up(exact_int_mean("shipping_delay_days"), 2).alias("avg_delay"))
    w = Window.orderBy("order_week")
    return weekly.select(
        "order_week", "orders",
        F.col("_pct").cast("double").alias("pct_on_time"),
        "avg_delay",
        round_half_up(F.avg("_pct").over(w.rowsBetween(-(window - 1), 0)), 2)
        .alias("pct_on_time_4w_ma"),
        (F.col("_pct") - F.lag("_pct", 1).over(w)).cast("double").alias("wow_delta"),
    )


def _join_products(fct: DataFrame, dim_prod: DataFrame, *cols: str) -> DataFrame:
    return fct.join(dim_prod.select("product_id", *cols), "product_id")


def top_categories(fct: DataFrame, dim_prod: DataFrame, years: tuple[int, int] = (2020, 2021),
                   k: int = 15) -> DataFrame:
    """Top categories by all-time revenue, with margin, rank, share and two yearly revenues.

    Rank and share are taken over all categories before the top-k cut.
    """
    y0, y1 = years
    year = F.year("order_date")
    # Sums are additive, so the fact is first reduced to one row per product and
    # only those rows meet the product dimension.
    per_product = fct.groupBy("product_id").agg(
        money_sum("net_sales").alias("_rev"),
        money_sum("profit").alias("_profit"),
        money_sum(F.when(year == y0, F.col("net_sales"))).alias("_r0"),
        money_sum(F.when(year == y1, F.col("net_sales"))).alias("_r1"))
    joined = _join_products(per_product, dim_prod, "category_name")
    cat = joined.groupBy("category_name").agg(
        F.sum("_rev").alias("_rev"),
        F.sum("_profit").alias("_profit"),
        F.coalesce(F.sum("_r0"), F.lit(0)).alias("_r0"),
        F.coalesce(F.sum("_r1"), F.lit(0)).alias("_r1"))
    all_rows = Window.partitionBy(F.lit(0))
    ranked = cat.select(
        "*",
        F.rank().over(Window.orderBy(F.col("_rev").desc_nulls_last())).alias("revenue_rank"),
        F.try_divide(F.col("_rev") * 100, F.nullif(F.sum("_rev").over(all_rows), F.lit(0)))
        .alias("_share"))
    top = ranked.orderBy(F.col("_rev").desc_nulls_last(), F.col("category_name").asc_nulls_last()
                         ).limit(k)
    return top.select(
        "category_name",
        F.col("_rev").cast("double").alias("total_revenue"),
        F.col("_profit").cast("double").alias("total_profit"),
        round_half_up(F.try_divide(F.col("_profit") * 100, F.nullif(F.col("_rev"), F.lit(0))), 2)
        .alias("profit_margin_pct"),
        F.col("revenue_rank").cast("int").alias("revenue_rank"),
        round_half_up(F.col("_share"), 2).alias("pct_of_total_revenue"),
        F.col("_r0").cast("double").alias(f"rev_{y0}"),
        F.col("_r1").cast("double").alias(f"rev_{y1}"),
        round_half_up(F.try_divide((F.col("_r1") - F.col("_r0")) * 100,
                                   F.nullif(F.col("_r0"), F.lit(0))), 2).alias("yoy_growth_pct"),
    )


def shipping_mode_performance(fct: DataFrame, churn: float = 0.05) -> DataFrame:
    """Which shipping modes run late, and what the late lines cost, highest revenue first."""
    late_net = F.when(F.col("is_late_flag") == 1, F.col("net_sales")).otherwise(F.lit(0.0))
    g = fct.groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("line_items"),
        F.count_distinct("order_id").alias("orders"),
        money_sum("net_sales").alias("_rev"),
        money_sum("profit").alias("_profit"),
        round_half_up(exact_int_mean("shipping_days_actual"), 2).alias("avg_actual_days"),
        round_half_up(exact_int_mean("shipping_days_scheduled"), 2).alias("avg_scheduled_days"),
        round_half_up(exact_int_mean("shipping_delay_days"), 2).alias("avg_delay_days"),
        round_half_up(exact_pct("is_late_flag"), 1).alias("pct_late"),
        money_sum(late_net).alias("_late"))
    return g.select(
        "shipping_mode", "line_items", "orders",
        round_half_up(F.col("_rev"), 0).alias("revenue"),
        round_half_up(F.col("_profit"), 0).alias("profit"),
        "avg_actual_days", "avg_scheduled_days", "avg_delay_days", "pct_late",
        round_half_up(F.col("_late"), 0).alias("revenue_from_late_orders"),
        round_half_up(F.col("_late") * F.lit(churn).cast("decimal(10,6)"), 0)
        .alias("est_goodwill_cost"),
    ).orderBy(F.col("revenue").desc_nulls_last(), F.col("shipping_mode").asc_nulls_last())


def segment_profitability(fct: DataFrame) -> DataFrame:
    """Per customer segment: customers, orders, revenue, profit, margins and profit share."""
    g = fct.groupBy("customer_segment").agg(
        money_sum("net_sales").alias("_rev"),
        money_sum("profit").alias("_profit"),
        round_half_up(exact_mean("net_sales"), 2).alias("aov"),
        round_half_up(exact_pct("is_late_flag"), 1).alias("pct_late"),
        round_half_up(exact_mean("profit_ratio") * 100, 1).alias("profit_margin_pct"))
    g = with_id_counts(g, fct, ["customer_segment"], {"customer_id": "customers", "order_id": "orders"})
    total = F.sum("_profit").over(Window.partitionBy(F.lit(0)))
    running = F.sum("_profit").over(
        Window.orderBy(F.col("_profit").desc_nulls_last(), F.col("customer_segment").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, 0))
    return g.select(
        "customer_segment", "customers", "orders",
        round_half_up(F.try_divide(F.col("orders").cast(WHOLE),
                                   F.nullif(F.col("customers"), F.lit(0)).cast(WHOLE)), 2)
        .alias("orders_per_customer"),
        round_half_up(F.col("_rev"), 0).alias("revenue"),
        round_half_up(F.col("_profit"), 0).alias("profit"),
        "aov", "pct_late", "profit_margin_pct",
        round_half_up(F.try_divide(F.col("_profit") * 100, F.nullif(total, F.lit(0))), 1)
        .alias("pct_of_total_profit"),
        round_half_up(F.try_divide(running * 100, F.nullif(total, F.lit(0))), 1)
        .alias("cumulative_pct_of_profit"),
    ).orderBy(F.col("_profit").desc_nulls_last(), F.col("customer_segment").asc_nulls_last())


PRIORITY_FLAG = "PRIORITY: high revenue + high late rate"
WATCH_FLAG = "WATCH: very high late rate"


def regional_performance(fct: DataFrame, top: int = 5, priority: float = 50,
                         watch: float = 60) -> DataFrame:
    """Per region and market: volumes, ranks and a flag for large regions that run late.

    Ranks and the flag use unrounded revenue and late rate; rounding is last.
    """
    g = fct.groupBy("region", "market").agg(
        money_sum("net_sales").alias("_rev"),
        money_sum("profit").alias("_profit"),
        exact_pct("is_late_flag").alias("_late"),
        round_half_up(exact_int_mean("shipping_delay_days"), 2).alias("avg_delay_days"))
    g = with_id_counts(g, fct, ["region", "market"], {"customer_id": "customers", "order_id": "orders"})
    rank_rev = F.rank().over(Window.orderBy(F.col("_rev").desc_nulls_last()))
    rank_late = F.rank().over(Window.orderBy(F.col("_late").desc_nulls_last()))
    ranked = g.select("*", rank_rev.alias("rank_by_revenue"), rank_late.alias("rank_by_late_rate"))
    flag = (F.when((F.col("rank_by_revenue") <= top) & (F.col("_late") > priority), PRIORITY_FLAG)
            .when(F.col("_late") > watch, WATCH_FLAG))
    return ranked.select(
        "region", "market", "orders",
        round_half_up(F.col("_rev"), 0).alias("revenue"),
        round_half_up(F.col("_profit"), 0).alias("profit"),
        "customers",
        round_half_up(F.try_divide(F.col("_rev"), F.nullif(F.col("customers"), F.lit(0))
                                   .cast(WHOLE)), 2).alias("revenue_per_customer"),
        round_half_up(F.col("_late"), 1).alias("pct_late"),
        "avg_delay_days",
        F.col("rank_by_revenue").cast("int").alias("rank_by_revenue"),
        F.col("rank_by_late_rate").cast("int").alias("rank_by_late_rate"),
        flag.alias("flag"),
    ).orderBy(F.col("_rev").desc_nulls_last(), F.col("region").asc_nulls_last(),
              F.col("market").asc_nulls_last())


def quarters_between(a, b) -> F.Column:
    """Whole calendar quarters from quarter start ``a`` to quarter start ``b``."""
    return (F.year(b) - F.year(a)) * 4 + F.quarter(b) - F.quarter(a)


def cohort_retention(fct: DataFrame, max_offset: int = 6) -> DataFrame:
    """Quarterly acquisition cohorts and the share of each active in later quarters.

    The cohort size is the offset-0 count: every member is active in the
    quarter of their first order, so no second pass over customers is needed.
    """
    active = (fct.where(F.col("customer_id").isNotNull())
              .select("customer_id", quarter_start("order_date").alias("q")).distinct())
    cohort = F.min("q").over(Window.partitionBy("customer_id"))
    offsets = (active.select("customer_id", "q", cohort.alias("cohort_quarter"))
               .select("customer_id", "cohort_quarter",
                       quarters_between(F.col("cohort_quarter"), F.col("q"))
                       .cast("int").alias("quarter_offset"))
               .where(F.col("quarter_offset").between(0, max_offset)))
    counts = offsets.groupBy("cohort_quarter", "quarter_offset").agg(
        F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("quarter_offset") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_quarter"))
    return (counts.select("cohort_quarter", size.alias("cohort_size"), "quarter_offset",
                          "active_customers")
            .select("cohort_quarter", "cohort_size", "quarter_offset", "active_customers",
                    round_half_up(F.col("active_customers").cast(WHOLE) * 100
                                  / F.col("cohort_size").cast(WHOLE), 1).alias("retention_pct"))
            .orderBy("cohort_quarter", "quarter_offset"))


def late_delivery_churn(fct: DataFrame, until: str = "2021-11-02", days: int = 90) -> DataFrame:
    """How much less often customers buy again after a late order, and what that costs.

    An order counts as repeated when its customer has a line of another order 1 to
    ``days`` days after it; orders dated after ``until`` cannot be judged yet.  One row per
    segment, with the revenue of late orders times the lost repeat rate as goodwill cost.
    """
    lines = (fct.where("customer_id IS NOT NULL AND order_id IS NOT NULL")
             .groupBy("customer_id", "order_id", "customer_segment", "order_date")
             .agg(F.max("is_late_flag").alias("late"), money_sum("net_sales").alias("revenue")))
    soon = (Window.partitionBy("customer_id").orderBy(F.unix_date("order_date")).rangeBetween(1, days))
    other = (F.min("order_id").over(soon) != F.col("order_id")) | (
        F.max("order_id").over(soon) != F.col("order_id"))
    orders = (lines.withColumn("repeated", F.coalesce(other, F.lit(False)))
              .groupBy("customer_id", "order_id", "customer_segment")
              .agg(F.min("order_date").alias("ordered"), F.max("late").alias("late"),
                   F.min_by("repeated", "order_date").alias("repeated"), F.sum("revenue").alias("revenue"))
              .where(F.col("ordered") <= F.lit(until).cast("date")))
    late = F.col("late") == 1

    def repeat_pct(which: F.Column) -> F.Column:
        share = F.try_divide(F.count_if(which & F.col("repeated")).cast("decimal(20,0)") * 100,
                             F.count_if(which).cast("decimal(20,0)"))
        return round_half_up(share, 1)

    found = orders.groupBy("customer_segment").agg(
        F.count_if(late).alias("late_orders"), repeat_pct(late).alias("late_repeat_pct"),
        F.count_if(~late).alias("other_orders"), repeat_pct(~late).alias("other_repeat_pct"),
        F.coalesce(F.sum(F.when(late, F.col("revenue"))).cast("double"), F.lit(0.0)).alias("late_revenue"))
    points = F.col("other_repeat_pct") - F.col("late_repeat_pct")
    return found.select("customer_segment", "late_orders", "late_repeat_pct", "other_orders",
                        "other_repeat_pct", points.alias("churn_pts"), "late_revenue",
                        (F.col("late_revenue") * points / 100).alias("goodwill_cost"))
