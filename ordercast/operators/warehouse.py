"""Warehouse models: staging views, the star schema and its two aggregates.

Each model is a function from DataFrames to a DataFrame.  Nothing here
collects to the driver; the marts are materialised by the build job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordercast.functions.expressions import (
    exact_int_mean, exact_pct, is_late, is_on_time, money_sum, month_start,
    parse_feed_timestamp, quarter_start, round_half_up, week_start)
from ordercast.schemas import FACT_COLUMNS

STG_ORDER_COLUMNS = [
    "order_item_id", "order_id", "customer_id", "product_id", "category_id", "department_id",
    "order_ts", "shipping_ts", "order_date", "order_week", "shipping_mode",
    "shipping_days_actual", "shipping_days_scheduled", "shipping_delay_days", "delivery_status",
    "late_delivery_risk_flag", "is_late_flag", "is_on_time_flag", "quantity", "unit_price",
    "line_discount", "line_discount_rate", "gross_sales", "net_sales", "profit", "profit_ratio",
    "order_status", "region", "country", "state", "city", "market", "customer_segment",
]


def stage_order_columns(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed order-item rows from landed feed rows, before the order-date filter.

    ``order_ts`` is NULL where the order date does not parse; callers that
    keep such rows (the incremental merge keeps them as deletions) filter
    later.  Columns named in ``carry`` are passed through unchanged.
    """
    order_ts = parse_feed_timestamp("order_date")
    actual, scheduled = F.col("days_for_shipping_real"), F.col("days_for_shipment_scheduled")
    return raw.select(
        "order_item_id",
        "order_id",
        F.col("order_customer_id").alias("customer_id"),
        F.col("product_card_id").alias("product_id"),
        "category_id",
        "department_id",
        order_ts.alias("order_ts"),
        parse_feed_timestamp("shipping_date").alias("shipping_ts"),
        order_ts.cast("date").alias("order_date"),
        week_start(order_ts).alias("order_week"),
        "shipping_mode",
        actual.alias("shipping_days_actual"),
        scheduled.alias("shipping_days_scheduled"),
        (actual - scheduled).alias("shipping_delay_days"),
        "delivery_status",
        F.col("late_delivery_risk").alias("late_delivery_risk_flag"),
        is_late("delivery_status").alias("is_late_flag"),
        is_on_time(actual, scheduled).alias("is_on_time_flag"),
        F.col("order_item_quantity").alias("quantity"),
        F.col("order_item_product_price").alias("unit_price"),
        F.col("order_item_discount").alias("line_discount"),
        F.col("order_item_discount_rate").alias("line_discount_rate"),
        F.col("sales").alias("gross_sales"),
        F.col("order_item_total").alias("net_sales"),
        F.col("benefit_per_order").alias("profit"),
        F.col("order_item_profit_ratio").alias("profit_ratio"),
        "order_status",
        F.col("order_region").alias("region"),
        F.col("order_country").alias("country"),
        F.col("order_state").alias("state"),
        F.col("order_city").alias("city"),
        "market",
        "customer_segment",
        *carry,
    )


def stg_orders(raw: DataFrame) -> DataFrame:
    """Clean feed rows into typed order items; rows whose order date does not parse drop out.

    Repeated and restated rows stay (the fact keeps every landed line).
    """
    return stage_order_columns(raw).where(F.col("order_ts").isNotNull())


def stg_products(raw: DataFrame) -> DataFrame:
    """Distinct product attribute tuples with a product id (an id repeats when attributes vary)."""
    return (raw.where(F.col("product_card_id").isNotNull())
            .select(F.col("product_card_id").alias("product_id"), "product_name",
                    F.col("product_price").alias("list_price"),
                    F.col("product_status").alias("status_flag"),
                    "category_id", "category_name", "department_id", "department_name")
            .distinct())


def stg_customers(raw: DataFrame) -> DataFrame:
    """Distinct customer attribute tuples, keyed on the feed's ``customer_id``.

    Names, email, password and street are left out.
    """
    return (raw.where(F.col("customer_id").isNotNull())
            .select("customer_id", "customer_segment", "customer_city", "customer_state",
                    "customer_country", "customer_zipcode")
            .distinct())


def calendar_start(stg: DataFrame) -> DataFrame:
    """One row: the Monday on or before the earliest staged order date."""
    first = F.min("order_date")
    return stg.agg(F.next_day(F.date_sub(first, 7), "Mon").alias("start"))


def dim_date(spark: SparkSession, start: str | None = None, days: int = 1500,
             stg: DataFrame | None = None) -> DataFrame:
    """Calendar of ``days`` consecutive days.

    ``start`` is a ``yyyy-MM-dd`` date; without it the calendar starts on the
    Monday on or before the first order date of ``stg`` (computed by Spark,
    not on the driver).  Sunday is day 0.
    """
    if start is not None:
        base = spark.range(1).select(F.to_date(F.lit(start)).alias("start"))
    elif stg is not None:
        base = calendar_start(stg)
    else:
        raise ValueError("give a start date or the staged orders")
    spine = base.select(F.explode(F.sequence(
        F.col("start"), F.date_add(F.col("start"), days - 1))).alias("date_day"))
    d = F.col("date_day")
    dow = F.dayofweek(d) - 1
    return spine.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.weekofyear(d).alias("week_of_year"),
        F.next_day(F.date_sub(d, 7), "Mon").alias("week_start"),
        month_start(d).alias("month_start"),
        dow.cast("int").alias("day_of_week_num"),
        F.date_format(d, "EEE").alias("day_of_week_name"),
        F.when(dow.isin(0, 6), 1).otherwise(0).alias("is_weekend"),
    ).where(d.isNotNull())


def price_band(price, bands: tuple[float, float] = (50, 200)) -> F.Column:
    """'Low' below the first bound, 'Mid' below the second, else 'High' (NULL is 'High')."""
    low, mid = bands
    return (F.when(price < low, "Low").when(price < mid, "Mid").otherwise("High"))


def dim_product(stg_prod: DataFrame, bands: tuple[float, float] = (50, 200)) -> DataFrame:
    """One row per product: its highest-priced tuple (a NULL price ranks highest).

    Ties between whole tuples break on the remaining columns, so the survivor
    is the same on every run.
    """
    w = Window.partitionBy("product_id").orderBy(
        F.col("list_price").desc_nulls_first(), F.col("product_name").asc_nulls_last(),
        F.col("category_id").asc_nulls_last(), F.col("category_name").asc_nulls_last(),
        F.col("department_id").asc_nulls_last(), F.col("department_name").asc_nulls_last(),
        F.col("status_flag").asc_nulls_last())
    return (stg_prod.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("product_id", "product_name", "list_price", "category_id", "category_name",
                    "department_id", "department_name",
                    price_band(F.col("list_price"), bands).alias("price_band")))


def first_order_dates(stg: DataFrame) -> DataFrame:
    """Earliest staged order date per (order) customer."""
    return (stg.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.min("order_date").alias("first_order_date")))


def dim_customer(stg_cust: DataFrame, stg: DataFrame) -> DataFrame:
    """One row per customer with attributes, first order date and cohort month and quarter.

    Customers without a valid order keep a row with NULL dates.
    """
    w = Window.partitionBy("customer_id").orderBy(
        *[F.col(c).asc_nulls_last() for c in
          ("customer_segment", "customer_city", "customer_state", "customer_country",
           "customer_zipcode")])
    one = (stg_cust.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
           .select("customer_id", "customer_segment", "customer_city", "customer_state",
                   "customer_country"))
    first = F.col("first_order_date")
    return (one.join(first_order_dates(stg), "customer_id", "left")
            .select("customer_id", "customer_segment", "customer_city", "customer_state",
                    "customer_country", first,
                    month_start(first).alias("cohort_month"),
                    quarter_start(first).alias("cohort_quarter")))


def fct_orders(stg: DataFrame) -> DataFrame:
    """The order-item fact: staged rows without category, department, order time and city."""
    return stg.select(*FACT_COLUMNS)


def _weekly_measures(money_name: str = "net_sales", with_gross: bool = True) -> list:
    measures = [F.count_distinct("order_id").alias("orders"),
                F.sum("quantity").alias("units_sold")]
    if with_gross:
        measures.append(money_sum("gross_sales").cast("double").alias("gross_sales"))
    measures += [money_sum("net_sales").cast("double").alias(money_name),
                 money_sum("profit").cast("double").alias("profit"),
                 (F.avg("is_late_flag") * 100).alias("pct_late"),
                 F.avg("shipping_delay_days").alias("avg_delay_days")]
    return measures


def agg_weekly_orders(fct: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """Weekly totals per department and category; the demand history for forecasting.

    Fact rows whose product has no dimension row drop out (inner join).
    Nothing is rounded.
    """
    joined = fct.join(dim_prod.select("product_id", "department_name", "category_name",
                                      "category_id"), "product_id")
    return (joined.groupBy("order_week", "department_name", "category_name", "category_id")
            .agg(*_weekly_measures()))


def agg_weekly_by_name(fct: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """Older weekly aggregate keyed by week and names only, with ``revenue`` for net sales."""
    joined = fct.join(dim_prod.select("product_id", "department_name", "category_name"),
                      "product_id")
    return (joined.groupBy("order_week", "department_name", "category_name")
            .agg(*_weekly_measures("revenue", with_gross=False)))


def agg_shipping_scorecard(fct: DataFrame, min_line_items: int = 50) -> DataFrame:
    """Per shipping mode and region, for groups of at least ``min_line_items`` rows."""
    return (fct.groupBy("shipping_mode", "region").agg(
        F.count(F.lit(1)).alias("line_items"),
        F.count_distinct("order_id").alias("orders"),
        money_sum("net_sales").cast("double").alias("revenue"),
        round_half_up(exact_int_mean("shipping_days_actual"), 2).alias("avg_shipping_days"),
        round_half_up(exact_int_mean("shipping_days_scheduled"), 2).alias("avg_scheduled_days"),
        round_half_up(exact_int_mean("shipping_delay_days"), 2).alias("avg_delay_days"),
        round_half_up(exact_pct("is_late_flag"), 1).alias("pct_late"),
        round_half_up(exact_pct("is_on_time_flag"), 1).alias("pct_on_time"),
    ).where(F.col("line_items") >= min_line_items))
