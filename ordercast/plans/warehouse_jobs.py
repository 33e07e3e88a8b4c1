"""Jobs over a data folder that build and report on the warehouse.

Each job takes a session and the folder holding ``order_item_feed.parquet``
and returns a DataFrame; nothing is collected.  Reports also take ``marts``, a database that
``build_star_schema`` wrote to: they then scan those marts instead of staging the feed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ordercast.operators import analyses, reports
from ordercast.plans.models import Warehouse
from ordercast.session import database, work_folder
from ordercast.sources.feed import ingest_raw_feed, read_feed
from ordercast.sources.tables import export_csv, replace_table, table_path


def warehouse(spark: SparkSession, root: str, marts: str | None = None) -> Warehouse:
    """The lazily built model graph over the folder's feed, or over marts written before."""
    if marts is not None:
        return Warehouse.from_marts(spark, read_feed(spark, root), marts)
    return Warehouse.from_folder(spark, root)


def _written(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One model, written in full as a table and read back."""
    return replace_table(getattr(warehouse(spark, root), name), f"{database(spark, 'single', root)}.{name}",
                         work_folder(spark, name))


def ingest_raw_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Land the feed of a data folder under its fixed schema in a fresh landing table."""
    landing = work_folder(spark, "landing") + "/order_item_feed"
    return ingest_raw_feed(spark, table_path(root, "order_item_feed"), landing)


def stg_orders(spark, root):
    """Typed order-item rows with parsed times, week, delay and both delivery flags."""
    return warehouse(spark, root).stg_orders


def stg_products(spark, root):
    """Distinct product attribute tuples seen in the feed."""
    return warehouse(spark, root).stg_products


def stg_customers(spark, root):
    """Distinct customer attribute tuples, without personal data."""
    return warehouse(spark, root).stg_customers


def dim_date(spark, root):
    """1500-day calendar from the Monday on or before the first order date."""
    return warehouse(spark, root).dim_date


def dim_product(spark, root):
    """One row per product: its highest-priced tuple and a price band."""
    return warehouse(spark, root).dim_product


def dim_customer(spark, root):
    """One row per customer with first order date and acquisition month and quarter."""
    return warehouse(spark, root).dim_customer


def fct_orders(spark, root):
    """The fact, replaced in full in the working folder and read back."""
    return _written(spark, root, "fct_orders")


def agg_weekly_orders(spark, root):
    """The weekly aggregate, written in full and read back."""
    return _written(spark, root, "agg_weekly_orders")


def agg_weekly_by_name(spark, root):
    """Older weekly aggregate keyed by week, department and category names."""
    from ordercast.operators.warehouse import agg_weekly_by_name as build
    wh = warehouse(spark, root)
    return build(wh.fct_orders, wh.dim_product)


def agg_shipping_scorecard(spark, root):
    """The scorecard, written in full and read back."""
    return _written(spark, root, "agg_shipping_scorecard")


# Business analyses ---------------------------------------------------------

def on_time_trend(spark, root, marts=None):
    """Weekly on-time rate, its four-week moving average and week-over-week change."""
    return analyses.on_time_trend(warehouse(spark, root, marts).fct_orders)


def top_categories_revenue(spark, root, marts=None):
    """Top 15 categories by revenue with margin, rank, share and 2020-2021 growth."""
    wh = warehouse(spark, root, marts)
    return analyses.top_categories(wh.fct_orders, wh.dim_product, years=(2020, 2021), k=15)


def shipping_mode_performance(spark, root, marts=None):
    """Volumes, revenue, days, late rate and late-delivery cost per shipping mode."""
    return analyses.shipping_mode_performance(warehouse(spark, root, marts).fct_orders)


def segment_profitability(spark, root, marts=None):
    """Customers, orders, revenue, profit, margins and profit share per segment."""
    return analyses.segment_profitability(warehouse(spark, root, marts).fct_orders)


def regional_performance(spark, root, marts=None):
    """Per region and market: volumes, ranks and a late-delivery flag."""
    return analyses.regional_performance(warehouse(spark, root, marts).fct_orders)


def cohort_retention(spark, root, marts=None):
    """Share of each quarterly acquisition cohort active in the next six quarters."""
    return analyses.cohort_retention(warehouse(spark, root, marts).fct_orders)


# Dashboard presets and KPI tables --------------------------------------------

def revenue_by_category(spark, root, marts=None):
    """The ten category names with the highest net revenue."""
    wh = warehouse(spark, root, marts)
    return reports.revenue_by_category(wh.fct_orders, wh.dim_product, k=10)


def late_rate_by_mode(spark, root, marts=None):
    """Late-delivery percentage per shipping mode."""
    return reports.late_rate_by_mode(warehouse(spark, root, marts).fct_orders)


def weekly_order_volume(spark, root, marts=None):
    """Weekly orders summed over the category aggregate."""
    return reports.weekly_order_volume(warehouse(spark, root, marts).agg_weekly_orders)


def top_regions(spark, root, marts=None):
    """The ten order regions with the highest net revenue."""
    return reports.top_regions(warehouse(spark, root, marts).fct_orders, k=10)


def operations_kpis(spark, root, marts=None):
    """Line count, gross revenue, on-time percentage and mean delay."""
    return reports.operations_kpis(warehouse(spark, root, marts).fct_orders)


def kpis_year_over_year(spark, root, marts=None):
    """The headline KPIs per order year with year-over-year changes."""
    return reports.kpis_year_over_year(warehouse(spark, root, marts).fct_orders)


def on_time_vs_target(spark, root, marts=None):
    """Weekly mean of category on-time rates, its moving average and the 95% target."""
    wh = warehouse(spark, root, marts)
    return reports.on_time_vs_target(wh.fct_orders, wh.dim_product, target=0.95)


def shipping_mode_status(spark, root, marts=None):
    """Per mode: lines, on-time %, delay, late lines and a status."""
    return reports.shipping_mode_status(warehouse(spark, root, marts).fct_orders)


def late_rate_by_region(spark, root, marts=None):
    """Line-weighted late rate per region from the scorecard."""
    return reports.late_rate_by_region(warehouse(spark, root, marts).agg_shipping_scorecard)


def worst_lanes(spark, root, marts=None):
    """The ten mode-region lanes with the highest late percentage."""
    return reports.worst_lanes(warehouse(spark, root, marts).agg_shipping_scorecard, k=10)


def shipping_mode_share(spark, root, marts=None):
    """Each mode's share of all lines and of late lines."""
    return reports.shipping_mode_share(warehouse(spark, root, marts).fct_orders)


def top_categories_by_profit(spark, root, marts=None):
    """The five most profitable category names in 2021."""
    wh = warehouse(spark, root, marts)
    return reports.top_categories_by_profit(wh.fct_orders, wh.dim_product, year=2021, k=5)


def monthly_late_trend(spark, root, marts=None):
    """Monthly late rate of Standard Class shipments."""
    return reports.monthly_late_trend(warehouse(spark, root, marts).fct_orders, mode="Standard Class")


def slice_orders(spark, root, marts=None):
    """Fact rows of 2020 shipped Standard Class or First Class."""
    wh = warehouse(spark, root, marts)
    return reports.slice_orders(wh.fct_orders, wh.dim_product, date_from="2020-01-01",
                                date_to="2020-12-31", modes=["Standard Class", "First Class"])


def weekly_demand_from_marts(spark, root, categories: list[int] | None = None, marts=None):
    """Weekly category demand from the weekly aggregate."""
    from ordercast.operators.series import weekly_demand
    return weekly_demand(warehouse(spark, root, marts).agg_weekly_orders, categories)


def weekly_demand_by_product(spark, root, marts=None):
    """Weekly demand per product, the input for product-level forecasting."""
    from ordercast.operators.series import weekly_demand_by_product as build
    return build(warehouse(spark, root, marts).fct_orders)


def late_delivery_churn(spark, root, marts=None):
    """Repeat purchases after late and other orders per segment, and the revenue lost."""
    return analyses.late_delivery_churn(warehouse(spark, root, marts).fct_orders)


def dashboard_refresh(spark, root, marts: str | None = None):
    """Write the marts once, compute every dashboard table from them and export each as CSV.

    Marts and tables replace those of the last refresh in the database ``marts`` (default: one
    for these data).  Returns every figure as (tile, item, measure, value).
    """
    marts = marts or database(spark, "dashboard", root)
    warehouse(spark, root).materialise(marts)
    tiles = {"kpi": (operations_kpis, None), "kpi_year": (kpis_year_over_year, "year"),
             "on_time_week": (on_time_vs_target, "order_week"),
             "late_region": (late_rate_by_region, "region"),
             "mode": (shipping_mode_performance, "shipping_mode")}
    exports, figures = work_folder(spark, "dashboard"), []
    for tile, (report, item) in tiles.items():
        table = replace_table(report(spark, root, marts=marts), f"{marts}.tile_{tile}", f"{exports}/tables/{tile}")
        export_csv(table, f"{exports}/{tile}")
        figures.append(_figures(table, tile, item))
    export_csv(worst_lanes(spark, root, marts=marts), f"{exports}/worst_lanes")
    return reduce(DataFrame.unionByName, figures)


def _figures(table: DataFrame, tile: str, item: str | None) -> DataFrame:
    """One row per row and numeric column of a report; a KPI table names its measures itself."""
    if item is None:
        return table.select(F.lit(tile).alias("tile"), F.lit("all").alias("item"),
                            F.col("metric").alias("measure"), "value")
    name = F.col(item).cast("date") if item == "order_week" else F.col(item)
    measures = [f.name for f in table.schema if isinstance(f.dataType, NumericType) and f.name != item]
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                       for m in measures])
    return table.select(F.lit(tile).alias("tile"), name.cast("string").alias("item"), F.inline(values))
