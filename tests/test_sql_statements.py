"""Every job with an SQL statement returns what its statement says, on two data sets."""

from __future__ import annotations

import pytest

from ordercast.plans import forecast_jobs as fj
from ordercast.plans import quality_jobs as qj
from ordercast.plans import sql_statements as sql
from ordercast.plans import warehouse_jobs as wj
from tests.compare import assert_same, duck
from tests.conftest import data_dir

JOBS = {
    "stg_orders": (wj.stg_orders, sql.STG_ORDERS),
    "stg_products": (wj.stg_products, sql.STG_PRODUCTS),
    "stg_customers": (wj.stg_customers, sql.STG_CUSTOMERS),
    "dim_date": (wj.dim_date, sql.DIM_DATE),
    "dim_product": (wj.dim_product, sql.DIM_PRODUCT),
    "dim_customer": (wj.dim_customer, sql.DIM_CUSTOMER),
    "fct_orders": (wj.fct_orders, sql.FCT_ORDERS),
    "agg_weekly_orders": (wj.agg_weekly_orders, sql.AGG_WEEKLY_ORDERS),
    "agg_weekly_by_name": (wj.agg_weekly_by_name, sql.AGG_WEEKLY_BY_NAME),
    "agg_shipping_scorecard": (wj.agg_shipping_scorecard, sql.AGG_SHIPPING_SCORECARD),
    "on_time_trend": (wj.on_time_trend, sql.ON_TIME_TREND),
    "top_categories_revenue": (wj.top_categories_revenue, sql.TOP_CATEGORIES_REVENUE),
    "shipping_mode_performance": (wj.shipping_mode_performance, sql.SHIPPING_MODE_PERFORMANCE),
    "segment_profitability": (wj.segment_profitability, sql.SEGMENT_PROFITABILITY),
    "regional_performance": (wj.regional_performance, sql.REGIONAL_PERFORMANCE),
    "cohort_retention": (wj.cohort_retention, sql.COHORT_RETENTION),
    "revenue_by_category": (wj.revenue_by_category, sql.REVENUE_BY_CATEGORY),
    "late_rate_by_mode": (wj.late_rate_by_mode, sql.LATE_RATE_BY_MODE),
    "weekly_order_volume": (wj.weekly_order_volume, sql.WEEKLY_ORDER_VOLUME),
    "top_regions": (wj.top_regions, sql.TOP_REGIONS),
    "operations_kpis": (wj.operations_kpis, sql.OPERATIONS_KPIS),
    "kpis_year_over_year": (wj.kpis_year_over_year, sql.KPIS_YEAR_OVER_YEAR),
    "on_time_vs_target": (wj.on_time_vs_target, sql.ON_TIME_VS_TARGET),
    "shipping_mode_status": (wj.shipping_mode_status, sql.SHIPPING_MODE_STATUS),
    "late_rate_by_region": (wj.late_rate_by_region, sql.LATE_RATE_BY_REGION),
    "worst_lanes": (wj.worst_lanes, sql.WORST_LANES),
    "shipping_mode_share": (wj.shipping_mode_share, sql.SHIPPING_MODE_SHARE),
    "top_categories_by_profit": (wj.top_categories_by_profit, sql.TOP_CATEGORIES_BY_PROFIT),
    "monthly_late_trend": (wj.monthly_late_trend, sql.MONTHLY_LATE_TREND),
    "slice_orders": (wj.slice_orders, sql.SLICE_ORDERS),
    "weekly_demand_from_marts": (wj.weekly_demand_from_marts, sql.WEEKLY_DEMAND_FROM_MARTS),
    "weekly_demand_by_product": (wj.weekly_demand_by_product, sql.WEEKLY_DEMAND_BY_PRODUCT),
    "unique_key_violations": (qj.unique_key_violations, sql.UNIQUE_KEY_VIOLATIONS),
    "not_null_violations": (qj.not_null_violations, sql.NOT_NULL_VIOLATIONS),
    "accepted_value_violations": (qj.accepted_value_violations, sql.ACCEPTED_VALUE_VIOLATIONS),
    "orphan_fact_keys": (qj.orphan_fact_keys, sql.ORPHAN_FACT_KEYS),
    "revenue_reconciliation": (qj.revenue_reconciliation, sql.REVENUE_RECONCILIATION),
    "late_flag_drift": (qj.late_flag_drift, sql.LATE_FLAG_DRIFT),
    "table_inventory": (qj.table_inventory, sql.TABLE_INVENTORY),
    "fact_incremental_merge": (qj.fact_incremental_merge, sql.FACT_INCREMENTAL_MERGE),
    "load_weekly_demand": (fj.load_weekly_demand, sql.LOAD_WEEKLY_DEMAND),
    "top_series": (fj.top_series, sql.TOP_SERIES),
    "fill_weekly_gaps": (fj.fill_weekly_gaps, sql.FILL_WEEKLY_GAPS),
    "series_stats": (fj.series_stats, sql.SERIES_STATS),
    "coefficient_of_variation": (fj.coefficient_of_variation, sql.COEFFICIENT_OF_VARIATION),
    "outlier_counts": (fj.outlier_counts, sql.OUTLIER_COUNTS),
    "make_folds": (fj.make_folds, sql.MAKE_FOLDS),
    "forecast_naive": (fj.forecast_naive, sql.FORECAST_NAIVE),
    "forecast_seasonal_naive": (fj.forecast_seasonal_naive, sql.FORECAST_SEASONAL_NAIVE),
    "cross_validate_baselines": (fj.cross_validate_baselines, sql.CROSS_VALIDATE_BASELINES),
    "summarize_cv": (fj.summarize_cv, sql.SUMMARIZE_CV),
    "model_comparison": (fj.model_comparison, sql.MODEL_COMPARISON),
    "best_model": (fj.best_model, sql.BEST_MODEL),
    "holdout_split": (fj.holdout_split, sql.HOLDOUT_SPLIT),
    "holdout_accuracy": (fj.holdout_accuracy, sql.HOLDOUT_ACCURACY),
    "estimate_stock": (fj.estimate_stock, sql.ESTIMATE_STOCK),
    "latest_stock_counts": (fj.latest_stock_counts, sql.LATEST_STOCK_COUNTS),
    "ingest_raw_feed": (wj.ingest_raw_feed_job, sql.INGEST_RAW_FEED),
    "build_star_schema": (qj.build_star_schema, sql.BUILD_STAR_SCHEMA),
    "future_orders": (qj.future_orders, sql.FUTURE_ORDERS),
    "best_model_forecast": (fj.best_model_forecast, sql.BEST_MODEL_FORECAST),
    "forecast_whole_units": (fj.forecast_whole_units, sql.FORECAST_WHOLE_UNITS),
    "inventory_health": (fj.inventory_health, sql.INVENTORY_HEALTH),
    "days_of_cover": (fj.days_of_cover, sql.DAYS_OF_COVER),
    "shortfall_summary": (fj.shortfall_summary, sql.SHORTFALL_SUMMARY),
    "product_baseline_backtest": (fj.product_baseline_backtest, sql.PRODUCT_BASELINE_BACKTEST),
    "feed_category_backtest": (fj.feed_category_backtest, sql.FEED_CATEGORY_BACKTEST),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_statements(spark, name, scale):
    job, statement = JOBS[name]
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder, statement))
