"""Physical plans: filters and projections reach the scan; no Python outside fitted models."""

from __future__ import annotations

from ordercast.plans import forecast_jobs as fj
from ordercast.plans import warehouse_jobs as wj

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "PythonUDF",
                "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_stay_in_the_jvm(spark, sf001):
    for job in (wj.shipping_mode_performance, wj.regional_performance, wj.cohort_retention,
                wj.top_categories_revenue, fj.diagnose_series, fj.forecast_seasonal_naive,
                fj.make_folds, fj.summarize_cv, fj.feed_category_backtest):
        plan = plan_of(job(spark, sf001))
        assert not any(node in plan for node in PYTHON_NODES), (job.__name__, plan)


def test_slice_filters_reach_the_scan(spark, sf001):
    plan = plan_of(wj.slice_orders(spark, sf001))
    assert "PushedFilters" in plan and "shipping_mode" in plan.split("PushedFilters")[1][:400]


def test_scan_reads_only_needed_columns(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = plan_of(wj.shipping_mode_performance(spark, sf001))
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "product_description" not in schema and "customer_email" not in schema
    assert "order_item_total" in schema


def _single_partition_inputs(plan: str) -> list[str]:
    """For each exchange into one partition, the plan lines beneath it down to the next exchange."""
    lines = plan.splitlines()
    out = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = []
            for nxt in lines[i + 1:]:
                if "Exchange" in nxt:
                    below.append(nxt)
                    break
                below.append(nxt)
            out.append("\n".join(below))
    return out


def test_global_windows_only_over_aggregates(spark, sf001):
    for job in (wj.on_time_trend, wj.top_categories_revenue, wj.segment_profitability,
                wj.regional_performance, wj.shipping_mode_share, wj.kpis_year_over_year,
                wj.on_time_vs_target):
        for below in _single_partition_inputs(plan_of(job(spark, sf001))):
            # Whatever feeds a single partition has been aggregated (or re-shuffled after
            # an aggregate) and never reads the fact directly.
            assert "Scan parquet" not in below, (job.__name__, below)
