"""Laws the jobs keep: partition independence, idempotent merges, preserved totals."""

from __future__ import annotations


from pyspark.sql import functions as F

from ordercast.operators import analyses, series as ser
from ordercast.operators.incremental import append_versions, current_fact, incremental_fact
from ordercast.plans import forecast_jobs as fj
from ordercast.plans import warehouse_jobs as wj
from ordercast.plans.models import Warehouse
from ordercast.session import database, work_folder
from ordercast.sources.feed import read_feed


def test_results_do_not_depend_on_partitioning(spark, sf001):
    fct = Warehouse.from_folder(spark, sf001).fct_orders
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        a = analyses.regional_performance(fct.coalesce(1)).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = analyses.regional_performance(fct.repartition(7)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def test_retention_is_full_at_offset_zero(spark, sf001):
    rows = wj.cohort_retention(spark, sf001).where("quarter_offset = 0").collect()
    assert rows and all(r.retention_pct == 100.0 and r.active_customers == r.cohort_size
                        for r in rows)


def test_gap_filling_keeps_on_grid_totals(spark, sf001):
    demand = fj.weekly_demand(spark, sf001)
    filled = ser.fill_weekly_gaps(demand)
    again = ser.fill_weekly_gaps(filled)
    assert sorted(again.collect()) == sorted(filled.collect())
    # Totals are preserved for rows on each series' grid (same weekday as its first week).
    first = demand.groupBy("category_id").agg(F.min("order_week").alias("f"))
    on_grid = (demand.join(first, "category_id")
               .where(F.datediff(F.col("order_week"), F.col("f")) % 7 == 0))
    want = on_grid.agg(F.sum("units_sold")).collect()[0][0]
    got = filled.agg(F.sum("units_sold")).collect()[0][0]
    assert abs(want - got) < 1e-6


def test_merge_is_idempotent_and_cutoff_free(spark, sf001):
    feed = read_feed(spark, sf001)
    a = incremental_fact(spark, feed, work_folder(spark, "t") + "/f", "2021-07-01 00:00:00")
    b = incremental_fact(spark, feed, work_folder(spark, "t") + "/f", "2020-03-01 00:00:00")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    path = work_folder(spark, "t") + "/f"
    append_versions(feed.where("ingested_at <= timestamp_ntz'2021-01-01 00:00:00'"), path)
    batch = feed.where("ingested_at > timestamp_ntz'2021-01-01 00:00:00'")
    append_versions(batch, path)
    once = current_fact(spark, path).checkpoint()
    append_versions(batch, path)
    twice = current_fact(spark, path)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert twice.groupBy("order_item_id").count().where("count > 1").count() == 0


def test_older_version_never_replaces_newer(spark, sf001):
    feed = read_feed(spark, sf001)
    path = work_folder(spark, "t") + "/f"
    late = "ingested_at > timestamp_ntz'2021-06-01 00:00:00'"
    append_versions(feed.where(late), path)
    append_versions(feed.where(f"NOT ({late})"), path)
    got = current_fact(spark, path)
    want = incremental_fact(spark, feed, work_folder(spark, "t") + "/g", "2021-06-01 00:00:00")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_reports_read_back_from_written_marts(spark, sf001):
    built = Warehouse.from_folder(spark, sf001)
    marts = database(spark, "read_back", sf001)
    built.materialise(marts)
    again = Warehouse.from_marts(spark, built.raw, marts)
    a = analyses.shipping_mode_performance(again.fct_orders).collect()
    b = wj.shipping_mode_performance(spark, sf001).collect()
    assert a == b
    plan = again.agg_weekly_orders._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan and "order_item_feed" not in plan
