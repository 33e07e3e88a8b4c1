"""Written marts: how they are laid out, tested, replaced and read by reports."""

from __future__ import annotations

import logging

import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from ordercast.operators import backtest, inventory, reports
from ordercast.operators import quality as q
from ordercast.plans import forecast_jobs as fj
from ordercast.plans import quality_jobs as qj
from ordercast.plans import warehouse_jobs as wj
from ordercast.plans.models import Warehouse
from ordercast.schemas import RAW_FEED_COLUMNS
from ordercast.session import database, work_folder
from ordercast.sources.feed import breaks_in_quotes, read_feed, read_raw_csv, write_raw_csv
from ordercast.sources.tables import replace_table


@pytest.fixture(scope="module")
def built(spark, sf0001):
    """A warehouse with its marts written once for the tests of this file."""
    warehouse = Warehouse.from_folder(spark, sf0001)
    warehouse.materialise(database(spark, "built", sf0001))
    return warehouse


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_replaced_table_keeps_earlier_files(spark):
    table = f"{database(spark, 'replaced', 'x')}.numbers"
    first = replace_table(spark.range(3), table, work_folder(spark, "t"))
    replace_table(spark.range(5), table, work_folder(spark, "t"))
    assert spark.table(table).count() == 5 and first.count() == 3


def test_second_build_replaces_the_marts(spark, sf0001, caplog):
    marts = database(spark, "twice", sf0001)
    with caplog.at_level(logging.WARNING):
        first = qj.build_star_schema(spark, sf0001, marts).collect()
        assert qj.build_star_schema(spark, sf0001, marts).collect() == first
    tests = spark.table(f"{marts}.data_test_results")
    failed = {r["test_name"] for r in tests.where("status = 'fail'").collect()}
    assert failed and all(any(name in m for m in caplog.messages) for name in failed)
    report = wj.regional_performance(spark, sf0001, marts=marts)
    assert report.collect() == wj.regional_performance(spark, sf0001).collect()
    assert "order_item_feed" not in plan(report)


def test_figures_observed_during_the_write_equal_a_scan(built):
    for model, df in built.models().items():
        assert built.figures[model] == df.agg(*q.column_figures(model)).first().asDict(), model
    models = {name: df for name, df in built.models().items() if name != "stg_products"}
    # Column tests need no rows: a model that only they look at may be missing.
    observed = q.quality_report(models, figures=built.figures)
    assert sorted(observed.collect()) == sorted(q.quality_report(built.models()).collect())


def test_reports_over_a_period_read_its_months_only(built):
    sliced = reports.slice_orders(built.fct_orders, date_from="2020-02-10", date_to="2020-03-05")
    filters = plan(sliced).split("PartitionFilters: [")[1].split("]")[0]
    assert "order_month" in filters
    want = built.fct_orders.where("order_date between '2020-02-10' and '2020-03-05'").drop("order_month")
    assert sliced.count() == want.count() > 0 and sliced.columns == want.columns
    files = {f.split("order_month=")[1][:10] for f in
             (r[0] for r in sliced.select(F.input_file_name()).distinct().collect())}
    assert files <= {"2020-02-01", "2020-03-01"}
    assert "order_month" in plan(reports.top_categories_by_profit(built.fct_orders, built.dim_product))


def test_customers_meet_the_fact_without_moving_it(built):
    first = built.fct_orders.groupBy("customer_id").agg(F.min("order_date"))
    assert "Exchange" not in plan(first)
    joined = built.fct_orders.select("customer_id", "net_sales").hint("merge").join(
        built.dim_customer.select("customer_id", "customer_segment"), "customer_id")
    fact = [line for line in plan(joined).splitlines() if "Exchange" in line or "fct_orders" in line]
    assert plan(joined).count("Exchange") == 1, fact  # the customers'


def test_dashboard_figures_equal_the_single_reports(spark, sf0001):
    figures = {(r["tile"], r["item"], r["measure"]): r["value"]
               for r in wj.dashboard_refresh(spark, sf0001, database(spark, "shown", sf0001)).collect()}
    seen = 0
    for tile, report, item in (("kpi_year", wj.kpis_year_over_year, "year"),
                               ("on_time_week", wj.on_time_vs_target, "order_week"),
                               ("late_region", wj.late_rate_by_region, "region"),
                               ("mode", wj.shipping_mode_performance, "shipping_mode")):
        for row in report(spark, sf0001).collect():
            name = None if row[item] is None else str(row[item])[:10] if item == "order_week" else str(row[item])
            for measure, value in row.asDict().items():
                if measure != item:
                    assert figures[tile, name, measure] == (None if value is None else pytest.approx(float(value)))
                    seen += 1
    for row in wj.operations_kpis(spark, sf0001).collect():
        assert figures["kpi", "all", row["metric"]] == pytest.approx(row["value"])
        seen += 1
    assert seen == len(figures)


def test_a_changed_metric_gives_new_figures(spark, sf0001, monkeypatch):
    before = fj.summarize_cv(spark, sf0001).agg(F.sum("median_mape")).first()[0]
    mape = backtest.mape
    monkeypatch.setattr(backtest, "mape", lambda *a, **kw: mape(*a, **kw) * 2)
    after = fj.summarize_cv(spark, sf0001).agg(F.sum("median_mape")).first()[0]
    assert after == pytest.approx(2 * before)


def test_replayed_orders(spark):
    rows = [(1, "naive", fold, 10.0, 10.0, 10.0, actual) for fold, actual in ((0, 9.0), (1, 11.0), (2, 14.0))]
    steps = spark.createDataFrame(rows, ["category_id", "model", "fold_id", "yhat", "yhat_lower", "yhat_upper", "actual"])
    found = [tuple(r) for r in inventory.replay_risk(steps, (0.5,)).collect()]
    assert found == [("naive", 0.5, 3, 2, pytest.approx(2 / 3), 5.0, 1.0)]


def test_failed_holdout_fit_gives_its_reason(spark, sf0001):
    def broken(history, horizon, clip=True):
        return history["no_such_column"]
    split = backtest.holdout_split(fj.filled_series(spark, sf0001))
    rows = backtest.holdout_forecasts(split, broken).collect()
    assert rows and all(r["yhat"] is None or r["yhat"] != r["yhat"] for r in rows)
    assert all("no_such_column" in r["error"] for r in rows)


def test_data_tests_can_read_written_marts(spark, sf0001, built):
    marts = database(spark, "built", sf0001)
    for job in (qj.orphan_fact_keys, qj.late_flag_drift, qj.revenue_reconciliation, qj.table_inventory):
        found = job(spark, sf0001, marts=marts)
        assert sorted(map(str, found.collect())) == sorted(map(str, job(spark, sf0001).collect()))
        assert "order_item_feed" not in plan(found)


def test_only_queries_are_run(spark):
    spark.range(3).createOrReplaceTempView("numbers")
    assert [r["id"] for r in qj.run_sql(spark, "SELECT ID FROM numbers ORDER BY id DESC -- all").collect()] == [2, 1, 0]
    assert qj.run_sql(spark, "WITH x AS (SELECT 1 AS a) SELECT * FROM x;").count() == 1
    for text in ("DROP VIEW numbers", "INSERT INTO numbers VALUES (1)", "SET x = 1", "SELECT 1; DROP VIEW numbers",
                 "CREATE TABLE t AS SELECT 1", "SELECT 1) UNION ALL (SELECT 2"):
        with pytest.raises(ParseException):
            qj.run_sql(spark, text)
    assert spark.table("numbers").count() == 3


def test_extract_files_are_split_unless_fields_hold_line_breaks(spark, sf0001):
    names = [n for n, _ in RAW_FEED_COLUMNS]
    flat = read_feed(spark, sf0001).limit(500).withColumn("product_description", F.lit('made up, "quoted"'))
    for text, breaks in (('made up, "quoted"', False), ("made up,\nsecond line", True)):
        path = work_folder(spark, "t-csv")
        rows = flat.withColumn("product_description", F.lit(text))
        write_raw_csv(rows.coalesce(1), path)
        assert breaks_in_quotes(spark, path) == breaks
        old = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "40k")
        try:
            found = read_raw_csv(spark, path, "2021-01-01")
            assert (found.rdd.getNumPartitions() == 1) == breaks
            assert found.select(names).exceptAll(rows.select(names)).count() == 0 and found.count() == 500
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", old)
