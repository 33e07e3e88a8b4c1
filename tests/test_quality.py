"""Each data check fails on a planted defect and passes on clean rows."""

from __future__ import annotations

from ordercast.operators import quality as q
from ordercast.plans.models import Warehouse
from tests.rows import feed


def clean_rows():
    return [{"order_item_id": i, "order_id": i, "order_customer_id": i % 3, "customer_id": i % 3,
             "product_card_id": i % 2} for i in range(20)]


def models_of(spark, rows, start="2019-12-30"):
    return Warehouse(spark, feed(spark, rows), calendar_start=start).models()


def test_clean_rows_pass_every_check(spark):
    report = q.quality_report(models_of(spark, clean_rows()), as_of="2027-01-09").collect()
    assert len(report) == 39
    assert all(r.status == "pass" for r in report), [r for r in report if r.status != "pass"]


def test_each_planted_defect_fails(spark):
    rows = clean_rows() + [
        {"order_item_id": 1, "order_id": 1},                       # repeated id
        {"order_item_id": None, "order_id": 50},                   # NULL key
        {"order_item_id": 60, "shipping_mode": "Next Day"},        # unknown mode
        {"order_item_id": 61, "order_customer_id": 999, "customer_id": None},  # orphan customer
        {"order_item_id": 62, "order_date": "7/19/2031 1:00"},     # future and off-calendar
    ]
    m = models_of(spark, rows)
    unique = {(r.model, r.key_value) for r in q.unique_key_violations(m).collect()}
    assert ("fct_orders", "1") in unique
    nulls = {(r.model, r.column_name): r.null_rows for r in q.not_null_violations(m).collect()}
    assert nulls[("fct_orders", "order_item_id")] == 1
    assert nulls[("dim_date", "date_day")] == 0
    bad = {(r.model, r.bad_value) for r in q.accepted_value_violations(m).collect()}
    assert ("fct_orders", "Next Day") in bad
    orphans = {(r.relationship, r.key_value) for r in q.orphan_fact_keys(m).collect()}
    assert ("customer", "999") in orphans and ("date", "2031-07-19") in orphans
    future = q.check_no_future_orders(m["fct_orders"], "2027-01-09").collect()
    assert [r.order_item_id for r in future] == [62]


def test_reconciliation_tolerance(spark):
    fct = spark.createDataFrame([(100.00,)], "net_sales double")
    close = spark.createDataFrame([(99.00,)], "net_sales double")
    far = spark.createDataFrame([(98.99,)], "net_sales double")
    empty = spark.createDataFrame([], "net_sales double")
    assert q.check_reconciliation(fct, close).count() == 0
    assert q.check_reconciliation(fct, far).collect()[0].difference == 1.01
    assert q.check_reconciliation(fct, empty).count() == 1


def test_flag_drift_threshold(spark):
    def fct(agree: int, total: int):
        rows = [(1, 0)] * agree + [(1, 1)] * (total - agree)
        return spark.createDataFrame(rows, "is_late_flag int, is_on_time_flag int")
    assert q.check_flag_drift(fct(95, 100)).count() == 0
    row = q.check_flag_drift(fct(94, 100)).collect()[0]
    assert (row.total_rows, row.agreeing_rows, row.pct_agreement) == (100, 94, 94.0)


def test_future_sample_is_capped(spark):
    rows = [{"order_item_id": i, "order_date": "1/1/2031 1:00"} for i in range(15)]
    m = models_of(spark, rows)
    assert q.check_no_future_orders(m["fct_orders"], "2027-01-09").count() == 10


def test_report_agrees_with_each_check(spark):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    m = Warehouse.from_folder(spark, folder).models()
    report = {r.test_name: r.failures for r in q.quality_report(m, "2027-01-09").collect()}
    assert len(report) == 39
    for r in q.not_null_violations(m).collect():
        assert report[f"not_null_{r.model}_{r.column_name}"] == r.null_rows
    bad = {}
    for r in q.accepted_value_violations(m).collect():
        bad[(r.model, r.column_name)] = bad.get((r.model, r.column_name), 0) + 1
    for mdl, col, _ in q.ACCEPTED_CHECKS:
        assert report[f"accepted_values_{mdl}_{col}"] == bad.get((mdl, col), 0)
    fct = m["fct_orders"]
    assert report["assert_revenue_reconciliation"] == q.check_reconciliation(
        fct, m["agg_weekly_orders"]).count()
    assert report["assert_late_flags_drift_within_threshold"] == q.check_flag_drift(fct).count()
    assert report["assert_no_future_orders"] == q.check_no_future_orders(fct, "2027-01-09").count()


def test_all_future_orders_are_counted(spark):
    rows = feed(spark, [{"order_item_id": i, "order_date": "1/1/2031 0:00"} for i in range(25)])
    models = Warehouse(spark, rows, calendar_start="2019-12-30").models()
    report = {r.test_name: r.failures for r in q.quality_report(models, "2024-01-01").collect()}
    assert report["assert_no_future_orders"] == 25
