"""Profiles from merged monthly sketches against one exact pass."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordercast.operators.profiles import add_orders, month_sketches, read_profile
from ordercast.plans.models import Warehouse
from ordercast.session import work_folder


def test_profile_grown_in_steps_equals_a_whole_pass(spark, sf001):
    fact = Warehouse.from_folder(spark, sf001).fct_orders
    path = work_folder(spark, "t-profile")
    for rows in ("order_date < '2020-05-10'", "order_date >= '2020-05-10' and order_id % 2 = 0",
                 "order_date >= '2020-05-10' and not order_id % 2 = 0"):
        add_orders(spark, path, fact.where(rows))
    grown = {r["metric"]: r["value"] for r in read_profile(spark.read.parquet(path)).collect()}
    fact = fact.where("order_id is not null")
    exact = fact.agg(F.count(F.lit(1)), F.count_distinct("order_id"), F.count_distinct("customer_id"),
                     F.sum("net_sales")).first()
    assert grown["rows"] == exact[0]
    assert grown["distinct_order_id"] == pytest.approx(exact[1], rel=0.025)
    assert grown["distinct_customer_id"] == pytest.approx(exact[2], rel=0.025)
    assert grown["net_sales_total"] == pytest.approx(exact[3])
    for q in (5, 50, 95):
        below = fact.where("net_sales is not null").agg(
            F.avg((F.col("net_sales") <= grown[f"net_sales_p{q}"]).cast("int")),
            F.avg((F.col("net_sales") < grown[f"net_sales_p{q}"]).cast("int"))).first()
        assert below[1] - 0.02 <= q / 100 <= below[0] + 0.02
    assert read_profile(month_sketches(fact.limit(0))).collect() == []
