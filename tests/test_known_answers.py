"""Reports whose answers can be worked out by hand from a few made-up lines."""

from __future__ import annotations

from ordercast.operators import analyses, quality
from ordercast.operators import warehouse as wh
from tests.rows import feed


def line(number, customer, order, day, late=False, total=10.0, **more):
    return {"order_item_id": number, "order_customer_id": customer, "order_id": order, "order_date": f"{day} 9:00",
            "order_item_total": total, "delivery_status": "Late delivery" if late else "Shipping on time", **more}


def test_late_delivery_churn(spark):
    rows = [line(1, 1, 1, "1/1/2020", late=True, total=30.0), line(2, 1, 1, "1/1/2020", total=10.0),
            line(3, 1, 2, "6/1/2020"), line(4, 1, 3, "8/30/2020"),  # 90 days after order 2
            line(5, 2, 4, "1/1/2020"), line(6, 2, 5, "1/1/2020"),  # the same day is no repeat
            line(7, 3, 6, "12/1/2021", late=True)]  # too late to be judged
    row = analyses.late_delivery_churn(wh.fct_orders(wh.stg_orders(feed(spark, rows)))).collect()
    assert [tuple(r) for r in row] == [("Consumer", 1, 0.0, 4, 25.0, 25.0, 40.0, 10.0)]


def test_feed_row_offences(spark):
    rows = [line(1, 1, 1, "1/1/2020"), line(None, None, 1, "1/1/2020", product_card_id=None),
            line(3, 1, None, "2/30/2020", customer_segment="consumer"),
            line(4, 1, 1, "1/1/2031", shipping_mode="Drone", customer_segment=None)]
    found = quality.feed_row_offences(feed(spark, rows), "2027-01-09").collect()
    assert sorted(r.reasons for r in found) == ["", "FUTURE_ORDER,BAD_SHIPPING_MODE", "NO_LINE_ID,NO_CUSTOMER,NO_PRODUCT",
                                                "NO_ORDER_ID,BAD_ORDER_DATE,BAD_SEGMENT"]


def test_top_categories_without_revenue(spark):
    rows = [line(1, 1, 1, "1/1/2020", total=0.0)]
    staged = feed(spark, rows)
    top = analyses.top_categories(wh.fct_orders(wh.stg_orders(staged)), wh.dim_product(wh.stg_products(staged)))
    assert [r.pct_of_total_revenue for r in top.collect()] == [None]
