"""Small hand-made inputs in the feed's and the weekly series' shapes."""

from __future__ import annotations

import datetime as dt

from ordercast.schemas import LANDED_FEED_SCHEMA

BASE = {
    "order_item_id": 1, "order_id": 1, "order_customer_id": 1, "customer_id": 1,
    "product_card_id": 1, "product_price": 10.0, "product_name": "Widget", "product_status": 0,
    "category_id": 1, "category_name": "Tools", "department_id": 1, "department_name": "Hardware",
    "order_date": "1/1/2020 0:00", "shipping_date": "1/3/2020 0:00",
    "days_for_shipping_real": 2, "days_for_shipment_scheduled": 2,
    "delivery_status": "Shipping on time", "late_delivery_risk": 0,
    "order_item_quantity": 1, "order_item_product_price": 10.0, "sales": 10.0,
    "order_item_total": 10.0, "benefit_per_order": 1.0, "order_item_profit_ratio": 0.1,
    "order_item_discount": 0.0, "order_item_discount_rate": 0.0,
    "shipping_mode": "Standard Class", "order_region": "North", "order_country": "Xland",
    "market": "East", "customer_segment": "Consumer", "order_status": "COMPLETE",
    "ingested_at": dt.datetime(2020, 1, 2, 0, 0),
}


def feed(spark, rows: list[dict], base: dict | None = None):
    """Feed rows: every field not given takes BASE's value (or NULL when BASE has none)."""
    start = BASE if base is None else base
    names = [f.name for f in LANDED_FEED_SCHEMA.fields]
    data = []
    for r in rows:
        merged = {**start, **r}
        data.append(tuple(merged.get(n) for n in names))
    return spark.createDataFrame(data, LANDED_FEED_SCHEMA)


def weekly(spark, series: dict[int, list[float]], start: str = "2020-01-06", step_days: int = 7):
    """Regular weekly series: {key: values} starting on ``start``."""
    t0 = dt.datetime.fromisoformat(start)
    data = [(t0 + dt.timedelta(days=step_days * i), k, float(v), 1, float(v))
            for k, vals in series.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(
        data, "order_week timestamp_ntz, category_id bigint, units_sold double, orders bigint, "
              "net_sales double")
