"""Fixed schemas of the raw inputs and the column lists of the built models."""

from __future__ import annotations

from pyspark.sql import types as T

# The 53 columns of the comma-separated order-item extract, in file order,
# with their landed types.
RAW_FEED_COLUMNS: list[tuple[str, str]] = [
    ("type", "string"),
    ("days_for_shipping_real", "bigint"),
    ("days_for_shipment_scheduled", "bigint"),
    ("benefit_per_order", "double"),
    ("sales_per_customer", "double"),
    ("delivery_status", "string"),
    ("late_delivery_risk", "bigint"),
    ("category_id", "bigint"),
    ("category_name", "string"),
    ("customer_city", "string"),
    ("customer_country", "string"),
    ("customer_email", "string"),
    ("customer_fname", "string"),
    ("customer_id", "bigint"),
    ("customer_lname", "string"),
    ("customer_password", "string"),
    ("customer_segment", "string"),
    ("customer_state", "string"),
    ("customer_street", "string"),
    ("customer_zipcode", "string"),
    ("department_id", "bigint"),
    ("department_name", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("market", "string"),
    ("order_city", "string"),
    ("order_country", "string"),
    ("order_customer_id", "bigint"),
    ("order_date", "string"),
    ("order_id", "bigint"),
    ("order_item_cardprod_id", "bigint"),
    ("order_item_discount", "double"),
    ("order_item_discount_rate", "double"),
    ("order_item_id", "bigint"),
    ("order_item_product_price", "double"),
    ("order_item_profit_ratio", "double"),
    ("order_item_quantity", "bigint"),
    ("sales", "double"),
    ("order_item_total", "double"),
    ("order_profit_per_order", "double"),
    ("order_region", "string"),
    ("order_state", "string"),
    ("order_status", "string"),
    ("order_zipcode", "string"),
    ("product_card_id", "bigint"),
    ("product_category_id", "bigint"),
    ("product_description", "string"),
    ("product_image", "string"),
    ("product_name", "string"),
    ("product_price", "double"),
    ("product_status", "bigint"),
    ("shipping_date", "string"),
    ("shipping_mode", "string"),
]

# The landing table adds the time each row landed.
LANDED_FEED_COLUMNS: list[tuple[str, str]] = RAW_FEED_COLUMNS + [("ingested_at", "timestamp_ntz")]

_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
}


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    """A nullable StructType from (name, type) pairs."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in columns])


RAW_FEED_SCHEMA = struct_of(RAW_FEED_COLUMNS)
LANDED_FEED_SCHEMA = struct_of(LANDED_FEED_COLUMNS)

# Columns of the order-item fact, in order.
FACT_COLUMNS = [
    "order_item_id", "order_id", "customer_id", "product_id", "order_date", "order_week",
    "shipping_ts", "shipping_mode", "shipping_days_actual", "shipping_days_scheduled",
    "shipping_delay_days", "delivery_status", "is_late_flag", "is_on_time_flag",
    "late_delivery_risk_flag", "quantity", "unit_price", "line_discount", "line_discount_rate",
    "gross_sales", "net_sales", "profit", "profit_ratio", "region", "country", "state",
    "market", "order_status", "customer_segment",
]

# The weekly category export as delivered (text-typed where the export is text).
WEEKLY_EXPORT_COLUMNS: list[tuple[str, str]] = [
    ("order_week", "string"),
    ("category_id", "bigint"),
    ("order_count", "bigint"),
    ("unique_orders", "bigint"),
    ("total_quantity", "string"),
    ("total_gross_sales", "double"),
    ("total_net_sales", "double"),
    ("total_profit", "double"),
    ("avg_profit_ratio", "double"),
]
WEEKLY_EXPORT_SCHEMA = struct_of(WEEKLY_EXPORT_COLUMNS)

STOCK_COUNT_COLUMNS: list[tuple[str, str]] = [
    ("count_id", "bigint"),
    ("category_id", "bigint"),
    ("counted_at", "timestamp_ntz"),
    ("recorded_at", "timestamp_ntz"),
    ("units_on_hand", "bigint"),
    ("count_source", "string"),
]
STOCK_COUNT_SCHEMA = struct_of(STOCK_COUNT_COLUMNS)

# Accepted values of the categorical feed columns.
SHIPPING_MODES = ["Standard Class", "Second Class", "First Class", "Same Day"]
DELIVERY_STATUSES = ["Late delivery", "Shipping on time", "Advance shipping", "Shipping canceled"]
CUSTOMER_SEGMENTS = ["Consumer", "Corporate", "Home Office"]
PRICE_BANDS = ["Low", "Mid", "High"]
