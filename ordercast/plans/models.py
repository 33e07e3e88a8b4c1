"""The warehouse model graph, built lazily from the landed feed.

``Warehouse`` wires the staging views, marts and aggregates together once,
so every report reuses the same lineage.  Catalyst plans each report as one
query; ``materialise`` writes the marts so later reports scan Parquet
instead of re-staging the feed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession

from ordercast.functions.expressions import month_start
from ordercast.operators import quality
from ordercast.operators import warehouse as wh
from ordercast.session import work_folder
from ordercast.sources.feed import read_feed
from ordercast.sources.tables import new_table, put_in_place

STAGING_VIEWS = ["stg_orders", "stg_products", "stg_customers"]
MART_TABLES = ["dim_date", "dim_product", "dim_customer", "fct_orders", "agg_weekly_orders",
               "agg_shipping_scorecard"]
# Build order: the fact first, so every later mart reads it instead of the feed.
BUILD_ORDER = ["fct_orders", "dim_product", "dim_date", "dim_customer", "agg_weekly_orders",
               "agg_shipping_scorecard"]


class Warehouse:
    """Lazy DataFrames of every model over one feed."""

    def __init__(self, spark: SparkSession, raw: DataFrame, calendar_start: str | None = None,
                 calendar_days: int = 1500, min_line_items: int = 50, buckets: int = 8):
        self.spark = spark
        self.raw = raw
        self.calendar_start = calendar_start
        self.calendar_days = calendar_days
        self.min_line_items = min_line_items
        self.buckets = buckets
        #: What the data tests count, gathered while the marts were written.
        self.figures: dict[str, dict] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, **kw) -> "Warehouse":
        return cls(spark, read_feed(spark, root), **kw)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return wh.stg_orders(self.raw)

    @cached_property
    def stg_products(self) -> DataFrame:
        return wh.stg_products(self.raw)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return wh.stg_customers(self.raw)

    @cached_property
    def dim_date(self) -> DataFrame:
        # The fact carries every staged order date, so the calendar start comes
        # from it (a written fact is scanned instead of re-staging the feed).
        return wh.dim_date(self.spark, self.calendar_start, self.calendar_days, stg=self.fct_orders)

    @cached_property
    def dim_product(self) -> DataFrame:
        return wh.dim_product(self.stg_products)

    @cached_property
    def dim_customer(self) -> DataFrame:
        # First order dates come from the fact: its rows and dates are the staged ones.
        return wh.dim_customer(self.stg_customers, self.fct_orders)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return wh.fct_orders(self.stg_orders)

    @cached_property
    def agg_weekly_orders(self) -> DataFrame:
        return wh.agg_weekly_orders(self.fct_orders, self.dim_product)

    @cached_property
    def agg_shipping_scorecard(self) -> DataFrame:
        return wh.agg_shipping_scorecard(self.fct_orders, self.min_line_items)

    def models(self, with_raw: bool = True) -> dict[str, DataFrame]:
        out = {"order_item_feed": self.raw} if with_raw else {}
        for name in STAGING_VIEWS + MART_TABLES:
            out[name] = getattr(self, name)
        return out

    def register_views(self) -> None:
        """Publish the staging models as temporary views."""
        for name in STAGING_VIEWS:
            getattr(self, name).createOrReplaceTempView(name)

    def materialise(self, database: str) -> None:
        """Write every mart, then put all of them in place as tables of ``database``.

        The fact is split by ``order_month``, so reports over a period read its months only, and
        its rows are dealt into buckets by customer.  It is written first and the later marts
        read it, so the feed is staged once (the product and customer dimensions still read
        their few columns of the feed).  What the data tests count in the feed, the staging views
        and the marts is observed on the way and kept in ``figures``.
        """
        folder, watched = work_folder(self.spark, "marts"), {}

        def watch(name: str, rows: DataFrame) -> DataFrame:
            watched[name] = Observation()
            return rows.observe(watched[name], *quality.column_figures(name))

        feed = watch("order_item_feed", self.raw)
        build = {
            "fct_orders": lambda: wh.fct_orders(watch("stg_orders", wh.stg_orders(feed))),
            "dim_product": lambda: wh.dim_product(watch("stg_products", self.stg_products)),
            "dim_customer": lambda: wh.dim_customer(watch("stg_customers", self.stg_customers), self.fct_orders),
        }
        for name in BUILD_ORDER:
            rows = watch(name, build[name]() if name in build else getattr(self, name))
            layout = {}
            if name == "fct_orders":
                rows = (rows.withColumn("order_month", month_start("order_date"))
                        .repartition(self.buckets, "customer_id"))
                layout = {"partition_by": ["order_month"], "buckets": (self.buckets, "customer_id")}
            self.__dict__[name] = new_table(rows, f"{database}.{name}__next", f"{folder}/{name}", **layout)
        self.figures = {name: seen.get for name, seen in watched.items()}
        for name in BUILD_ORDER:
            self.__dict__[name] = put_in_place(self.spark, f"{database}.{name}", f"{database}.{name}__next")

    @classmethod
    def from_marts(cls, spark: SparkSession, raw: DataFrame, database: str) -> "Warehouse":
        """A warehouse whose marts are those that :meth:`materialise` last wrote to a database.

        Reports then scan the written marts instead of staging the feed again.
        """
        built = cls(spark, raw)
        for name in MART_TABLES:
            built.__dict__[name] = spark.table(f"{database}.{name}")
        return built

    def register_marts(self) -> None:
        for name in MART_TABLES:
            getattr(self, name).createOrReplaceTempView(name)
