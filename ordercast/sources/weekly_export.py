"""The weekly category export: typed loading from the warehouse table or its text export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Export headers renamed on load; a rename is skipped when the target exists.
EXPORT_RENAMES = [("total_quantity", "units_sold"), ("order_count", "orders"),
                  ("total_net_sales", "net_sales")]

WEEKLY_DEMAND_DDL = ("order_week timestamp_ntz, category_id bigint, units_sold double, "
                     "orders bigint, net_sales double")


def lower_case_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def rename_export_headers(df: DataFrame) -> DataFrame:
    """Lower-case the headers and map export names onto demand names."""
    df = lower_case_headers(df)
    for old, new in EXPORT_RENAMES:
        if old in df.columns and new not in df.columns:
            df = df.withColumnRenamed(old, new)
    return df


def read_weekly_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported weekly CSV; every field arrives as text and is typed later."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return rename_export_headers(raw)


def _week_text_to_timestamp(c) -> F.Column:
    """``yyyy-MM-dd`` text, optionally followed by a midnight time, as 00:00 ntz."""
    day = F.regexp_extract(c.cast("string"), r"^\s*(\d{4}-\d{2}-\d{2})", 1)
    return F.try_to_date(F.nullif(day, F.lit("")), "yyyy-MM-dd").cast("timestamp_ntz")


def _units(c) -> F.Column:
    """A unit count read as a number: '12' and '12.0' are 12; unusable text gives 0."""
    x = F.trim(c.cast("string")).try_cast("double")
    ok = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.when(ok, x).otherwise(F.lit(0.0))


def typed_weekly_demand(df: DataFrame) -> DataFrame:
    """Turn export-shaped rows (headers already renamed) into the weekly demand table.

    Rows without a category are dropped; repeated and overlapping rows stay.
    """
    df = rename_export_headers(df)
    return (df.where(F.col("category_id").isNotNull())
            .select(_week_text_to_timestamp(F.col("order_week")).alias("order_week"),
                    F.col("category_id").try_cast("bigint").alias("category_id"),
                    _units(F.col("units_sold")).alias("units_sold"),
                    F.col("orders").try_cast("bigint").alias("orders"),
                    F.col("net_sales").try_cast("double").alias("net_sales")))


def load_weekly_demand(spark: SparkSession, export_path: str, table: str | None = None,
                       fmt: str = "parquet") -> DataFrame:
    """Load weekly demand: the named warehouse table when it exists, else the export file.

    Only a missing table triggers the fallback; any other error propagates.
    """
    if table is not None and spark.catalog.tableExists(table):
        src = spark.table(table)
    elif fmt == "csv":
        src = read_weekly_csv(spark, export_path)
    else:
        src = spark.read.parquet(export_path)
    return typed_weekly_demand(src)
