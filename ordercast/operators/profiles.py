"""Profiles of the order-item fact that grow by month instead of being computed anew.

Each month keeps exact counts and totals beside sketches of its ids and amounts.  Sketches
merge, so the profile of any span follows from a few rows, and new orders only add theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.functions.expressions import money_sum, month_start

IDS = ("order_id", "customer_id", "product_id")
AMOUNTS = ("net_sales", "profit")
#: Registers (as a power of 2) of an id sketch: a relative standard error of about 0.8%.
ID_PRECISION = 14
#: Size of an amount sketch: quantiles are off by about 0.7% of the ranks.
AMOUNT_SIZE = 400


def month_sketches(fct: DataFrame) -> DataFrame:
    """One row per order month: exact counts, totals and date range, and mergeable sketches."""
    return fct.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_late_flag") == 1).alias("late_rows"),
        F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"),
        *[money_sum(c).alias(f"{c}_total") for c in AMOUNTS],
        *[F.hll_sketch_agg(c, ID_PRECISION).alias(f"{c}_ids") for c in IDS],
        *[F.kll_sketch_agg_double(F.col(c).cast("double"), AMOUNT_SIZE).alias(f"{c}_spread") for c in AMOUNTS])


def merge_sketches(parts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Sketch rows merged into one per group of ``by`` (default: one for all)."""
    return parts.groupBy(*(by or [])).agg(
        F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        *[F.sum(f"{c}_total").alias(f"{c}_total") for c in AMOUNTS],
        *[F.hll_union_agg(f"{c}_ids").alias(f"{c}_ids") for c in IDS],
        *[F.kll_merge_agg_double(f"{c}_spread").alias(f"{c}_spread") for c in AMOUNTS])


def add_orders(spark: SparkSession, path: str, new_rows: DataFrame) -> None:
    """Add the sketches of newly landed fact rows to those stored at ``path``; nothing is read again."""
    month_sketches(new_rows).write.mode("append").parquet(path)


def read_profile(sketches: DataFrame) -> DataFrame:
    """(metric, value) rows of merged sketches: counts, id estimates, totals and quantiles."""
    merged = merge_sketches(sketches)
    values = {"rows": F.col("rows"), "pct_late": F.try_divide(F.col("late_rows") * 100.0, F.col("rows")),
              "first_epoch_day": F.unix_date("first_date"), "last_epoch_day": F.unix_date("last_date")}
    values |= {f"{c}_total": F.col(f"{c}_total") for c in AMOUNTS}
    values |= {f"distinct_{c}": F.hll_sketch_estimate(f"{c}_ids") for c in IDS}
    values |= {f"{c}_p{round(100 * q)}": F.kll_sketch_get_quantile_double(f"{c}_spread", F.lit(q))
               for c in AMOUNTS for q in (0.05, 0.5, 0.95)}
    rows = F.array(*[F.struct(F.lit(name).alias("metric"), value.cast("double").alias("value"))
                     for name, value in values.items()])
    return merged.where("rows > 0").select(F.inline(rows))
