"""Declared data tests over the feed and the built models.

Every check returns its violations; an empty result passes.  The generic
checks (unique, not null, accepted values, relationships) run as one
aggregate or one anti join per table, never row by row.
"""

from __future__ import annotations

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.functions.expressions import money_sum, parse_feed_timestamp, round_half_up
from ordercast.schemas import CUSTOMER_SEGMENTS, PRICE_BANDS, SHIPPING_MODES


def _as_text(c: F.Column, dtype: str) -> F.Column:
    if dtype == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_unique(df: DataFrame, column: str, model: str) -> DataFrame:
    """Non-null values that occur on more than one row, with their counts."""
    dtype = dict(df.dtypes)[column]
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")
            .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                    _as_text(F.col(column), dtype).alias("key_value"), "occurrences"))


def check_not_null(df: DataFrame, columns: list[str], model: str) -> DataFrame:
    """One row per column: how many rows are NULL there, and whether that is none."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = counts.unpivot([], columns, "column_name", "null_rows")
    return long.select(F.lit(model).alias("model"), "column_name",
                       F.col("null_rows").cast("bigint").alias("null_rows"),
                       (F.col("null_rows") == 0).alias("passed"))


def check_accepted_values(df: DataFrame, column: str, values: list, model: str) -> DataFrame:
    """Values outside the accepted list, with counts; NULL passes; matching is exact."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("bad_value"), "occurrences"))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, key: str,
                       relationship: str) -> DataFrame:
    """Non-null child keys with no parent row, with the number of child rows carrying each.

    Child keys are counted first (combined map-side), so the anti join sees one
    row per distinct key and a key carried by a large share of the fact never
    lands in a single task.
    """
    dtype = dict(child.dtypes)[column]
    parents = parent.select(F.col(key).alias(column)).distinct()
    counts = (child.select(column).where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences")))
    return (counts.join(parents, column, "left_anti")
            .select(F.lit(relationship).alias("relationship"),
                    _as_text(F.col(column), dtype).alias("key_value"), "occurrences"))


def check_reconciliation(fct: DataFrame, agg_weekly: DataFrame,
                         tolerance: float = 1.0) -> DataFrame:
    """One row when the fact and weekly aggregate net-sales totals differ by more than
    ``tolerance`` after rounding both to cents; an empty side counts as 0."""
    totals = (fct.select(F.lit(0).alias("side"), "net_sales")
              .unionByName(agg_weekly.select(F.lit(1).alias("side"), "net_sales"))
              .agg(F.coalesce(money_sum(F.when(F.col("side") == 0, F.col("net_sales"))), F.lit(0))
                   .alias("f"),
                   F.coalesce(money_sum(F.when(F.col("side") == 1, F.col("net_sales"))), F.lit(0))
                   .alias("a")))
    both = totals.select(F.round("f", 2).alias("fct_orders_total"),
                         F.round("a", 2).alias("agg_weekly_orders_total"))
    return (both.select(F.col("fct_orders_total").cast("double").alias("fct_orders_total"),
                        F.col("agg_weekly_orders_total").cast("double")
                        .alias("agg_weekly_orders_total"),
                        F.abs(F.col("fct_orders_total") - F.col("agg_weekly_orders_total"))
                        .cast("double").alias("difference"))
            .where(F.col("difference") > tolerance))


def check_flag_drift(fct: DataFrame, min_agreement: float = 95) -> DataFrame:
    """One row when the two delivery flags agree on fewer than ``min_agreement`` % of rows."""
    agree = ((F.col("is_late_flag") == 1) & (F.col("is_on_time_flag") == 0)) | (
        (F.col("is_late_flag") == 0) & (F.col("is_on_time_flag") == 1))
    one = fct.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(agree).alias("agreeing_rows"))
    pct = round_half_up(F.try_divide(F.col("agreeing_rows").cast("decimal(20,0)") * 100,
                                     F.col("total_rows").cast("decimal(20,0)")), 2)
    return (one.select("total_rows", "agreeing_rows", pct.alias("pct_agreement"))
            .where(F.col("pct_agreement") < min_agreement))


def check_no_future_orders(fct: DataFrame, as_of: str | date | None = None,
                           limit: int = 10) -> DataFrame:
    """Up to ``limit`` fact rows dated after ``as_of`` (default: today)."""
    today = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return (fct.where(F.col("order_date") > today)
            .select("order_item_id", "order_id", "order_date")
            .orderBy(F.col("order_date").desc(), F.col("order_item_id").asc_nulls_last())
            .limit(limit))


# The declared checks, as (model, column) pairs.
UNIQUE_CHECKS = [("order_item_feed", "order_item_id"), ("stg_orders", "order_item_id"),
                 ("fct_orders", "order_item_id"), ("dim_product", "product_id"),
                 ("dim_customer", "customer_id"), ("dim_date", "date_day")]

NOT_NULL_CHECKS = [
    ("order_item_feed", ["order_item_id", "order_customer_id", "product_card_id"]),
    ("stg_orders", ["order_item_id", "order_id", "customer_id", "product_id"]),
    ("stg_products", ["product_id"]),
    ("stg_customers", ["customer_id"]),
    ("dim_date", ["date_day"]),
    ("dim_product", ["product_id"]),
    ("dim_customer", ["customer_id"]),
    ("fct_orders", ["order_item_id", "customer_id", "product_id", "order_date"]),
    ("agg_weekly_orders", ["order_week", "category_id"]),
    ("agg_shipping_scorecard", ["shipping_mode", "region"]),
]

ACCEPTED_CHECKS = [
    ("order_item_feed", "shipping_mode", SHIPPING_MODES),
    ("stg_orders", "shipping_mode", SHIPPING_MODES),
    ("stg_orders", "is_late_flag", [0, 1]),
    ("stg_orders", "is_on_time_flag", [0, 1]),
    ("stg_customers", "customer_segment", CUSTOMER_SEGMENTS),
    ("dim_product", "price_band", PRICE_BANDS),
    ("fct_orders", "shipping_mode", SHIPPING_MODES),
]

RELATIONSHIP_CHECKS = [("customer", "customer_id", "dim_customer", "customer_id"),
                       ("product", "product_id", "dim_product", "product_id"),
                       ("date", "order_date", "dim_date", "date_day")]


def unique_key_violations(models: dict[str, DataFrame]) -> DataFrame:
    return _union([check_unique(models[m], c, m) for m, c in UNIQUE_CHECKS])


def not_null_violations(models: dict[str, DataFrame]) -> DataFrame:
    return _union([check_not_null(models[m], cols, m) for m, cols in NOT_NULL_CHECKS])


def accepted_value_violations(models: dict[str, DataFrame]) -> DataFrame:
    return _union([check_accepted_values(models[m], c, v, m) for m, c, v in ACCEPTED_CHECKS])


def orphan_fact_keys(models: dict[str, DataFrame]) -> DataFrame:
    fct = models["fct_orders"]
    return _union([check_relationship(fct, c, models[p], k, r)
                   for r, c, p, k in RELATIONSHIP_CHECKS])


def column_figures(model: str, as_of: str | date | None = None) -> list[F.Column]:
    """What the tests of a model's columns and totals count, as aggregates over its rows.

    None needs a grouping, so they can be observed while the model is written.  Values outside
    an accepted list are gathered as a set: the columns with such lists hold few different ones.
    """
    found = [F.count(F.lit(1)).alias("rows")]
    found += [F.count_if(F.col(c).isNull()).alias(f"null {c}")
              for m, columns in NOT_NULL_CHECKS if m == model for c in columns]
    found += [F.size(F.collect_set(F.when(~F.col(c).isin(list(values)), F.col(c)))).alias(f"unlisted {c}")
              for m, c, values in ACCEPTED_CHECKS if m == model]
    if model in ("fct_orders", "agg_weekly_orders"):
        found.append(money_sum("net_sales").alias("net_sales"))
    if model == "fct_orders":
        late, on_time = F.col("is_late_flag"), F.col("is_on_time_flag")
        today = F.current_date() if as_of is None else F.lit(as_of).cast("date")
        found.append(F.count_if(((late == 1) & (on_time == 0)) | ((late == 0) & (on_time == 1))).alias("agreeing"))
        found.append(F.count_if(F.col("order_date") > today).alias("ahead"))
    return found


def _figure_tests(figures: dict[str, dict]) -> list[tuple]:
    """(test, type, model, column, failures) of every test that column figures decide."""
    tests = [(f"not_null_{m}_{c}", "not_null", m, c, figures[m][f"null {c}"])
             for m, columns in NOT_NULL_CHECKS for c in columns]
    tests += [(f"accepted_values_{m}_{c}", "accepted_values", m, c, figures[m][f"unlisted {c}"])
              for m, c, _ in ACCEPTED_CHECKS]
    fact, cents = figures["fct_orders"], Decimal("0.01")
    agreement = Decimal(fact["agreeing"] * 100) / fact["rows"] if fact["rows"] else Decimal(100)
    total, weekly = ((figures[m]["net_sales"] or Decimal(0)).quantize(cents, ROUND_HALF_UP)
                     for m in ("fct_orders", "agg_weekly_orders"))
    return tests + [
        ("assert_late_flags_drift_within_threshold", "custom", "fct_orders", None,
         int(agreement.quantize(cents, ROUND_HALF_UP) < 95)),
        ("assert_no_future_orders", "custom", "fct_orders", None, fact["ahead"]),
        ("assert_revenue_reconciliation", "custom", "fct_orders", None, int(abs(total - weekly) > 1))]


def _repeated_lines(models: dict[str, DataFrame]) -> DataFrame:
    """How many line ids repeat in the feed, the staged orders and the fact, by one grouping."""
    names = [m for m, c in UNIQUE_CHECKS if c == "order_item_id"]
    lines = _union([models[m].select("order_item_id", F.lit(m).alias("model")) for m in names])
    counts = (lines.where(F.col("order_item_id").isNotNull()).groupBy("order_item_id")
              .agg(*[F.count_if(F.col("model") == m).alias(m) for m in names]))
    return (counts.agg(*[F.count_if(F.col(m) > 1).alias(m) for m in names])
            .unpivot([], names, "model", "failures").withColumn("column_name", F.lit("order_item_id")))


def quality_report(models: dict[str, DataFrame], as_of: str | date | None = None,
                   figures: dict[str, dict] | None = None) -> DataFrame:
    """All 39 declared tests as one table: test name, model, column, failures and status.

    ``failures`` counts offending rows for not-null checks, offending values
    for unique and accepted-value checks, orphan keys for relationships, 0 or
    1 for the reconciliation and flag-drift tests, and all rows dated ahead for
    the future-order test.

    ``figures`` holds the :func:`column_figures` of each model where they were observed when
    it was written; the others are counted here, in one scan each.  Unique keys and
    relationships need their own grouping or join.
    """
    known = dict(figures or {})
    for model in {m for m, *_ in NOT_NULL_CHECKS + ACCEPTED_CHECKS} - set(known):
        known[model] = models[model].agg(*column_figures(model, as_of)).first().asDict()
    spark = models["fct_orders"].sparkSession
    columns = ["test_name", "test_type", "model", "column_name", "failures"]
    frames = [spark.createDataFrame(_figure_tests(known), "test_name string, test_type string, model string, "
                                                          "column_name string, failures bigint")]
    unique = [_repeated_lines(models)]
    unique += [check_unique(models[m], c, m).agg(F.count(F.lit(1)).alias("failures"))
               .select(F.lit(m).alias("model"), "failures", F.lit(c).alias("column_name"))
               for m, c in UNIQUE_CHECKS if c != "order_item_id"]
    frames.append(_union(unique).select(F.concat_ws("_", F.lit("unique"), "model", "column_name").alias("test_name"),
                                        F.lit("unique").alias("test_type"), *columns[2:]))
    for r, c, p, k in RELATIONSHIP_CHECKS:
        orphans = check_relationship(models["fct_orders"], c, models[p], k, r)
        frames.append(orphans.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(f"relationships_fct_orders_{c}").alias("test_name"),
            F.lit("relationships").alias("test_type"), F.lit("fct_orders").alias("model"),
            F.lit(c).alias("column_name"), "failures"))
    return _union(frames).withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def profile_tables(models: dict[str, DataFrame]) -> DataFrame:
    """Sanity profiles as (table_name, metric, value) rows.

    Row counts of every model; distinct keys, date ranges, sales and profit
    totals and the late rate where the table carries those columns.
    """
    frames = []
    for name, df in models.items():
        cols = set(df.columns)
        types = dict(df.dtypes)
        metrics = [F.count(F.lit(1)).cast("double").alias("row_count")]
        for key in ("order_item_id", "order_id", "customer_id", "product_id", "date_day"):
            if key in cols:
                metrics.append(F.count_distinct(key).cast("double").alias(f"distinct_{key}"))
        for dcol in ("order_date", "date_day", "order_week"):
            if dcol in cols and types[dcol] in ("date", "timestamp", "timestamp_ntz"):
                metrics.append(F.unix_date(F.min(dcol).cast("date")).cast("double")
                               .alias(f"min_{dcol}_epoch_day"))
                metrics.append(F.unix_date(F.max(dcol).cast("date")).cast("double")
                               .alias(f"max_{dcol}_epoch_day"))
        for money in ("gross_sales", "net_sales", "sales", "order_item_total", "profit",
                      "benefit_per_order", "revenue"):
            if money in cols:
                metrics.append(money_sum(money).cast("double").alias(f"total_{money}"))
        if "is_late_flag" in cols:
            metrics.append((F.avg("is_late_flag") * 100).alias("pct_late"))
        one = df.agg(*metrics)
        names = one.columns
        frames.append(one.unpivot([], names, "metric", "value")
                      .select(F.lit(name).alias("table_name"), "metric", "value"))
    return _union(frames)


def feed_row_offences(feed: DataFrame, as_of: str | date | None = None) -> DataFrame:
    """Add ``reasons``: the row-level tests that a landed row breaks, comma-joined, else ''.

    Missing keys, an order date that staging would reject or that lies after ``as_of``
    (default: today), and shipping modes and segments outside their lists.  Repeating or
    restating a line is no offence.
    """
    today = F.lit(as_of).cast("date") if as_of else F.current_date()
    ordered = parse_feed_timestamp("order_date").cast("date")
    tests = {
        "NO_LINE_ID": F.col("order_item_id").isNull(),
        "NO_ORDER_ID": F.col("order_id").isNull(),
        "NO_CUSTOMER": F.col("order_customer_id").isNull(),
        "NO_PRODUCT": F.col("product_card_id").isNull(),
        "BAD_ORDER_DATE": ordered.isNull(),
        "FUTURE_ORDER": ordered > today,
        "BAD_SHIPPING_MODE": ~F.col("shipping_mode").isin(list(SHIPPING_MODES)),
        "BAD_SEGMENT": ~F.col("customer_segment").isin(list(CUSTOMER_SEGMENTS)),
    }
    return feed.withColumn("reasons", F.concat_ws(",", *[F.when(t, F.lit(n)) for n, t in tests.items()]))
