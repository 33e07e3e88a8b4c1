"""Jobs that run the declared data tests, profile tables and build the whole warehouse.

Tests and profiles also take ``marts``, a database that ``build_star_schema`` wrote to: they
then read the written marts instead of staging the feed for each.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.operators import quality as q
from ordercast.operators.incremental import incremental_fact
from ordercast.operators.profiles import add_orders, read_profile
from ordercast.plans.models import MART_TABLES, STAGING_VIEWS, Warehouse
from ordercast.plans.warehouse_jobs import warehouse
from ordercast.session import database, work_folder
from ordercast.sources.feed import read_feed
from ordercast.sources.tables import replace_table

log = logging.getLogger(__name__)


def _models(spark: SparkSession, root: str, marts: str | None) -> dict[str, DataFrame]:
    """Every model of the folder's warehouse, by name."""
    return warehouse(spark, root, marts).models()


def unique_key_violations(spark, root, marts=None):
    """Repeated non-null keys of the six declared unique columns."""
    return q.unique_key_violations(_models(spark, root, marts))


def not_null_violations(spark, root, marts=None):
    """Null counts of the twenty declared not-null columns."""
    return q.not_null_violations(_models(spark, root, marts))


def accepted_value_violations(spark, root, marts=None):
    """Values outside the declared lists, with counts."""
    return q.accepted_value_violations(_models(spark, root, marts))


def orphan_fact_keys(spark, root, marts=None):
    """Fact keys with no customer, product or calendar row."""
    return q.orphan_fact_keys(_models(spark, root, marts))


def revenue_reconciliation(spark, root, marts=None):
    """A row when fact and weekly aggregate totals differ by more than 1."""
    wh = warehouse(spark, root, marts)
    return q.check_reconciliation(wh.fct_orders, wh.agg_weekly_orders, tolerance=1.0)


def late_flag_drift(spark, root, marts=None):
    """A row when the two delivery flags agree on under 95% of lines."""
    return q.check_flag_drift(warehouse(spark, root, marts).fct_orders, min_agreement=95)


def future_orders(spark, root, as_of: str | None = None, marts=None):
    """Up to ten fact rows dated after ``as_of`` (default: today)."""
    return q.check_no_future_orders(warehouse(spark, root, marts).fct_orders, as_of, 10)


def data_test_run(spark, root):
    """All 39 declared tests over freshly written marts."""
    wh = Warehouse.from_folder(spark, root)
    wh.materialise(database(spark, "tested", root))
    return q.quality_report(wh.models(), figures=wh.figures)


def table_profiles(spark, root, marts=None):
    """Row counts, distinct keys, date ranges and totals of every model."""
    return q.profile_tables(_models(spark, root, marts))


def order_profile(spark, root, cutoff: str = "2021-07-01"):
    """Counts, different ids, totals and quantiles of the fact, kept as sketches per order month.

    Orders up to ``cutoff`` are profiled first; the later ones only add their own sketches.
    """
    fact, path = warehouse(spark, root).fct_orders, work_folder(spark, "profile") + "/months"
    early = F.col("order_date") <= F.lit(cutoff).cast("date")
    add_orders(spark, path, fact.where(early))
    add_orders(spark, path, fact.where(~early))
    return read_profile(spark.read.parquet(path))


def _row_counts(models: dict[str, DataFrame], kinds: dict[str, str]) -> DataFrame:
    """One (model, kind, row_count) row per model."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("model"), F.lit(kinds[name]).alias("kind"), "row_count")
        for name, df in models.items()]
    return reduce(DataFrame.unionByName, frames)


def build_star_schema(spark, root, marts: str | None = None):
    """Stage the feed, write every mart in full, run the data tests; one row per model.

    The new marts replace those of an earlier run in the database ``marts`` (default: one
    for these data).  Each failed test is logged by name; the whole report is
    kept beside the marts as ``data_test_results``.
    """
    wh = Warehouse.from_folder(spark, root)
    marts = marts or database(spark, "marts", root)
    wh.register_views()
    wh.materialise(marts)
    wh.register_marts()
    report = replace_table(q.quality_report(wh.models(), figures=wh.figures),
                           f"{marts}.data_test_results", work_folder(spark, "data_test_results"))
    for test in report.where("status = 'fail'").orderBy("test_name").collect():
        log.warning("data test %s failed: %s", test["test_name"], test["failures"])
    kinds = {n: "view" for n in STAGING_VIEWS} | {n: "table" for n in MART_TABLES}
    return _row_counts({n: getattr(wh, n) for n in STAGING_VIEWS + MART_TABLES}, kinds)


def table_inventory(spark, root, marts=None):
    """The built staging views and mart tables with type and row count (views: NULL)."""
    wh = warehouse(spark, root, marts)
    frames = [spark.range(1).select(F.lit("STAGING").alias("table_schema"),
                                    F.lit(n).alias("table_name"), F.lit("VIEW").alias("table_type"),
                                    F.lit(None).cast("bigint").alias("row_count"))
              for n in STAGING_VIEWS]
    frames += [getattr(wh, n).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("MARTS").alias("table_schema"), F.lit(n).alias("table_name"),
        F.lit("BASE TABLE").alias("table_type"), "row_count") for n in MART_TABLES]
    return reduce(DataFrame.unionByName, frames)


def run_sql(spark: SparkSession, sql: str, limit: int | None = 5000) -> DataFrame:
    """Run a user's query over the registered views and marts; lower-cased names, capped rows.

    Only queries are accepted: text that Spark cannot read as a subquery, such as a statement
    that changes data, settings or tables, raises a parse error before anything runs.
    """
    query = sql.strip().removesuffix(";")
    spark.sql(f"SELECT * FROM (\n{query}\n)")
    df = spark.sql(query)
    df = df.toDF(*[c.lower() for c in df.columns])
    return df.limit(limit) if limit is not None else df


# A sample question over the marts: late rate and revenue per market.
SAMPLE_QUESTION = """
SELECT f.market AS Market, COUNT(*) AS Line_Items,
       ROUND(AVG(f.is_late_flag) * 100, 1) AS Pct_Late,
       ROUND(SUM(f.net_sales), 0) AS Revenue
FROM fct_orders f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY f.market
ORDER BY Revenue DESC
"""


def adhoc_sql(spark, root, sql: str = SAMPLE_QUESTION):
    """A sample question run through the ad-hoc SQL entry point."""
    wh = Warehouse.from_folder(spark, root)
    wh.register_views()
    wh.register_marts()
    return run_sql(spark, sql)


def fact_incremental_merge(spark, root, cutoff: str = "2021-07-01 00:00:00"):
    """Build the fact from rows landed by ``cutoff`` and bring it up to date with the later ones."""
    path = work_folder(spark, "fact_merge") + "/fact"
    return incremental_fact(spark, read_feed(spark, root), path, cutoff)


def quarantine_feed_rows(spark, root, as_of: str | None = None):
    """Split the landed feed into a quarantine (returned) and the accepted feed.

    Both are written beside each other; together they hold exactly the feed's rows.
    """
    location = work_folder(spark, "quarantine")
    checked = q.feed_row_offences(read_feed(spark, root), as_of)
    checked.where("reasons <> ''").write.parquet(f"{location}/quarantined")
    checked.where("reasons = ''").drop("reasons").write.parquet(f"{location}/accepted")
    return spark.read.parquet(f"{location}/quarantined")
