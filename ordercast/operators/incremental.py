"""The order-item fact from landed feed rows, latest landed version winning.

Each batch of landed rows is staged and appended to a log of versions; readers keep the
newest version of every line.  Appending never moves or rewrites stored rows, a batch that is
applied twice changes nothing, and the order in which batches arrive does not matter.

A line whose newest landed version has an unparsable order date is not in the fact.  That
version is in the log all the same (with ``order_date`` NULL), so an older one landing later
cannot bring the line back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.operators.warehouse import stage_order_columns
from ordercast.schemas import FACT_COLUMNS, LANDED_FEED_SCHEMA
from ordercast.sources.tables import read_if_written

KEY = "order_item_id"
VERSION = "ingested_at"


def _ntz_micros(ts: F.Column) -> F.Column:
    """Microseconds since 1970-01-01 of a wall-clock time, without any time zone."""
    days = F.unix_date(ts.cast("date")).cast("long")
    clock = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long")
    seconds = (F.date_part(F.lit("SECOND"), ts) * 1000000).cast("long")
    return days * 86400000000 + clock * 1000000 + seconds


def keep_newest(versions: DataFrame) -> DataFrame:
    """One row per line: the newest version.

    The smallest of a struct that starts with the negated landing time, so it is combined
    map-side and a line landed many times never gathers all its copies in one task.  Rows
    landed at the same instant are ordered by their values (ascending, NULL last), so the
    survivor does not depend on arrival order.
    """
    values = [c for c in versions.columns if c != KEY]
    key = F.struct(F.coalesce(-_ntz_micros(F.col(VERSION)), F.lit(2 ** 62)).alias("age"),
                   *[F.struct(F.col(c).isNull().alias("missing"), F.col(c).alias("value")).alias(c) for c in values])
    newest = versions.groupBy(KEY).agg(F.min(key).alias("newest"))
    return newest.select(*[KEY if c == KEY else F.col("newest")[c]["value"].alias(c) for c in versions.columns])


def staged_versions(feed_rows: DataFrame) -> DataFrame:
    """Every landed row of a non-null line, staged for the log (bad order dates kept)."""
    staged = stage_order_columns(feed_rows.where(F.col(KEY).isNotNull()), carry=(VERSION,))
    return staged.select(*FACT_COLUMNS, VERSION)


def append_versions(feed_rows: DataFrame, path: str) -> None:
    """Add landed rows to the log at ``path``."""
    staged_versions(feed_rows).write.mode("append").parquet(path)


def current_fact(spark: SparkSession, path: str) -> DataFrame:
    """The fact that the log at ``path`` holds: one row per line, with its landing time."""
    schema = staged_versions(spark.createDataFrame([], LANDED_FEED_SCHEMA)).schema
    return keep_newest(read_if_written(spark, path, schema)).where(F.col("order_date").isNotNull())


def incremental_fact(spark: SparkSession, feed: DataFrame, path: str, cutoff: str) -> DataFrame:
    """The fact from rows landed at or before ``cutoff``, then brought up to date with later ones."""
    early = F.col(VERSION) <= F.lit(cutoff).cast("timestamp_ntz")
    append_versions(feed.where(early), path)
    append_versions(feed.where(~F.coalesce(early, F.lit(False))), path)
    return current_fact(spark, path)
