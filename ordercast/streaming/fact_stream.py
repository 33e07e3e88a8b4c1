"""The order-item fact and the weekly category aggregate, kept current from a stream.

The landing folder is read with Structured Streaming, and each micro-batch is appended to
the log of line versions (see :mod:`ordercast.operators.incremental`).  The stream's
checkpoint records progress, so no batch is lost; one that is repeated after a restart
only adds versions that are there already.  No watermark is used: a row landing late or
out of order is applied like any other, and revises the week it belongs to.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordercast.operators import warehouse as wh
from ordercast.operators.incremental import append_versions, current_fact
from ordercast.schemas import LANDED_FEED_SCHEMA
from ordercast.sources.tables import read_if_written


def read_feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
                     ) -> DataFrame:
    """The landing folder of Parquet feed files as a stream, under the fixed schema."""
    reader = spark.readStream.schema(LANDED_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def apply_stream(stream: DataFrame, apply: Callable[[DataFrame], None], checkpoint: str,
                 available_now: bool = True):
    """Start a query that applies every micro-batch; by default it stops at the end of the input."""
    writer = (stream.writeStream.foreachBatch(lambda batch, _: apply(batch))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stream_fact_upsert(spark: SparkSession, landing: str, fact_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything in the landing folder and return the current fact."""
    stream = read_feed_stream(spark, landing, max_files_per_trigger)
    apply_stream(stream, lambda batch: append_versions(batch, fact_path), checkpoint).awaitTermination()
    return current_fact(spark, fact_path)


def stream_weekly_orders(spark: SparkSession, landing: str, work: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the fact and the products seen current from the landing stream; return the weekly totals.

    The totals follow from the current fact, so weeks that a restated line has left or
    entered are right without being tracked.
    """
    def apply(batch: DataFrame) -> None:
        append_versions(batch, f"{work}/fact")
        wh.stg_products(batch).write.mode("append").parquet(f"{work}/products")

    stream = read_feed_stream(spark, landing, max_files_per_trigger)
    apply_stream(stream, apply, checkpoint).awaitTermination()
    schema = wh.stg_products(spark.createDataFrame([], LANDED_FEED_SCHEMA)).schema
    products = read_if_written(spark, f"{work}/products", schema).distinct()
    return wh.agg_weekly_orders(current_fact(spark, f"{work}/fact"), wh.dim_product(products))
