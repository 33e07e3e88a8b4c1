"""On-hand stock counts per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.schemas import STOCK_COUNT_COLUMNS


def read_stock_counts(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select([F.col(n).cast(t).alias(n) for n, t in STOCK_COUNT_COLUMNS])
