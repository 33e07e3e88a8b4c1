"""Reading and writing whole tables in a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table of a data folder (filters and projections push into the scan)."""
    return spark.read.parquet(table_path(root, name))


def read_if_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A Parquet dataset, or an empty table where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def new_table(df: DataFrame, table: str, folder: str, partition_by: Sequence[str] = (),
              buckets: tuple[int, str] | None = None) -> DataFrame:
    """Write ``df`` as a table of Spark's catalog with its files in the new folder ``folder``.

    ``buckets`` is their number and the column that deals the rows; joins and groupings
    on that column then need no shuffle of the table.
    """
    df.sparkSession.sql(f"DROP TABLE IF EXISTS {table}")
    writer = df.write.format("parquet").option("path", folder)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if buckets:
        writer = writer.bucketBy(*buckets)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)


def put_in_place(spark: SparkSession, table: str, written: str) -> DataFrame:
    """Give the table ``written`` the name ``table``; the files of an earlier one stay on disk."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"ALTER TABLE {written} RENAME TO {table}")
    return spark.table(table)


def replace_table(df: DataFrame, table: str, folder: str) -> DataFrame:
    """Write ``df`` as the new whole content of a catalog table and read it back."""
    new_table(df, f"{table}__next", folder)
    return put_in_place(df.sparkSession, table, f"{table}__next")


def export_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a result table as comma-separated text with a header row."""
    df.write.mode(mode).option("header", True).csv(path)
