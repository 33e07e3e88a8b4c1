"""Exact counts of different ids without copying or sorting rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_ids(rows: DataFrame, keys: list[str], column: str, name: str) -> DataFrame:
    """The exact number of different whole-number ids per group, as column ``name``.

    Each range of 32,768 ids is a bitmap of 4 KB that tasks fill on their own, so ids are
    neither copied nor sorted.  That suits dense ids; of scattered ones, each takes a bitmap.
    Groups without an id have no row.
    """
    ids = (rows.where(F.col(column).isNotNull())
           .groupBy(*keys, F.bitmap_bucket_number(column).alias("_range"))
           .agg(F.bitmap_construct_agg(F.bitmap_bit_position(column)).alias("_ids")))
    return ids.groupBy(*keys).agg(F.sum(F.bitmap_count("_ids")).alias(name))


def with_id_counts(groups: DataFrame, rows: DataFrame, keys: list[str], ids: dict[str, str]) -> DataFrame:
    """``groups`` of ``rows`` with the number of different ids of each column, by the name it maps to."""
    for column, name in ids.items():
        counts = count_ids(rows, keys, column, name).withColumnsRenamed({k: f"_{k}" for k in keys})
        same = reduce(Column.__and__, [groups[k].eqNullSafe(counts[f"_{k}"]) for k in keys])
        groups = (groups.join(counts, same, "left").drop(*[f"_{k}" for k in keys])
                  .withColumn(name, F.coalesce(name, F.lit(0)).cast("bigint")))
    return groups
