"""Connected components of a link table that no machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.llm.common import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the component's smallest node.

    Each pass hangs every node's larger neighbours on its smallest neighbour, then
    does the same for its smaller ones, until each component is a star.  A node's
    neighbours are only reduced to their minimum, never gathered.  Links of a node
    to itself and links with a null are ignored.
    """
    high, low = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    links = cut_lineage(links.where("a <> b").select(high, low).distinct())
    before = None
    while (now := _signature(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        moved = (links.join(least, "u").where("v <> m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        links = cut_lineage(moved.unionByName(least.withColumnRenamed("m", "v")).distinct())
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
