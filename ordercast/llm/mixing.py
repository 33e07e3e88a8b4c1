"""Mixing document sources to target weights in fixed-length blocks of words.

Each source's documents form one stream of words, cut into blocks.  The mix takes
blocks in passes over a source: a pass visits every block once, in a pseudorandom order of
the source's own, and the last one ends where the source's target is reached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercast.llm.common import cut_lineage
from ordercast.session import parallelism

#: Slots that one row of the slot table starts from, so that no array grows with a source.
_RUN = 256


def word_count(text: str) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    words = F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(words, F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float,
                   most: float) -> DataFrame:
    """Add ``target`` to a table of one row per source (source, source_size).

    Weights are given to sources by code point, null last, and repeat.  Together the
    targets are ``share`` times all sizes; none exceeds ``most`` times its source's
    size, and what is cut off goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    table = sources.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
    # Sources reach their limits in the order of limit / weight, so the level at which the
    # rest is shared follows from running totals in that order.
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    table = (table.withColumn("most", F.col("source_size") * F.lit(float(most)))
             .withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(share))
                                   - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                         / F.sum("weight").over(onward))
             .withColumn("free", F.col("level") * F.col("weight") < F.col("most")))
    level = F.max(F.when(F.col("free"), F.col("level"))).over(everything)
    return table.select("source", "source_size", F.when(F.col("free"), level * F.col("weight"))
                        .otherwise(F.col("most")).alias("target"))


def mix_layout(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
               most: float = 2.0, block: int = 1024, shard_blocks: int = 1024, lanes: int = 1024,
               key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """What the mix takes of each document, one row per document, block and pass.

    Columns: the key, ``row`` (tells repeated rows apart), source, size and ``begin`` (place of
    the document's first word in its source's stream), source_size, target; and of the piece taken: pass, shard,
    place (order within the shard), start (words of the document before it) and length.
    A document of which nothing is taken has one row with a null pass and length 0.

    Each slot is dealt to one of the output shards at random, so the counts of a
    source's blocks over the shards are a multinomial draw.  Null and empty texts have size
    0; a null source is a source.  The layout depends on keys, sizes and sources only,
    so a repeated run agrees.
    """
    sized = cut_lineage(docs.select(F.col(key).alias("doc"), F.col(source).alias("source"),
                                    word_count(text).alias("size"),
                                    F.when(F.col(key).isNull(), F.xxhash64(text))
                                    .otherwise(F.xxhash64(key)).alias("spread"))
                        .withColumn("row", F.monotonically_increasing_id())
                        .withColumn("lane", F.pmod("spread", F.lit(lanes)).cast("int"))
                        .withColumn("name", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))))
    per_lane = cut_lineage(sized.groupBy("name", "source", "lane").agg(F.sum("size").alias("words")))
    sources = per_lane.groupBy("name", "source").agg(F.sum("words").alias("source_size"))
    sources = cut_lineage(source_targets(sources, weights, share, most)
                          .withColumn("name", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))))

    up_to = Window.partitionBy("name").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lane_starts = (per_lane.withColumn("lane_start", F.coalesce(F.sum("words").over(up_to), F.lit(0)))
                   .select("name", "lane", "lane_start")
                   .join(sources.select("name", "source_size", "target"), "name"))
    in_lane = (Window.partitionBy("name", "lane").orderBy("doc", "size")
               .rowsBetween(Window.unboundedPreceding, -1))
    placed = (sized.join(lane_starts, ["name", "lane"])
              .withColumn("begin", F.col("lane_start") + F.coalesce(F.sum("size").over(in_lane), F.lit(0))))
    first, last = F.col("begin"), F.col("begin") + F.greatest("size", F.lit(1)) - 1
    pieces = (placed.withColumn("block", F.explode(F.sequence((first / block).cast("bigint"),
                                                              (last / block).cast("bigint"))))
              .withColumn("at", F.greatest(first - F.col("block") * block, F.lit(0)))
              .withColumn("to", F.least(F.col("begin") + F.col("size") - F.col("block") * block, F.lit(block))))

    length = F.when(F.col("take").isNotNull(), F.greatest(F.least("to", "take") - F.col("at"), F.lit(0)))
    # Slots grow with the corpus, which a size estimate from the few runs would not show.
    slots = _slots(sources, block, shard_blocks).hint("merge")
    mixed = (pieces.join(slots, ["name", "block"], "left")
             .withColumn("length", F.coalesce(length, F.lit(0))))
    return mixed.select(
        F.col("doc").alias(key), "row", "source", "size", "begin", "source_size", "target",
        F.when(F.col("length") > 0, F.col("pass")).alias("pass"), "shard", "place",
        (F.col("block") * block + F.col("at") - F.col("begin")).alias("start"), "length")


def _slots(sources: DataFrame, block: int, shard_blocks: int) -> DataFrame:
    """The blocks that the mix takes: source name, block, pass, shard, place, words taken."""
    words = F.when(F.col("pass") < F.col("whole"), F.col("source_size")).otherwise(F.col("rest"))
    runs = (sources.where("source_size > 0")
            .withColumn("wanted", F.round("target").cast("bigint"))
            .withColumn("whole", (F.col("wanted") / F.col("source_size")).cast("bigint"))
            .withColumn("rest", F.col("wanted") - F.col("whole") * F.col("source_size"))
            .withColumn("full", (F.col("source_size") / block).cast("bigint"))
            .withColumn("shards", F.ceil(F.sum("wanted").over(Window.partitionBy(F.lit(0)))
                                         / (block * shard_blocks)))
            .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("bigint"), "whole")))
            .withColumn("words", words).where("words > 0")
            .withColumn("run", F.explode(F.sequence(
                F.lit(0).cast("bigint"), F.floor((F.col("words") - 1) / (block * _RUN))))))
    slots = (runs.repartition(parallelism(sources.sparkSession), "name", "pass", "run")
             .withColumn("slot", F.explode(F.sequence(
                 F.col("run") * _RUN,
                 F.least((F.col("run") + 1) * _RUN - 1, F.floor((F.col("words") - 1) / block))))))
    dealt = F.xxhash64("name", "pass", "slot")
    return slots.select(
        "name", F.when(F.col("slot") < F.col("full"), _shuffled("slot", "full", "name", "pass"))
        .otherwise(F.col("slot")).alias("block"),
        "pass", F.pmod(dealt, "shards").alias("shard"), dealt.alias("place"),
        F.least(F.lit(block), F.col("words") - F.col("slot") * block).alias("take"))


def _shuffled(index: str, count: str, *seeds: str) -> Column:
    """Where a pseudorandom permutation of 0 .. count - 1 sends an index.

    A few rounds of multiply, add and fold permute the numbers below the next power of two;
    results beyond the count are sent on until they fall below it.
    """
    bits = F.length(F.bin(F.col(count) - 1))
    domain = F.pow(F.lit(2.0), F.when(F.col(count) > 1, bits).otherwise(0)).cast("bigint")
    half = F.greatest((bits / 2).cast("int"), F.lit(1))

    def spread(x: Column) -> Column:
        for factor in (741_103, 597_277, 883_979):
            x = (x * factor + F.pmod(F.xxhash64(*seeds, F.lit(factor)), domain)) % domain
            x = x.bitwiseXOR(F.call_function("shiftright", x, half))
        return x

    return F.aggregate(F.sequence(F.lit(1), F.lit(64)), spread(F.col(index)),
                       lambda x, _: F.when(x < F.col(count), x).otherwise(spread(x)))


def mixed_sizes(layout: DataFrame, key: str = "doc_id") -> DataFrame:
    """Words that the mix takes of each document, repeats counted; one row per document."""
    return (layout.groupBy(key, "row", "source", "begin", "size", "source_size", "target")
            .agg(F.sum("length").alias("taken"))
            .select(key, "source", "size", "source_size", "target", "taken"))


def mixed_documents(docs: DataFrame, layout: DataFrame, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """The documents as the mix takes them: one row per document and pass with its words.

    A document taken whole keeps its text as it is; of others the words taken are
    kept with the white space after them.  Other columns are carried along.  Rows that
    share a key share its pieces.
    """
    blank = r"[\x20\x09-\x0D]"
    taken = (layout.where("length > 0").groupBy(F.col(key).alias("__key"), "begin", "pass")
             .agg(F.sum("length").alias("__taken"), F.first("size").alias("__size"),
                  F.array_sort(F.collect_list(F.struct("start", "length"))).alias("__pieces"))
             .select("__key", "__taken", "__size", "__pieces"))
    words = F.split(F.regexp_replace(F.col(text), f"^{blank}+", ""), f"(?<={blank})(?=[^\\x20\\x09-\\x0D])")
    parts = F.flatten(F.transform("__pieces", lambda p: F.slice(
        F.col("__words"), (p.start + 1).cast("int"), p.length.cast("int"))))
    whole = F.col("__taken") == F.col("__size")
    joined = docs.join(taken, docs[key] == taken["__key"])
    return (joined.withColumn("__words", F.when(~whole, words))
            .withColumn(text, F.when(whole, F.col(text)).otherwise(F.array_join(parts, "")))
            .select(*docs.columns))
