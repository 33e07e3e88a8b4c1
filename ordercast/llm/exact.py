"""Exact duplicates among texts of any length."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercast.llm.common import add_columns, cut_lineage, slices

#: A fingerprint is two polynomials over the text's bytes, each in its own prime field.
PRIMES = (2_147_483_647, 2_147_483_629)
_BASES = (1_103_515_245, 1_812_433_253)
#: Copies that are compared with one another's first in a single run, at most.
_LANE = 256
#: Bits that tell texts with copies from others: 8 MB at any size of the data.
_BITS = 1 << 26


def ascii_lower(text: Column) -> Column:
    """A-Z in small letters, all else as it is; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def exact_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: Sequence[str] = (),
                 piece: int = 1 << 16, huge: int = 1 << 22,
                 primes: tuple[int, int] = PRIMES) -> DataFrame:
    """Group rows whose texts are identical but for the case of A-Z; one row per row of ``docs``.

    Columns: the key, ``keep_id`` (largest key of the group), ``group_size``, ``kept`` (true for
    one row of each group) and the columns named in ``keep``.  Null texts equal empty ones.
    Null keys come after all others, and of repeated keys one row is kept.

    Texts are told apart by length and polynomial fingerprint.  Fingerprints of a text's parts
    add up once each is shifted by the length before it, so texts over ``huge`` bytes are
    dealt over many tasks.  Where fingerprints agree, the texts themselves are compared in
    pieces of ``piece`` bytes, and texts that differ after all become groups of their own.
    """
    body = docs.withColumn("__bytes", ascii_lower(F.col(text)).cast("binary")).select(
        F.col(key).alias("id"), F.xxhash64(text).alias("mark"),
        F.struct(F.lit(0).alias("__none"), *keep).alias("kept"), "__bytes")
    marked = cut_lineage(_fingerprints(body, piece, huge, primes)
                         .withColumn("row", F.monotonically_increasing_id())
                         .withColumn("turn", F.lit(0)))
    group, turn = ["length", "fingerprint", "turn"], 0
    while not (odd := cut_lineage(_unlike_first(marked.where(F.col("turn") == turn), body, piece))).isEmpty():
        turn += 1
        same = marked.id.eqNullSafe(odd.id) & (marked.mark == odd.mark)
        marked = cut_lineage(marked.join(odd, same, "left").select(
            *[marked[c] for c in marked.columns if c != "turn"],
            F.when(odd.mark.isNotNull(), turn).otherwise(marked.turn).alias("turn")))
    last = marked.groupBy(*group).agg(F.count("*").alias("group_size"),
                                      F.max(F.struct("id", "row")).alias("last"))
    return marked.join(last, group).select(
        F.col("id").alias(key), F.col("last.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("last.row")).alias("kept"), *[F.col("kept")[c].alias(c) for c in keep])


def _fingerprints(body: DataFrame, piece: int, huge: int, primes: tuple[int, int]) -> DataFrame:
    """(id, mark, kept, length, fingerprint) of each text."""
    size = F.octet_length("__bytes").cast("bigint")
    hashed = lambda rows, start: add_columns(
        rows, "a bigint, b bigint", lambda: _hasher(piece, primes), "__bytes",
        ["id", "mark", "kept", "length", *start])
    packed = (F.shiftleft("a", 32) + F.col("b")).alias("fingerprint")
    whole = hashed(body.withColumn("length", size).where(size <= huge), [])

    # The row numbers of a scan are the same when a lost task runs again.
    parts = (body.where(size > huge).withColumn("length", size)
             .withColumn("text_no", F.monotonically_increasing_id())
             .withColumn("start", F.explode(F.expr(f"sequence(0L, length - 1, {huge}L)")))
             .withColumn("__bytes", F.substring("__bytes", F.col("start").cast("int") + 1, F.lit(huge)))
             .repartition("text_no", "start"))
    shifts = add_columns(hashed(parts, ["text_no", "start"]), "shift_a bigint, shift_b bigint",
                         lambda: lambda starts: [[pow(base, s, p) for s in starts]
                                                 for base, p in zip(_BASES, primes)],
                         "start", ["id", "mark", "kept", "length", "text_no", "a", "b"])
    added = lambda name, p: F.pmod(F.sum(F.pmod(F.col(name) * F.col(f"shift_{name}"), F.lit(p))),
                                   F.lit(p)).alias(name)
    joined = shifts.groupBy("text_no").agg(
        *[F.first(c).alias(c) for c in ("id", "mark", "kept", "length")],
        added("a", primes[0]), added("b", primes[1]))
    columns = ["id", "mark", "kept", "length", packed]
    return whole.select(*columns).unionByName(joined.select(*columns))


def _hasher(piece: int, primes: tuple[int, int]):
    """Polynomial hashes of byte strings: the sum of byte i times base**i, modulo a prime."""
    piece = min(piece, 1 << 20)  # sums of 2**20 products stay within 64 bits
    tables = []
    for base, prime in zip(_BASES, primes):
        powers = np.ones(piece, dtype=np.int64)
        done = 1
        while done < piece:  # double the table: base**(done + i) = base**done * base**i
            more = min(done, piece - done)
            powers[done:done + more] = powers[:more] * pow(base, done, prime) % prime
            done += more
        tables.append((powers, pow(base, piece, prime), prime))

    def hashes(texts):
        found = [[], []]
        for text in texts:
            values = np.frombuffer(text, dtype=np.uint8)
            parts = [values[i:i + piece].astype(np.int64) for i in range(0, len(values), piece)]
            for out, (powers, step, prime) in zip(found, tables):
                total = 0
                for part in reversed(parts):
                    total = (total * step + int(part @ powers[:len(part)])) % prime
                out.append(total)
        return found
    return hashes


def _marked_among(body: DataFrame, members: DataFrame) -> DataFrame:
    """``body`` without most rows whose mark no member has, so that their texts need not travel.

    Marks may share a bit, so a few others stay; more of them, the more members there are.
    """
    slot = F.pmod("mark", F.lit(_BITS)) + 1
    bucket, place = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    bits = members.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.col("place") / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return (body.withColumns({"bucket": bucket, "place": place}).join(F.broadcast(bits), "bucket")
            .where(byte.cast("int").bitwiseAND(F.expr("shiftleft(1, cast(place % 8 as int))")) > 0)
            .select(*body.columns))


def _unlike_first(marked: DataFrame, body: DataFrame, piece: int) -> DataFrame:
    """(id, mark) of texts that differ from the first of those with the same fingerprint."""
    group = ["length", "fingerprint"]
    shared = (marked.groupBy(*group).agg(F.min(F.struct("id", "mark")).alias("first"),
                                         F.count("*").alias("copies")).where("copies > 1")
              .withColumn("lanes", F.ceil(F.col("copies") / _LANE)))
    members = cut_lineage(marked.select("id", "mark", *group).distinct().join(shared, group))
    spread = F.pmod(F.monotonically_increasing_id(), F.col("lanes"))
    texts = (_marked_among(body, members).withColumnsRenamed({"id": "text_id", "mark": "text_mark"})
             .join(members, F.col("text_id").eqNullSafe(F.col("id")) & (F.col("text_mark") == F.col("mark")))
             .withColumn("leads", F.struct("id", "mark").eqNullSafe(F.col("first")))
             .withColumn("lane", F.explode(F.when(F.col("leads"), F.expr("sequence(0L, lanes - 1)"))
                                           .otherwise(F.array(spread)))))
    order = [*group, "lane", "start"]
    pieces = (texts.withColumn("start", F.explode(F.expr(f"sequence(0L, greatest(length - 1, 0L), {piece}L)")))
              .select(*order, "leads", "id", "mark",
                      F.substring("__bytes", F.col("start").cast("int") + 1, F.lit(piece)).alias("part"))
              .repartition(*order).sortWithinPartitions(*order, F.desc("leads")))

    def compare(batches):
        place, first = None, None
        for batch in slices(batches):
            columns = [batch.column(i).to_pylist() for i in (0, 1, 2, 3, 7)]
            differs = []
            for *at, part in zip(*columns):
                if at != place:
                    place, first = at, part
                differs.append(part != first)
            if any(differs):
                yield batch.select(["id", "mark"]).filter(pa.array(differs))

    return pieces.mapInArrow(compare, pieces.select("id", "mark").schema).distinct()
