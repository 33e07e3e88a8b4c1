"""Phrases whose words keep company, mined from a sample and counted over the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard as zstd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercast.llm.common import cut_lineage

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_CLEAN = bytes.maketrans(b"\t" + _BREAKS, b" " + b"\n" * len(_BREAKS))
#: Bytes of text counted at a time; a task's memory grows with it.
_BLOCK = 3 << 20
#: Stretches of hashes that are added up apart, for each partition of the texts.
_STRETCHES = 4


def phrase_counts(docs: DataFrame, least: int = 30, longest: int = 4, share: float = 0.1,
                  slots: int = 1 << 27, lang: str = "lang", text: str = "text", seed: int = 7) -> DataFrame:
    """Exact counts of every phrase of up to ``longest`` words that occurs ``least`` times or more.

    Columns: lang (``und`` where null), phrase (its words joined by single spaces), words and n;
    a row with no words counts all words of the language.  A-Z are lower-cased, and
    phrases end at punctuation and line breaks.  Occurrences may overlap.

    A random ``share`` of the rows proposes frequent phrases.  One pass over all rows counts
    their border: phrases that were not proposed but whose shorter parts all were.  Where
    one from the border proves frequent, a second pass counts every longer phrase that this may
    make frequent.  These passes count 40-bit hashes, which can only make a phrase look more
    frequent; the last one counts the words of all that was proposed or found.
    Sets of phrases are tables of ``slots`` bits, where a shared bit costs a needless count.
    """
    if not 1 <= longest <= 7:
        raise ValueError("longest must be 1 to 7")
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    proposed = _marks(_hashed(texts.sample(share, seed), max(2, int(least * share * 1.5)), longest, slots), slots)
    missed = cut_lineage(_hashed(texts, least, longest, slots, proposed))
    frequent = proposed | _marks(missed, slots)
    if not missed.where(F.pmod("mark", F.lit(8)) < longest).isEmpty():
        frequent = frequent | _marks(_hashed(texts, least, longest, slots, frequent, proposed), slots)
    named = texts.mapInArrow(lambda batches: _by_block(batches, lambda lang, parts: _named_counts(
        lang, _levels(lang, parts, longest, slots, frequent))), "lang string, phrase string, words int, n bigint")
    return cut_lineage(named.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
                       .where((F.col("n") >= least) | (F.col("words") == 0)))


def collocations(counts: DataFrame, least: int = 30, share: float = 0.8, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose parts rarely occur without each other.

    ``counts`` is what :func:`phrase_counts` returns.  A phrase of count a, cut in two parts of
    counts l and r, scores floor(2,000,000 a / (l + r)); its weakest cut counts, the earliest
    of equal ones.  Phrases found mostly (``share``) inside one longer phrase are left out.
    Columns: lang, rank, phrase, a, l, r, n (words of the language) and score.
    """
    known = counts.where("words > 0").select("lang", "phrase", F.col("n").alias("times"))
    phrases = counts.where((F.col("words") > 1) & (F.col("n") >= least)).withColumnRenamed("n", "a")
    part = lambda name, count: known.select("lang", F.col("phrase").alias(name), F.col("times").alias(count))
    cuts = (phrases.withColumn("cut", F.explode(F.expr("sequence(1, words - 1)")))
            .withColumn("first", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
            .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
            .withColumn("score", F.expr("2000000 * cast(a as decimal(20)) div (l + r)")))
    weakest = cuts.groupBy("lang", "phrase", "words", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))

    inner = F.expr("""flatten(transform(sequence(2, words - 1), size ->
        transform(sequence(1, words - size + 1), start -> array_join(slice(split(phrase, ' '), start, size), ' '))))""")
    around = (phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    percent = lambda column, factor: F.col(column).cast("decimal(20)") * factor
    free = (weakest.join(around, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (percent("longer", 100) < percent("a", round(100 * share)))))
    totals = counts.where("words = 0").groupBy("lang").agg(F.sum("n").alias("total"))
    order = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    return (free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "weakest.l",
                    "weakest.r", F.col("total").alias("n"), "weakest.score"))


def _marks(phrases: DataFrame, slots: int) -> np.ndarray:
    """The slots of ``phrases`` as bits; only the bits reach the driver, however many rows there are."""
    slot = F.pmod(F.shiftright("mark", 3), F.lit(slots)) + 1
    parts = phrases.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    marks = np.zeros(slots // 8, dtype=np.uint8)
    for row in parts.toLocalIterator():
        bits = np.frombuffer(row["bits"], dtype=np.uint8)
        marks[(row["bucket"] - 1) * len(bits):][:len(bits)] = bits
    return marks


def _hashed(texts: DataFrame, least: int, longest: int, slots: int, known: np.ndarray | None = None,
            before: np.ndarray | None = None) -> DataFrame:
    """(mark, n) of the phrases that :func:`_levels` finds, less those known or counted before.

    Only marks that occur ``least`` times or more.  The last three bits of a mark are the number
    of words.  Most phrases of a block occur once there, so their hashes travel sorted and packed,
    in stretches whose number follows that of the partitions and which so stay alike in size.
    """
    stretches = _STRETCHES * max(16, texts.rdd.getNumPartitions())

    def count(lang, parts):
        for level in _levels(lang, parts, longest, slots, known, before):
            new = np.flatnonzero(~level.known & ~level.old & (level.times > 0))
            hashes = (level.marks[new] >> np.uint64(24)).astype(np.int64)
            order = np.argsort(hashes)
            hashes, times = hashes[order], level.times[new[order]]
            ends = np.searchsorted(hashes, (np.arange(1, stretches + 1) << 40) // stretches)
            used = np.flatnonzero(np.diff(ends, prepend=0))
            packed = [_packed(hashes[a:b], times[a:b]) for a, b in zip(np.r_[0, ends][used], ends[used])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), level.words)), pa.array(used), pa.array(packed, pa.binary())],
                names=["words", "stretch", "packed"])

    def add_up(key: tuple, rows: pa.Table) -> pa.Table:
        hashes, times = np.concatenate([_unpacked(x.as_py()) for x in rows["packed"]], axis=1)
        order = np.argsort(hashes)
        hashes = hashes[order]
        first = np.flatnonzero(np.diff(hashes, prepend=-1))
        n = np.add.reduceat(times[order], first)
        often = n >= least
        return pa.table({"mark": hashes[first[often]] * 8 + key[0].as_py(), "n": n[often]})

    return (texts.mapInArrow(lambda batches: _by_block(batches, count), "words bigint, stretch bigint, packed binary")
            .groupBy("words", "stretch").applyInArrow(add_up, "mark bigint, n bigint"))


def _packed(hashes: np.ndarray, times: np.ndarray) -> bytes:
    """Sorted hashes as steps, and their counts; bytes of equal worth lie together, as most are 0."""
    numbers = np.concatenate([np.diff(hashes, prepend=0), times])
    return zstd.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    numbers = np.frombuffer(zstd.decompress(packed), np.uint8).reshape(8, -1).T.copy().view(np.int64)
    hashes, times = numbers.reshape(2, -1)
    return np.stack([hashes.cumsum(), times])


def _by_block(batches, count):
    """What ``count`` makes of the texts of each language, a block at a time."""
    waiting, size = {}, 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            for part in _parts(text.as_py().lower().translate(_CLEAN)):
                waiting.setdefault(lang, []).append(part)
                size += len(part) + 1
                if size >= _BLOCK:
                    for name, parts in waiting.items():
                        yield from count(name, parts)
                    waiting, size = {}, 0
    for name, parts in waiting.items():
        yield from count(name, parts)


def _parts(text: bytes):
    """A text in stretches of at most a block, cut at line breaks where it has any."""
    start = 0
    while len(text) - start > _BLOCK:
        end = text.rfind(b"\n", start, start + _BLOCK)
        end = text.find(b"\n", start + _BLOCK) if end < 0 else end
        if end < 0:
            break
        yield text[start:end]
        start = end + 1
    yield text[start:]


@dataclass
class Level:
    """The different phrases of one length in a block; ``head`` and ``last`` make up each one.

    ``head`` is the phrase of the level before that it starts with and ``last`` its last word.
    ``known`` tells which ones are marked as frequent and ``old`` which an earlier pass has counted.
    """
    words: int
    vocabulary: pa.Array
    head: np.ndarray
    last: np.ndarray
    marks: np.ndarray
    times: np.ndarray
    known: np.ndarray
    old: np.ndarray


def _levels(lang: str, texts: list[bytes], longest: int, slots: int, known: np.ndarray | None,
            before: np.ndarray | None = None) -> Iterator[Level]:
    """Counts of one block's phrases whose parts are marked in ``known``, from single words on.

    Without ``known``, a phrase is counted if both of its shorter parts occur twice here.
    ``before`` is what was known in an earlier pass.  Parts that it did not count may be
    frequent too, so phrases are counted with them as if they were.
    """
    in_known = lambda marks: np.zeros(len(marks), bool) if known is None else marked(known, marks, slots)
    joined = b"\n".join(texts).replace(b"\n", b" \n ")
    tokens = pc.split_pattern(pa.array([joined], pa.large_binary()), b" ").flatten().dictionary_encode()
    words, code = tokens.dictionary, tokens.indices.to_numpy()  # 32-bit: half the memory
    stop, nothing = (pc.index(words, pa.scalar(x, words.type)).as_py() for x in (b"\n", b""))
    code = code[code != nothing]  # between two blanks
    mark_words = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False,
                                    hash_key=xxhash.xxh64_hexdigest(lang.encode()))
    spot = np.where(code == stop, np.int32(-1), code)
    level = Level(1, words, np.arange(len(words)), np.arange(len(words)), mark_words,
                  np.bincount(spot[spot >= 0], minlength=len(words)), in_known(mark_words),
                  np.full(len(words), before is not None))
    while True:
        yield level
        opens, old = level.times > 1 if known is None else level.known, level.old
        if before is not None:
            opens, old = opens | ~old, old & marked(before, level.marks, slots)
        left, right = spot[:-1], spot[1:]
        usable = (spot >= 0) & opens[spot]
        at = np.flatnonzero(usable[:-1] & usable[1:])
        if level.words == longest or not len(at):
            return
        ids, pairs = pd.factorize(left[at].astype(np.int64) * len(words) + code[at + level.words])
        tail = np.empty(len(pairs), dtype=np.int32)
        tail[ids] = right[at]
        head, last = np.divmod(pairs, len(words))
        spot = np.full(len(left), -1, dtype=np.int32)
        spot[at] = ids
        marks = level.marks[head] * np.uint64(0x9E3779B97F4A7C15) + mark_words[last]
        level = Level(level.words + 1, words, head, last, marks, np.bincount(ids, minlength=len(pairs)),
                      in_known(marks), old[head] & old[tail])


def marked(bits: np.ndarray, marks: np.ndarray, slots: int) -> np.ndarray:
    """Whether the bit of each mark is set."""
    slot = ((marks >> np.uint64(24)) % np.uint64(slots)).astype(np.int64)
    return bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 > 0


def _named_counts(lang: str, levels: Iterator[Level]) -> Iterator[pa.RecordBatch]:
    """Counts of the known phrases with their words, after one of all words."""
    def rows(names, words, times):
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(names), pa.string()), names.cast(pa.string()),
             pa.array(np.full(len(names), words, np.int32)), pa.array(times)], names=["lang", "phrase", "words", "n"])

    for level in levels:
        if level.words == 1:
            names, space = level.vocabulary, pa.scalar(b" ", level.vocabulary.type)
            yield rows(pa.array([""]), 0, level.times.sum(keepdims=True))
        else:
            names = pc.binary_join_element_wise(names.take(pa.array(level.head)),
                                                level.vocabulary.take(pa.array(level.last)), space)
        own = np.flatnonzero(level.known & (level.times > 0))
        yield rows(names.take(pa.array(own)), level.words, level.times[own])
