"""Packing tokenised documents into training sequences of a fixed capacity."""

from __future__ import annotations

import base64
import math
import zlib
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce
from itertools import chain, combinations
from operator import or_

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordercast.llm.common import cut_lineage, slices

#: Where byte-level BPE splits a text; no word is backed out of once it is read.
_SPLIT = (r"'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
          r"|\s++$|\s+(?!\S)|\s")


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def cut_documents(docs: DataFrame, ranks: dict[bytes, int], end_id: int, capacity: int,
                  keep: Sequence[str] = ("doc_id",), text: str = "text",
                  with_ids: bool = False, special: dict[str, int] | None = None) -> DataFrame:
    """One row per piece of a document: its token ids, then ``end_id``.

    Only documents longer than ``capacity`` are cut; all their pieces but the first are
    full.  Columns: those of ``keep``, piece (from 0), start (ids before it), length,
    ids_crc32 (of the ids as little-endian 32-bit numbers) and, if asked for, ids.  A null
    or empty text is a document of just ``end_id``.  The marks in ``special`` are tokens
    of their own wherever a text holds them.
    """
    table = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias("__text"))
    made = "piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    out = StructType(table.schema.fields[:-1] + StructType.fromDDL(made).fields)

    def run(batches):
        encode = partial(tiktoken.Encoding("bpe", pat_str=_SPLIT, mergeable_ranks=ranks,
                                           special_tokens=special or {}).encode,
                         allowed_special="all", disallowed_special=())
        for batch in slices(batches):
            rows, pieces, texts = [], [], []
            for i, text in enumerate(batch.column(len(keep)).to_pylist()):
                ids = np.array([*encode(text or ""), end_id], dtype="<u4")
                texts.append(ids)
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(i)
                    pieces.append((n, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            columns = list(zip(*pieces)) or [[]] * 4
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            kept = batch.select(range(len(keep))).take(pa.array(rows, pa.int64()))
            arrays = [*kept.columns, *(pa.array(v, t) for v, t in zip(columns, types))]
            if with_ids:
                ends = np.cumsum([0, *columns[2]], dtype=np.int32)
                ids = np.concatenate([np.empty(0, "<u4"), *texts]).view(np.int32)
                arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)))
            yield pa.RecordBatch.from_arrays(arrays, names=out.names)

    return table.mapInArrow(run, out)


def most_pieces(docs: DataFrame, capacity: int, text: str = "text") -> int:
    """A bound on the pieces that documents are cut into, as each token has a byte or more."""
    size = F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("bigint")
    return docs.agg(F.coalesce(F.sum(F.floor(size / capacity) + 1), F.lit(0))).first()[0]


def pack(pieces: DataFrame, capacity: int, group_size: int = 50_000,
         expected: int | None = None) -> DataFrame:
    """Place pieces of at most ``capacity`` in as few sequences as can be found.

    Adds ``sequence_id`` and ``offset`` (places in a sequence are gapless from 0).  Pieces
    are dealt at random into groups of about ``group_size`` that are packed apart, which
    costs at most about one underfull sequence a group.  An empty table stays empty.
    Without ``expected``, a bound on their number, the pieces are stored and counted first.
    """
    if expected is None:
        pieces = cut_lineage(pieces)
        expected = pieces.count()
    groups = max(1, math.ceil(expected / group_size))
    deal = F.pmod(F.xxhash64("ids_crc32", "length", *[c for c in pieces.columns[:1]], "piece"), groups)
    out = StructType(pieces.schema.fields + StructType.fromDDL(
        "sequence_id bigint, offset bigint").fields)

    def place(key: tuple, rows: pa.Table) -> pa.Table:
        lengths = rows["length"].to_numpy()
        bins = improve(best_fit(lengths, capacity), lengths, capacity)
        sequence, offset = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
        for n, members in enumerate(bins):
            sequence[members] = (key[0].as_py() << 32) + n
            offset[members] = np.cumsum(lengths[members]) - lengths[members]
        return (rows.drop_columns("__group").append_column("sequence_id", pa.array(sequence))
                .append_column("offset", pa.array(offset)))

    return pieces.withColumn("__group", deal).groupBy("__group").applyInArrow(place, out)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Longest first, each into the fullest bin with room; returns members by position."""
    bins: list[list[int]] = []
    with_room = defaultdict(list)
    rooms = 0  # bit r is set while some bin has exactly r free
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            n = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, n = capacity, len(bins)
            bins.append([])
        bins[n].append(i)
        if room > length:
            with_room[room - length].append(n)
            rooms |= 1 << room - length
    return bins


class Underfull:
    """Underfull bins by free room, with the document lengths that each room's bins hold.

    Sets of lengths and of rooms are numbers with a bit for each; length 0 stands for nothing.
    """

    def __init__(self, capacity: int):
        self.bins: list[dict[int, int]] = [{} for _ in range(capacity + 1)]
        self.held = [0] * (capacity + 1)
        self.rooms = 0

    def add(self, n: int, room: int, lengths: set[int]) -> None:
        self.bins[room][n] = sum(1 << x for x in lengths | {0})
        self.held[room] |= self.bins[room][n]
        self.rooms |= 1 << room

    def remove(self, n: int, room: int) -> None:
        del self.bins[room][n]
        if not self.bins[room]:
            self.rooms ^= 1 << room
            self.held[room] = 0

    def emptiest(self) -> tuple[int, int]:
        room = self.rooms.bit_length() - 1
        return next(iter(self.bins[room])), room

    def place_for(self, size: int) -> tuple[int, int, int, int] | None:
        """(room left, bin, its room, length taken back) where ``size`` fills a bin most.

        What comes back is shorter than ``size``, so the bin always gains.
        """
        best, rooms = None, self.rooms
        while rooms and (best is None or best[0]):
            room = (rooms & -rooms).bit_length() - 1
            least = max(0, size - room)
            if fitting := self.held[room] >> least:
                back = least + (fitting & -fitting).bit_length() - 1
                left = room + back - size
                if back < size and (best is None or left < best[0]):
                    n = next((n for n, held in self.bins[room].items() if held >> back & 1), None)
                    if n is None:  # its bin has gone since: look again at those still here
                        self.held[room] = reduce(or_, self.bins[room].values())
                        continue
                    best = left, n, room, back
            rooms &= rooms - 1
        return best


def improve(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Shift load from emptier underfull bins to fuller ones until bins fall empty.

    One or two documents move over, or are exchanged for one shorter than them,
    whenever the fuller bin has the room.  Each step raises the sum of squared fills, so
    the search ends: at the fewest bins that the total length allows, or when no exchange is left.
    """
    size = lengths.tolist()
    fewest = -(-sum(size) // capacity)
    bins = [list(members) for members in bins]
    left, under = len(bins), Underfull(capacity)

    def put_back(n: int) -> None:
        if room := capacity - sum(size[i] for i in bins[n]):
            under.add(n, room, {size[i] for i in bins[n]})

    for n in range(len(bins)):
        put_back(n)
    changed = True
    while changed and left > fewest:
        changed, stuck = False, []
        while under.rooms and left > fewest:
            low, room = under.emptiest()
            under.remove(low, room)
            while bins[low] and (step := _exchange(bins[low], size, under)):
                out, (_, high, room, back) = step
                under.remove(high, room)
                returned = [i for i in bins[high] if size[i] == back][:1]
                bins[low] = [i for i in bins[low] if i not in out] + returned
                bins[high] = [i for i in bins[high] if i not in returned] + list(out)
                put_back(high)
                changed = True
            left -= not bins[low]
            stuck += [low] * bool(bins[low])
        for n in stuck:
            put_back(n)
    return [members for members in bins if members]


def _exchange(low: list[int], size: list[int], under: Underfull):
    """One or two documents of a bin and the place that they fill most, if there is any."""
    alike = defaultdict(list)
    for i in low:
        alike[size[i]].append(i)
    one = {n: (own[0],) for n, own in alike.items()}
    pairs = chain(combinations(alike, 2), ((n, n) for n, own in alike.items() if len(own) > 1))
    two = {a + b: (alike[a][0], alike[b][-1]) for a, b in pairs}
    best = None
    for given in (one, two):
        for total in sorted(given, reverse=True):
            place = under.place_for(total)
            if place and (best is None or place[0] < best[1][0]):
                best = given[total], place
                if not place[0]:
                    return best
    return best
