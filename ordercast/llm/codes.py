"""Short codes for vectors: product quantisation in whole numbers."""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.llm.common import cut_lineage

#: Vectors whose trees are built and kept together.
_BLOCK = 4096
#: Parts of vectors in a leaf of their tree, at least.
_LEAF = 64
#: Whole numbers up to here are exact in double precision.
_EXACT = 1 << 53


class Tree:
    """Points in an order where each node of a balanced tree is a stretch of them.

    Node n has the children 2n + 1 and 2n + 2.  Each node keeps the box around its points
    and their sum.
    """

    def __init__(self, points: np.ndarray, leaf: int):
        """Leaves hold ``leaf`` points or more, but fewer than twice as many if there are enough."""
        self.order = np.arange(len(points))
        depth = max(0, int(np.log2(len(points) / leaf)))
        self.leaves_from = 2 ** depth - 1
        self.start, self.end = np.zeros((2, 2 ** (depth + 1) - 1), dtype=np.int64)
        self.end[0] = len(points)
        for node in range(self.leaves_from):
            start, end = self.start[node], self.end[node]
            middle = (start + end) // 2
            own = points[self.order[start:end]]
            widest = np.argmax(own.max(axis=0) - own.min(axis=0))
            self.order[start:end] = self.order[start:end][np.argpartition(own[:, widest], middle - start)]
            self.start[[2 * node + 1, 2 * node + 2]] = start, middle
            self.end[[2 * node + 1, 2 * node + 2]] = middle, end
        self.points = points[self.order]
        stretches = [self.points[a:b] for a, b in zip(self.start, self.end)]
        self.low, self.high, self.sum = (np.array([f(x) for x in stretches]) for f in (
            lambda x: x.min(axis=0), lambda x: x.max(axis=0), lambda x: x.sum(axis=0)))


def nearest_entries(parts: Tree, entries: Tree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each part, and each entry's sum and number of parts.

    Both trees are walked down together.  A pair of nodes is dropped when another node of
    entries is nearer to all of the parts.  Where one entry is left, all parts of the node
    are its own and their kept sum is added; in leaves where several are, squared
    distances in whole numbers decide, equal ones for the lower index.
    """
    size = len(entries.order)
    chosen = np.empty(len(parts.order), dtype=np.int64)
    sums, counts = np.zeros((size, parts.points.shape[1]), dtype=np.int64), np.zeros(size, dtype=np.int64)
    largest = max(-parts.low.min(), parts.high.max(), -entries.low.min(), entries.high.max())
    kind = np.float64 if 4 * parts.points.shape[1] * int(largest) ** 2 < _EXACT else np.int64
    table, squares = entries.points.astype(kind), (entries.points ** 2).sum(axis=1)
    a, b = np.zeros((2, 1), dtype=np.int64)  # pairs of nodes, sorted by a
    while len(a):
        gap = np.maximum(0, np.maximum(parts.low[a] - entries.high[b], entries.low[b] - parts.high[a]))
        reach = np.maximum(parts.high[a] - entries.low[b], entries.high[b] - parts.low[a])
        first = np.flatnonzero(np.r_[True, a[1:] != a[:-1]])
        group = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(a)]))
        surely = np.minimum.reduceat((reach ** 2).sum(axis=1), first)
        stays = (gap ** 2).sum(axis=1) <= surely[group]
        a, b, group = a[stays], b[stays], group[stays]

        single = entries.end[b] - entries.start[b] == 1
        alone = single & (np.bincount(group)[group] == 1)
        for node, entry in zip(a[alone], entries.order[entries.start[b[alone]]]):
            chosen[parts.start[node]:parts.end[node]] = entry
            sums[entry] += parts.sum[node]
            counts[entry] += parts.end[node] - parts.start[node]
        a, b, single = a[~alone], b[~alone], single[~alone]

        leaf, bottom = a >= parts.leaves_from, b >= entries.leaves_from
        ready = leaf & bottom
        nodes, begins = np.unique(a[ready], return_index=True)
        for node, near in zip(nodes, np.split(b[ready], begins[1:])):
            spots = np.concatenate([np.arange(entries.start[x], entries.end[x]) for x in near])
            spots = spots[np.argsort(entries.order[spots])]
            own = parts.points[parts.start[node]:parts.end[node]]
            best = entries.order[spots[np.argmin(squares[spots] - 2 * (own.astype(kind) @ table[spots].T), axis=1)]]
            chosen[parts.start[node]:parts.end[node]] = best
            np.add.at(sums, best, own)
            counts += np.bincount(best, minlength=size)
        a, b, leaf, bottom = (x[~ready] for x in (a, b, leaf, bottom))
        down = lambda x, stop: np.where(stop[:, None], [[0, 0]], [[1, 2]]) + np.where(stop, x, 2 * x)[:, None]
        a2, b2 = down(a, leaf), down(b, bottom)
        pairs = [(a2[:, i][use], b2[:, j][use]) for i in (0, 1) for j in (0, 1)
                 for use in [~(leaf & (i == 1)) & ~(bottom & (j == 1))]]
        a, b = (np.concatenate(x) for x in zip(*pairs))
        order = np.argsort(a, kind="stable")
        a, b = a[order], b[order]
    original = np.empty_like(chosen)
    original[parts.order] = chosen
    return original, sums, counts


def vector_codes(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                 keep: Sequence[str] = (), key: str = "vec_id",
                 vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """A code of ``parts`` entry numbers for each vector, and the codebooks (part, entry, component).

    Components are floor(``scale`` x).  Each part has a codebook, which starts as the parts of the
    vectors with the smallest keys and is fitted by ``rounds`` of Lloyd's steps in whole
    numbers, so results do not depend on how rows are dealt.  An entry that no part is
    nearest to stays as it is.  The table has the key, the columns in ``keep``, ``code`` (two
    hex digits a part) and ``error`` (squared distance to the entries).

    Null vectors, those with a null or non-finite component and those not as long as the
    first are left out; repeated rows count each.  Components may reach about 2**28.
    """
    if not 0 < entries <= 256:
        raise ValueError("entries must be 1 to 256")
    value = F.col(vector)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(value.isNotNull() & finite & (F.size(value) > 0)).select(
        key, *keep, F.transform(value, lambda x: F.floor(x.cast("double") * scale)).alias("__whole"))
    first = [r[0] for r in rows.orderBy(key, "__whole").limit(entries).select("__whole").collect()]
    kept = rows.drop("__whole")
    if not first:
        return kept.withColumns({"code": F.lit(""), "error": F.lit(0).cast("bigint")}), np.zeros((parts, 0, 0))
    width = len(first[0])
    if width % parts:
        raise ValueError(f"vectors of {width} components have no {parts} equal parts")
    books = np.array([x for x in first if len(x) == width]).reshape(-1, parts, width // parts).transpose(1, 0, 2)

    blocks = cut_lineage(rows.where(F.size("__whole") == width).mapInArrow(
        lambda batches: _planted(batches, parts), "kept binary, trees binary"))
    for _ in range(rounds):
        totals = (blocks.select("trees").mapInArrow(_summed(books), "part int, entry int, n bigint, sums array<bigint>")
                  .groupBy("part", "entry")
                  .agg(F.sum("n"), *[F.sum(F.col("sums")[i]) for i in range(width // parts)]))
        books = books.copy()
        for part, entry, n, *sums in totals.collect():  # a row for each entry in use
            books[part, entry] = np.array(sums) // n
    schema = kept.withColumns({"code": F.lit(""), "error": F.lit(0).cast("bigint")}).schema
    return blocks.mapInArrow(_coded(books, schema.names), schema), books


def _planted(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Blocks of rows with a tree for each part of their vectors."""
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK):
            block = batch.slice(start, _BLOCK)
            whole = block.column(block.num_columns - 1).flatten().to_numpy().reshape(block.num_rows, parts, -1)
            trees = [vars(Tree(whole[:, i], _LEAF)) for i in range(parts)]
            kept = block.select(range(block.num_columns - 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array([pickle.dumps(x)], pa.binary()) for x in (kept, trees)], names=["kept", "trees"])


def _summed(books: np.ndarray):
    """Sums and counts of the parts nearest to each entry, added up within a task."""
    def run(batches):
        grown, sums, counts = [Tree(x, 1) for x in books], np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for packed in batch.column(0):
                for i, tree in enumerate(pickle.loads(packed.as_py())):
                    _, more, n = nearest_entries(SimpleNamespace(**tree), grown[i])
                    sums[i] += more
                    counts[i] += n
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(counts[part, entry]),
             pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], names=["part", "entry", "n", "sums"])
    return run


def _coded(books: np.ndarray, names: list[str]):
    """The rows of each block with the code and error of their vectors."""
    def run(batches):
        grown = [Tree(x, 1) for x in books]
        for batch in batches:
            for kept, packed in zip(batch.column(0), batch.column(1)):
                kept, trees = pickle.loads(kept.as_py()), pickle.loads(packed.as_py())
                codes, error = np.empty((kept.num_rows, len(books)), dtype=np.uint8), 0
                for i, tree in enumerate(SimpleNamespace(**x) for x in trees):
                    codes[:, i], _, _ = nearest_entries(tree, grown[i])
                    points = np.empty_like(tree.points)
                    points[tree.order] = tree.points
                    error = error + ((points - books[i][codes[:, i]]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array([x.tobytes().hex() for x in codes]), pa.array(error)], names=names)
    return run
