"""Near-duplicate vectors and nearest neighbours by inner product."""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.llm.common import cut_lineage
from ordercast.llm.components import connected_components

#: Rows of one side of a tile: a tile of inner products takes 8 MB in double precision.
_TILE = 1024


def usable(vector: str):
    """Whether a vector has finite components only and is not zero."""
    value = F.col(vector)
    return (value.isNotNull() & F.coalesce(F.exists(value, lambda x: x != 0), F.lit(False))
            & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.99,
                           bucket_rows: int = 256, key: str = "vec_id",
                           vector: str = "embedding", seed: int = 11) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``; one row per vector.

    Columns: the key, ``n_links`` (other rows linked directly), ``component_id`` (smallest
    key that links reach, its own included) and ``kept`` (whether it is that key).

    Vectors meet where the signs of their products with random hyperplanes agree; the signs
    of a table deal the rows into buckets of about ``bucket_rows``, and there are as many
    tables as a pair at the threshold needs to meet with chance ``recall``.  Equal
    vectors are compared once.  Null and zero vectors and those with a null or non-finite
    component link with nothing; vectors of unequal length never meet.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    good = rows.where(usable("v"))
    distinct = cut_lineage(good.groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    count = distinct.count()
    bits = max(1, math.ceil(math.log2(max(count, 2) / bucket_rows)))
    meet = (1 - math.acos(threshold) / math.pi) ** bits
    tables = max(1, math.ceil(math.log(1 - recall) / math.log(1 - meet))) if meet < 1 else 1

    met = _in_buckets(distinct, tables, bits, seed)
    found = met.groupBy("table", "code", "tile", "other").applyInPandas(
        _linker(threshold), "id bigint, links bigint, root bigint")
    found = cut_lineage(found.groupBy("id", "root").agg(F.sum("links").alias("links")))
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = (distinct.join(totals, "id", "left").join(roots, F.col("id") == F.col("node"), "left")
               .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("root", "id").alias("component_id")))
    member = good.join(classes, "v").select("id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable("v"), F.lit(False))).select(
        "id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    return member.unionByName(alone).select(
        F.col("id").alias(key), "n_links", "component_id",
        (F.col("id") == F.col("component_id")).alias("kept"))


def _in_buckets(distinct: DataFrame, tables: int, bits: int, seed: int) -> DataFrame:
    """Every vector once per table and tile pair of its bucket, with its codes of all tables.

    A bucket larger than a tile is cut into tiles, and each pair of them is a group
    of its own, so that no task has to hold a crowded bucket.
    """
    def sign(batches):
        for batch in batches:
            batch["codes"] = None
            for size, part in batch.groupby(batch["v"].map(len)):
                planes = np.random.default_rng([seed, size]).standard_normal((size, tables * bits))
                signs = (np.stack(part["v"]) @ planes > 0).reshape(-1, tables, bits)
                codes = signs @ (1 << np.arange(bits, dtype=np.int64)) * 4096 + size % 4096
                batch.loc[part.index, "codes"] = pd.Series(list(codes), index=part.index, dtype=object)
            yield batch

    coded = cut_lineage(distinct.mapInPandas(
        sign, "v array<double>, id bigint, copies bigint, codes array<bigint>"))
    spots = coded.select("id", F.posexplode("codes").alias("table", "code"))
    sizes = (spots.groupBy("table", "code").agg(F.count("*").alias("size")).where("size > 1")
             .select("table", "code", F.ceil(F.col("size") / _TILE).alias("tiles")))
    placed = (spots.join(sizes, ["table", "code"])
              .withColumn("own", F.pmod(F.xxhash64("id"), "tiles"))
              .withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)))
              .select("id", "table", "code", "own", F.least("own", "with").alias("tile"),
                      F.greatest("own", "with").alias("other")))
    return placed.join(coded, "id")


def _linker(threshold: float):
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        tile, other, table = (int(rows[c].iloc[0]) for c in ("tile", "other", "table"))
        left = rows[rows["own"] == tile]
        right = left if tile == other else rows[rows["own"] == other]
        if left.empty or right.empty:
            return pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")
        a, b = (np.stack(x["v"]) for x in (left, right))
        a, b = (x / np.linalg.norm(x / np.abs(x).max(axis=1, keepdims=True), axis=1, keepdims=True)
                / np.abs(x).max(axis=1, keepdims=True) for x in (a, b))
        near = a @ b.T >= threshold
        if tile == other:
            np.fill_diagonal(near, False)
        if not near.any():
            return pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")
        codes_a, codes_b = np.stack(left["codes"]), np.stack(right["codes"])
        fresh = near.copy()
        for earlier in range(table):  # a pair counts in the first table where it meets
            fresh &= codes_a[:, earlier, None] != codes_b[None, :, earlier]
        ids = np.concatenate([left["id"], right["id"]])
        links = np.concatenate([fresh @ right["copies"].to_numpy(), left["copies"].to_numpy() @ fresh])
        roots = _roots(near, left["id"].to_numpy(), right["id"].to_numpy())
        out = pd.DataFrame({"id": ids, "links": links, "root": roots})
        if tile == other:
            out = out.iloc[:len(left)]
        return out[(out["root"] != out["id"]) | (out["links"] > 0)]
    return link


def _roots(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest id that links within a tile reach, for its rows and then its columns."""
    a, b = left.copy(), right.copy()
    largest = np.iinfo(np.int64).max
    while True:
        new_b = np.minimum(b, np.where(near, a[:, None], largest).min(axis=0))
        new_a = np.minimum(a, np.where(near, new_b[None, :], largest).min(axis=1))
        if left is right or np.array_equal(left, right):
            new_a = new_b = np.minimum(new_a, new_b)
        if np.array_equal(new_a, a) and np.array_equal(new_b, b):
            return np.concatenate([a, b])
        a, b = new_a, new_b


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20, key: str = "vec_id",
            vector: str = "embedding", query_block: int = 4096, block: int = 16_384) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, exactly.

    Columns: query_id, rank (from 1), the vector's key and ``score``, the product in double
    precision; equal scores go to the smaller key.  A query's own key is no candidate.
    Null and zero vectors and those with a null or non-finite component take no part.

    Both sides are dealt into blocks and each pair of blocks is one task's tile.  There,
    products of 8-bit vectors bound every true product; only candidates whose
    upper bound reaches the k-th best lower bound are computed in full.
    """
    tidy = lambda df: df.select(F.col(key).alias("id"), F.col(vector).cast("array<double>")
                                .alias("v")).where(usable("v"))
    queries, vectors = tidy(queries), tidy(vectors)
    n_q = max(1, math.ceil(queries.count() / query_block))
    n_v = max(1, math.ceil(vectors.count() / block))
    deal = lambda df, own, n, other, m, side: (
        df.withColumn(own, F.pmod(F.xxhash64("id"), n).cast("int"))
        .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))
        .select("id", "v", "qb", "vb", F.lit(side).alias("is_query")))
    tiles = deal(queries, "qb", n_q, "vb", n_v, True).unionByName(
        deal(vectors, "vb", n_v, "qb", n_q, False))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [_search_tile(q, v, k) for size, both in rows.groupby(rows["v"].map(len))
                 for q, v in [(both[both["is_query"]], both[~both["is_query"]])] if len(q) and len(v)]
        return pd.concat(parts or [pd.DataFrame({"query_id": [], "id": [], "score": []})])

    found = tiles.groupBy("qb", "vb").applyInPandas(search, "query_id bigint, id bigint, score double")

    def merge(batches):
        query, heap = None, []
        for batch in batches:
            out = []
            for q, i, s in zip(batch["query_id"], batch["id"], batch["score"]):
                if q != query:
                    out += _ranked(query, heap)
                    query, heap = q, []
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (s, -i))
            yield pd.DataFrame(out, columns=["query_id", "rank", key, "score"])
        yield pd.DataFrame(_ranked(query, heap), columns=["query_id", "rank", key, "score"])

    return (found.repartition("query_id").sortWithinPartitions("query_id")
            .mapInPandas(merge, f"query_id bigint, rank int, `{key}` bigint, score double"))


def _ranked(query, heap: list) -> list[tuple]:
    return [(query, n, -i, s) for n, (s, i) in enumerate(sorted(heap, reverse=True), 1)]


def _quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit vectors, their steps, the norm of what rounding lost and that of the rest."""
    step = np.maximum(np.abs(x).max(axis=1, keepdims=True) / 127, np.finfo(float).tiny)
    small = np.rint(x / step).astype(np.int8)
    back = small * step
    return small, step[:, 0], np.linalg.norm(x - back, axis=1), np.linalg.norm(back, axis=1)


def _search_tile(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    q, v = np.stack(queries["v"]), np.stack(vectors["v"])
    q_ids, v_ids = queries["id"].to_numpy(), vectors["id"].to_numpy()
    small_v, step_v, lost_v, norm_v = _quantised(v)
    wide_v = small_v.astype(np.float32).T  # whole numbers below 2**24 stay exact
    out = []
    for start in range(0, len(q), 256):
        part = slice(start, start + 256)
        small, step, lost, norm = _quantised(q[part])
        about = (small.astype(np.float32) @ wide_v).astype(float) * step[:, None] * step_v
        slack = (norm + lost)[:, None] * lost_v + lost[:, None] * norm_v
        slack += 1e-12 * (norm + lost)[:, None] * (norm_v + lost_v)
        own = q_ids[part, None] == v_ids
        low = np.where(own, -np.inf, about - slack)
        least = (np.partition(low, -k, axis=1)[:, -k] if len(v) > k else np.full(len(low), -np.inf))
        i, j = np.nonzero((about + slack >= least[:, None]) & ~own)
        score = np.concatenate([(q[part][i[n:n + 65_536]] * v[j[n:n + 65_536]]).sum(axis=1)
                                for n in range(0, len(i), 65_536)] or [np.empty(0)])
        order = np.lexsort((v_ids[j], -score, i))
        i, j, score = i[order], j[order], score[order]
        best = np.arange(len(i)) - np.searchsorted(i, i) < k
        out.append(pd.DataFrame({"query_id": q_ids[part][i[best]], "id": v_ids[j[best]],
                                 "score": score[best]}))
    return pd.concat(out)
