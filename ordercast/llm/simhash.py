"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.llm.common import add_columns, cut_lineage
from ordercast.llm.components import connected_components

_SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats counted, as a signed number."""
    words = (text or "").encode(errors="replace").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=_SEED), map(b" ".join, runs)),
                         dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start:start + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2,
                   crowd: int = 100, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_distance`` bits.

    Returns one row per document: the key, ``fingerprint`` (bigint) and
    ``component_id``, the smallest key that links reach.  A-Z are lower-cased and words
    are split at ASCII white space.  Texts that are null, empty or blank have fingerprint
    0, which links like any other; repeated rows stay.
    """
    marked = cut_lineage(add_columns(
        docs, "fingerprint bigint",
        lambda: lambda texts: [[fingerprint(x, shingle_words) for x in texts]], text, [key]))
    prints = marked.groupBy("fingerprint").agg(F.min(key).alias("first"))
    roots = connected_components(near_fingerprints(prints, max_distance, crowd))
    rooted = cut_lineage(prints.join(roots, prints.fingerprint == roots.node, "left")
                         .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    members = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(members, "fingerprint").select(key, "fingerprint", "component_id")


def near_fingerprints(prints: DataFrame, max_distance: int, crowd: int) -> DataFrame:
    """Links (a, b) that join up all distinct fingerprints within ``max_distance`` bits.

    The 64 bits are cut into two blocks more than may be touched by the differing bits,
    so a close pair agrees on two whole blocks.  Fingerprints that share two
    blocks are paired and checked.  Where over ``crowd`` of them do, pairs would grow
    with the square: each then also stands for its neighbours at half the distance, and
    those that meet in a neighbour, all within the distance, are linked to the first.
    """
    if max_distance % 2 or max_distance < 0:
        raise ValueError("max_distance must be even")
    edges = np.linspace(0, 64, max_distance + 3).astype(int)
    blocks = [sum(1 << i for i in range(a, b)) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    flips = [[sum(1 << i for i in bits) for n in range(max_distance // 2 + 1)
              for bits in combinations([i for i in range(64) if not mask >> i & 1], n)]
             for mask in masks]
    shared = prints.select(
        F.col("fingerprint").alias("f"),
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(_signed(m))) for m in masks]))
        .alias("blocks", "key"))
    sizes = shared.groupBy("blocks", "key").agg(F.count("*").alias("size")).where("size > 1")
    shared = cut_lineage(shared.join(sizes, ["blocks", "key"]))

    few = shared.where(F.col("size") <= crowd)
    pairs = (few.alias("x").join(few.alias("y"), ["blocks", "key"])
             .where("x.f < y.f").select(F.col("x.f").alias("a"), F.col("y.f").alias("b"))
             .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
    choices = F.array(*[F.array(*[F.lit(_signed(x)) for x in kind]) for kind in flips])
    met = (shared.where(F.col("size") > crowd)
           .select("f", F.explode(F.element_at(choices, F.col("blocks") + 1)).alias("flip"))
           .select("f", F.col("f").bitwiseXOR(F.col("flip")).alias("meeting")))
    first = met.groupBy("meeting").agg(F.min("f").alias("a"), F.count("*").alias("n")).where("n > 1")
    crowded = met.join(first, "meeting").where("a <> f").select("a", F.col("f").alias("b"))
    return pairs.unionByName(crowded).distinct()


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits
