"""Near-duplicates, neighbours, mixing and packing against brute force."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordercast.llm.components import connected_components
from ordercast.llm.jobs import SPECIAL_IDS
from ordercast.llm.mixing import mix_layout, mixed_documents, mixed_sizes
from ordercast.llm.packing import best_fit, cut_documents, improve, pack, read_ranks
from ordercast.llm.simhash import near_fingerprints, simhash_groups
from ordercast.llm.vectors import near_duplicate_vectors, nearest

ODD = [None, "", " \t ", "one", "One", "a b", "é  É\x0bx", "word " * 3000]


def roots(nodes, links):
    """Smallest reachable node of each, by repeated relabelling."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(i, i + 1) for i in range(500, 560)] + [(7, 7)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, ["a", "b"])).collect()}
    want = roots({n for x in links for n in x}, links)
    assert found == {n: r for n, r in want.items() if any(n in x and x[0] != x[1] for x in links)}


def slow_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowd", [100, 1])
def test_simhash_groups(spark, crowd):
    rng = random.Random(2)
    base = [" ".join(rng.choices("abcdefghij", k=80)) for _ in range(30)]
    texts = ODD + base + [t + " k" for t in base[:15]] + base[:3]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, fingerprint int")
    marks = [slow_fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(marks)) for j in range(i) if (marks[i] ^ marks[j]).bit_count() <= 2]
    want = roots(range(len(marks)), links)
    rows = simhash_groups(docs, crowd=crowd).collect()
    assert {r["doc_id"]: (r["fingerprint"] % 2 ** 64, r["component_id"]) for r in rows} == {
        i: (m, want[i]) for i, m in enumerate(marks)}
    assert simhash_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("crowd", [1000, 2])
def test_near_fingerprints_miss_no_pair(spark, crowd):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        prints |= {p ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(4)}
    signed = [p - (p >> 63 << 64) for p in prints]
    table = spark.createDataFrame([(p, i) for i, p in enumerate(signed)], ["fingerprint", "first"])
    found = {(r["a"], r["b"]) for r in near_fingerprints(table, 2, crowd).collect()}
    near = lambda a, b: ((a ^ b) % 2 ** 64).bit_count() <= 2
    assert all(near(a, b) for a, b in found)
    assert roots(signed, found) == roots(signed, [(a, b) for a in signed for b in signed if a < b and near(a, b)])


def vectors(spark, rng):
    base = rng.standard_normal((40, 8))
    near = base[:20] + rng.standard_normal((20, 8)) * 0.12
    rows = [x.tolist() for x in [*base, *near, *base[:3]]]
    rows += [None, [0.0] * 8, [float("nan")] * 8, [1.0] + [None] * 7, [float("inf")] + [0.0] * 7, [1.0, 2.0]]
    return rows, spark.createDataFrame([(i, r, "x") for i, r in enumerate(rows)], "vec_id bigint, embedding array<double>, v string")


def test_near_duplicate_vectors(spark):
    rows, table = vectors(spark, np.random.default_rng(5))
    unit = np.array(rows[:63]) / np.linalg.norm(rows[:63], axis=1, keepdims=True)
    links = [(i, j) for i in range(63) for j in range(i) if unit[i] @ unit[j] >= 0.9]
    want, count = roots(range(len(rows)), links), Counter(n for x in links for n in x)
    found = near_duplicate_vectors(table, recall=0.999999, bucket_rows=16).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == {
        i: (count[i], want[i], want[i] == i) for i in range(len(rows))}


def test_nearest(spark):
    rows, table = vectors(spark, np.random.default_rng(6))
    found = {}
    for r in nearest(table.where("vec_id % 5 = 0"), table, k=7, query_block=5, block=9).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"]))
    x = np.array(rows[:63])
    want = {q: list(enumerate(sorted((i for i in range(63) if i != q), key=lambda i: (-(x[q] * x[i]).sum(), i))[:7], 1))
            for q in range(0, 63, 5)}
    assert found == want


def test_mix(spark):
    rng = random.Random(7)
    texts = ODD + [" ".join(rng.choices(["aa", "b", "cc\n"], k=rng.randint(1, 400))) for _ in range(150)]
    rows = [(i, t, rng.choice(["s1", "s2", "s3", "s3", "s3", None]), i, 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size bigint, length int")
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    layout = mix_layout(docs, block=32).cache()
    found = {r["doc_id"]: r for r in mixed_sizes(layout).collect()}
    assert {i: size(t) for i, t, *_ in rows} == {i: r["size"] for i, r in found.items()}
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in found.values())
    for source in ("s1", "s2", "s3", None):
        own = [r for r in found.values() if r["source"] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], abs=1)
    assert sum(r["taken"] for r in found.values()) == pytest.approx(1.5 * sum(size(t) for t in texts), abs=4)
    taken = Counter()
    for r in mixed_documents(docs, layout).collect():
        taken[r["doc_id"]] += size(r["text"])
    assert taken == Counter({i: r["taken"] for i, r in found.items() if r["taken"]})
    assert mixed_sizes(mix_layout(docs.limit(0))).count() == 0


def test_packing_round_trip(spark):
    rng = random.Random(8)
    texts = ODD + ["<|endoftext|> it's  \n\n x", *(" ".join(rng.choices(["the", "wörd", "123", "?!", "\n"], k=rng.randint(1, 300)))
                                                    for _ in range(80))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, length int")
    folder = os.environ["TOKENIZER_DIR"]
    pieces = cut_documents(docs, read_ranks(f"{folder}/byte_bpe_50k.tiktoken"), 2, 128, with_ids=True,
                           special=SPECIAL_IDS)
    rows = pack(pieces, 128, group_size=50).collect()
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [x for r in own for x in r["ids"]] == ids
        assert [r["length"] for r in own[1:]] == [128] * (len(own) - 1) and len(own) == -(-len(ids) // 128)
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in own)
    for sequence in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 128
    assert pack(cut_documents(docs.limit(0), {b"a": 0}, 2, 128), 128).count() == 0


def test_exchanges_empty_bins():
    lengths = np.array([6, 5, 5, 4, 4, 3, 3])  # fits three bins of ten
    start = [[0], [1], [2], [3, 5], [4, 6]]
    better = improve(start, lengths, 10)
    assert len(better) == 3 and sorted(i for b in better for i in b) == list(range(7))
    assert all(lengths[b].sum() <= 10 for b in better)
    assert sorted(i for b in best_fit(lengths, 10) for i in b) == list(range(7))


@pytest.mark.parametrize("low,high", [(1, 10), (3, 8), (30, 71)])
def test_swap_search_leaves_no_exchange(low, high):
    """Every exchange between the bins left over is tried the long way."""
    capacity = 100 if high > 10 else 10
    for seed in range(20):
        lengths = np.random.default_rng(seed).integers(low, high, 60)
        start = best_fit(lengths, capacity)
        bins = improve(start, lengths, capacity)
        assert sorted(i for b in bins for i in b) == list(range(60))
        fill = [int(lengths[b].sum()) for b in bins]
        assert max(fill) <= capacity and len(bins) <= len(start)
        if len(bins) == -(-int(lengths.sum()) // capacity):
            continue
        for a, b in permutations(range(len(bins)), 2):
            if fill[a] < fill[b] < capacity:
                for out in [*combinations(bins[a], 1), *combinations(bins[a], 2)]:
                    for back in [0, *lengths[bins[b]]]:
                        gain = lengths[list(out)].sum() - back
                        assert not 0 < gain <= capacity - fill[b]


def test_mix_keeps_repeated_rows_without_words(spark):
    rows = [(1, None, "a")] * 3 + [(1, " ", "a"), (None, "", None), (None, "", None), (2, "x y", "a"), (2, "x y", "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = [(r["doc_id"], r["size"]) for r in mixed_sizes(mix_layout(docs)).collect()]
    assert Counter(found) == {(1, 0): 4, (None, 0): 2, (2, 2): 2}
