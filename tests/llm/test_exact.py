"""Exact duplicates against grouping by the texts themselves."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from ordercast.llm import exact
from ordercast.llm.exact import PRIMES, exact_groups


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def check(found, rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[lowered(text)].append(-1 if key is None else key)
    assert len(found) == len(rows)
    kept = defaultdict(int)
    for r in found:
        text = r["text_copy"]
        ids = groups[lowered(text)]
        assert r["keep_id"] == (max(ids) if max(ids) >= 0 else None)
        assert r["group_size"] == len(ids)
        assert not r["kept"] or r["doc_id"] == r["keep_id"]
        kept[lowered(text)] += r["kept"]
    assert set(kept.values()) <= {1} and len(kept) == len(groups)


@pytest.mark.parametrize("primes,piece,huge", [(PRIMES, 1 << 16, 1 << 22), (PRIMES, 7, 40), ((3, 2), 5, 64)])
def test_groups_equal_grouping_by_text(spark, primes, piece, huge):
    """Also with texts over many parts, and with fields so small that fingerprints collide."""
    rng = random.Random(5)
    texts = [None, "", " ", "É", "é", "a\x00", "a", "\x00", "\x00\x00", "Ab", "aB", "long " * 3000, "LONG " * 3000,
             "long " * 2999 + "lonG!"]
    texts += ["".join(rng.choices("aAb ", k=rng.choice([2, 90]))) for _ in range(20)]
    texts += rng.choices(texts, k=20)
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, "É"), (3, "É"), (None, "a"), (None, "only"), (None, "only")]
    docs = spark.createDataFrame([(k, t, t, 1) for k, t in rows],
                                 "doc_id bigint, text string, text_copy string, fingerprint int")
    check(exact_groups(docs, keep=["text_copy"], piece=piece, huge=huge, primes=primes).collect(), rows)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert exact_groups(docs).collect() == []


def test_many_copies_of_one_text(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "if(id % 3 = 0, 'same', concat('t', id)) as text")
    found = exact_groups(docs).where("group_size > 1").collect()
    assert len(found) == 667 and {r["keep_id"] for r in found} == {1998}


def test_only_texts_with_copies_are_compared(spark):
    body = spark.range(3000).selectExpr("if(id % 7 = 0, null, id) as id", "xxhash64(id) as mark", "id as __bytes")
    members = body.where("__bytes % 10 = 0")
    found = sorted(r["__bytes"] for r in exact._marked_among(body, members).collect())
    assert found == list(range(0, 3000, 10))
    assert exact._marked_among(body, members.limit(0)).isEmpty()
