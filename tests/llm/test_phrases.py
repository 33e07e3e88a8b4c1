"""Phrase mining against counting every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ordercast.llm import phrases
from ordercast.llm.phrases import collocations, phrase_counts


def count_all(rows):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i:i + size])] += 1
    return counts


def expected(rows, least, top):
    out = []
    for lang, counts in count_all(rows).items():
        n = sum(c for p, c in counts.items() if len(p) == 1)
        frequent = {p: c for p, c in counts.items() if len(p) > 1 and c >= least}
        found = []
        for p, a in frequent.items():
            score, _, l, r = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                 for k in range(1, len(p)))
            inside = any(100 * c >= 80 * a for q, c in frequent.items() if len(q) > len(p)
                         and any(q[i:i + len(p)] == p for i in range(len(q))))
            if not inside:
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, n, -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def made_up_rows():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "a\x1fb", "\x00", "ǅ"]
    rows = [(rng.choice(["en", None, "und"]), " ".join(rng.choices(vocabulary, range(64, 0, -1), k=rng.randrange(80))))
            for _ in range(300)]
    rows += [("en", "New York city hall, new\tYORK  city; hall!"), ("fr", "a a a a a a a a\x0ba a"), ("de", None),
             ("en", ""), ("es", " .,\n"), ("fr", "b " * 4000)] * 12
    return rows


@pytest.mark.parametrize("share,block", [(0.5, 1 << 23), (0.02, 500)])
def test_equals_counting_everything(spark, monkeypatch, share, block):
    """Also with a sample too small to propose much, and texts longer than a block."""
    monkeypatch.setattr(phrases, "_BLOCK", block)
    rows = made_up_rows()
    docs = spark.createDataFrame([(a, b, 1) for a, b in rows], "lang string, text string, n int").repartition(3)
    counts = phrase_counts(docs, least=12, share=share, slots=1 << 15)
    found = sorted(tuple(r) for r in collocations(counts, least=12, top=40).collect())
    assert found == expected(rows, 12, 40)


def test_two_passes_find_what_the_sample_missed(spark, monkeypatch):
    """However long the phrases are that open only once their words prove frequent."""
    passes, hashed = [], phrases._hashed
    monkeypatch.setattr(phrases, "_hashed", lambda *args: passes.append(args) or hashed(*args))
    rows = [("en", f"one two three four five w{i}") for i in range(40)] + [(None, None), ("en", "")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    counts = phrase_counts(docs, share=0.0, slots=1 << 15).where("words > 0").collect()
    assert {(r["phrase"], r["n"]) for r in counts} == {
        (" ".join("one two three four five".split()[i:i + size]), 40) for size in range(1, 5) for i in range(6 - size)}
    assert len(passes) <= 3


def test_no_rows(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations(phrase_counts(docs)).collect() == []
