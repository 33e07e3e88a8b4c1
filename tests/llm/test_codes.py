"""Vector codes against plain Lloyd steps over every part and entry."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ordercast.llm.codes import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code int"


def plain(vectors, entries, rounds):
    """(codes, errors, codebooks) by comparing every part with every entry, in Python's integers."""
    whole = [[math.floor(1024 * float(np.float32(x))) for x in v] for v in vectors]
    size = len(whole[0]) // 4
    codes, errors, books = [[] for _ in whole], [0] * len(whole), []
    for i in range(4):
        parts = [v[i * size:(i + 1) * size] for v in whole]
        book = parts[:entries]
        near = lambda p: min((sum((a - b) ** 2 for a, b in zip(p, e)), n) for n, e in enumerate(book))
        for _ in range(rounds):
            chosen = [near(p)[1] for p in parts]
            book = [[sum(c) // len(own) for c in zip(*own)] if (own := [p for p, n in zip(parts, chosen) if n == at])
                    else e for at, e in enumerate(book)]
        for row, p in enumerate(parts):
            error, n = near(p)
            codes[row].append(f"{n:02x}")
            errors[row] += error
        books.append(book)
    return ["".join(c) for c in codes], errors, books


@pytest.mark.parametrize("scale,entries,rows", [(0.2, 256, 700), (0.003, 40, 300), (90_000, 7, 60), (1, 256, 3)])
def test_equals_plain_lloyd(spark, scale, entries, rows):
    """With ties and unused entries (small scales), numbers beyond double precision, and few rows."""
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((30, 12))
    vectors = ((centres[rng.integers(30, size=rows)] + 0.2 * rng.standard_normal((rows, 12))) * scale).astype("f4")
    vectors[rows // 2:rows // 2 + 20] = vectors[1]
    data = [(i, v.tolist(), i % 3 or None, 5) for i, v in enumerate(vectors)]
    odd = [(-1, None, 1, 5), (-2, [math.nan] * 12, 1, 5), (-3, [1.0, None] * 6, 1, 5), (-4, [math.inf] * 12, 1, 5)]
    frame = spark.createDataFrame(data + odd, SCHEMA).repartition(3)
    coded, books = vector_codes(frame, entries=entries, rounds=4, keep=["label"])
    codes, errors, want = plain(vectors, entries, 4)
    assert books.tolist() == want
    found = {r["vec_id"]: (r["code"], r["error"], r["label"]) for r in coded.collect()}
    assert found == {i: (codes[i], errors[i], i % 3 or None) for i in range(rows)}


def test_no_rows(spark):
    coded, books = vector_codes(spark.createDataFrame([], SCHEMA))
    assert coded.collect() == [] and books.size == 0
