"""Each pipeline stage on small tables with null, repeated, empty and very long rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline as cp
from ordercast.llm.packing import read_ranks

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(rng, words=60):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(i, t, None, s, len(t or "")) for i, t, s in rows], COLUMNS)


@pytest.fixture(scope="module")
def odd(spark):
    """Ids are null or repeat, rows repeat, and texts are null, empty or very long."""
    rng = random.Random(4)
    texts = [prose(rng) for _ in range(12)]
    rows = [(i, t, "web") for i, t in enumerate(texts)]
    rows += [(3, texts[3], "web"), (3, prose(rng), "books"), (None, prose(rng), None), (None, prose(rng), "web"),
             (50, texts[5], "books"), (None, texts[6], "web"), (60, None, None), (61, "", "web"),
             (62, prose(rng, 30_000), "books")]
    return rows, table(spark, rows)


def test_one_document_of_each_group_stays(spark, odd):
    rows, docs = odd
    kept = cp.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = [(r["doc_id"], r["text"] or "") for r in kept.collect()]
    assert Counter(t for _, t in found) == Counter({t or "" for _, t, _ in rows})
    by_text = {t: i for i, t in found}
    assert by_text[rows[5][1]] == 5 and by_text[rows[6][1]] == 6 and by_text[""] == 60


def test_secrets_are_cut_and_rows_stay(spark, odd):
    rows, docs = odd
    planted = table(spark, [(70, "user: a password = hunter2secret end", "web")])  # made up for this test
    clean = cp.redact_secrets(spark, docs.unionByName(planted), "")
    found = [(r["doc_id"], r["text"], r["n_chars"]) for r in clean.collect()]
    assert Counter(i for i, *_ in found) == Counter([*(i for i, *_ in rows), 70])
    assert "hunter2secret" not in next(t for i, t, _ in found if i == 70)
    assert all(n == (None if t is None else len(t)) for _, t, n in found)


def test_mix_takes_each_row_by_its_own_share(spark, odd):
    docs = cp.drop_near_duplicates(spark, odd[1], "")
    size = {r["text"]: len((r["text"] or "").split()) for r in docs.collect()}
    mixed = [r["text"] for r in cp.mix_to_weights(spark, docs, "").collect()]
    words = sum(len(t.split()) for t in mixed)
    assert words == pytest.approx(1.5 * sum(size.values()), abs=4)
    assert all(n <= 2 for n in Counter(mixed).values())


def test_packing_covers_every_row(spark, odd):
    rows, docs = odd
    packed = cp.pack_sequences(spark, docs, "").collect()
    assert Counter(r["doc_id"] for r in packed if r["piece"] == 0) == Counter(i for i, *_ in rows)
    assert max(r["offset"] + r["length"] for r in packed) <= 1024


def test_packed_sequences_hold_the_texts(spark, odd):
    rows, docs = odd
    packed = cp.pack_sequences(spark, docs, "").collect()
    sequences = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        sequence = sequences.setdefault(r["sequence_id"], [])
        assert r["offset"] == len(sequence)
        sequence += r["ids"]
    tokens = {i: t for t, i in read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken").items()}
    long = sorted((r for r in packed if r["doc_id"] == 62), key=lambda r: r["piece"])
    ids = [x for r in long for x in sequences[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]]]
    assert ids[-1] == 2 and b"".join(tokens[i] for i in ids[:-1]).decode() == rows[-1][1]


def test_quality_stage_keeps_good_texts(spark, tmp_path):
    rng = random.Random(9)
    good = [f"{prose(rng, 20).capitalize()}. {prose(rng, 25).capitalize()}." for _ in range(120)]
    bad = ["".join(rng.choices("$#@! 0123456789\n|", k=300)) for _ in range(120)]
    docs = table(spark, [(i, t, "web") for i, t in enumerate(good + bad)] + [(None, None, None), (999, "", None)])
    labels = spark.createDataFrame([(i, int(i < 120), 0) for i in range(240)], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = cp.drop_poor_texts(spark, docs, str(tmp_path))
    ids = {r["doc_id"] for r in kept.collect()}
    assert kept.columns == docs.columns
    assert len(ids & set(range(120))) >= 115 and len(ids & set(range(120, 240))) <= 5
    assert cp.drop_poor_texts(spark, docs.limit(0), str(tmp_path)).count() == 0
    labels.where("quality = 1").write.parquet(f"{tmp_path}/one-sided/labels.parquet")
    with pytest.raises(ValueError, match="labels"):
        cp.drop_poor_texts(spark, docs, f"{tmp_path}/one-sided")


@pytest.mark.parametrize("stage", [s for _, s in cp.STAGES[1:]])
def test_stages_take_empty_tables(spark, stage):
    assert stage(spark, spark.createDataFrame([], COLUMNS), "").count() == 0
