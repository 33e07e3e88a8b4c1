"""Quality, language, toxicity, secrets and page text on small made-up rows."""

from __future__ import annotations

import itertools
import random
import string
import time

import numpy as np
import pytest

from ordercast.llm.common import bounded_examples
from ordercast.llm.language import LanguageModel, fit_languages, identify
from ordercast.llm.pages import blocks, content_cost, extract_main_text, label, main_text, minimum_cut
from ordercast.llm.quality import fit_quality, score_quality
from ordercast.llm.secrets import find_secrets, fit_randomness, learn_randomness, redact_secrets
from ordercast.llm.toxicity import (WINDOW, _backward, _embed, _forward, _inputs, _start_weights, _windows,
                                    fit_toxicity, score_toxicity)

DOCS = "doc_id bigint, text string, score string, secrets string, language string, source string"


def documents(spark, texts):
    """Rows with columns that clash with names the operators use."""
    return spark.createDataFrame([(i, t, "s", "x", "l", None) for i, t in enumerate(texts)], DOCS)


def invented(rng, stems, n):
    """A made-up text of stems, with a full stop now and then."""
    return " ".join("".join(rng.choices(stems, k=rng.randint(1, 3))) + "." * (rng.random() < 0.1)
                    for _ in range(n)).capitalize()


def labelled(spark, kinds, n, seed):
    """n made-up texts of each kind, labelled with its name."""
    rng = random.Random(seed)
    rows = [(i, make(rng), name) for i, (name, make) in enumerate(
        (name, make) for name, make in kinds.items() for _ in range(n))]
    table = spark.createDataFrame(rows, ["doc_id", "text", "label"])
    return table, bounded_examples(table, table, "label", 1000)


NORTH, SOUTH = ["th", "er", "ing", "on", "wh"], ["qu", "osa", "ci", "que", "ll"]
ODD = [None, "", "  \n ", "1234 5678", "x" * 50_000, "A"]


def test_examples_are_bounded_for_each_class(spark):
    table = spark.createDataFrame([(i, f"t{i}", int(i % 10 == 0)) for i in range(3000)], ["doc_id", "text", "y"])
    counts = {r["label"]: r["count"] for r in bounded_examples(table, table, "y", 50).groupBy("label").count().collect()}
    assert counts == {0: 50, 1: 50}


def test_languages_of_unseen_texts(spark):
    kinds = {"north": lambda r: invented(r, NORTH, 60), "south": lambda r: invented(r, SOUTH, 60)}
    model = fit_languages(labelled(spark, kinds, 40, 1)[1])
    table, _ = labelled(spark, kinds, 20, 2)
    assert identify(table, model).where("language <> label").count() == 0
    odd = identify(documents(spark, ODD), model).orderBy("doc_id").collect()
    assert [r["language"] for r in odd[:4]] == ["und"] * 4 and odd[0]["confidence"] == 0
    assert all(r["language"] in ("north", "south") and 0 <= r["confidence"] <= 1 for r in odd[4:])
    assert identify(documents(spark, []), model).count() == 0


def test_quality_of_unseen_texts(spark):
    kinds = {1: lambda r: invented(r, NORTH, 80),
             0: lambda r: "".join(f"{w}{r.choice(['###', '$$$', ' |'])} " for w in invented(r, NORTH, 80).split())}
    model = fit_quality(labelled(spark, kinds, 60, 1)[1])
    table, _ = labelled(spark, kinds, 20, 2)
    assert score_quality(table, model).where("(quality_score >= 0.7) <> (label = 1)").count() == 0
    scores = [r["quality_score"] for r in score_quality(documents(spark, ODD), model).orderBy("doc_id").collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    empty = fit_quality(bounded_examples(table.limit(0), table.limit(0), "label", 10))
    assert {r["quality_score"] for r in score_quality(table, empty).collect()} == {0.5}


def test_toxicity_of_unseen_texts(spark):
    def toxic(rng):  # a made-up insult among made-up words
        words = invented(rng, NORTH, 90).split()
        for _ in range(3):
            words.insert(rng.randrange(len(words)), rng.choice(["blorpface", "blorphead"]))
        return " ".join(words)
    kinds = {1: toxic, 0: lambda r: invented(r, NORTH, 90)}
    model = fit_toxicity(labelled(spark, kinds, 150, 1)[1])
    table, _ = labelled(spark, kinds, 40, 2)
    assert score_toxicity(table, model).where("(toxicity >= 0.7) <> (label = 1)").count() <= 4
    late = "thing on " * 60_000 + "blorpface blorphead blorpface"
    scores = [r["toxicity"] for r in score_toxicity(documents(spark, [*ODD, late]), model).orderBy("doc_id").collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]


def test_network_gradients():
    weights = {k: w.astype(float) for k, w in _start_weights(1).items()}
    inputs = _inputs(["some words of a text " * 9, "two words", ""])
    assert inputs.counts.tolist() == [45, 2, 0]
    first, size, text = _windows(inputs.counts, WINDOW)
    x, trace, d = _embed(weights, inputs).astype(float), {}, np.array([0.3, 0.4, -0.7, 0.2])
    _forward(weights, x, first, size, trace)
    grads, _ = _backward(weights, x, trace, d)
    for name in ("in", "bias", "forth", "back", "attend", "out"):
        at = tuple(n // 2 for n in weights[name].shape)
        value, ends = weights[name][at], []
        for step in (1e-3, -1e-3):
            weights[name][at] = value + step
            ends.append(_forward(weights, x, first, size) @ d)
        weights[name][at] = value
        assert (ends[0] - ends[1]) / 2e-3 == pytest.approx(grads[name][at], rel=1e-2, abs=1e-6)


def test_secrets(spark):
    # All credentials here are made up for the test.
    texts = ['é api_key: "abc123" and password=short1 token=no', "AKIA" + "Q7" * 8 + " AKIA123",
             "id " + "0f" * 12 + " secret=tok : abcdefgh", "see Zk3vQ9xWb7LmT2rYc8Hd end", "ordinarywordsthatarelong1 here",
             None, ""]
    rng = random.Random(3)
    model = fit_randomness(["".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=24)) for _ in range(900)],
                           ["ordinary", "words", "that", "are", "long", "here", "longwords", "thathere1"] * 50)
    found = find_secrets(documents(spark, texts), model).orderBy("doc_id").collect()
    spans = [[(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in found]
    assert spans == [[("assign", 2, 18), ("assign", 24, 39)], [("access", 0, 20)], [("hex", 3, 27)],
                     [("random", 4, 24)], [], [], []]
    clean = redact_secrets(documents(spark, texts), model).orderBy("doc_id").collect()
    assert clean[3]["text"] == "see [secret] end" and clean[5]["text"] is None and clean[0]["secrets"] == "x"
    assert find_secrets(documents(spark, []), learn_randomness(documents(spark, texts))).count() == 0


def test_randomness_is_learned_from_all_texts(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices(string.ascii_letters, k=9)) + " word" for _ in range(1200)]
    alone, joined = (learn_randomness(documents(spark, x)).log_ratio
                     for x in (texts, [" ".join(texts[i:i + 3]) for i in range(0, 1200, 3)]))
    assert np.allclose(alone, joined)


def test_randomness_reads_each_text_once(spark):
    """Null, empty and repeated texts are read like all others."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    texts = ["an ordinarylongstringhere", "an ordinarylongstringhere", "src/main/resources/words", None, ""] * 8
    docs = documents(spark, texts).select("text").mapInArrow(counted, "text string")
    assert learn_randomness(docs).plain_threshold >= 12
    assert read.value == len(texts)


def test_random_keys_without_digits(spark):
    # All keys here are made up for the test.
    rng = random.Random(5)
    stems = ["inter", "nation", "al", "ization", "counter", "revolution", "ary", "under", "stand", "ing", "er"]
    word = lambda n: "".join(rng.choices(stems, k=n))
    clean = [" ".join(word(rng.choice([1, 2, 2, 5])) for _ in range(60)) for _ in range(200)]
    clean += ["-" * 80 + " " + "z" * 60 + " under/standing/nation-al/inter"]
    keys = ["".join(rng.choices(letters, k=k)) for k in (20, 32) for letters in (
        string.ascii_letters, string.ascii_uppercase, string.ascii_lowercase) for _ in range(10)]
    texts = clean + [f"under {key} standing" for key in keys]
    docs = documents(spark, texts)
    found = [r["text"] for r in redact_secrets(docs, learn_randomness(docs)).orderBy("doc_id").collect()]
    assert found[:len(clean)] == clean
    assert found[len(clean):].count("under [secret] standing") >= 0.95 * len(keys)


def test_minimum_cut_against_all_labellings():
    rng = random.Random(4)
    for _ in range(100):
        n = rng.randint(1, 7)
        terminal = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.random() * 2) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def cost(labels):
            return (sum(max(-w, 0) if own else max(w, 0) for own, w in zip(labels, terminal))
                    + sum(w for a, b, w in edges if labels[a] != labels[b]))
        assert cost(minimum_cut(terminal, edges)) == pytest.approx(
            min(map(cost, itertools.product([False, True], repeat=n))))


def test_main_text(spark):
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=x>Home</a></nav>
    <div id="cookie-notice">We use cookies</div><div class=post><h1>News &amp; more</h1><p>The <b>first</b> long
    paragraph,<br>with several words in it.<p>Another one &lt;here&gt;, of some length.</div>
    <div class="comments"><p>I liked reading this long article a lot!</p></div><footer>&copy; x</footer>"""
    want = ("News & more\n\nThe first long paragraph, with several words in it.\n\n"
            "Another one <here>, of some length.")
    assert main_text(page) == want
    pages = spark.createDataFrame([(1, page, "u"), (2, None, "u"), (3, "", None)], "page_id int, html string, text string")
    rows = extract_main_text(pages, keep=["page_id", "text"]).orderBy("page_id").collect()
    assert [r["text"] for r in rows] == [want, "", ""]


LONG = "<p>" + "These made-up words are the article. " * 8 + "</p>"


def test_neighbours_decide_where_evidence_is_weak():
    """A short, half linked paragraph counts as content only between paragraphs that do."""
    weak = "<p>See <a href='x'>notes</a></p>"
    page = f"<body><div>{LONG}{weak}{LONG}</div><div><ul><li>{weak}</li></ul></div></body>"
    found, elements = blocks(page)
    labels = label(found, elements)
    costs = [content_cost(b, elements[b.element].weight) for b in found]
    assert [c > 0 for c in costs] == [True, False, True, False] and labels == [True, True, True, False]


@pytest.mark.parametrize("name", ["has-sidebar", "search-result", "with-header", "social", "menu-open"])
def test_names_of_the_layout_do_not_cost_the_article(name):
    menu = "<div class='menu'><p>Home and other places to go</p></div>"
    assert main_text(f"<body><div class='{name}'>{menu}{LONG}{LONG}</div></body>").count("article") == 16
    readers = "<div class='comments'><p>" + "What a reader wrote. " * 60 + "</p></div>"
    assert "reader" not in main_text(f"<body><h1>On words</h1>{LONG}{readers}</body>")


def test_broken_pages_take_little_time():
    quotes = "<p " + "a\"b'c\" " * 2000 + "<p>" + LONG
    for page in (quotes, "<div>" * 8000 + LONG, "<div>some text " * 8000, "</p></b>" * 8000 + "<span>" * 8000 + LONG):
        start = time.process_time()
        assert main_text(page)
        assert time.process_time() - start < 3


def test_signs_are_no_letters(spark):
    docs = spark.createDataFrame([("²½ 12",), ("été",)], "text string")
    model = LanguageModel(["fr"], [b"le la les"])
    assert [r["language"] for r in identify(docs, model).collect()] == ["und", "fr"]
