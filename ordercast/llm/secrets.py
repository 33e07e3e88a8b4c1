"""Secrets in text: known shapes, and strings that look random to a character model."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.llm.common import add_columns, cut_lineage, slices

#: In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{4,}")
_DIGIT, _LETTER, _WORD = re.compile(r"[0-9]"), re.compile(r"[A-Za-z]"), re.compile(r"[A-Za-z]+")
_ALPHABETS = ("0123456789abcdef", string.ascii_letters + string.digits,
              string.ascii_letters + string.digits + "+/", string.ascii_uppercase + string.digits)
#: What one pair of letters adds at most to the score of a string without digits.
_MOST_PER_PAIR = 5.0


@dataclass(frozen=True)
class RandomnessModel:
    """How much likelier each character is after another in random strings than in
    ordinary ones (log ratio), and the totals from which a string with digits and one
    without any count as secrets."""

    log_ratio: np.ndarray
    threshold: float = 12.0
    plain_threshold: float = 12.0

    def score(self, text: str) -> float:
        codes = np.frombuffer(b"\0" + text.encode("ascii"), dtype=np.uint8)
        return float(self.log_ratio[codes[:-1], codes[1:]].sum())

    def plain_score(self, text: str) -> float:
        """For strings without digits: words joined by marks are scored word by word, and
        each pair of letters once, so that paths, rules and drawn-out words stay low.  No
        pair decides alone, as a clean word may hold one that the sample lacks."""
        pairs = {pair for word in _WORD.findall(text) for pair in zip("\0" + word, word)}
        return float(sum(min(self.log_ratio[ord(a), ord(b)], _MOST_PER_PAIR) for a, b in pairs))

    def finds(self, text: str) -> bool:
        if not _LETTER.search(text):
            return False
        if _DIGIT.search(text):
            return self.score(text) >= self.threshold
        return self.plain_score(text) >= self.plain_threshold


def fit_randomness(secrets: list[str], ordinary: list[str]) -> RandomnessModel:
    """First-order Markov models of two labelled sets of ASCII strings, compared."""
    return _compare(_pairs(secrets), _pairs(ordinary))


def _pairs(strings: Iterable[str]) -> np.ndarray:
    """How often each character (row; 0: a string's start) comes before each other one."""
    codes = np.frombuffer("\0".join(["", *strings, ""]).encode("ascii"), dtype=np.uint8).astype(np.int64)
    counts = np.bincount(128 * codes[:-1] + codes[1:], minlength=128 * 128).reshape(128, 128)
    counts[:, 0] = 0
    return counts


def _compare(secret: np.ndarray, ordinary: np.ndarray) -> RandomnessModel:
    shares = [np.log(c / c.sum(axis=1, keepdims=True)) for c in (secret + 0.05, ordinary + 0.05)]
    return RandomnessModel(shares[0] - shares[1])


def learn_randomness(docs: DataFrame, text: str = "text", weight: int = 20_000) -> RandomnessModel:
    """Fit the models on the strings of all texts.

    Strings that a known shape matches are labelled secret, all others ordinary.  As
    few texts hold secrets, seeded random strings over the usual alphabets join them.
    Counts are scaled down to those of ``weight`` ordinary strings, so that the random ones
    and pairs never seen weigh alike in collections of all sizes.  Long strings without
    digits are kept from the fit and set their own threshold.
    """
    names = ["place", "plain", "n"]

    def count(batches):
        found = np.zeros((2, 128, 128), dtype=np.int64)
        for batch in slices(batches):
            labelled = [_labelled(x) for x in batch.column(0).to_pylist()]
            for kind in (0, 1):
                found[kind] += _pairs(x for strings in labelled for x in strings[kind])
            plain = pa.array({x for strings in labelled for x in strings[2]}, pa.string())
            yield pa.RecordBatch.from_arrays([pa.nulls(len(plain), pa.int64()), plain, pa.nulls(len(plain), pa.int64())], names)
        place = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(place), pa.nulls(len(place), pa.string()), pa.array(found.ravel()[place])], names)

    texts = docs.select(F.col(text).alias("text"))
    # Pairs and long strings without digits come from one reading of the texts.
    read = cut_lineage(texts.mapInArrow(count, "place long, plain string, n long")
                       .groupBy("place", "plain").agg(F.sum("n").alias("n")))
    counts = np.zeros(2 * 128 * 128)
    for row in read.where("place is not null").collect():
        counts[row["place"]] = row["n"]
    secret, ordinary = counts.reshape(2, 128, 128)
    scale = min(1.0, weight / max(ordinary[0].sum(), 1.0))
    make = random.Random(7)
    made = ["".join(make.choices(_ALPHABETS[i % 4], k=16 + i % 33)) for i in range(2000)]
    model = _compare(_pairs(made) + scale * secret, scale * ordinary)

    scored = add_columns(read.where("plain is not null").select(F.col("plain").alias("text")), "score double",
                         lambda: lambda batch: [[round(model.plain_score(x), 2) for x in batch]], keep=[])
    # Scores to two decimals are few, however many strings there are.
    middle, high = (scored.groupBy("score").agg(F.count("*").alias("n"))
                    .agg(F.percentile("score", [0.5, 0.95], F.col("n"))).first()[0] or (None, None))
    return replace(model, plain_threshold=_above(middle, high, model.threshold))


def _above(middle: float | None, high: float | None, least: float) -> float:
    """A threshold clear of ordinary strings' scores, of which a few may be unknown secrets',
    from their median and 95th percentile."""
    return least if middle is None else max(least, 2 * high - middle)


def _labelled(text: str | None) -> tuple[list[str], list[str], list[str]]:
    """A text's strings: secret, ordinary, and long ones without digits."""
    text = text or ""
    secret = [m[2] for m in _ASSIGN.finditer(text) if len(m[2]) >= 6] if "=" in text or ":" in text else []
    known = [{"start": a, "end": b} for a, _, b in sorted(known_spans(text))]
    words = _TOKEN.findall(_cut(text, known, " ") if known else text)
    plain = [w for w in words if len(w) >= 16 and _LETTER.search(w) and not _DIGIT.search(w)]
    if plain:
        left_out = set(plain)
        words = [w for w in words if w not in left_out]
    return secret, words, plain


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, index in KINDS, end) of every match of a known shape."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    return spans + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]


def find_secrets(docs: DataFrame, model: RandomnessModel, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end) over each whole text.

    Positions are code points from 0, ends exclusive, ordered by start and then as in
    KINDS.  Matches of known shapes always stay; kind 'random' adds strings of 16 and more
    characters with letters that the model finds random and no known shape touches.  Null and empty texts have an empty array.
    """
    return add_columns(docs, "secrets array<struct<kind:string,start:int,end:int>>",
                       lambda: lambda texts: [[_spans(model, x or "") for x in texts]], text, keep)


def _spans(model: RandomnessModel, text: str) -> list[dict]:
    known = known_spans(text)
    spans = list(known)
    for m in _STRING.finditer(text):
        if model.finds(m[0]) and not any(a < m.end() and m.start() < b for a, _, b in known):
            spans.append((m.start(), 3, m.end()))
    return [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(spans)]


def redact_secrets(docs: DataFrame, model: RandomnessModel, text: str = "text",
                   mark: str = "[secret]") -> DataFrame:
    """Replace each stretch of text that a secret covers by ``mark``; null texts stay null."""
    def clean(texts):
        return [[x and _cut(x, _spans(model, x), mark) for x in texts]]
    return add_columns(docs, f"`{text}` string", lambda: clean, text).select(*docs.columns)


def _cut(text: str, spans: list[dict], mark: str) -> str:
    parts, at = [], 0
    for span in spans:
        if span["end"] > at:
            if span["start"] >= at:
                parts += [text[at:span["start"]], mark]
            at = span["end"]
    return "".join([*parts, text[at:]])
