"""Quality scores from compression with dictionaries of good and bad text."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame

from ordercast.llm.common import add_columns, fit_logistic, probability, random_slice
from ordercast.llm.compression import Compressors

#: How a text looks without its words: capitals as A, digits as 9, small and
#: accented letters left out, marks and white space as they are.
_OUTLINE = bytes(65 if chr(i).isupper() else 57 if chr(i).isdigit() else i for i in range(128)) \
    + bytes(range(128, 256))
_LEFT_OUT = bytes(range(97, 123)) + bytes(range(128, 256))


@dataclass(frozen=True)
class QualityModel:
    """Good and bad dictionaries (outlines, then texts) and the calibration weights."""

    outlines: list[bytes]
    texts: list[bytes]
    weights: np.ndarray | None = None
    slice_bytes: int = 1024


def outline(text: bytes) -> bytes:
    return text.translate(_OUTLINE, _LEFT_OUT)


def fit_quality(examples: DataFrame, slice_chars: int = 2000,
                dictionary_bytes: int = 110_000) -> QualityModel:
    """Build the dictionaries from a bounded set of examples (text, label 0 or 1, part).

    Stretches of the texts with part 0, in random order, fill a dictionary up to its size;
    the texts with part 1 calibrate the score.

    Without examples of both labels every text scores 0.5.
    """
    kinds: dict[int, list[bytes]] = {1: [], 0: []}
    for text, label in (examples.where("part = 0")
                        .select(random_slice("text", slice_chars), "label").collect()):
        kinds[int(label)].append(text.encode(errors="replace"))
    for texts in kinds.values():
        texts.sort(key=lambda x: (crc32(x), x))  # at random, but alike in every run
    join = lambda texts: b"\n".join(texts)[:dictionary_bytes]
    model = QualityModel([join([outline(x) for x in kinds[k]]) for k in (1, 0)],
                         [join(kinds[k]) for k in (1, 0)])
    measured = add_columns(examples.where("part = 1"), "features array<double>",
                           partial(_measurer, model), keep=["label"]).collect()
    labels = np.array([float(r["label"]) for r in measured])
    if len(set(labels)) < 2:
        return model
    weights = fit_logistic(np.array([r["features"] for r in measured]), labels)
    return QualityModel(model.outlines, model.texts, weights)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``quality_score``, the chance that a whole text is good.

    Null and empty texts are scored alike, as a text that tells nothing.
    """
    return add_columns(docs, "quality_score double", partial(_scorer, model), text, keep)


def _measurer(model: QualityModel):
    by_outline = Compressors(model.outlines, model.slice_bytes)
    by_text = Compressors(model.texts, 4 * model.slice_bytes)

    def features(text: str | None) -> list[float]:
        data = (text or "").encode(errors="replace")
        good, bad = by_outline.sizes(outline(data))
        good_text, bad_text = by_text.sizes(data)
        size = max(len(data), 1)
        outlines = (bad - good) / max(bad, good, 1)
        texts = (bad_text - good_text) / max(bad_text, good_text, 1)
        packed = max(bad_text, good_text) / size
        return [8 * outlines, 8 * texts, 40 * max(bad, good) / size, 8 * min(packed, 1.0),
                10 * max(0.0, 0.25 - packed)]

    return lambda texts: [[features(x) for x in texts]]


def _scorer(model: QualityModel):
    measure = _measurer(model)

    def scores(texts):
        if model.weights is None or not texts:
            return [[0.5] * len(texts)]
        features = np.array(measure(texts)[0])
        return [probability(np.c_[np.ones(len(features)), features], model.weights)]

    return scores
