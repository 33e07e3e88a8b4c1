"""Language identification by compression."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from ordercast.llm.common import add_columns, random_slice
from ordercast.llm.compression import Compressors, frequent_words

_LETTERS_ONLY = bytes(i if i > 127 or chr(i).isalpha() else 32 for i in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """Dictionaries of frequent words, one per language, and the margin below which
    a text is not accepted as any of them."""

    languages: list[str]
    dictionaries: list[bytes]
    slice_bytes: int = 8192
    least_margin: float = 0.01


def encode(text: str) -> bytes:
    """Lower-case letters with single blanks between words."""
    return b" ".join(text.lower().encode(errors="replace").translate(_LETTERS_ONLY).split())


def fit_languages(examples: DataFrame, slice_chars: int = 2000,
                  dictionary_bytes: int = 60_000) -> LanguageModel:
    """Build the dictionaries from a bounded set of examples (text, label).

    A stretch of at most ``slice_chars`` from each example reaches the driver.
    """
    texts = defaultdict(list)
    for text, label in examples.select(random_slice("text", slice_chars), "label").collect():
        texts[label].append(encode(text))
    names = sorted(texts)
    return LanguageModel(names, [frequent_words(texts[x], dictionary_bytes) for x in names])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text",
             keep: list[str] | None = None) -> DataFrame:
    """Add the language whose dictionary compresses each whole text best.

    New columns: ``language``, ``confidence`` (0 to 1) and ``accepted``.  A null
    text, one without a letter, or any text when the model knows no language
    gets 'und' with confidence 0.  Texts whose best two sizes are nearly alike
    keep their best guess with ``accepted`` false; exact ties go to the first
    language by name.
    """
    return add_columns(docs, "language string, confidence double, accepted boolean",
                       partial(_identifier, model), text, keep)


def _identifier(model: LanguageModel):
    compressors = Compressors(model.dictionaries, model.slice_bytes)

    def one(text: str | None):
        if not text or not model.languages or not any(map(str.isalpha, text)):
            return "und", 0.0, False
        sizes = np.array(compressors.sizes(encode(text)), dtype=float)
        best = int(sizes.argmin())
        odds = np.exp(sizes[best] - sizes)
        rest = np.delete(sizes, best)
        margin = 1 - sizes[best] / rest.min() if len(rest) else 1.0
        return model.languages[best], float(1 / odds.sum()), bool(margin >= model.least_margin)

    return lambda texts: zip(*map(one, texts)) if texts else ([], [], [])
