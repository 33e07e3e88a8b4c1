"""Toxicity scores from a small recurrent network over overlapping windows of words.

A word enters as the sum of the embeddings of its character trigrams beside an
embedding of the whole word, both looked up by hash.  Gated recurrent units read each window
in both directions, attention pools their states, and the highest window decides for
a text.  The network is trained in numpy.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ordercast.llm.common import add_columns, fit_logistic, probability, random_slice

WINDOW, STRIDE = 32, 24
_UNITS, _CHARS, _WORDS = 8, 8, 8
_CHAR_ROWS, _WORD_ROWS = 1 << 14, 1 << 15
_PART = 200_000
_LETTER = np.array([chr(i).isalpha() if i < 128 else True for i in range(256)])
_POWERS = (np.uint64(1_099_511_628_211) ** np.arange(256, dtype=np.uint64)).astype(np.uint64)


@dataclass(frozen=True)
class ToxicityModel:
    """Network weights by name, and the calibration of a text's highest window."""

    weights: dict[str, np.ndarray]
    calibration: np.ndarray | None = None


@dataclass
class _Inputs:
    """Words of a batch of texts: hashed trigrams, where each word's begin, hashed words,
    and how many words each text has."""

    trigrams: np.ndarray
    starts: np.ndarray
    words: np.ndarray
    counts: np.ndarray


def _inputs(texts: list[str]) -> _Inputs:
    """Split lower-cased texts into runs of letters."""
    encoded = [x.lower().encode(errors="replace") for x in texts]
    data = np.frombuffer(b" " + b" ".join(encoded) + b"  ", dtype=np.uint8)
    letter = _LETTER[data]
    data = np.where(letter, data, 0).astype(np.uint32)
    inside = np.flatnonzero(letter)
    first = letter[inside] & ~letter[inside - 1]
    starts = np.flatnonzero(first)
    trigrams = ((data[inside - 1] * 2_654_435_761) ^ (data[inside] * 2_246_822_519)
                ^ (data[inside + 1] * 3_266_489_917))
    trigrams = (trigrams >> 15) & (_CHAR_ROWS - 1)
    place = np.arange(len(inside)) - np.repeat(starts, np.diff(np.append(starts, len(inside))))
    hashes = data[inside].astype(np.uint64) * _POWERS[place & 255]
    words = np.add.reduceat(hashes, starts) if len(starts) else np.empty(0, np.uint64)
    words = ((words * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)) & np.uint64(_WORD_ROWS - 1)
    ends = np.cumsum([len(x) + 1 for x in encoded])
    before = np.searchsorted(inside[starts], np.append(0, ends), side="right")
    return _Inputs(trigrams, starts, words.astype(np.int64), np.diff(before))


def _embed(weights: dict, inputs: _Inputs) -> np.ndarray:
    if not len(inputs.starts):
        return np.zeros((0, _CHARS + _WORDS), np.float32)
    chars = np.add.reduceat(weights["chars"][inputs.trigrams], inputs.starts, axis=0)
    return np.concatenate([chars, weights["words"][inputs.words]], axis=1)


def _windows(counts: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, words and text of every window; the last of a text ends with it."""
    number = np.maximum(0, -(-(counts - WINDOW) // stride)) + 1
    text = np.repeat(np.arange(len(counts)), number)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    inside = np.minimum(nth * stride, np.maximum(counts[text] - WINDOW, 0))
    return (np.cumsum(counts) - counts)[text] + inside, np.minimum(counts[text], WINDOW), text


def _start_weights(seed: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
    size = _CHARS + _WORDS
    return {"chars": draw(_CHAR_ROWS, _CHARS, scale=0.2), "words": draw(_WORD_ROWS, _WORDS, scale=0.2),
            "in": draw(size, 6 * _UNITS, scale=0.3), "bias": np.zeros(6 * _UNITS, np.float32),
            "forth": draw(_UNITS, 3 * _UNITS, scale=0.2), "back": draw(_UNITS, 3 * _UNITS, scale=0.2),
            "attend": draw(2 * _UNITS, scale=0.3), "out": draw(2 * _UNITS, scale=0.3),
            "shift": np.zeros(1, np.float32)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(projected: np.ndarray, recurrent: np.ndarray, rows: np.ndarray, inside: np.ndarray,
          trace: list | None = None) -> list[np.ndarray]:
    """States of one direction after each step; steps outside a window leave the state as it is."""
    h = np.zeros((len(rows), _UNITS), np.float32)
    states = []
    for step in range(rows.shape[1]):
        x, u = projected[rows[:, step]], h @ recurrent
        gates = _sigmoid(x[:, :2 * _UNITS] + u[:, :2 * _UNITS])
        keep, reset = gates[:, :_UNITS], gates[:, _UNITS:]
        new = np.tanh(x[:, 2 * _UNITS:] + reset * u[:, 2 * _UNITS:])
        live = inside[:, step, None]
        after = np.where(live, new + keep * (h - new), h)
        if trace is not None:
            trace.append((h, keep, reset, new, u[:, 2 * _UNITS:], live))
        states.append(h := after)
    return states


def _forward(weights: dict, x: np.ndarray, first: np.ndarray, size: np.ndarray,
             trace: dict | None = None) -> np.ndarray:
    """A logit per window."""
    steps = np.arange(int(size.max(initial=1)))
    inside = steps < size[:, None]
    rows = np.minimum(first[:, None] + steps, max(len(x) - 1, 0))
    projected = (x if len(x) else np.zeros((1, x.shape[1]), np.float32)) @ weights["in"] + weights["bias"]
    half = 3 * _UNITS
    forth, back = ([], []) if trace is not None else (None, None)
    ahead = _read(projected[:, :half], weights["forth"], rows, inside, forth)
    behind = _read(projected[:, half:], weights["back"], rows[:, ::-1], inside[:, ::-1], back)[::-1]
    states = np.concatenate([np.stack(ahead, 1), np.stack(behind, 1)], axis=2)
    scores = np.where(inside, states @ weights["attend"], -1e9)
    share = np.exp(scores - scores.max(axis=1, keepdims=True))
    share /= share.sum(axis=1, keepdims=True)
    pooled = np.einsum("bt,bth->bh", share, states)
    if trace is not None:
        trace |= {"rows": rows, "forth": forth, "back": back, "states": states, "share": share,
                  "pooled": pooled}
    return pooled @ weights["out"] + weights["shift"][0]


def _backward(weights: dict, x: np.ndarray, trace: dict, d: np.ndarray) -> tuple[dict, np.ndarray]:
    """Gradients of the weights and of the word inputs for gradients ``d`` of the logits."""
    states, share = trace["states"], trace["share"]
    grads = {"out": trace["pooled"].T @ d, "shift": d.sum(keepdims=True)}
    d_pooled = d[:, None] * weights["out"]
    d_share = np.einsum("bh,bth->bt", d_pooled, states)
    d_scores = share * (d_share - (share * d_share).sum(axis=1, keepdims=True))
    grads["attend"] = np.einsum("bt,bth->h", d_scores, states)
    d_states = share[..., None] * d_pooled[:, None] + d_scores[..., None] * weights["attend"]
    d_projected = np.zeros((len(x), 6 * _UNITS), np.float32)
    steps = states.shape[1]
    for name, columns, order in (("forth", slice(0, 3 * _UNITS), range(steps)),
                                 ("back", slice(3 * _UNITS, None), range(steps - 1, -1, -1))):
        own = slice(0, _UNITS) if name == "forth" else slice(_UNITS, None)
        grads[name] = np.zeros_like(weights[name])
        carry = np.zeros((len(d), _UNITS), np.float32)
        for at, (h, keep, reset, new, u, live) in reversed(list(zip(order, trace[name]))):
            dh = d_states[:, at, own] + carry
            inner = np.where(live, dh, 0)
            d_new = inner * (1 - keep) * (1 - new * new)
            d_gate = np.concatenate([inner * (h - new) * keep * (1 - keep),
                                     d_new * u * reset * (1 - reset)], axis=1)
            d_u = np.concatenate([d_gate, d_new * reset], axis=1)
            grads[name] += h.T @ d_u
            carry = np.where(live, dh * keep, dh) + d_u @ weights[name].T
            np.add.at(d_projected[:, columns], trace["rows"][:, at],
                      np.concatenate([d_gate, d_new], axis=1))
    grads["in"], grads["bias"] = x.T @ d_projected, d_projected.sum(axis=0)
    return grads, d_projected @ weights["in"].T


def train_network(texts: list[str], labels: np.ndarray, epochs: int = 8, batch: int = 256,
                  rate: float = 0.01, seed: int = 5, least_steps: int = 240) -> dict[str, np.ndarray]:
    """Fit the network to texts labelled 0 or 1 by Adam, in ``epochs`` passes or more.

    Few texts are passed over again until ``least_steps`` steps are done.

    All windows of a text start with its label; from the third pass on, a toxic text
    is taught by its currently highest windows only, as its others may be clean.
    """
    rng, weights = np.random.default_rng(seed), _start_weights(seed)
    moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in weights.items()}
    beats = 0
    epochs = max(epochs, -(-least_steps // max(1, -(-len(texts) // (batch // 8)))))
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for begin in range(0, len(order), batch // 8):
            chosen = order[begin:begin + batch // 8]
            inputs = _inputs([texts[i] for i in chosen])
            x = _embed(weights, inputs)
            first, size, text = _windows(inputs.counts, WINDOW)
            trace: dict = {}
            logits = _forward(weights, x, first, size, trace)
            target = labels[chosen][text].astype(np.float32)
            weight = np.ones_like(target)
            if epoch >= 2:
                best = np.full(len(chosen), -np.inf)
                np.maximum.at(best, text, logits)
                weight = np.where((target == 1) & (logits < best[text] - 1), 0, 1).astype(np.float32)
            d = (_sigmoid(logits) - target) * weight / max(weight.sum(), 1)
            if not len(x):
                continue
            grads, d_x = _backward(weights, x, trace, d.astype(np.float32))
            spread = np.repeat(np.arange(len(x)), np.diff(np.append(inputs.starts, len(inputs.trigrams))))
            grads["chars"], grads["words"] = np.zeros_like(weights["chars"]), np.zeros_like(weights["words"])
            np.add.at(grads["chars"], inputs.trigrams, d_x[spread, :_CHARS])
            np.add.at(grads["words"], inputs.words, d_x[:, _CHARS:])
            beats += 1
            for k, g in grads.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                weights[k] -= (rate * (1 - epoch / epochs) * (m / (1 - 0.9 ** beats))
                               / (np.sqrt(v / (1 - 0.99 ** beats)) + 1e-6)).astype(np.float32)
    return weights


def highest_windows(weights: dict, texts: list[str | None]) -> np.ndarray:
    """For each whole text the highest logit of its overlapping windows, and log windows."""
    pieces, owners = [], []
    for i, text in enumerate(texts):
        text = text or ""
        for start in range(0, max(len(text), 1), _PART):
            pieces.append(text[max(0, start - _PART // 100):start + _PART])
            owners.append(i)
    best, number = np.full(len(texts), -np.inf), np.zeros(len(texts))
    begin = 0
    while begin < len(pieces):
        end, size = begin, 0
        while end < len(pieces) and (size == 0 or size + len(pieces[end]) <= 2 * _PART):
            size += len(pieces[end]) + 1
            end += 1
        inputs = _inputs(pieces[begin:end])
        x = _embed(weights, inputs)
        first, words, text = _windows(inputs.counts, STRIDE)
        by_size = np.argsort(words, kind="stable")  # short ones together need few steps
        logits = np.empty(len(first), np.float32)
        for n in range(0, len(first), 2048):
            part = by_size[n:n + 2048]
            logits[part] = _forward(weights, x, first[part], words[part])
        owner = np.array(owners[begin:end])[text]
        np.maximum.at(best, owner, logits)
        np.add.at(number, owner, 1)
        begin = end
    return np.c_[best, np.log(number)]


def fit_toxicity(examples: DataFrame, slice_chars: int = 3000) -> ToxicityModel:
    """Train on half of a bounded set of examples (text, label 0 or 1, part), calibrate on
    the whole texts of the other half.

    One task trains, on at most ``slice_chars`` of each text.
    """
    def train(batches):
        rows = pd.concat(batches).sort_values(["text", "label"])
        if len(rows):
            yield pd.DataFrame({"network": [pickle.dumps(train_network(
                rows["text"].tolist(), rows["label"].to_numpy(float)))]})

    taught = examples.where("part = 0").select(random_slice("text", slice_chars).alias("text"), "label")
    trained = taught.repartition(1).mapInPandas(train, "network binary").first()
    if trained is None:
        return ToxicityModel(_start_weights(0))
    weights = pickle.loads(trained["network"])
    measured = add_columns(examples.where("part = 1"), "features array<double>",
                           partial(_measurer, weights), keep=["label"]).collect()
    labels = np.array([float(r["label"]) for r in measured])
    if len(set(labels)) < 2:
        return ToxicityModel(weights)
    return ToxicityModel(weights, fit_logistic(np.array([r["features"] for r in measured]), labels))


def _measurer(weights: dict):
    return lambda texts: [list(highest_windows(weights, texts))]


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """Add ``toxicity``, the chance that a whole text is toxic.

    Null and empty texts are scored as one empty window.  A model without examples of
    both labels scores every text 0.
    """
    def scorer():
        def score(texts):
            if model.calibration is None or not texts:
                return [[0.0] * len(texts)]
            found = highest_windows(model.weights, texts)
            return [probability(np.c_[np.ones(len(found)), found], model.calibration)]
        return score
    return add_columns(docs, "toxicity double", scorer, text, keep)
