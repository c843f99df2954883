"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages.  Every passage is encoded as a vector, a gated
attention network weighs the passages, and the weighted mean of the vectors
gives the document's score.  All weights are learned from document labels, so
the attention finds the passages that decide without being told::

    h = tanh(W x + b)                       passage vector from its features x
    a = softmax(w . (tanh(V h) * sigmoid(U h)))
    p = sigmoid(c . sum(a h) + d)
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediahouse.llm.toxicity import training_sample

PASSAGE = 1024  # bytes of a passage
_BLOCK = 256 * PASSAGE  # bytes encoded at once, which bounds the memory for a long text

# Kinds of byte: the passage features are how often one kind follows another.
_KINDS = [
    b" ", b"\n\r", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
    b".", b",;:", b"!?", b"|/\\<>=_", b"#$%&*@^~+", b"()[]{}'\"`-", bytes(range(128, 256)),
]
_KIND = np.full(256, len(_KINDS), dtype=np.int64)
for _i, _members in enumerate(_KINDS):
    _KIND[list(_members)] = _i
_WIDTH = len(_KINDS) + 1
FEATURES = _WIDTH * _WIDTH + 2


def encode(text: str) -> np.ndarray:
    """One row of features per passage; an empty text has one passage of zeros."""
    data = text.encode()
    rows = []
    for start in range(0, max(len(data), 1), _BLOCK):
        block = data[start : start + _BLOCK]
        passages = max(1, -(-len(block) // PASSAGE))
        kinds = _KIND[np.frombuffer(block, dtype=np.uint8)]
        pairs = kinds[:-1] * _WIDTH + kinds[1:]
        pairs += np.arange(len(pairs)) // PASSAGE * _WIDTH**2
        counts = np.bincount(pairs, minlength=passages * _WIDTH**2).reshape(passages, -1)
        words = [block[i : i + PASSAGE].split() for i in range(0, max(len(block), 1), PASSAGE)]
        number = np.array([len(w) for w in words])
        distinct = np.array([len(set(w)) for w in words])
        features = np.empty((passages, FEATURES))
        features[:, :-2] = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))
        features[:, -2] = distinct / np.maximum(number, 1)
        features[:, -1] = np.log1p(number) / 8
        rows.append(features)
    return np.concatenate(rows)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


class QualityModel:
    """Weights of the passage encoder, the gated attention and the classifier."""

    def __init__(self, center: np.ndarray, spread: np.ndarray, hidden: int = 24, gate: int = 12, seed: int = 7):
        draw = np.random.default_rng(seed)
        weights = lambda *shape: draw.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.center, self.spread = center, spread
        self.parameters = {
            "W": weights(len(center), hidden), "b": np.zeros(hidden),
            "V": weights(hidden, gate), "U": weights(hidden, gate), "w": weights(gate),
            "c": weights(hidden), "d": np.zeros(1),
        }

    def forward(self, passages: np.ndarray, starts: np.ndarray, bag: np.ndarray) -> dict:
        """``starts``: first passage of each document; ``bag``: document of each passage."""
        m = self.parameters
        x = (passages - self.center) / self.spread
        h = np.tanh(x @ m["W"] + m["b"])
        t, g = np.tanh(h @ m["V"]), _sigmoid(h @ m["U"])
        e = (t * g) @ m["w"]
        a = np.exp(e - np.maximum.reduceat(e, starts)[bag])
        a /= np.add.reduceat(a, starts)[bag]
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "p": _sigmoid(z @ m["c"] + m["d"])}

    def gradient(self, f: dict, bag: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss, given the result ``f`` of ``forward``."""
        m = self.parameters
        error = (f["p"] - labels) / len(labels)
        dz = error[:, None] * m["c"]
        reach = (dz[bag] * f["h"]).sum(1)
        de = f["a"] * (reach - (dz * f["z"]).sum(1)[bag])
        dt = de[:, None] * m["w"] * f["g"] * (1 - f["t"] ** 2)
        dg = de[:, None] * m["w"] * f["t"] * f["g"] * (1 - f["g"])
        dh = f["a"][:, None] * dz[bag] + dt @ m["V"].T + dg @ m["U"].T
        dx = dh * (1 - f["h"] ** 2)
        return {
            "W": f["x"].T @ dx, "b": dx.sum(0), "V": f["h"].T @ dt, "U": f["h"].T @ dg,
            "w": (f["t"] * f["g"]).T @ de, "c": f["z"].T @ error, "d": error.sum(keepdims=True),
        }

    def score(self, text: str) -> tuple[float, np.ndarray]:
        """Score of a text and the attention that each of its passages got."""
        passages = encode(text)
        f = self.forward(passages, np.zeros(1, dtype=np.int64), np.zeros(len(passages), dtype=np.int64))
        return float(f["p"][0]), f["a"]


def fit_quality(
    sample: list[tuple[str, int]], epochs: int = 40, batch: int = 128, rate: float = 0.005, decay: float = 1e-4
) -> QualityModel:
    """Fit the network to labelled texts with Adam.  An empty sample scores 0.5."""
    if not sample:
        return QualityModel(np.zeros(FEATURES), np.full(FEATURES, np.inf))
    bags = [encode(text) for text, _ in sample]
    labels = np.array([y for _, y in sample], dtype=float)
    everything = np.concatenate(bags)
    model = QualityModel(everything.mean(0), everything.std(0) + 0.02)
    del everything
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.parameters.items()}
    draw, step = np.random.default_rng(11), 0
    for _ in range(epochs):
        order = draw.permutation(len(bags))
        for first in range(0, len(order), batch):
            chosen = order[first : first + batch]
            sizes = np.array([len(bags[i]) for i in chosen])
            bag = np.repeat(np.arange(len(chosen)), sizes)
            f = model.forward(np.concatenate([bags[i] for i in chosen]), np.cumsum(sizes) - sizes, bag)
            step += 1
            for k, slope in model.gradient(f, bag, labels[chosen]).items():
                mean, square = moments[k]
                slope = slope + decay * model.parameters[k]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                model.parameters[k] -= (
                    rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
                )
    return model


def quality(text: Column | str, model: QualityModel) -> Column:
    """Column ``struct<score, passage>``: the document's score from 0 to 1 and the
    number of the passage (of 1024 bytes, from 0) that the attention weighed most.
    Null texts count as empty."""
    result = pa.struct([("score", pa.float64()), ("passage", pa.int32())])

    @F.arrow_udf("struct<score:double,passage:int>")
    def scored(texts: pa.Array) -> pa.Array:
        found = (model.score(t or "") for t in texts.to_pylist())
        return pa.array([{"score": p, "passage": int(a.argmax())} for p, a in found], result)

    return scored(text)


def learn_quality(
    documents: DataFrame, labels: DataFrame, max_documents: int = 6000, max_length: int = 20_000
) -> QualityModel:
    """Learn from ``labels.quality`` on a bounded sample of the labelled documents."""
    return fit_quality(training_sample(documents, labels, "quality", max_documents, max_length))
