"""Language identification by nearest centroid.

A text becomes a vector of its letter n-grams, weighted by TF-IDF and scaled to length 1.
The training texts of each language are clustered, so that a language written in several
ways has a centroid for each.  A text is in the language of the centroid with the smallest
angle, unless it lies further from that centroid than the texts it was learned from.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
SIZES = (1, 2, 3)  # letters in an n-gram
BITS = 15  # n-grams are told apart by a hash of so many bits
_MIX = np.uint32(0x9E3779B1)

_NO_LETTER = re.compile(r"[\W\d_]+")
_PART = 1 << 20  # letters turned into n-grams at a time
_RESULT = pa.struct([("language", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])


def ngram_counts(text: str) -> np.ndarray:
    """How often each n-gram occurs, words being separated by single spaces; all zero for a
    text without a letter."""
    letters = _NO_LETTER.sub(" ", text.lower()).strip()
    counts = np.zeros(1 << BITS, dtype=np.int64)
    if not any(map(str.isalpha, letters)):  # numbers such as "½" count as word characters
        return counts
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    overlap = max(SIZES) - 1
    for start in range(0, len(codes), _PART):
        part = codes[start : start + _PART + overlap]
        hashed, found = np.zeros(len(part), dtype=np.uint32), []
        for size in range(1, max(SIZES) + 1):
            shifted = part[size - 1 :]
            hashed = (hashed[: len(shifted)] ^ shifted) * _MIX
            hashed ^= hashed >> np.uint32(15)
            # N-grams that begin in the overlap belong to the next part.
            found.append(hashed[:_PART] if size in SIZES else hashed[:0])
        counts += np.bincount(np.concatenate(found) >> np.uint32(32 - BITS), minlength=1 << BITS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """``centroids`` has a column of weights per centroid, ``languages`` their languages and
    ``radius`` the greatest distance (1 - cosine) at which a text still belongs to each."""

    rarity: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radius: np.ndarray

    def identify(self, text: str | None) -> dict:
        counts = ngram_counts(text or "")
        present = np.flatnonzero(counts)
        if not len(present) or not self.languages:
            return {"language": UNKNOWN, "score": 0.0, "rejected": True}
        weights = _weights(counts[present], self.rarity[present])
        likeness = weights @ self.centroids[present]
        best = int(np.argmax(likeness))
        score = float(np.clip(likeness[best], 0.0, 1.0))
        return {"language": self.languages[best], "score": score, "rejected": bool(1 - score > self.radius[best])}


def _weights(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    weights = (1 + np.log(counts)) * rarity
    return weights / (np.linalg.norm(weights) or 1.0)


def _clusters(vectors: np.ndarray, number: int, draw: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """Centroids of length 1 by k-means on angles, the first ones far from each other."""
    chosen = [int(draw.integers(len(vectors)))]
    while len(chosen) < min(number, len(vectors)):
        apart = np.clip(1 - (vectors @ vectors[chosen].T).max(1), 0, None)
        if apart.sum() < 1e-9:
            break
        chosen.append(int(draw.choice(len(vectors), p=apart / apart.sum())))
    centers = vectors[chosen]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centers.T, axis=1)
        centers = np.stack([vectors[nearest == c].sum(0) for c in np.unique(nearest)])
        centers /= np.linalg.norm(centers, axis=1, keepdims=True)
    return centers


def fit_languages(sample: list[tuple[str, str]], clusters: int = 4, slack: float = 1.25) -> LanguageModel:
    """Fit centroids to ``(text, language)`` pairs.  A centroid's radius is ``slack`` times
    the distance within which 99 % of its own texts lie."""
    texts, holding = defaultdict(list), np.zeros(1 << BITS)
    for text, language in sample:
        counts = ngram_counts(text)
        present = np.flatnonzero(counts)
        if len(present):
            texts[language].append((present.astype(np.int32), counts[present]))
            holding[present] += 1
    rarity = np.log((1 + sum(map(len, texts.values()))) / (1 + holding)) + 1
    draw = np.random.default_rng(0)
    centroids, names, radius = [], [], []
    for language in sorted(texts):
        own = np.zeros((len(texts[language]), 1 << BITS), dtype=np.float32)
        for row, (present, counts) in zip(own, texts[language]):
            row[present] = _weights(counts, rarity[present])
        centers = _clusters(own, clusters, draw)
        likeness = own @ centers.T
        for number, center in enumerate(centers):
            near = 1 - likeness[np.argmax(likeness, axis=1) == number, number]
            centroids.append(center)
            names.append(language)
            radius.append(slack * float(np.quantile(near, 0.99)) if len(near) else 0.0)
    stacked = np.array(centroids, dtype=np.float32).reshape(-1, 1 << BITS).T
    return LanguageModel(rarity.astype(np.float32), np.ascontiguousarray(stacked), names, np.array(radius))


def learn_languages(documents: DataFrame, per_language: int = 500, max_length: int = 20_000) -> LanguageModel:
    """Learn from the ``lang`` of ``documents`` on a bounded sample: about ``per_language``
    texts of each language, of up to ``max_length`` characters.

    Texts are drawn by a hash of their ``doc_id``, so the sample is the same on every run.
    Rows without a text, an id or a language are left out, and an id that many rows share
    gives one text per language."""
    usable = documents.where("doc_id is not null and lang is not null").where(F.length("text") <= max_length)
    # One row per language.
    shares = usable.groupBy(F.col("lang").alias("language")).agg((per_language / F.count("*")).alias("share"))
    drawn = F.xxhash64("doc_id") / 2.0**64 + 0.5 < F.col("share")
    texts = usable.select("doc_id", "lang", "text").join(F.broadcast(shares), F.col("lang") == F.col("language")).where(drawn)
    rows = texts.groupBy("doc_id", "lang").agg(F.min("text").alias("text")).select("text", "lang", "doc_id")
    return fit_languages([(row.text, row.lang) for row in sorted(rows.collect())])


def language(text: Column | str, model: LanguageModel) -> Column:
    """Column ``struct<language, score, rejected>``: the nearest language, its cosine from 0
    to 1, and whether the text is too far from it to be trusted.  Null texts and texts
    without a letter are ``und`` with score 0."""

    @F.arrow_udf("struct<language:string,score:double,rejected:boolean>")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([model.identify(t) for t in texts.to_pylist()], _RESULT)

    return identified(text)
