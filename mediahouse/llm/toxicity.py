"""Toxicity by multiple-instance learning.

Only whole documents are labelled, but it is single sentences that offend.  Every
sentence gets its own probability from the known words it holds, and a document is
toxic unless all of its sentences are harmless (noisy-or)::

    p(document) = 1 - product over sentences of (1 - p(sentence))

Clean texts hold offending words by chance, and the longer the text the more of them.  How
much evidence that makes per sentence is measured on clean documents that a model was not
fitted to.  What is usual for a text's length is taken off its evidence, so length alone
makes no document toxic.

Fitting that product to the document labels teaches the sentence scores, which
then also point at the sentences to blame.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*")
WORD = re.compile(r"\w+")

_SENTENCES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
_RESULT = pa.struct([("score", pa.float64()), ("sentences", _SENTENCES)])


# Sentences less likely to be toxic than this are no evidence.
LEAST = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of a sentence: ``bias`` plus the weight of each known word in it.

    ``chance`` and ``spread`` are the mean and the variance of the evidence that a sentence
    of a clean text gives."""

    bias: float
    weights: dict[str, float]
    chance: float = 0.0
    spread: float = 0.0

    def usual(self, sentences: int) -> float:
        """Evidence that clean texts of so many sentences hardly ever exceed."""
        return self.chance * sentences + 3 * float(np.sqrt(self.spread * sentences))


def training_sample(
    documents: DataFrame, labels: DataFrame, label: str, max_documents: int, max_length: int
) -> list[tuple[str, int]]:
    """Distinct labelled texts of up to ``max_length`` characters, at most
    ``max_documents`` of them.

    Labels are drawn by a hash of their document's id, so the sample is the same on
    every run, and only the texts drawn leave their place.  Rows without a text or a
    label are left out.  A number that many rows share is drawn with one text only.
    """
    known = labels.select(F.col("doc_id").alias("of"), F.col(label).cast("int").alias("label")).where("label in (0, 1)").distinct()
    drawn = known.orderBy(F.xxhash64("of"), "of", "label").limit(max_documents)
    texts = documents.select("doc_id", "text").where(F.length("text") <= max_length)
    texts = texts.join(F.broadcast(drawn), texts["doc_id"] == drawn["of"])
    rows = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("doc_id", "text", "label").collect()
    return list({row.text: (row.text, row.label) for row in sorted(rows)}.values())


def _evidence(text: str, known) -> list[frozenset[str]]:
    """The different sets of known words that sentences hold, and the empty set."""
    found = (frozenset(known & set(WORD.findall(s.lower()))) for s in SENTENCE.findall(text))
    return list(dict.fromkeys([frozenset(), *found]))


def _informative(sample: list[tuple[str, int]], share: float, least: int, most: int) -> list[str]:
    """Words that lean to toxic documents by more than chance, the clearest first."""
    inside, overall = Counter(), Counter()
    for text, y in sample:
        words = set(WORD.findall(text.lower()))
        overall.update(words)
        if y:
            inside.update(words)
    lean = {
        w: (k - share * overall[w]) / np.sqrt(share * (1 - share) * overall[w])
        for w, k in inside.items()
        if overall[w] >= least
    }
    return sorted((w for w, z in lean.items() if z > 3), key=lambda w: (-lean[w], w))[:most]


def _fit(
    sample: list[tuple[str, int]], min_documents: int, vocabulary: int, sparsity: float, steps: int, rate: float
) -> ToxicityModel:
    labels = np.array([y for _, y in sample], dtype=float)
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(-12.0 if not len(labels) or labels[0] == 0 else 12.0, {})
    words = _informative(sample, labels.mean(), min_documents, vocabulary)
    index = {w: i for i, w in enumerate(words)}
    # Numbers of the document of each piece of evidence, and of each known word in it.
    of, found = [], []
    for number, (text, _) in enumerate(sample):
        for held in _evidence(text, index.keys()):
            found += [(len(of), index[w]) for w in held]
            of.append(number)
    document = np.array(of, dtype=np.int64)
    sentence, word = np.array(found, dtype=np.int64).reshape(-1, 2).T

    parameters = np.zeros(len(words) + 1)
    parameters[-1] = -6.0
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        z = parameters[-1] + np.bincount(sentence, parameters[word], minlength=len(document))
        p = 1 / (1 + np.exp(-z))
        harmless = np.bincount(document, np.logaddexp(0, z), minlength=len(sample))
        pull = np.where(labels == 1, -1 / np.expm1(np.maximum(harmless, 1e-9)), 1.0)
        slope = pull[document] * p / len(sample)
        gradient = np.append(np.bincount(word, slope[sentence], minlength=len(words)), slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        scale = rate / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        parameters = parameters - scale * mean / (1 - 0.9**step)
        shrink = np.minimum(scale, 100.0) * sparsity
        parameters[:-1] = np.sign(parameters[:-1]) * np.maximum(np.abs(parameters[:-1]) - shrink[:-1], 0)
    return ToxicityModel(
        float(parameters[-1]), {w: float(v) for w, v in zip(words, parameters) if v}
    )


def fit_toxicity(
    sample: list[tuple[str, int]],
    min_documents: int = 5,
    vocabulary: int = 2000,
    sparsity: float = 2e-4,
    steps: int = 400,
    rate: float = 0.1,
    folds: int = 3,
) -> ToxicityModel:
    """Fit the noisy-or of sentence scores to document labels.

    ``sparsity`` is the L1 penalty that leaves chance words at exactly zero.  The evidence in
    clean texts is measured with ``folds`` models, each fitted without the documents it is
    measured on.  A sample without both labels gives a model that answers with their share.
    """
    settings = (min_documents, vocabulary, sparsity)
    model = _fit(sample, *settings, steps, rate)
    total = square = sentences = 0.0
    for fold in range(folds if model.weights else 0):
        other = _fit([row for i, row in enumerate(sample) if i % folds != fold], *settings, steps // 2, rate)
        for text, y in sample[fold::folds]:
            if not y:
                evidence, number, _ = _evidence_of(text, other)
                total, square, sentences = total + evidence, square + evidence**2, sentences + number
    return replace(model, chance=total / max(sentences, 1), spread=square / max(sentences, 1))


def _evidence_of(text: str, model: ToxicityModel) -> tuple[float, int, list[tuple[int, int, float]]]:
    """Evidence against a text, its number of different sentences, and place and score of
    those that give any.  A repeated sentence counts once."""
    weights, known = model.weights, model.weights.keys()
    total, seen, found = 0.0, set(), []
    for match in SENTENCE.finditer(text):
        sentence = match.group()
        hits = known & set(WORD.findall(sentence.lower()))
        if hits:
            z = model.bias + sum(weights[w] for w in sorted(hits))
            score = float(1 / (1 + np.exp(-z)))
            if score >= LEAST:
                found.append((*match.span(), score))
                total += float(np.logaddexp(0, z)) * (sentence not in seen)
        seen.add(sentence)
    return total, len(seen), found


def assess(text: str, model: ToxicityModel, blame: float = 0.5) -> dict:
    """Score of one text and its sentences that reach ``blame`` by themselves."""
    evidence, number, found = _evidence_of(text, model)
    # What speaks against every text, whatever its words, counts once.
    total = float(np.logaddexp(0, model.bias)) + max(0.0, evidence - model.usual(number))
    blamed = [{"start": start, "end": end, "score": score} for start, end, score in found if score >= blame]
    return {"score": -float(np.expm1(-total)), "sentences": blamed}


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Column ``struct<score, sentences>``: the document's score from 0 to 1 and the
    character spans of the sentences to blame.  Null and empty texts score 0."""

    @F.arrow_udf("struct<score:double,sentences:array<struct<start:int,end:int,score:double>>>")
    def assessed(texts: pa.Array) -> pa.Array:
        return pa.array([assess(t or "", model) for t in texts.to_pylist()], _RESULT)

    return assessed(text)


def learn_toxicity(
    documents: DataFrame, labels: DataFrame, max_documents: int = 6000, max_length: int = 20_000
) -> ToxicityModel:
    """Learn from ``labels.toxic`` on a bounded sample of the labelled documents."""
    return fit_toxicity(training_sample(documents, labels, "toxic", max_documents, max_length))
