import random

import numpy as np
from llm_rows import no_documents, odd_documents
from pyspark.sql import functions as F

from mediahouse.llm import language as lang
from mediahouse.llm.language import fit_languages, language, learn_languages, ngram_counts

# Invented languages, each written in two ways.
SYLLABLES = {
    "north": ["sk", "jor", "vik", "und", "hav", "øy"],
    "south": ["la", "mo", "rina", "to", "che", "zzi"],
    "east": ["да", "нов", "ский", "ич", "мо", "ра"],
}


def _text(draw, name, capitals):
    words = ["".join(draw.choices(SYLLABLES[name], k=draw.randint(1, 3))) for _ in range(draw.randint(5, 60))]
    return " ".join(w.replace("o", "oe") if capitals else w for w in words)


def _sample(seed, size=300):
    draw = random.Random(seed)
    names = [draw.choice(list(SYLLABLES)) for _ in range(size)]
    return [(_text(draw, name, draw.random() < 0.3), name) for name in names]


def test_held_out_texts_are_recognised():
    model = fit_languages(_sample(1))
    held_out = [(model.identify(text), name) for text, name in _sample(2)]
    assert np.mean([found["language"] == name for found, name in held_out]) > 0.99
    assert np.mean([found["rejected"] for found, _ in held_out]) < 0.05
    assert len(model.languages) > len(SYLLABLES)  # several centroids for each
    assert model.identify("qqq xwx kkk ppp qxq")["rejected"]


def test_cosine_equals_a_dense_computation():
    model, text = fit_languages(_sample(1)), _sample(3)[0][0]
    counts = ngram_counts(text)
    dense = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * model.rarity
    likeness = dense @ model.centroids / np.linalg.norm(dense)
    assert abs(likeness.max() - model.identify(text)["score"]) < 1e-5
    assert model.languages[int(likeness.argmax())] == model.identify(text)["language"]


def test_long_texts_are_counted_whole(monkeypatch):
    text = _text(random.Random(4), "east", False) * 50
    whole = ngram_counts(text)
    for part in (3, 100, len(text)):
        monkeypatch.setattr(lang, "_PART", part)
        assert np.array_equal(ngram_counts(text), whole)


def test_texts_without_letters():
    model = fit_languages(_sample(1))
    for text in (None, "", " \n", "12 _ ½ ²", "!?"):
        assert model.identify(text) == {"language": "und", "score": 0.0, "rejected": True}
    assert fit_languages([]).identify("words")["language"] == "und"


def test_odd_rows(spark):
    docs = odd_documents(spark).withColumn("lang", F.when(F.col("doc_id") < 7, "en"))
    model = learn_languages(docs)
    found = docs.select("text", language("text", model).alias("found")).select("text", "found.*").collect()
    assert len(found) == docs.count()
    assert all((r.language == "und") == (not (r.text or "").strip()) and 0 <= r.score <= 1 for r in found)
    nothing = no_documents(spark).withColumn("lang", F.lit("en"))
    assert learn_languages(nothing).languages == []
    assert nothing.select(language("text", model)).count() == 0
