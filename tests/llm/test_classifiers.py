import random

import numpy as np
from llm_rows import no_documents, odd_documents

from mediahouse.llm.quality import QualityModel, encode, fit_quality, learn_quality, quality
from mediahouse.llm.toxicity import ToxicityModel, assess, fit_toxicity, learn_toxicity, toxicity

WORDS = [a + b for a in ("ra", "lo", "mi", "tu", "ke", "so") for b in ("n", "rt", "st", "lm", "v", "d", "p")]


def _text(draw, insult=None):
    lines = [" ".join(draw.choices(WORDS, k=8)) for _ in range(draw.randint(2, 12))]
    if insult:
        place = draw.randrange(len(lines))
        lines[place] += f" {insult} " + draw.choice(WORDS)
    return ". ".join(lines) + "."


def _toxic_sample(seed, size=1200):
    draw = random.Random(seed)
    made = []
    for _ in range(size):
        y = int(draw.random() < 0.2)
        made.append((_text(draw, draw.choice(["zounds", "fopdoodle", "gadzooks"]) if y else None), y))
    return made


def test_toxicity_learns_sentences_from_document_labels():
    model = fit_toxicity(_toxic_sample(1))
    held_out = _toxic_sample(2)
    right = sum((assess(t, model)["score"] >= 0.5) == y for t, y in held_out)
    assert right / len(held_out) > 0.98
    text = "Ran lort mist. You fopdoodle tust! Kev sod."
    found = assess(text, model)["sentences"]
    assert [text[s["start"] : s["end"]] for s in found] == [" You fopdoodle tust!"]


def test_length_alone_is_not_toxic():
    model = fit_toxicity(_toxic_sample(1))
    draw = random.Random(4)
    # One word that hardly leans to toxic texts is in every tenth sentence.
    hint = ToxicityModel(model.bias, model.weights | {"perhaps": 0.5})
    for size in (1_000, 10_000, 100_000):
        lines = [" ".join(draw.choices(WORDS, k=8)) + " perhaps" * (i % 10 == 0) for i in range(size)]
        assert assess(". ".join(lines), model)["score"] < 0.5
        assert assess(". ".join(lines), hint)["score"] < 0.5
        assert assess(". ".join([*lines, "You fopdoodle"]), hint)["score"] > 0.5


def _doubtful_sample(seed, size=3000):
    """Texts with words that are much more frequent in toxic ones, but occur in clean ones too."""
    draw = random.Random(seed)
    hints = [f"hint{i}" for i in range(40)]
    made = []
    for _ in range(size):
        y = int(draw.random() < 0.2)
        lines = _text(draw, "fopdoodle" if y and draw.random() < 0.5 else None).split(". ")
        lines = [f"{line} {draw.choice(hints)}" if draw.random() < (0.4 if y else 0.004) else line for line in lines]
        made.append((". ".join(lines), y))
    return made


def test_doubtful_sentences_do_not_add_up():
    model = fit_toxicity(_doubtful_sample(1))
    held_out = _doubtful_sample(2)
    assert np.mean([(assess(t, model)["score"] >= 0.5) == y for t, y in held_out]) > 0.94
    clean = [t for t, y in held_out if not y]
    single = [w for w in model.weights if 0.5 < assess(f"Ran {w} mist", model)["score"]]
    assert len(single) > 20  # in a short text, one of these words is enough
    for seed in range(5):
        random.Random(seed).shuffle(clean)
        for size in (30, 300, len(clean)):
            assert assess(" ".join(clean[:size]), model)["score"] < 0.5
    assert assess(" ".join([*clean, *(t for t, y in held_out if y)]), model)["score"] > 0.5


def test_toxicity_of_one_label_or_none():
    assert assess("any", fit_toxicity([]))["score"] < 0.5
    assert assess("any", fit_toxicity([("a", 1), ("b", 1)]))["score"] > 0.5


def test_quality_finds_the_bad_passage():
    draw = random.Random(5)

    def sample(size):
        made = []
        for _ in range(size):
            y = int(draw.random() < 0.6)
            parts = [_text(draw) * 4 for _ in range(5)]
            if not y:
                parts[draw.randrange(5)] = " | ".join(draw.choices(WORDS, k=400))
            made.append((" ".join(parts), y))
        return made

    model = fit_quality(sample(400))
    held_out = sample(300)
    assert np.mean([(model.score(t)[0] >= 0.5) == y for t, y in held_out]) > 0.95


def test_quality_gradient_matches_differences():
    draw = np.random.default_rng(0)
    model = QualityModel(np.zeros(5), np.ones(5), hidden=4, gate=3)
    passages, bag, starts = draw.normal(size=(7, 5)), np.array([0, 0, 0, 1, 2, 2, 2]), np.array([0, 3, 4])
    labels = np.array([1.0, 0.0, 1.0])

    def loss():
        p = model.forward(passages, starts, bag)["p"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    slopes = model.gradient(model.forward(passages, starts, bag), bag, labels)
    for name, values in model.parameters.items():
        at = (0,) * values.ndim
        values[at] += 1e-6
        high = loss()
        values[at] -= 2e-6
        low = loss()
        values[at] += 1e-6
        assert abs((high - low) / 2e-6 - slopes[name][at]) < 1e-6


def test_passages_of_long_and_empty_texts():
    assert encode("").shape[0] == 1 and not encode("").any()
    assert encode("é" * 1_000_000).shape[0] == -(-2_000_000 // 1024)


def test_odd_rows_get_scores(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(1, 1, 0), (4, 0, 1), (7, None, None), (9, 0, 0)], "doc_id bigint, quality int, toxic int")
    for column in (quality("text", learn_quality(docs, labels)), toxicity("text", learn_toxicity(docs, labels))):
        scores = [r.score for r in docs.select(column.alias("f")).select("f.score").collect()]
        assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
        assert no_documents(spark).select(column).count() == 0
    assert learn_toxicity(no_documents(spark), labels).weights == {}
