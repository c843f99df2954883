"""The queries as wholes, each compared with a plain Python version."""

import os
import random
import re
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from test_text_search import _plain_search, _plain_spans
from tokenizers import Tokenizer

import corpus_pipeline
from mediahouse.llm import queries
from mediahouse.llm.simhash import fingerprint

SYLLABLES = ["ra", "lo", "mi", "tu", "ke", "so", "ven", "dur", "pal", "nik"]
PERSONAL = "Write to ann@example.org or call +49 30 1234567, card 4111 1111 1111 1111, host 10.0.0.1."
INSULTS = ["zounds", "fopdoodle", "gadzooks"]


def _prose(draw, size):
    words = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(size)]
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(words))


def _documents():
    """Invented texts: 0-299 are plain, and every kind of trouble follows."""
    draw = random.Random(11)
    item = _prose(draw, 14)
    texts = {i: _prose(draw, draw.randint(40, 90)) for i in range(300)}
    rows = {
        "plain": texts,
        "toxic": {300 + i: _prose(draw, 30) + f" you {draw.choice(INSULTS)} {draw.choice(INSULTS)}. " + _prose(draw, 30) for i in range(120)},
        "copies": {420 + i: texts[i] for i in range(10)} | {430: texts[20] + " more"},
        "benchmark": {440 + i: _prose(draw, 20) + " " + item.upper() + " " + _prose(draw, 20) for i in range(3)},
        "personal": {450: PERSONAL + " " + _prose(draw, 40)},
        "empty": {460: None, 461: "", 462: " \n"},
        "long": {470: " ".join(_prose(draw, 80) for _ in range(60))},
    }
    return rows, item


ROWS, ITEM = _documents()
ALL = [(i, text) for part in ROWS.values() for i, text in part.items()]
# Repeated rows, an id with two texts, and rows without an id.
ODD = [ALL[5], (7, "Another text under the same number."), (None, "A text without a number."), (None, None)]
URLS = [
    "http://a.com/x", "https://EXAMPLE.com/en/1", "http://www.example.com/en/", "http://x.net/es/?q", "http://x.net/fr", "ftp://other.org", None, "none", "http://b.com?x/en/",
]


def _write(spark, folder, documents):
    labels = [(i, int(i not in ROWS["long"]), int(i in ROWS["toxic"])) for i, _ in documents if i is not None and i % 7]
    vectors = np.random.default_rng(0).normal(size=(250, 4)).tolist()
    tables = {
        "documents": ([(i, t, "ab"[len(t or "") % 2], f"s{len(t or '') % 3}", len(t or "")) for i, t in documents], "doc_id bigint, text string, lang string, source string, n_chars bigint"),
        "labels": (labels if documents else [], "doc_id bigint, quality int, toxic int"),
        "benchmark": ([("i1", ITEM), ("i2", "short item"), ("i3", None)] if documents else [], "item_id string, text string"),
        "pages": (list(enumerate(URLS)) if documents else [], "page_id bigint, url string"),
        "embeddings": ([(i, v) for i, v in enumerate(vectors)] + [(300, None), (400, [0.0] * 4)] if documents else [], "vec_id bigint, embedding array<float>"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return _write(spark, tmp_path_factory.mktemp("documents"), ALL + ODD)


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    return _write(spark, tmp_path_factory.mktemp("nothing"), [])


def _by_id(rows):
    found = defaultdict(list)
    for row in rows:
        found[row.doc_id].append(row)
    return found


def _expected(plain):
    found = defaultdict(list)
    for i, text in ALL + ODD:
        found[i].append(plain(i, text))
    return found


def _same(rows, columns, plain):
    """The rows have these values, document by document, in any order."""
    got, want = _by_id(rows), _expected(plain)
    assert got.keys() == want.keys()
    for i in want:
        assert sorted(map(str, (tuple(r[c] for c in columns) for r in got[i]))) == sorted(map(str, want[i])), i


def _checksum(value, folds, fold):
    return value is not None and zlib.crc32(str(value).encode()) % folds == fold


def test_personal_data(spark, folder):
    def plain(_, text):
        spans = _plain_spans(text or "")
        counts = [sum(s[0] == kind for s in spans) for kind in ("email", "ip", "card", "phone")]
        return (*counts, sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest())

    _same(queries.document_personal_data(spark, folder).collect(), ("n_email", "n_ip", "n_card", "n_phone", "base_sha256"), plain)


def test_benchmark_passages(spark, folder):
    items = [("i1", ITEM), ("i2", "short item"), ("i3", None)]

    def plain(_, text):
        words, hits, found = _plain_search(text, items)
        return words, hits, len(found), sha256(",".join(found).encode()).hexdigest(), hits > 0

    rows = queries.contaminated_documents(spark, folder).collect()
    _same(rows, ("n_words", "n_hit", "n_items", "items_sha256", "contaminated"), plain)
    assert {r.doc_id for r in rows if r.contaminated} == set(ROWS["benchmark"])


def test_near_duplicates(spark, folder):
    prints = [(i, fingerprint((t or "").encode(), 3)) for i, t in ALL + ODD]
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for a in range(len(prints)):
            for b in range(len(prints)):
                if (prints[a][1] ^ prints[b][1]).bit_count() <= 2 and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    groups = defaultdict(list)
    for (i, _), r in zip(prints, root):
        groups[r] += [i] * (i is not None)
    want = sorted((str(i), f"{code:016x}", str(min(groups[r], default=None))) for (i, code), r in zip(prints, root))
    rows = queries.near_duplicate_documents(spark, folder).collect()
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in rows) == want


def test_packed_sequences(spark, folder):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = queries.packed_sequences(spark, folder).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        places[r.sequence_id].append((r.offset, r.length))
    want = defaultdict(list)
    for i, text in ALL + ODD:
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        edges = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        want[i] += [(n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(edges, edges[1:]))]
    assert {k: sorted(v) for k, v in pieces.items()} == {k: sorted(v) for k, v in want.items()}
    for spans in places.values():
        spans.sort()
        assert [a for a, _ in spans] == [sum(n for _, n in spans[:k]) for k in range(len(spans))] and sum(n for _, n in spans) <= 1024
    assert len(places) <= -(-sum(r.length for r in rows) // 1024) + 1


def test_shards(spark, folder):
    rows = queries.sharded_documents(spark, folder).collect()
    _same(rows, ("size", "text_crc32", "law", "grown_shard"), lambda _, t: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode()), "rows", None))
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(24)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())


def test_nearest_vectors(spark, folder):
    vectors = {r.vec_id: np.array(r.embedding, float) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.vec_id < 250}
    apart = lambda q, i: float(np.linalg.norm(vectors[i] - vectors[q]))
    want = {(q, i) for q in (0, 100, 200) for i in sorted(vectors.keys() - {q}, key=lambda i: (apart(q, i), i))[:10]}
    rows = sorted(queries.nearest_embeddings(spark, folder).collect())
    assert len({(r.query_id, r.vec_id) for r in rows} & want) >= 0.9 * len(want)
    assert [(r.query_id, r["rank"]) for r in rows] == [(q, n) for q in (0, 100, 200) for n in range(1, 11)]
    assert all(abs(r.score - apart(r.query_id, r.vec_id)) < 1e-12 for r in rows)
    assert all(a.score <= b.score for a, b in zip(rows, rows[1:]) if a.query_id == b.query_id)


def test_judged_pages(spark, folder):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]
    for r in queries.judged_pages(spark, folder).collect():
        host, path = re.match(r"([^/?#]*)([^?#]*)", URLS[r.page_id].split("://", 1)[1]).groups() if "://" in (URLS[r.page_id] or "") else ("", "")
        fits = [(len(h) + len(p), h + p, v) for h, p, v in rules if f".{host.lower()}".endswith(f".{h}") and path.startswith(p)]
        assert (r.host, r.path, r.rule) == (host.lower(), path, max(fits)[1] if fits else None)
        assert r.verdict == max(fits)[2] if fits else r.verdict in ("allow", "block")


def test_repeated_passages(spark, folder):
    windows = lambda t: [" ".join(w) for words in [(t or "").lower().split()] for w in zip(*(words[k:] for k in range(50)))]
    rows = queries.documents_without_repeats(spark, folder).collect()
    assert len(rows) == len(ALL + ODD)
    seen = set()
    for r in {(r.doc_id, r.text): r for r in rows}.values():  # repeated rows stay alike
        own = set(windows(r.text))
        assert not own & seen
        seen |= own
    kept = _by_id(rows)
    assert all(kept[i][0].text == t and not kept[i][0].removed for i, t in ROWS["plain"].items() if i not in (5, 7))
    assert not any((kept[420 + i][0].text or "").strip() for i in range(10))


@pytest.mark.parametrize("name, folds, fold", [("document_quality", 3, 1), ("document_toxicity", 5, 0)])
def test_classifiers(spark, folder, name, folds, fold):
    frame = getattr(queries, name)(spark, folder)
    assert [f.dataType.simpleString() for f in frame.schema][:4] == ["bigint", "boolean", "double", "int"]
    rows = frame.collect()
    _same(rows, ("held_out",), lambda i, _: (_checksum(i, folds, fold),))
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    if name == "document_toxicity":
        right = [r.predicted == (r.doc_id in ROWS["toxic"]) for r in rows if r.held_out]
        assert sum(right) / len(right) > 0.97


def test_languages(spark, folder):
    rows = queries.document_languages(spark, folder).collect()
    _same(rows, ("held_out",), lambda i, _: (_checksum(i, 4, 2),))
    texts = dict(ALL)
    assert all((r.lang_pred == "und") == (not (texts[r.doc_id] or "").strip()) for r in rows if r.doc_id not in (None, 7))


@pytest.mark.parametrize(
    "query",
    ["document_quality", "document_toxicity", "document_languages", "document_personal_data", "packed_sequences", "near_duplicate_documents",
     "nearest_embeddings", "judged_pages", "sharded_documents", "documents_without_repeats", "contaminated_documents"],
)
def test_empty_tables(spark, nothing, query):
    assert getattr(queries, query)(spark, nothing).count() == 0


def test_pipeline_keeps_the_right_documents(spark, folder, nothing):
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert not kept & (set(ROWS["toxic"]) | set(ROWS["benchmark"]) | set(range(420, 430)))
    assert set(ROWS["plain"]) | set(ROWS["personal"]) | set(ROWS["long"]) <= kept
    # Texts without words are alike, and the one without an id comes first.
    assert None in kept and not kept & set(ROWS["empty"])
    assert corpus_pipeline.run(spark, nothing).count() == 0


def test_pipeline_stages_return_documents(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, folder).dtypes == documents.dtypes
    redacted = {r.doc_id: r.text for r in corpus_pipeline.redact_personal_data(spark, documents, folder).collect()}
    assert redacted[450].startswith("Write to [EMAIL] or call [PHONE], card [CARD], host [IP].")
    assert redacted[460] is None and redacted[1] == dict(ALL)[1]
