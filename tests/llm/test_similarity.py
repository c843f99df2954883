import random
from itertools import islice

import numpy as np
import xxhash
from llm_rows import no_documents, odd_documents
from pyspark.sql import functions as F

from mediahouse.llm.components import connected_components
from mediahouse.llm.neighbours import NeighbourIndex
from mediahouse.llm.simhash import GrayIndex, fingerprint, gray_rank, near_duplicates, near_links, one_of_each_group


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One two\tTHREE four  five É"
    words = ["one", "two", "three", "four", "five", "É"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(4)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert fingerprint(text.encode(), 3) == want
    assert fingerprint(b"One", 3) == xxhash.xxh64_intdigest("one", 42) and fingerprint(b" \n", 3) == 0


def _clustered(seed):
    draw = np.random.default_rng(seed)
    heads = draw.integers(0, 2**63, 60, dtype=np.uint64)
    flips = [heads[:20] ^ (np.uint64(1) << draw.integers(0, 64, 20, dtype=np.uint64)) for _ in range(12)]
    return np.unique(np.concatenate([heads, *flips, np.array([0, 2**64 - 1], dtype=np.uint64)]))


def test_index_finds_all_near_pairs():
    codes = _clustered(1)
    codes = codes[np.argsort(gray_rank(codes))]
    got = [(q, n) for a, b in GrayIndex(codes).search(codes, 2, most=500) for q, n in zip(a.tolist(), b.tolist())]
    want = {(i, int(j)) for i in range(len(codes)) for j in np.flatnonzero(np.bitwise_count(codes ^ codes[i]) <= 2)}
    assert len(got) == len(set(got)) and set(got) == want


def _groups(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_links_connect_what_brute_force_connects(spark):
    codes = _clustered(2)
    signed = codes.view(np.int64).tolist()
    frame = spark.createDataFrame([(c,) for c in signed], "fingerprint bigint")
    links = [(r.a, r.b) for r in near_links(frame, 2, range_size=40).collect()]
    apart = np.bitwise_count(codes[:, None] ^ codes[None, :])
    want = [(signed[i], signed[j]) for i, j in zip(*np.nonzero(apart <= 2))]
    assert _groups(links, signed) == _groups(want, signed)


def test_components_of_chains_and_stars(spark):
    draw = random.Random(4)
    pairs = [(i, i + 1) for i in range(60)] + [(200, i) for i in range(201, 240)] + [(5, 5)]
    pairs += [(draw.randrange(300, 400), draw.randrange(300, 400)) for _ in range(60)]
    draw.shuffle(pairs)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    want = _groups(pairs, {n for p in pairs for n in p})
    assert got == {n: r for n, r in want.items() if n != r}


def test_links_with_a_single_core(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    codes = [5, 7, 15, 1 << 40]
    links = near_links(spark.createDataFrame([(c,) for c in codes], "fingerprint bigint"), 2).collect()
    assert _groups([(r.a, r.b) for r in links], codes) == {5: 5, 7: 5, 15: 5, 1 << 40: 1 << 40}


def test_near_duplicates_of_odd_rows(spark):
    docs = odd_documents(spark)
    found = near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {r.component_id for r in found if r.fingerprint == 0} == {3}
    assert near_duplicates(no_documents(spark)).count() == 0
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, len(r.text or "")) for r in kept.collect()) == [(0, 0), (0, 24), (1, 70), (6, 116000), (7, 38), (7, 63)]


def test_neighbours_reach_recall_and_order(spark):
    draw = np.random.default_rng(6)
    centers = draw.normal(size=(12, 16))
    values = (centers[draw.integers(0, 12, 3000)] + 0.4 * draw.normal(size=(3000, 16))).astype(np.float32)
    values[2000:2900] = values[5]  # one vector makes up a large part
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [None] + [1.0] * 15), (5003, [float("nan")] * 16), (5004, [1.0]), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    index = NeighbourIndex(vectors, sample_size=1000, part_size=300)
    found = index.search(vectors.where("vec_id % 100 = 0")).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact, right = values.astype(float), 0
    assert set(got) == set(range(0, 3000, 100))
    for query, answers in got.items():
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        distance[query] = np.inf
        want = np.lexsort((np.arange(3000), distance))[:10]
        assert len(answers) == 10 and answers == sorted(answers, key=lambda a: (a[1], a[0]))
        assert all(abs(distance[i] - s) < 1e-12 for i, s in answers)
        right += len(set(want.tolist()) & {i for i, _ in answers})
    assert right / (10 * len(got)) >= 0.9


def test_a_larger_table_gets_a_larger_tree(spark):
    draw, compared = np.random.default_rng(8), []
    for number in (2_000, 20_000):
        centers = 4 * draw.normal(size=(number // 40, 8))
        values = np.repeat(centers, 40, axis=0) + 0.2 * draw.normal(size=(number, 8))
        values[: number // 10] = values[-1]  # copies can't be told apart by any tree
        rows = spark.createDataFrame(list(enumerate(values.tolist())), "vec_id bigint, embedding array<double>")
        index = NeighbourIndex(rows, sample_size=500, split_size=200)
        assert index.counts.sum() == number and len(index.counts) == index.tree.leaves
        assert np.sort(index.counts)[-2] <= 200 <= number // 10 <= index.counts.max()
        asked = range(number // 10 + 5, number, number // 50)
        found = index.search(rows.where(F.col("vec_id").isin(*asked))).collect()
        right = visited = 0
        for query in asked:
            distance = ((values - values[query]) ** 2).sum(1)
            distance[query] = np.inf
            right += len(set(np.argsort(distance)[:10].tolist()) & {r.vec_id for r in found if r.query_id == query})
            visited += index.counts[list(islice(index.tree.visits(values[query]), index.opened))].sum()
        assert right / (10 * len(asked)) >= 0.9
        compared.append(visited / len(asked))
    assert compared[1] < 3 * compared[0]


def test_neighbours_of_few_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 2.0])], "vec_id bigint, embedding array<float>")
    rows = [(r.query_id, r["rank"], r.vec_id) for r in NeighbourIndex(few).search(few.where("vec_id = 0")).collect()]
    assert sorted(rows) == [(0, 1, 1), (0, 2, 2)]
    assert NeighbourIndex(few.limit(0)).search(few).count() == 0
