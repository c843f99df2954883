import hashlib
import random

from llm_rows import no_documents, odd_documents
from pyspark.sql import functions as F

from mediahouse.llm.manifest import fold, leaf_hash, merkle_manifest


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _tree(nodes):
    """The top of a tree, and the digests beside each node's way up."""
    below, beside = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    beside[leaf].append(("".join(nodes[run.start : i]), "".join(nodes[i + 1 : run.stop])))
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [_digest("".join(nodes[run.start : run.stop])) for run in runs]
    return nodes[0], beside


def _expected(rows):
    """``(source, id, text) -> (proof, subroot, root)`` for every row, in plain Python."""
    by = {}
    for source, number, text in rows:
        by.setdefault(source, []).append((number, _digest(_written(number) + _written(text)), text))
    order = sorted(by, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in order:
        by[source].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        trees[source] = _tree([leaf for _, leaf, _ in by[source]])
    root, above = _tree([trees[s][0] for s in order])
    return {
        (source, number, text): (below + above[place], trees[source][0], root)
        for place, source in enumerate(order)
        for (number, _, text), below in zip(by[source], trees[source][1])
    }


def _manifest(spark, rows):
    made = spark.createDataFrame(rows, "source string, doc_id bigint, text string")
    return merkle_manifest(made.withColumn("leaf", leaf_hash("doc_id", "text")), "source", "doc_id")


def test_manifest_equals_a_plain_tree(spark):
    # Source sizes around the places where a tree gets another level or block.
    sizes = {None: 1, "é": 2, "b": 16, "B": 17, "c": 256, "d": 257, "a": 4400}
    rows = [(s, i * 3, f"{s} {i}") for s, n in sizes.items() for i in range(n)] + [("é", None, None)]
    random.Random(2).shuffle(rows)
    expected = _expected(rows)
    found = _manifest(spark, rows).withColumn("folded", fold("row.leaf", "proof")).collect()
    assert len(found) == len(rows)
    for r in found:
        proof, subroot, root = expected[r.row.source, r.row.doc_id, r.row.text]
        assert [tuple(p) for p in r.proof] == proof
        assert (r.subroot, r.root, r.folded) == (subroot, root, root)


def test_many_sources(spark):
    rows = [(f"source {i % 300}", i, "x") for i in range(700)]
    expected = _expected(rows)
    for r in _manifest(spark, rows).collect():
        assert ([tuple(p) for p in r.proof], r.subroot, r.root) == expected[r.row.source, r.row.doc_id, "x"]


def test_a_changed_row_does_not_fold_to_the_root(spark):
    found = _manifest(spark, [("a", i, f"text {i}") for i in range(40)])
    wrong = found.withColumn("other", leaf_hash("row.doc_id", F.concat("row.text", F.lit("!"))))
    assert wrong.where(fold("other", "proof") == F.col("root")).count() == 0


def test_odd_rows(spark):
    docs = odd_documents(spark).withColumns({c: F.lit(1) for c in ("tree", "place", "hash", "proof", "key")})
    found = merkle_manifest(docs.withColumn("leaf", leaf_hash("doc_id", "text")), "source", "doc_id")
    assert found.where(fold("row.leaf", "proof") == F.col("root")).count() == docs.count()
    assert merkle_manifest(no_documents(spark).withColumn("leaf", F.lit("")), "source", "doc_id").count() == 0
