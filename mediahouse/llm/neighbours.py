"""Nearest neighbours through a hierarchical k-means tree.

The tree is fitted on a bounded sample and splits the vectors into leaves.  Leaves that
turn out large are split further, each by a sample of its own, so the tree grows with the
table and a search doesn't have to compare more vectors in a larger one.  A search
visits leaves best-bin-first: a priority queue always opens the branch whose centre
is nearest to the query.  How many leaves a search must open is measured, not
guessed: for sample queries the true neighbours are found by brute force, and visits
are widened until the wanted share of them is reached.

Every vector is indexed.  Leaves of many copies of one vector can't be split; they are dealt
over several tasks, and queries are streamed past them.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_FOUND = "query_id bigint, vec_id bigint, score double"


def matrix(vectors: pa.Array, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the usable vectors and their values.  A vector is usable if it has
    ``dimension`` finite components, not all zero."""
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(vectors), dimension), False).to_numpy(zero_copy_only=False))
    values = vectors.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dimension)
    good = np.isfinite(values).all(1) & values.any(1)
    return rows[good], values[good]


def _split(points: np.ndarray, fan: int, draw: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Centres of up to ``fan`` clusters by k-means."""
    centers = points[draw.choice(len(points), fan, replace=False)]
    for _ in range(rounds):
        nearest = _nearest(points, centers)
        used = np.unique(nearest)
        centers = np.stack([points[nearest == i].mean(0) for i in used])
    return np.unique(centers, axis=0)


def _spread(ids: np.ndarray) -> np.ndarray:
    """A hash of 31 bits for each id."""
    return (ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)


def _nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((centers**2).sum(1) - 2 * points @ centers.T).argmin(1)


class KMeansTree:
    """Inner nodes hold the centres of their branches; leaves are numbered from 0."""

    def __init__(self, sample: np.ndarray, leaf_size: int, fan: int = 8, seed: int = 3):
        self.nodes: list[tuple[np.ndarray, list[int]] | int] = []
        self.leaves = 0
        self._grow(sample, leaf_size, fan, np.random.default_rng(seed))

    def _grow(self, points, leaf_size, fan, draw) -> int:
        number = len(self.nodes)
        self.nodes.append(self.leaves)
        centers = _split(points, min(fan, len(points)), draw) if len(points) > leaf_size else points[:0]
        if len(centers) < 2:  # small enough, or copies of one vector
            self.leaves += 1
            return number
        nearest = _nearest(points, centers)
        self.nodes[number] = centers, [self._grow(points[nearest == i], leaf_size, fan, draw) for i in range(len(centers))]
        return number

    def graft(self, branches: dict[int, list]) -> None:
        """Put the nodes of other trees in the places of leaves.  A leaf's number goes on as
        that of the first leaf of its tree."""
        places = {node: place for place, node in enumerate(self.nodes) if isinstance(node, int)}
        for leaf, nodes in branches.items():
            before, moved, added = len(self.nodes) - 1, [], 0
            for node in nodes:
                if isinstance(node, int):
                    moved.append(self.leaves + node - 1 if node else leaf)
                    added += node > 0
                else:
                    moved.append((node[0], [before + branch for branch in node[1]]))
            self.nodes[places[leaf]] = moved[0]
            self.nodes += moved[1:]
            self.leaves += added

    def assign(self, points: np.ndarray) -> np.ndarray:
        """Leaf of each point: the nearest branch at every node."""
        leaf = np.empty(len(points), dtype=np.int64)
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            node, rows = waiting.pop()
            if isinstance(self.nodes[node], int):
                leaf[rows] = self.nodes[node]
                continue
            centers, branches = self.nodes[node]
            nearest = _nearest(points[rows], centers)
            waiting += [(b, rows[nearest == i]) for i, b in enumerate(branches) if (nearest == i).any()]
        return leaf

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which a best-bin-first search opens them."""
        queue = [(0.0, 0)]
        while queue:
            node = self.nodes[heapq.heappop(queue)[1]]
            if isinstance(node, int):
                yield node
                continue
            for distance, branch in zip(((node[0] - query) ** 2).sum(1).tolist(), node[1]):
                heapq.heappush(queue, (distance, branch))


def nearest_rows(queries, query_ids, points, ids, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The ``k`` nearest points of each query by exact distance, ties to smaller ids.
    Points with the query's own id do not count."""
    norms = (points**2).sum(1)
    for start in range(0, len(queries), 64):
        block = queries[start : start + 64]
        rough = norms[:, None] - 2 * points @ block.T + (block**2).sum(1)
        for column, (query, own) in enumerate(zip(block, query_ids[start : start + 64].tolist())):
            distance = np.where(ids == own, np.inf, rough[:, column])
            # The quick form picks candidates, with a margin for its rounding.
            edge = np.partition(distance, k - 1)[k - 1] if len(distance) > k else np.inf
            margin = 1e-9 * (1 + norms.max() + (query**2).sum())
            near = np.flatnonzero((distance <= edge + margin) & (ids != own))
            exact = np.sqrt(((points[near] - query) ** 2).sum(1))
            order = np.lexsort((ids[near], exact))[:k]
            yield own, ids[near][order], exact[order]


def _rows(found: Iterator[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    found = list(found)
    columns = [
        np.repeat([own for own, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64),
        np.concatenate([np.empty(0, np.int64), *(i for _, i, _ in found)]),
        np.concatenate([np.empty(0), *(d for _, _, d in found)]),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def _top(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _brute_force(vectors: DataFrame, queries: np.ndarray, query_ids: np.ndarray, k: int) -> DataFrame:
    dimension = queries.shape[1]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, points = matrix(batch.column(1), dimension)
            if len(rows):
                yield _rows(nearest_rows(queries, query_ids, points, batch.column(0).to_numpy()[rows], k))

    return _top(vectors.mapInArrow(compare, _FOUND), k)


class NeighbourIndex:
    """A fitted tree with the number of leaves that a search must open."""

    def __init__(
        self,
        vectors: DataFrame,
        k: int = 10,
        recall: float = 0.97,
        sample_size: int = 20_000,
        leaf_size: int = 100,
        sample_queries: int = 200,
        part_size: int = 50_000,
        split_size: int = 10_000,
    ):
        """``vectors`` has ``vec_id`` and ``embedding``.  The tree is fitted on about
        ``sample_size`` vectors with ``leaf_size`` of them to a leaf, and calibrated with
        ``sample_queries`` vectors.  Leaves of over ``split_size`` vectors are split further,
        so the driver and every task hold about one centre for so many vectors.
        ``part_size`` bounds the vectors that a task compares at once."""
        self.k = k
        self.vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
            "vec_id is not null and embedding is not null"
        )
        sizes = self.vectors.groupBy(F.size("embedding").alias("n")).count().where("n > 0")
        common = sizes.orderBy(F.desc("count"), "n").first()
        self.dimension = common.n if common else 0
        if not common:
            return
        draw = self.vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size).toArrow()
        rows, sample = matrix(draw["embedding"].combine_chunks(), self.dimension)
        ids = draw["vec_id"].to_numpy()[rows]
        self.tree = KMeansTree(sample, leaf_size) if len(sample) else None
        if not self.tree:
            self.dimension = 0
            return
        self.counts = self._split_leaves(split_size)
        self.parts = np.maximum(1, -(-self.counts // part_size))
        self.opened = self._calibrate(sample[:sample_queries], ids[:sample_queries], recall)

    def _with_leaf(self) -> DataFrame:
        tree, dimension = self.tree, self.dimension

        def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, points = matrix(batch.column(1), dimension)
                columns = [pa.array(tree.assign(points)), *(c.take(pa.array(rows)) for c in batch.columns)]
                yield pa.RecordBatch.from_arrays(columns, ["leaf", "vec_id", "embedding"])

        return self.vectors.mapInArrow(assigned, "leaf bigint, vec_id bigint, embedding array<double>")

    def _split_leaves(self, most: int, own_sample: int = 2_000) -> np.ndarray:
        """Split leaves until none holds more than ``most`` vectors, but for copies of one
        vector.  Returns the number of vectors in each leaf."""
        whole = set()
        while True:
            counts = np.zeros(self.tree.leaves, dtype=np.int64)
            for row in self._with_leaf().groupBy("leaf").count().collect():  # one row per leaf
                counts[row["leaf"]] = row["count"]
            large = [leaf for leaf in np.flatnonzero(counts > most).tolist() if leaf not in whole]
            if not large:
                return counts
            share = np.zeros(len(counts))
            share[large] = own_sample / counts[large]

            def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    leaf, ids = (batch.column(i).to_numpy() for i in (0, 1))
                    yield batch.filter(pa.array(_spread(ids) < share[leaf] * 2**31))

            def fitted(sample: pd.DataFrame) -> pd.DataFrame:
                leaf = int(sample["leaf"].iloc[0])
                points = np.stack(sample["embedding"])
                # Half of what is allowed, since clusters differ in size.
                tree = KMeansTree(points, max(20, len(points) * most // (2 * int(counts[leaf]))))
                return pd.DataFrame({"leaf": [leaf], "nodes": [pickle.dumps(tree.nodes)]})

            samples = self._with_leaf().mapInArrow(drawn, "leaf bigint, vec_id bigint, embedding array<double>")
            trees = samples.groupBy("leaf").applyInPandas(fitted, "leaf bigint, nodes binary").collect()
            branches = {row["leaf"]: pickle.loads(row["nodes"]) for row in sorted(trees)}
            branches = {leaf: nodes for leaf, nodes in branches.items() if len(nodes) > 1}
            whole.update(leaf for leaf in large if leaf not in branches)
            self.tree.graft(branches)

    def _calibrate(self, queries: np.ndarray, ids: np.ndarray, recall: float) -> int:
        """Leaves to open so that ``recall`` of the true neighbours of ``queries`` are in them."""
        truth = _brute_force(self.vectors, queries, ids, self.k).select("query_id", "vec_id")
        places = self._with_leaf().join(F.broadcast(truth.distinct()), "vec_id").select("query_id", "leaf").collect()
        order = {i: {leaf: n for n, leaf in enumerate(self.tree.visits(q), 1)} for i, q in zip(ids.tolist(), queries)}
        needed = np.sort([order[p.query_id][p.leaf] for p in places])
        return int(needed[int(np.ceil(recall * len(needed))) - 1]) if len(needed) else 1

    def search(self, queries: DataFrame) -> DataFrame:
        """``query_id, rank, vec_id, score`` for the rows of ``queries`` (``vec_id``,
        ``embedding``): the nearest indexed vectors by Euclidean distance, nearest first,
        ties to the smaller ``vec_id``.  The row with the query's own id does not count.

        Vectors that are null, zero, not finite or of another dimension take no part.
        """
        empty = "query_id long, rank int, vec_id long, score double"
        if not self.dimension:
            return queries.sparkSession.createDataFrame([], empty)
        tree, dimension, k, counts, parts, opened = (
            self.tree, self.dimension, self.k, self.counts, self.parts, self.opened
        )
        first = np.cumsum(parts) - parts

        def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Each vector to one part of its leaf, dealt by a hash of its id."""
            for batch in batches:
                leaf, ids = (batch.column(i).to_numpy() for i in (0, 1))
                part = first[leaf] + (_spread(ids) % parts[leaf].astype(np.uint64)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(part), *batch.columns[1:]], ["part", "vec_id", "embedding"])

        def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Each query to all parts of the leaves it opens."""
            for batch in batches:
                rows, points = matrix(batch.column(1), dimension)
                to, of = [], []
                for row, point in zip(rows.tolist(), points):
                    seen = 0
                    for number, leaf in enumerate(tree.visits(point)):
                        if number >= opened and seen > k:
                            break
                        seen += counts[leaf]
                        to += range(first[leaf], first[leaf] + parts[leaf])
                        of += [row] * int(parts[leaf])
                taken = pa.array(of, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(to, pa.int64()), *(c.take(taken) for c in batch.columns)], ["part", "vec_id", "embedding"]
                )

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Rows come sorted by part, its vectors before the queries sent to it."""
            current, points, ids = None, [], []
            for batch in batches:
                part, query = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                edges = np.flatnonzero((np.diff(part) != 0) | (np.diff(query) != 0)) + 1
                for start, end in zip([0, *edges], [*edges, len(part)]):
                    if start == end:
                        continue
                    piece = batch.slice(start, end - start)
                    _, values = matrix(piece.column(3), dimension)
                    if part[start] != current:
                        current, points, ids = part[start], [], []
                    if not query[start]:
                        points.append(values)
                        ids.append(piece.column(2).to_numpy())
                    elif points:
                        if len(points) > 1:
                            points, ids = [np.concatenate(points)], [np.concatenate(ids)]
                        yield _rows(nearest_rows(values, piece.column(2).to_numpy(), points[0], ids[0], k))

        schema = "part bigint, vec_id bigint, embedding array<double>"
        asked = queries.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
        asked = asked.where("vec_id is not null and embedding is not null").dropDuplicates(["vec_id"])
        rows = (
            self._with_leaf().mapInArrow(placed, schema).withColumn("query", F.lit(0))
            .unionByName(asked.mapInArrow(sent, schema).withColumn("query", F.lit(1)))
        )
        found = (
            rows.repartition("part")
            .sortWithinPartitions("part", "query")
            .select("part", "query", "vec_id", "embedding")
            .mapInArrow(compare, _FOUND)
        )
        return _top(found, k).select("query_id", "rank", "vec_id", "score")
