"""Near-duplicate documents by SimHash, linked through a Gray-order hierarchical index.

A fingerprint has 64 bits; each is the majority vote of the hashes of all word
shingles of the text.  Similar texts differ in few bits.  To find all fingerprints
within a few bits of each other without comparing all pairs, they are sorted by
Gray rank, in which neighbours share most of their bits.  Upper nodes of the index
hold the bits that all fingerprints below them share; a search adds up differences
on the way down and drops a whole group once they exceed the limit.

Spark deals the sorted fingerprints out in ranges.  The bits shared by each range
are the top of the index: they tell which ranges a fingerprint must be sent to.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediahouse.functions.checkpoints import checkpointed
from mediahouse.llm.components import connected_components

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_SIGN = np.uint64(1 << 63)
_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a UTF-8 text as an unsigned number; 0 for a text without words."""
    words = text.lower().split()  # both only touch ASCII
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(_hash, map(b" ".join, runs)), dtype=np.uint64)
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 14):
        part = hashes[start : start + (1 << 14)]
        votes += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def simhash(text: Column | str, shingle: int) -> Column:
    """Fingerprint as a signed 64-bit number; null and blank texts have 0."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t or b"", shingle) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    return fingerprints(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the Gray sequence, in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchy over bit patterns in Gray order.

    A pattern is a pair of ``bits`` and ``mask``: only bits in the mask count.
    Every upper node covers ``fan`` nodes and holds the bits that they share.
    """

    def __init__(self, bits: np.ndarray, mask: np.ndarray | None = None, fan: int = 8):
        mask = np.full(len(bits), _ALL) if mask is None else mask
        self.fan, self.levels = fan, []
        bits = bits & mask
        while True:
            starts = np.arange(0, len(bits), fan)
            ones = np.bitwise_and.reduceat(bits, starts)
            shared = ones | np.bitwise_and.reduceat(~bits & mask, starts)
            top = len(bits) <= fan
            above = np.zeros_like(mask) if top else np.repeat(shared, fan)[: len(mask)]
            self.levels.append((bits, mask & ~above))
            if top:
                break
            bits, mask = ones, shared

    def search(self, queries: np.ndarray, limit: int, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs (query, pattern) that differ in ``limit`` bits or fewer, as index
        arrays.  At most about ``most`` candidate pairs are held at a time."""
        top = len(self.levels[-1][0])
        for start in range(0, len(queries), most // top):
            which = np.arange(start, min(start + most // top, len(queries)))
            pairs = np.repeat(which, top), np.tile(np.arange(top), len(which)), np.zeros(len(which) * top, np.uint8)
            yield from self._descend(len(self.levels) - 1, queries, *pairs, limit, most)

    def _descend(self, level, queries, query, node, apart, limit, most):
        bits, mask = self.levels[level]
        apart = apart + np.bitwise_count((queries[query] ^ bits[node]) & mask[node])
        near = apart <= limit
        query, node, apart = query[near], node[near], apart[near]
        if level == 0:
            yield query, node
            return
        below = len(self.levels[level - 1][0])
        step = max(1, most // self.fan)
        for i in range(0, len(query), step):
            children = (node[i : i + step, None] * self.fan + np.arange(self.fan)).ravel()
            inside = children < below
            yield from self._descend(
                level - 1,
                queries,
                np.repeat(query[i : i + step], self.fan)[inside],
                children[inside],
                np.repeat(apart[i : i + step], self.fan)[inside],
                limit,
                most,
            )


class _Groups:
    """Groups of linked fingerprints of one range, by the index of their first member."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.root[a], self.root[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (self.root != (further := self.root[self.root])).any():
                self.root = further


def _range_links(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Links of each range.  Rows come sorted by range, its own fingerprints first,
    then those sent to it from lower ranges, which are streamed past its index.

    Links that only close a circle are left out, so each fingerprint gives at most
    one link per range however many neighbours it has."""
    current, own, index, groups = None, [], None, None

    def links(a, b):
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], ["a", "b"])

    def compare(queries, inside):
        for query, node in index.search(queries, limit):
            if not len(query):
                continue
            order = np.argsort(query, kind="stable")
            query, node = query[order], node[order]
            first = np.maximum.accumulate(np.where(np.diff(query, prepend=-1) != 0, np.arange(len(query)), 0))
            groups.link(node, node[first])
            if inside:
                groups.link(node, query)
            else:
                heads = np.unique(first)
                yield links(queries[query[heads]], own[node[heads]])

    def build():
        nonlocal own, index, groups
        own = np.concatenate(own)
        index, groups = GrayIndex(own), _Groups(len(own))

    def finish():
        if current is not None:
            if index is None:
                build()
                yield from compare(own, True)
            follows = groups.root != np.arange(len(own))
            yield links(own[follows], own[groups.root[follows]])

    for batch in batches:
        ranges, sent, codes = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        codes = codes.view(np.uint64)
        change = np.flatnonzero((np.diff(ranges) != 0) | (np.diff(sent) != 0)) + 1
        for start, end in zip([0, *change], [*change, len(ranges)]):
            if start == end:
                continue
            if ranges[start] != current:
                yield from finish()
                current, own, index = ranges[start], [], None
            if not sent[start]:
                own.append(codes[start:end])
                continue
            if index is None:
                build()
                yield from compare(own, True)
            yield from compare(codes[start:end], False)
    yield from finish()


def near_links(codes: DataFrame, limit: int, range_size: int = 500_000) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within ``limit``
    bits of each other, directly or through others of ``codes``.

    The more ranges, the more of them a fingerprint must be sent to, so there are only
    as many as keep all cores busy or hold each range to about ``range_size``."""
    spark = codes.sparkSession
    number = max(spark.sparkContext.defaultParallelism, -(-codes.count() // range_size))

    @F.arrow_udf("bigint")
    def ranked(values: pa.Array) -> pa.Array:
        # Spark sorts signed numbers, so the sign bit is turned around.
        return pa.array((gray_rank(values.to_numpy(zero_copy_only=False).view(np.uint64)) ^ _SIGN).view(np.int64))

    ranks = codes.select("fingerprint", ranked("fingerprint").alias("rank"))
    shares = [i / number for i in range(1, number)]
    # Spark can't answer when asked for no quantile at all.
    bounds = np.array(ranks.approxQuantile("rank", shares, 0.1 / number) if shares else [], dtype=float)

    @F.arrow_udf("int")
    def range_of(values: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, values.to_numpy(zero_copy_only=False).astype(float)).astype(np.int32))

    dealt = ranks.select(range_of("rank").alias("range"), "fingerprint", "rank")
    # One row per range, whatever the number of documents.
    tops = (
        dealt.groupBy("range")
        .agg(
            F.min("rank").alias("first"),
            F.expr("bit_and(fingerprint)").alias("ones"),
            F.expr("bit_and(~fingerprint)").alias("zeros"),
        )
        .orderBy("first")
        .collect()
    )
    if not tops:
        return spark.createDataFrame([], "a bigint, b bigint")
    ranges = np.array([t.range for t in tops])
    ones, zeros = (np.array([t[i] for t in tops], dtype=np.int64).view(np.uint64) for i in (2, 3))

    def sent_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, place = GrayIndex(ones, ones | zeros), np.empty(ranges.max() + 1, dtype=np.int64)
        place[ranges] = np.arange(len(ranges))
        for batch in batches:
            home = place[batch.column(0).to_numpy()]
            codes = batch.column(1).to_numpy().view(np.uint64)
            for query, node in index.search(codes, limit):
                up = node > home[query]
                query, node = query[up], node[up]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ranges[node].astype(np.int32)), pa.array(codes[query].view(np.int64))], ["range", "fingerprint"]
                )

    sent = dealt.select("range", "fingerprint").mapInArrow(sent_on, "range int, fingerprint bigint")
    rows = dealt.select("range", F.lit(0).alias("sent"), "fingerprint", "rank").unionByName(
        sent.select("range", F.lit(1).alias("sent"), "fingerprint", F.lit(0).cast("long").alias("rank"))
    )
    return (
        rows.repartition("range")
        .sortWithinPartitions("range", "sent", "rank")
        .select("range", "sent", "fingerprint")
        .mapInArrow(partial(_range_links, limit=limit), "a bigint, b bigint")
    )


def near_duplicates(documents: DataFrame, shingle: int = 3, limit: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` per row of ``documents``.

    Documents whose fingerprints differ in ``limit`` bits or fewer are linked, and
    ``component_id`` is the smallest ``doc_id`` reachable over links.  Null and blank
    texts all have fingerprint 0 and are linked like any others.  A null ``doc_id``
    stays null and never names a component unless no member has an id.
    """
    prints = checkpointed(documents.select("doc_id", simhash("text", shingle).alias("fingerprint")))
    codes = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    roots = connected_components(near_links(codes, limit)).withColumnRenamed("node", "fingerprint")
    codes = codes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    components = codes.groupBy("root").agg(F.min("least").alias("component_id"))
    members = codes.join(components, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(documents: DataFrame, shingle: int = 3, limit: int = 2) -> DataFrame:
    """The rows of ``documents``, all columns kept, without near-duplicates: of each group
    the row with the smallest ``doc_id`` stays (a null id comes first), and of repeated
    rows one."""
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    rows = documents.select(F.struct("*").alias("row"), key.alias("key"))
    groups = near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"), shingle, limit)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept")).distinct()
    copy = F.row_number().over(Window.partitionBy("kept").orderBy("kept"))
    # Equal structs match even where the id in them is null.
    return (
        rows.join(kept, rows["key"].eqNullSafe(kept["kept"]))
        .withColumn("copy", copy)
        .where("copy = 1")
        .select("row.*")
    )
