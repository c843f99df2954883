"""Merkle manifests: one hash that stands for a whole dataset, and a proof per row.

Rows are hashed to leaves.  Within each source, in the order of their key, every 16
consecutive hashes are hashed to their parent until one is left, and the sources' hashes
are joined to a single root in the same way.  Whoever knows the root can check any row
with the few hashes beside its way up.

A level of the tree is kept as one string of hex digests per block of 256 nodes.  Digests
have a fixed width, so parents are hashes of substrings, and the siblings of a node are the
substrings beside it.  The blocks' own hashes form the next table, 256 times smaller, and
so on until one block is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediahouse.functions.checkpoints import checkpointed
from mediahouse.functions.ranking import global_position

WIDTH = 64  # hex digits of a digest
FAN = 16  # nodes under a parent
BLOCK = FAN * FAN  # nodes kept together, two levels of the tree

_NO_PATH = "cast(array() as array<struct<left:string,right:string>>)"


def leaf_hash(*columns: Column | str) -> Column:
    """Digest of a row's values.  Each is written as its length in bytes, a colon and the
    value, or as ``-`` if it is null, so different rows never give the same text."""

    def written(column: Column | str) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(written, columns)), 256)


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its ``proof``.  It equals the manifest's root
    only if the leaf is the one that the manifest was made of."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def _parents(level: Column) -> Column:
    """The next level: digests of every ``FAN`` digests of a level."""
    run = FAN * WIDTH
    starts = F.sequence(F.lit(1), F.length(level), F.lit(run))
    return F.array_join(F.transform(starts, lambda at: F.sha2(F.substring(level, at, F.lit(run)), 256)), "")


def _beside(level: str, place: Column) -> Column:
    """The digests left and right of a node under the same parent."""
    first = F.floor(place / FAN).cast("int") * FAN
    return F.struct(
        F.substring(level, first * WIDTH + 1, (place - first) * WIDTH).alias("left"),
        F.substring(level, (place + 1) * WIDTH + 1, (first + FAN - 1 - place) * WIDTH).alias("right"),
    )


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes (``tree, place, size, hash, row``) in blocks, with the levels above them.

    A tree ends where one node is left, so how many levels there are depends on the
    number of nodes of the whole tree, ``size``."""
    members = F.array_sort(F.collect_list(F.struct("place", "hash", "row")))
    grouped = nodes.groupBy("tree", "size", F.floor(F.col("place") / BLOCK).alias("block")).agg(members.alias("members"))
    level = grouped.withColumn("level0", F.array_join("members.hash", ""))
    level = level.withColumn("level1", F.when(F.col("size") > 1, _parents(F.col("level0"))))
    top = F.when(F.col("size") > FAN, _parents(F.col("level1")))
    return level.withColumn("hash", F.coalesce(top, "level1", "level0"))


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every step up, and the single node that each tree ends in."""
    steps = []
    while True:
        blocks = checkpointed(_blocks(nodes))
        steps.append(blocks)
        nodes = blocks.select(
            "tree",
            F.col("block").alias("place"),
            F.ceil(F.col("size") / BLOCK).alias("size"),
            "hash",
            F.lit(None).cast("string").alias("row"),
        )
        if (blocks.agg(F.max("size")).first()[0] or 0) <= BLOCK:
            return steps, nodes


def _descend(steps: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``tree, place, row, path`` and the columns of ``tops`` for the nodes that the first
    step began with.  ``tops`` has the ``path`` of each ``tree`` from its top to the root."""
    carried = [c for c in tops.columns if c not in ("tree", "path")]
    above = tops.withColumn("place", F.lit(0).cast("long"))
    for blocks in reversed(steps):
        above = above.select(F.col("tree").alias("of"), F.col("place").alias("block_place"), "path", *carried)
        joined = blocks.join(above, (F.col("tree") == F.col("of")) & (F.col("block") == F.col("block_place")))
        nodes = joined.select(
            "tree", "size", "level0", "level1", "path", *carried, F.posexplode("members").alias("at", "member")
        )
        none = F.expr(_NO_PATH)
        at = F.col("at")
        own = F.concat(
            F.when(F.col("size") > 1, F.array(_beside("level0", at))).otherwise(none),
            F.when(F.col("size") > FAN, F.array(_beside("level1", F.floor(at / FAN).cast("int")))).otherwise(none),
        )
        above = nodes.select("tree", "member.place", "member.row", F.concat(own, "path").alias("path"), *carried)
    return above


def merkle_manifest(rows: DataFrame, source: str, key: str, leaf: str = "leaf") -> DataFrame:
    """``row, proof, subroot, root`` for every row of ``rows``: the row with all its columns,
    the digests ``array<struct<left, right>>`` beside its way up, level by level, the hash
    of its source and the hash of everything.

    ``leaf`` names the column with the rows' digests (:func:`leaf_hash`).  Leaves are in the
    order of ``key``, sources in that of their bytes; nulls come first in both.  Rows that
    share a key are ordered by their leaf.  Repeated rows are leaves of their own.  An empty
    table has no root and gives no rows.

    The columns of ``rows`` travel with the leaves, so leave out long texts.
    """
    packed = F.struct("*").alias("row")
    leaves = rows.select(packed, F.col(source).alias("source"), F.col(key).alias("key"), F.col(leaf).alias("hash"))
    # Written once, since sorting reads its input twice and hashing the rows is the dear part.
    ranked = global_position(checkpointed(leaves), "source", "key", "hash")
    sources = ranked.groupBy("source").agg(F.min("position").alias("first"), F.count("*").alias("size"))
    # The first row of a source tells its place among the sources.
    sources = checkpointed(global_position(sources.select(F.col("source").alias("name"), "first", "size"), "first"))
    number = sources.count()
    sources = sources.withColumn("tree", F.col("position") - 1).drop("position")
    nodes = ranked.join(sources, ranked["source"].eqNullSafe(sources["name"])).select(
        "tree", (F.col("position") - F.col("first")).alias("place"), "size", "hash", "row"
    )
    steps, subroots = _climb(nodes)
    over, root = _climb(
        subroots.select(
            F.lit(0).cast("long").alias("tree"),
            F.col("tree").alias("place"),
            F.lit(number).cast("long").alias("size"),
            "hash",
            F.col("hash").alias("row"),
        )
    )
    tops = _descend(over, root.select("tree", F.expr(_NO_PATH).alias("path"), F.col("hash").alias("root")))
    tops = tops.select(F.col("place").alias("tree"), "path", F.col("row").alias("subroot"), "root")
    return _descend(steps, tops).select("row", F.col("path").alias("proof"), "subroot", "root")
