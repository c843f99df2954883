"""What the library holds and what it has lost, by content rather than by file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediahouse.functions.paths import folders_above
from mediahouse.operators.captions import latest_caption


def lost_content(captions: DataFrame, deleted_log: DataFrame, metadata: DataFrame) -> DataFrame:
    """Hashes that captions or deletions tell of and no metadata row has any more.

    ``hash``, its newest ``caption``, the path and time of its last deletion (``last_path``,
    ``deleted_ts``) and its number of ``deletions``.  A null hash is no content."""
    last = F.max(F.struct("tree_del_ts", "abs_filename"))
    deleted = deleted_log.where("hash is not null").groupBy("hash").agg(last.alias("last"), F.count("*").alias("deletions"))
    known = latest_caption(captions.where("hash is not null")).join(deleted, "hash", "full_outer")
    # One row per hash, so that files which share their content don't meet in one task.
    held = metadata.select("hash").distinct()
    return known.join(held, "hash", "left_anti").select(
        "hash",
        "caption",
        F.col("last.abs_filename").alias("last_path"),
        F.col("last.tree_del_ts").alias("deleted_ts"),
        F.coalesce("deletions", F.lit(0)).alias("deletions"),
    )


def folder_review(tree: DataFrame, metadata: DataFrame) -> DataFrame:
    """For every folder at any depth: ``files`` and ``bytes`` in it, files of ``unknown``
    content, and the number of hashes that are ``only_here``.

    Content is only in those folders that hold all of its files.  In the order of their
    paths, these are the folders above both the first and the last file.  Files and hashes
    are counted by the folders they are in first, so only sums are spread over the levels."""
    files = tree.select("abs_filename", "size").join(metadata.select("abs_filename", "hash"), "abs_filename", "left")
    here = files.groupBy(folders_above("abs_filename").alias("folders")).agg(
        F.count("*").alias("files"), F.sum("size").alias("bytes"), F.count_if(F.col("hash").isNull()).alias("unknown")
    )
    ends = files.where("hash is not null").groupBy("hash").agg(F.min("abs_filename").alias("first"), F.max("abs_filename").alias("last"))
    common = F.array_intersect(folders_above("first"), folders_above("last"))
    only = ends.groupBy(common.alias("folders")).agg(F.count("*").alias("only_here"))
    figures = ("files", "bytes", "unknown", "only_here")
    counted = here.unionByName(only, allowMissingColumns=True).select(F.explode("folders").alias("folder"), *figures)
    return counted.groupBy("folder").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in figures))
