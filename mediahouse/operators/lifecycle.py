"""Consistency of the lifecycle log with the catalog and the metadata.

The log is kept beside the tables it describes and nothing enforces that it
follows them.  This lists every path where it does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Issue names, in the order they are checked.
MISSING_LOG = "missing_log"  # a catalog file without a log row
ORPHAN_LOG = "orphan_log"  # a log row for a path the catalog does not hold
STALE_HASH = "stale_hash"  # the log's hash differs from the stored metadata hash
MISSING_METADATA_STAMP = "missing_metadata_stamp"  # metadata stored, log not stamped


def log_audit(tree: DataFrame, log: DataFrame, metadata: DataFrame) -> DataFrame:
    """One ``abs_filename, issue`` row per inconsistency.

    The three tables are keyed by path, so one pass of full outer joins on the
    path compares them; each side is shuffled once.
    """
    t = tree.select("abs_filename", F.lit(True).alias("_in_tree"))
    lg = log.select(
        "abs_filename", F.lit(True).alias("_in_log"), "metadata_add_ts", F.col("hash").alias("_log_hash")
    )
    m = metadata.select("abs_filename", F.lit(True).alias("_in_meta"), F.col("hash").alias("_meta_hash"))
    joined = t.join(lg, "abs_filename", "full_outer").join(m, "abs_filename", "full_outer")
    in_tree, in_log, in_meta = (F.coalesce(F.col(c), F.lit(False)) for c in ("_in_tree", "_in_log", "_in_meta"))
    issues = F.array(
        F.when(in_tree & ~in_log, F.lit(MISSING_LOG)),
        F.when(in_log & ~in_tree, F.lit(ORPHAN_LOG)),
        F.when(
            in_log & in_meta & F.col("_log_hash").isNotNull() & (F.col("_log_hash") != F.col("_meta_hash")),
            F.lit(STALE_HASH),
        ),
        F.when(in_log & in_meta & F.col("metadata_add_ts").isNull(), F.lit(MISSING_METADATA_STAMP)),
    )
    return (
        joined.select("abs_filename", F.explode(issues).alias("issue"))
        .where(F.col("issue").isNotNull())
    )


def file_standings(tree: DataFrame, metadata: DataFrame, captions: DataFrame, log: DataFrame) -> DataFrame:
    """Where every catalog file stands: ``abs_filename, type, hash`` (NULL before
    enrichment), ``captioned`` (its content has a caption) and the log's time stamps."""
    captioned = captions.select("hash").distinct().withColumn("captioned", F.lit(True))
    stamps = ["tree_add_ts", "metadata_add_ts", "caption_add_ts"]
    return (
        tree.select("abs_filename", "type")
        .join(metadata.select("abs_filename", "hash"), "abs_filename", "left")
        .join(log.select("abs_filename", *stamps), "abs_filename", "left")
        .join(captioned, "hash", "left")
        .select("abs_filename", "type", "hash", F.coalesce("captioned", F.lit(False)).alias("captioned"), *stamps)
    )
