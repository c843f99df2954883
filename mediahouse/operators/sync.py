"""Reconciling the catalog with the admitted listing.

Paths are compared as exact strings.  A path is *new* when the catalog does
not hold it and *vanished* when the admitted listing no longer does; a file
moved between zones is one of each.  Known paths keep their stored size and
time whatever the listing shows.

Every function returns DataFrames.  A sync writes only the rows that these find to be new
or gone; :func:`tree_insert`, :func:`tree_delete`, :func:`metadata_cascade` and
:func:`log_archive` give the whole tables after it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediahouse.functions.paths import directory
from mediahouse.sources.tables import FILE_DELETED_LOG, FILE_LOG, TREE

TREE_COLUMNS = [f.name for f in TREE.fields]
LOG_COLUMNS = [f.name for f in FILE_LOG.fields]
DELETED_LOG_COLUMNS = [f.name for f in FILE_DELETED_LOG.fields]


class SyncConflict(RuntimeError):
    """A sync would break the catalog or log key; nothing is published."""


def new_files(admitted: DataFrame, tree: DataFrame) -> DataFrame:
    """Admitted listing rows whose path the catalog does not hold, all seven columns."""
    return admitted.join(tree.select("abs_filename"), "abs_filename", "left_anti").select(
        admitted.columns
    )


def vanished_files(tree: DataFrame, admitted: DataFrame) -> DataFrame:
    """Catalog paths missing from the admitted listing (moved, deleted or no longer admitted)."""
    return tree.select("abs_filename").join(
        admitted.select("abs_filename"), "abs_filename", "left_anti"
    )


def catalog_rows(new: DataFrame) -> DataFrame:
    """Catalog rows for new listing rows: the listed values, without ``snapshot_time``."""
    return new.select(*TREE_COLUMNS)


def log_register(new_paths: DataFrame, run_ts: datetime) -> DataFrame:
    """One lifecycle row per new path: ``tree_add_ts = run_ts``, other stamps and hash NULL."""
    return new_paths.select(
        "abs_filename",
        F.lit(run_ts).cast("timestamp").alias("tree_add_ts"),
        F.lit(None).cast("timestamp").alias("metadata_add_ts"),
        F.lit(None).cast("timestamp").alias("caption_add_ts"),
        F.lit(None).cast("string").alias("hash"),
    )


def log_archive_rows(log: DataFrame, vanished: DataFrame, run_ts: datetime) -> DataFrame:
    """Deletion-log rows for vanished paths that have a lifecycle row, stamped ``run_ts``.
    A vanished path without a lifecycle row leaves no trace."""
    return log.join(vanished, "abs_filename", "left_semi").select(
        "abs_filename",
        F.lit(run_ts).cast("timestamp").alias("tree_del_ts"),
        "tree_add_ts",
        "metadata_add_ts",
        "caption_add_ts",
        "hash",
    )


def insert_conflicts(new: DataFrame, log: DataFrame) -> DataFrame:
    """New paths that cannot be inserted: listed with more than one distinct row,
    or already holding a lifecycle row.  Columns ``abs_filename, reason``."""
    repeated = (
        new.groupBy("abs_filename")
        .count()
        .where(F.col("count") > 1)
        .select("abs_filename", F.lit("repeated new path").alias("reason"))
    )
    logged = (
        log.select("abs_filename")
        .join(new.select("abs_filename"), "abs_filename", "left_semi")
        .select("abs_filename", F.lit("path already logged").alias("reason"))
    )
    return repeated.unionByName(logged)


def check_no_conflicts(conflicts: DataFrame) -> None:
    """Raise :class:`SyncConflict` when ``conflicts`` has any row (a bounded sample is shown)."""
    sample = conflicts.limit(5).collect()
    if sample:
        shown = ", ".join(f"{r['abs_filename']!r} ({r['reason']})" for r in sample)
        raise SyncConflict(f"sync refused, conflicting new paths: {shown}")


def tree_insert(tree: DataFrame, new: DataFrame) -> DataFrame:
    """The catalog with the new listing rows added (without ``snapshot_time``)."""
    return tree.unionByName(catalog_rows(new))


def tree_delete(tree: DataFrame, vanished: DataFrame) -> DataFrame:
    """The catalog without the vanished paths."""
    return tree.join(vanished, "abs_filename", "left_anti")


def metadata_cascade(metadata: DataFrame, vanished: DataFrame) -> DataFrame:
    """Metadata without the rows of deleted files; captions, keyed by content, stay."""
    return metadata.join(vanished, "abs_filename", "left_anti")


def log_archive(
    log: DataFrame, deleted_log: DataFrame, vanished: DataFrame, run_ts: datetime
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Move the log rows of vanished paths to the deletion log, stamped ``run_ts``.

    Returns the next log, the next deletion log and the archived rows.
    """
    archived = log_archive_rows(log, vanished, run_ts)
    return log.join(vanished, "abs_filename", "left_anti"), deleted_log.unionByName(archived), archived


def sync_delta(admitted: DataFrame, tree: DataFrame) -> DataFrame:
    """New listing rows and vanished catalog paths from a single join.

    One full outer join on ``abs_filename`` replaces two anti-joins, so the
    listing and the catalog are each shuffled once.  Columns: the seven listing
    columns and ``change`` (``new`` or ``vanished``); a vanished row carries only
    its path.
    """
    known = tree.select("abs_filename", F.lit(True).alias("_known"))
    listed = admitted.withColumn("_listed", F.lit(True))
    joined = listed.join(known, "abs_filename", "full_outer")
    change = F.when(F.col("_known").isNull(), F.lit("new")).when(
        F.col("_listed").isNull(), F.lit("vanished")
    )
    return (
        joined.select(*admitted.columns, change.alias("change"))
        .where(F.col("change").isNotNull())
    )


def folder_digests(paths: DataFrame) -> DataFrame:
    """``folder, files, digest, digest2`` for every folder of ``paths``: how many rows it has, and
    two checksums of their paths that don't depend on order.

    A folder is named by a hash, so a digest takes 32 bytes, and rows of one folder are
    combined before they are shuffled.  A path that is there twice cancels itself out of
    the checksums but not of the number, so repeats never pass for other files."""
    path = F.col("abs_filename")
    return paths.groupBy(F.xxhash64(directory(path)).alias("folder")).agg(
        F.count(F.lit(1)).alias("files"),
        F.bit_xor(F.xxhash64(path)).alias("digest"),
        F.bit_xor(F.xxhash64(F.lit(1), path)).alias("digest2"),
    )


def changed_folders(listed: DataFrame, tree: DataFrame) -> DataFrame:
    """Hashes of the folders whose files differ between the listing and the catalog, or that
    the listing repeats rows of."""
    sides = folder_digests(listed).unionByName(folder_digests(tree))
    per_folder = sides.groupBy("folder").agg(
        F.count(F.lit(1)).alias("sides"),
        *(F.min(c).eqNullSafe(F.max(c)).alias(c) for c in ("files", "digest", "digest2")),
    )
    return per_folder.where(~(F.col("files") & F.col("digest") & F.col("digest2")) | (F.col("sides") < 2)).select("folder")


def within_folders(rows: DataFrame, folders: DataFrame) -> DataFrame:
    """Rows whose folder is among ``folders``, which every task gets a copy of."""
    return rows.join(F.broadcast(folders), F.xxhash64(directory("abs_filename")) == F.col("folder"), "left_semi")


def moved_files(new: DataFrame, vanished_rows: DataFrame) -> DataFrame:
    """Files that moved between zones: a vanished catalog row and a new listing row
    with the same relative path in another zone.

    ``vanished_rows`` are catalog rows (with ``type``, ``relative_path`` and
    ``size``).  A relative path names at most one file per zone, so each path
    pairs with at most two others.  ``same_size`` tells whether the listed size
    equals the stored one, as expected of a plain move.
    """
    old = vanished_rows.select(
        "relative_path",
        F.col("abs_filename").alias("from_path"),
        F.col("type").alias("from_type"),
        F.col("size").alias("_old_size"),
    )
    arrived = new.select(
        "relative_path",
        F.col("abs_filename").alias("to_path"),
        F.col("type").alias("to_type"),
        F.col("size").alias("_new_size"),
    )
    return (
        old.join(arrived, "relative_path")
        .where(F.col("from_type") != F.col("to_type"))
        .select(
            "relative_path",
            "from_path",
            "from_type",
            "to_path",
            "to_type",
            (F.col("_old_size") == F.col("_new_size")).alias("same_size"),
        )
        .distinct()
    )
