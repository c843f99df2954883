"""Catalog jobs: the admitted crawl, change detection and the catalog sync.

Each job reads its input tables from a folder and, when it changes tables,
publishes their next versions together to the warehouse
(:class:`mediahouse.sources.warehouse.Warehouse`).  A job returns the rows it
produced, read back from what it wrote.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediahouse.functions.checkpoints import checkpointed
from mediahouse.operators import lifecycle, listing, reports, sync
from mediahouse.plans.common import DEFAULT_RUN_TS, Changes, Inputs, settle, source, state, warehouse
from mediahouse.sources.changes import ADDED, DELETED
from mediahouse.sources.warehouse import Warehouse


def listing_union(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct zone-tagged rows of the three raw listings, unfiltered."""
    return listing.listing_union(source(spark, folder).listings())


def media_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Zone-tagged raw listing rows that pass the admission rule, repeats kept."""
    return listing.media_filter(listing.tag_zones(source(spark, folder).listings()))


def admitted_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The admitted crawl: distinct zone-tagged media-file rows."""
    return listing.admitted_listing(source(spark, folder).listings())


def listing_conflicts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Admitted paths listed with more than one distinct row (checked before a sync)."""
    t = source(spark, folder, root)
    return listing.listing_conflicts(listing.admitted_listing(t.listings()), t["media_tree"])


# Hashes of folders that are sent to every task: 8 MB.
MOST_FOLDERS = 1_000_000


def differing(t: Inputs, most_folders: int = MOST_FOLDERS) -> tuple[DataFrame, DataFrame]:
    """The admitted crawl and the catalog, without folders that hold the same files in both.

    Folders are compared by digests first, so the paths of an unchanged folder are never
    shuffled.  Where more than ``most_folders`` differ, as in a first sync, both come whole.
    New and vanished files are the same either way."""
    listed, tree = listing.media_filter(listing.tag_zones(t.listings())), t["media_tree"]
    folders = checkpointed(sync.changed_folders(listed, tree))
    if folders.count() <= most_folders:
        listed, tree = sync.within_folders(listed, folders), sync.within_folders(tree, folders)
    return listing.distinct_rows(listed), tree


def new_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Admitted rows whose path the catalog does not hold yet."""
    admitted, tree = differing(source(spark, folder, root))
    return sync.new_files(admitted, tree)


def vanished_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Catalog paths the admitted crawl no longer lists."""
    admitted, tree = differing(source(spark, folder, root))
    return sync.vanished_files(tree, admitted)


def path_parts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """File name and folder of each catalog path."""
    return reports.path_parts(source(spark, folder, root)["media_tree"])


def file_extension(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Extension of each catalog path as the reports count it."""
    return reports.file_types(source(spark, folder, root)["media_tree"])


def moved_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Files the crawl shows moved between zones (same relative path, other zone)."""
    t = source(spark, folder, root)
    admitted = listing.admitted_listing(t.listings())
    tree = t["media_tree"]
    vanished_rows = tree.join(sync.vanished_files(tree, admitted), "abs_filename", "left_semi")
    return sync.moved_files(sync.new_files(admitted, tree), vanished_rows)


def log_audit(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Paths where the lifecycle log disagrees with the catalog or the metadata."""
    t = source(spark, folder, root)
    return lifecycle.log_audit(t["media_tree"], t["file_log"], t["media_metadata"])


# -- jobs that publish ---------------------------------------------------------------


def _staged_delta(wh: Warehouse, commit: str, t: Inputs) -> tuple[DataFrame, DataFrame, str]:
    """Compute and write the sync delta once; returns (new rows, vanished paths, folder)."""
    path = wh.stage("sync_delta", sync.sync_delta(*differing(t)), commit)
    delta = wh.read_path(path)
    new = delta.where(F.col("change") == "new").drop("change")
    vanished = delta.where(F.col("change") == "vanished").select("abs_filename")
    return new, vanished, path


def run_catalog_sync(
    t: Inputs, wh: Warehouse, run_ts: datetime, delete: bool = True, insert: bool = True
) -> dict[str, str]:
    """One reconciliation of the catalog with the crawl in ``t``; returns the
    published folders.

    Vanished paths leave the catalog, their metadata and their log rows (moved to
    the deletion log with ``tree_del_ts = run_ts``); new paths enter the catalog
    with a fresh log row.  A new path with more than one distinct listed row or
    an existing log row fails the job before anything is published (the check
    runs while the tables are written, and a failed check skips the commit).
    Only new rows and vanished paths are written, in one commit.
    """
    settle(t, wh)
    commit = wh.new_commit()
    new, vanished, delta_path = _staged_delta(wh, commit, t)
    log, changes = t["file_log"], Changes(t, commit)
    outputs = {}
    if delete:
        archived = sync.log_archive_rows(log, vanished, run_ts)
        changes.remove(vanished)
        changes.log(DELETED, vanished)
        changes.append("file_deleted_log", archived)
        outputs["sync_archived"] = archived
    if insert:
        inserted = sync.catalog_rows(new)
        changes.append("media_tree", inserted)
        changes.log(ADDED, sync.log_register(new, run_ts))
        outputs["sync_inserted"] = inserted
    check = (lambda: sync.check_no_conflicts(sync.insert_conflicts(new, log))) if insert else None
    written = changes.frames()
    return wh.publish(
        tables=written["tables"] | outputs,
        appends=written["appends"],
        commit=commit,
        staged=[("sync_delta", "", delta_path)],
        check=check,
    )


def catalog_sync(
    spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS, root: str | None = None
) -> DataFrame:
    """Reconcile the catalog with the crawl and publish catalog, metadata, log and
    deletion log together; returns the next catalog."""
    wh = warehouse(spark, root, "catalog", folder)
    run_catalog_sync(state(spark, folder, wh, root), wh, run_ts)
    return wh.table("media_tree")


def catalog_delete(
    spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS, root: str | None = None
) -> DataFrame:
    """Apply only the deletions of a sync; returns the rows added to the deletion log."""
    wh = warehouse(spark, root, "catalog", folder)
    paths = run_catalog_sync(state(spark, folder, wh, root), wh, run_ts, insert=False)
    return wh.read_path(paths["sync_archived"])


def catalog_insert(
    spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS, root: str | None = None
) -> DataFrame:
    """Apply only the insertions of a sync; returns the catalog rows added."""
    wh = warehouse(spark, root, "catalog", folder)
    paths = run_catalog_sync(state(spark, folder, wh, root), wh, run_ts, delete=False)
    return wh.read_path(paths["sync_inserted"])
