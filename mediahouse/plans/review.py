"""Jobs that look after the library."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediahouse.operators import albums, content, listing, reports, review, versions
from mediahouse.plans.common import DEFAULT_RUN_TS, Changes, Inputs, source, state, warehouse


def edited_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Find files edited in place and send them back to enrichment: the catalog gets
    their listed size and time, and their metadata goes.  Returns the edited files."""
    wh = warehouse(spark, root, "edited_files", folder)
    t = state(spark, folder, wh, root)
    tree = t["media_tree"]
    commit = wh.new_commit()
    found = review.edited_files(listing.admitted_listing(t.listings()), tree, t["media_metadata"])
    path = wh.stage("edited_files", found, commit)
    edited = wh.read_path(path)
    changes = Changes(t, commit)
    changes.remove(edited)
    changes.append("media_tree", review.with_edits(tree.join(edited.select("abs_filename"), "abs_filename", "left_semi"), edited))
    wh.publish(**changes.frames(), commit=commit, staged=[("edited_files", "", path)])
    return edited


def trash_review(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """For each file in the trash: does its content survive in another zone?"""
    t = source(spark, folder, root)
    return review.trash_review(t["media_tree"], t["media_metadata"])


def library_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Files added, enriched, captioned, deleted, live and waiting, month by month."""
    t = source(spark, folder, root)
    return review.library_history(t["file_log"], t["file_deleted_log"])


def lost_content(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Content the library once knew and no longer holds: what it showed, where it last was
    and when it was deleted."""
    t = source(spark, folder, root)
    return content.lost_content(t["image_captions"], t["file_deleted_log"], t["media_metadata"])


def folder_review(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """How much every folder holds, at any depth, and how much of its content is nowhere else."""
    t = source(spark, folder, root)
    return content.folder_review(t["media_tree"], t["media_metadata"])


def photo_events(spark: SparkSession, folder: str, gap: timedelta = timedelta(hours=6), root: str | None = None) -> DataFrame:
    """The collection's photos in events, as albums to browse."""
    t = source(spark, folder, root)
    return albums.photo_events(t["media_tree"], t["media_metadata"], gap)


def file_versions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """When each file appeared, changed and disappeared, so that the library can be shown as
    of any complete crawl.

    Versions that ended are only ever added to.  New crawls go on from the versions still
    valid after the last one, and crawls in the history are not read again.  A crawl that
    is older than the last one changes what followed, so then the history is made anew."""
    wh = warehouse(spark, root, "file_versions", folder, lasting=True)
    t = Inputs(spark, seed=folder)
    crawls, listings = t["crawls"], t["crawl_listings"]
    earlier = done = None
    if wh.published("versions_valid"):
        crawls = crawls.join(wh.table("versioned_crawls"), "crawl_ts", "left_anti")
        last = wh.table("versioned_crawls").agg(F.max("crawl_ts").alias("crawl_ts"))
        first_new, last_done = crawls.agg(F.min("crawl_ts")).first()[0], last.first()[0]
        if last_done is None or (first_new is not None and first_new < last_done):
            crawls = t["crawls"]
        else:
            earlier, done = wh.table("versions_valid"), last
            listings = listings.where(F.col("crawl_ts") > F.lit(last_done))
    if done is None or first_new is not None:
        commit = wh.new_commit()
        path = wh.stage("versions_found", versions.file_versions(listings, crawls, earlier, done), commit)
        found = wh.read_path(path)
        ended = {"versions_ended": found.where("valid_to is not null"), "versioned_crawls": crawls.select("crawl_ts").distinct()}
        valid = {"versions_valid": found.where("valid_to is null")}
        if done is None:
            wh.publish(tables=valid | ended, commit=commit)
        else:
            wh.publish(tables=valid, appends=ended, commit=commit)
    return wh.table("versions_ended").unionByName(wh.table("versions_valid")).select("abs_filename", "size", "last_modified_ts", "valid_from", "valid_to")


def unexpected_files_refresh(
    spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS, root: str | None = None
) -> DataFrame:
    """Record today's extension counts in the report history, then flag unexpected
    extensions from it.  A rerun with the same ``run_ts`` replaces its own counts."""
    wh = warehouse(spark, root, "unexpected_files", folder)
    t = state(spark, folder, wh, root)
    history, tree = t["extension_history"], t["media_tree"]
    counts = reports.files_by_extension(tree, run_ts)
    # Only counts that are taken again are replaced; others of the same time stay.
    earlier = history.join(counts.select("ts", "file_type"), ["ts", "file_type"], "left_anti").select(*history.columns)
    wh.publish(tables={"extension_history": earlier.unionByName(counts)})
    return reports.unexpected_files(wh.table("extension_history"), tree)
