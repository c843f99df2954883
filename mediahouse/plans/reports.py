"""Report jobs over one catalog state.

Five reports are append-only histories stamped with the run time; a rerun with
the same run time replaces its own rows.  The duplicates report is replaced as
a whole.  :func:`run_mart_refresh` computes all six from one state and one run
time and publishes them in one commit, so they always agree.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediahouse.operators import audit, reports
from mediahouse.plans.common import DEFAULT_RUN_TS, Inputs, source, warehouse
from mediahouse.sources.warehouse import Warehouse

# The history reports, in the order a refresh writes them.
HISTORY_REPORTS = (
    "library_counts",
    "files_by_extension",
    "files_by_zone",
    "previews_by_zone",
    "captions_by_zone_model",
)
DUPLICATES_REPORT = "collection_duplicates"


def report_frames(t: Inputs, run_ts: datetime, copies: DataFrame, files: DataFrame | None = None) -> dict[str, DataFrame]:
    """The six reports of one state and run time, as lazy DataFrames; ``copies`` are the
    duplicated files, and ``files`` is the shared catalog-and-metadata join when the caller
    keeps one."""
    tree, metadata = t["media_tree"], t["media_metadata"]
    return {
        "library_counts": reports.library_counts(tree, t.columns("media_metadata", *reports.metadata_facts()), run_ts),
        "files_by_extension": reports.files_by_extension(tree, run_ts),
        "files_by_zone": reports.files_by_zone(tree, run_ts),
        "previews_by_zone": reports.previews_by_zone(tree, metadata, run_ts, files),
        "captions_by_zone_model": reports.captions_by_zone_model(
            tree, metadata, t["image_captions"], t["caption_configs"], run_ts, files
        ),
        # stored unsorted; readers apply the presentation order
        DUPLICATES_REPORT: reports.collection_duplicates(
            tree, t.columns("media_metadata", "abs_filename", "preview", among=copies), ordered=False, copies=copies
        ),
    }


def run_reports(
    t: Inputs,
    wh: Warehouse,
    run_ts: datetime,
    names: tuple[str, ...],
    extra_history: dict[str, DataFrame] | None = None,
    markers: list[tuple[str, str, str]] | None = None,
) -> dict[str, str]:
    """Publish the named reports of one state in one commit, with any
    ``extra_history`` runs and commit ``markers``.

    When several reports are written, the catalog-and-metadata join they share
    is computed once and kept (memory, then disk) until the commit; a lost
    executor's share of it is recomputed from its inputs.  So are the duplicated
    files, which choose the previews to read and are then joined with them.
    """
    shared = len(names) > 1
    facts = t.columns("media_metadata", *reports.metadata_facts())
    files = reports.catalog_files(t["media_tree"], facts).persist() if shared else None
    copies = reports.duplicated_files(t["media_tree"], t["media_metadata"], files=files).persist()
    try:
        frames = report_frames(t, run_ts, copies, files)
        history = {n: frames[n] for n in names if n in HISTORY_REPORTS}
        history.update(extra_history or {})
        tables = {n: frames[n] for n in names if n == DUPLICATES_REPORT}
        return wh.publish(tables=tables, history=history, run_ts=run_ts, staged=markers)
    finally:
        copies.unpersist()
        if files is not None:
            files.unpersist()


def _published(spark: SparkSession, folder: str, name: str, run_ts: datetime, root: str | None) -> DataFrame:
    wh = warehouse(spark, root, "reports", folder)
    paths = run_reports(source(spark, folder, root), wh, run_ts, (name,))
    return wh.read_path(paths[name])


def library_counts(spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS, root: str | None = None) -> DataFrame:
    """One-row coverage report, appended to its history."""
    return _published(spark, folder, "library_counts", run_ts, root)


def files_by_extension(spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS, root: str | None = None) -> DataFrame:
    """File counts per case-sensitive extension, appended to their history."""
    return _published(spark, folder, "files_by_extension", run_ts, root)


def files_by_zone(spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS, root: str | None = None) -> DataFrame:
    """File counts per zone, appended to their history."""
    return _published(spark, folder, "files_by_zone", run_ts, root)


def previews_by_zone(spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS, root: str | None = None) -> DataFrame:
    """Files with a stored preview per zone, appended to their history."""
    return _published(spark, folder, "previews_by_zone", run_ts, root)


def captions_by_zone_model(
    spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS, root: str | None = None
) -> DataFrame:
    """File and caption pairs per zone and configuration, appended to their history."""
    return _published(spark, folder, "captions_by_zone_model", run_ts, root)


def collection_duplicates(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Replace the duplicates report; returns it in presentation order."""
    df = _published(spark, folder, DUPLICATES_REPORT, DEFAULT_RUN_TS, root)
    return df.orderBy(*reports.duplicates_order())


def run_mart_refresh(
    t: Inputs,
    wh: Warehouse,
    run_ts: datetime,
    extra_history: dict[str, DataFrame] | None = None,
    markers: list[tuple[str, str, str]] | None = None,
) -> dict[str, str]:
    """All six reports from one state and run time, published together."""
    return run_reports(t, wh, run_ts, HISTORY_REPORTS + (DUPLICATES_REPORT,), extra_history, markers)


def mart_refresh(spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS, root: str | None = None) -> DataFrame:
    """Refresh all six reports together; returns the rows each one produced."""
    wh = warehouse(spark, root, "reports", folder)
    paths = run_mart_refresh(source(spark, folder, root), wh, run_ts)
    counts = [
        wh.read_path(paths[name]).select(F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows"))
        for name in HISTORY_REPORTS + (DUPLICATES_REPORT,)
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# -- read-only views -----------------------------------------------------------------


def duplicate_hashes(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Hashes held by more than one collection file."""
    t = source(spark, folder, root)
    return reports.duplicate_hashes(t["media_tree"], t["media_metadata"])


def camera_stats(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Files and shutter-count range per camera body, whole library."""
    return reports.camera_stats(source(spark, folder, root)["media_metadata"])


def collection_camera_stats(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Files and shutter-count range per camera body, collection zone."""
    t = source(spark, folder, root)
    return reports.collection_camera_stats(t["media_tree"], t["media_metadata"])


def directory_counts(spark: SparkSession, folder: str, index: int = 5, root: str | None = None) -> DataFrame:
    """Collection files per path element ``index`` (the top folder under the zone
    root by default) with the sorted file list."""
    return reports.directory_counts(source(spark, folder, root)["media_tree"], index)


def collection_videos(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Video files of the collection."""
    return reports.collection_videos(source(spark, folder, root)["media_tree"])


def collection_images(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Still images of the collection with preview, latest caption and camera tags."""
    t = source(spark, folder, root)
    return reports.collection_images(t["media_tree"], t["media_metadata"], t["image_captions"])


def search_results(found: DataFrame, metadata: DataFrame) -> DataFrame:
    """Images found by a search, with their previews."""
    # Few images match, so the previews are cut down to theirs before the outer join.
    previews = metadata.select("abs_filename", "preview").join(found.select("abs_filename"), "abs_filename", "left_semi")
    return found.join(previews, "abs_filename", "left").select(
        "abs_filename", "rel_filename", "short_filename", "directory", "preview", "latest_caption", "exif"
    )


def image_search(
    spark: SparkSession,
    folder: str,
    caption_term: str = "bird",
    path_term: str = "птиц",
    root: str | None = None,
) -> DataFrame:
    """Collection images whose latest caption or relative path mentions a subject;
    by default birds, in English captions or Russian folder names."""
    t = source(spark, folder, root)
    metadata = t["media_metadata"]
    found = reports.image_search(
        reports.image_facts(t["media_tree"], metadata, t["image_captions"]), caption_term, path_term
    )
    return search_results(found, metadata)


def collection_no_preview(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Enriched collection files without a preview."""
    t = source(spark, folder, root)
    return reports.collection_no_preview(t["media_tree"], t["media_metadata"])


def latest_extension_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Newest count and time per extension from report history."""
    return reports.latest_extension_counts(source(spark, folder, root).extension_history())


def unexpected_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Unexpected extensions from report history with the files that carry them."""
    t = source(spark, folder, root)
    return reports.unexpected_files(t.extension_history(), t["media_tree"])


def constraint_audit(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Violations of declared keys, required columns and references."""
    t = source(spark, folder, root)
    return audit.constraint_audit({name: t[name] for name in audit.AUDITED})
