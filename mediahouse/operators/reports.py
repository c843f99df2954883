"""Reports over the catalog: coverage, counts, duplicates, cameras and folders.

Report rows are stamped with an explicit ``run_ts`` so that reports computed
from one state agree with each other and a rerun is idempotent.  Blobs
(previews) are kept out of shuffles where only their length or presence
matters.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediahouse.functions.exif import shutter_count, with_camera_tags
from mediahouse.functions.paths import (
    directory,
    dot_suffixes,
    file_extension,
    path_element,
    short_filename,
    upper_kind,
)
from mediahouse.functions.sieve import sieved
from mediahouse.operators.captions import latest_caption
from mediahouse.operators.metadata import with_previews

COLLECTION = "collection"

# Extensions of still images and of videos, compared upper-cased.
IMAGE_KINDS = ("JPG", "JPEG", "PNG", "GIF", "HEIC", "NEF", "RW2")
VIDEO_KINDS = ("MOV", "MP4")

# Extensions the unexpected-files report treats as expected, compared lower-cased.
EXPECTED_EXTENSIONS = ("nef", "jpg", "jpeg", "png", "rw2", "mov", "heic", "avi", "mp4", "bmp", "gif")

# A preview counts as complete when it is longer than this many bytes.
PREVIEW_FULL_BYTES = 100


def _ts(run_ts: datetime):
    return F.lit(run_ts).cast("timestamp")


def zone_files(tree: DataFrame, zone: str = COLLECTION) -> DataFrame:
    """Paths of the catalog files of one zone."""
    return tree.where(F.col("type") == zone).select("abs_filename")


# -- per-file views ------------------------------------------------------------


def path_parts(tree: DataFrame) -> DataFrame:
    """``abs_filename, short_filename, directory`` per catalog file."""
    p = F.col("abs_filename")
    return tree.select(p, short_filename(p).alias("short_filename"), directory(p).alias("directory"))


def file_types(tree: DataFrame) -> DataFrame:
    """``abs_filename, file_type`` per catalog file (see :func:`file_extension`)."""
    return tree.select("abs_filename", file_extension("abs_filename").alias("file_type"))


def exif_fields(metadata: DataFrame) -> DataFrame:
    """Camera serial, make, model and integer shutter count per metadata row."""
    return with_camera_tags(metadata.select("abs_filename", "exif")).select(
        "abs_filename",
        "body_sn",
        "maker",
        "model",
        shutter_count(F.col("shutter_raw")).alias("shutter_count"),
    )


def collection_videos(tree: DataFrame, zone: str = COLLECTION) -> DataFrame:
    """Video files of a zone with their relative path, name and folder."""
    return tree.where((F.col("type") == zone) & upper_kind("relative_path").isin(*VIDEO_KINDS)).select(
        "abs_filename",
        F.col("relative_path").alias("rel_filename"),
        short_filename("abs_filename").alias("short_filename"),
        directory("abs_filename").alias("directory"),
    )


def image_facts(
    tree: DataFrame,
    metadata: DataFrame,
    captions: DataFrame,
    zone: str = COLLECTION,
    captions_view: DataFrame | None = None,
) -> DataFrame:
    """Still images of a zone with latest caption, EXIF and camera tags, enriched or not.

    ``captions_view`` replaces the latest-caption view (one ``hash, caption`` per
    hash by default); pass :func:`caption_versions` output for the historical
    view that repeats an image once per caption time.
    """
    images = tree.where((F.col("type") == zone) & upper_kind("relative_path").isin(*IMAGE_KINDS)).select(
        "abs_filename", "relative_path"
    )
    latest = captions_view if captions_view is not None else latest_caption(captions)
    latest = latest.select("hash", F.col("caption").alias("latest_caption"))
    # A hash shared by a large share of the files is a skewed partition, which
    # adaptive execution splits.
    joined = images.join(metadata.select("abs_filename", "hash", "exif"), "abs_filename", "left")
    joined = joined.join(latest, "hash", "left")
    return with_camera_tags(
        joined, names=("exif_body_sn", "exif_body_maker", "exif_body_model", "_shutter")
    ).select(
        "abs_filename",
        F.col("relative_path").alias("rel_filename"),
        short_filename("abs_filename").alias("short_filename"),
        directory("abs_filename").alias("directory"),
        "latest_caption",
        "exif",
        "exif_body_sn",
        "exif_body_maker",
        "exif_body_model",
    )


def collection_images(
    tree: DataFrame,
    metadata: DataFrame,
    captions: DataFrame,
    zone: str = COLLECTION,
    captions_view: DataFrame | None = None,
) -> DataFrame:
    """:func:`image_facts` with the preview of each image, attached last and by path."""
    facts = image_facts(tree, metadata, captions, zone, captions_view)
    return facts.join(metadata.select("abs_filename", "preview"), "abs_filename", "left").select(
        *facts.columns[:4], "preview", *facts.columns[4:]
    )


def folded(text):
    """``text`` in small letters, each character by itself.

    ``lower`` maps two capitals by more than the character itself: a dotted I becomes
    two characters, and a Sigma depends on its place in the word."""
    return F.lower(F.translate(text, "\u0130\u03a3", "i\u03c3"))


def _literal_ilike(c, term: str):
    """``c`` contains ``term``, ignoring case per character; ``%`` and ``_`` are literal."""
    return folded(c).contains(folded(F.lit(term)))


def image_search(
    images: DataFrame, caption_term: str = "bird", path_term: str = "птиц"
) -> DataFrame:
    """Images whose latest caption contains ``caption_term`` or whose relative path
    contains ``path_term``, ignoring case (Cyrillic included); a NULL caption can
    still match by path."""
    by_caption = F.coalesce(_literal_ilike(F.col("latest_caption"), caption_term), F.lit(False))
    by_path = _literal_ilike(F.col("rel_filename"), path_term)
    return images.where(by_caption | by_path)


def collection_no_preview(tree: DataFrame, metadata: DataFrame, zone: str = COLLECTION) -> DataFrame:
    """Enriched files of a zone whose preview is NULL, with extension and EXIF."""
    return (
        metadata.where(F.col("preview").isNull())
        .select("abs_filename", "exif")
        .join(zone_files(tree, zone), "abs_filename", "left_semi")
        .select("abs_filename", file_extension("abs_filename").alias("file_type"), "exif")
    )


# -- aggregates ----------------------------------------------------------------


def metadata_facts() -> list[Column]:
    """What the reports count of a metadata row, without its large values."""
    no_exif = F.col("exif").isNull() | (F.col("exif") == "{}")
    return [F.col("abs_filename"), F.col("hash"), F.length("preview").alias("preview_bytes"), no_exif.alias("no_exif")]


def _facts(metadata: DataFrame) -> DataFrame:
    return metadata if "preview_bytes" in metadata.columns else metadata.select(*metadata_facts())


def library_counts(tree: DataFrame, metadata: DataFrame, run_ts: datetime) -> DataFrame:
    """One-row coverage report.

    Files per zone and in total; metadata rows; their ratio to archive plus
    collection files (NULL when that is 0, may exceed 1); rows without a usable
    preview (NULL or under 100 bytes), without EXIF (NULL or exactly ``{}``), and
    complete ones (EXIF and a preview over 100 bytes).  A preview of exactly 100
    bytes is in neither group.  ``metadata`` can be its :func:`metadata_facts`.
    """
    zones = tree.agg(
        F.count_if(F.col("type") == "archive").alias("known_files_archive"),
        F.count_if(F.col("type") == "collection").alias("known_files_collection"),
        F.count_if(F.col("type") == "trash").alias("known_files_trash"),
    )
    n = F.col("preview_bytes")
    meta = _facts(metadata).agg(
        F.count(F.lit(1)).alias("metadata_total"),
        F.count_if(n.isNull() | (n < PREVIEW_FULL_BYTES)).alias("metadata_nopreview"),
        F.count_if(F.col("no_exif")).alias("metadata_noexif"),
        F.count_if(~F.col("no_exif") & (n > PREVIEW_FULL_BYTES)).alias("metadata_full"),
    )
    known = F.col("known_files_archive") + F.col("known_files_collection")
    return zones.crossJoin(meta).select(
        _ts(run_ts).alias("now"),
        "known_files_archive",
        "known_files_collection",
        "known_files_trash",
        (known + F.col("known_files_trash")).alias("known_files_total"),
        F.try_divide(F.col("metadata_total").cast("double"), known.cast("double")).alias("metadata_ratio"),
        "metadata_total",
        "metadata_nopreview",
        "metadata_noexif",
        "metadata_full",
    )


def files_by_extension(tree: DataFrame, run_ts: datetime) -> DataFrame:
    """File count per extension, letter case kept (``JPG`` and ``jpg`` differ)."""
    return (
        tree.groupBy(file_extension("abs_filename").alias("file_type"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(_ts(run_ts).alias("ts"), "file_type", "cnt")
    )


def files_by_zone(tree: DataFrame, run_ts: datetime) -> DataFrame:
    """File count per zone; a zone without files has no row."""
    return tree.groupBy("type").agg(F.count(F.lit(1)).alias("count")).select(
        _ts(run_ts).alias("ts"), "type", "count"
    )


def catalog_files(tree: DataFrame, metadata: DataFrame) -> DataFrame:
    """Each catalog file with the metadata facts the reports count:
    ``abs_filename, type, hash`` (NULL without a metadata row) and
    ``has_preview``.  Several reports share this one join; previews are reduced
    to a flag before it, so no blob is shuffled.  ``metadata`` can be its :func:`metadata_facts`."""
    facts = _facts(metadata).select("abs_filename", "hash", F.col("preview_bytes").isNotNull().alias("has_preview"))
    return tree.select("abs_filename", "type").join(facts, "abs_filename", "left")


def previews_by_zone(
    tree: DataFrame, metadata: DataFrame, run_ts: datetime, files: DataFrame | None = None
) -> DataFrame:
    """Catalog files with a stored preview (any length, empty included) per zone.
    ``files`` is :func:`catalog_files` when the caller already has it."""
    files = files if files is not None else catalog_files(tree, metadata)
    return (
        files.where(F.col("has_preview"))
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(_ts(run_ts).alias("ts"), "type", "count")
    )


def captions_by_zone_model(
    tree: DataFrame,
    metadata: DataFrame,
    captions: DataFrame,
    configs: DataFrame,
    run_ts: datetime,
    files: DataFrame | None = None,
) -> DataFrame:
    """Number of (file, caption) pairs per zone and known configuration.

    A pair is a catalog file with metadata and a caption row of its hash.  Both
    sides are counted per hash first (files per hash and zone, captions per hash
    and configuration) and the counts multiplied after the join, so a hash held
    by many files never expands into its pairs.
    """
    files = files if files is not None else catalog_files(tree, metadata)
    files = files.where(F.col("hash").isNotNull()).groupBy("hash", "type").agg(F.count(F.lit(1)).alias("files"))
    known = configs.select(F.col("id").alias("caption_conf_id"), "model")
    caps = (
        captions.groupBy("hash", "caption_conf_id")
        .agg(F.count(F.lit(1)).alias("caps"))
        .join(known.select("caption_conf_id"), "caption_conf_id", "left_semi")
    )
    pairs = (
        files.join(caps, "hash")
        .groupBy("type", "caption_conf_id")
        .agg(F.sum(F.col("files") * F.col("caps")).alias("count"))
    )
    return pairs.join(known, "caption_conf_id").select(
        _ts(run_ts).alias("ts"), "type", "caption_conf_id", "model", "count"
    )


def duplicate_hashes(
    tree: DataFrame, metadata: DataFrame, zone: str = COLLECTION, files: DataFrame | None = None
) -> DataFrame:
    """Hashes held by two or more files of a zone, with that number as ``cnt``."""
    files = files if files is not None else catalog_files(tree, metadata)
    return (
        files.where((F.col("type") == zone) & F.col("hash").isNotNull())
        .groupBy("hash")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > 1)
    )


def duplicated_files(
    tree: DataFrame, metadata: DataFrame, zone: str = COLLECTION, files: DataFrame | None = None
) -> DataFrame:
    """``abs_filename, hash, cnt`` of every stored file, in any zone, whose hash is duplicated
    within the zone."""
    return metadata.select("abs_filename", "hash").join(duplicate_hashes(tree, metadata, zone, files), "hash")


def collection_duplicates(
    tree: DataFrame,
    metadata: DataFrame,
    zone: str = COLLECTION,
    ordered: bool = True,
    files: DataFrame | None = None,
    copies: DataFrame | None = None,
) -> DataFrame:
    """Every stored file, in any zone, whose hash is duplicated within the zone.

    ``cnt`` is the zone count of the hash and ``delete`` starts out false.  The
    rows are ordered by ``cnt`` descending, then hash and path.  The most
    duplicated hash is by definition the hottest key; only paths are joined by it,
    and adaptive execution splits its partition.  ``ordered=False`` skips the
    presentation sort (a shuffle of every preview) when the rows are stored
    and sorted by their reader.

    Most files have no duplicate, so their previews are left out before any is shuffled.
    ``copies`` is :func:`duplicated_files` when the caller keeps it; ``metadata`` can then be
    just the rows that may be theirs.
    """
    if copies is None:
        copies = duplicated_files(tree, metadata, zone, files)
        metadata = sieved(metadata, copies, "abs_filename")
    rows = with_previews(copies, metadata).select(
        "abs_filename", "hash", "preview", "cnt", F.lit(False).alias("delete")
    )
    return rows.orderBy(*duplicates_order()) if ordered else rows


def duplicates_order() -> tuple:
    """Presentation order of the duplicates report."""
    return (F.desc("cnt"), F.asc("hash"), F.asc("abs_filename"))


def camera_stats(metadata: DataFrame) -> DataFrame:
    """Files and least and greatest shutter count per camera body (serial, make,
    model); files without those tags form one all-NULL group."""
    return (
        exif_fields(metadata)
        .groupBy("body_sn", "maker", "model")
        .agg(
            F.count(F.lit(1)).alias("col_img_count"),
            F.min("shutter_count").alias("col_min_shutter_count"),
            F.max("shutter_count").alias("col_max_shutter_count"),
        )
    )


def collection_camera_stats(tree: DataFrame, metadata: DataFrame, zone: str = COLLECTION) -> DataFrame:
    """:func:`camera_stats` over the files of one zone."""
    return camera_stats(metadata.join(zone_files(tree, zone), "abs_filename", "left_semi"))


def directory_counts(tree: DataFrame, index: int = 5, zone: str = COLLECTION) -> DataFrame:
    """Files of a zone grouped by path element ``index`` (1-based, element 1 being
    the empty text before the leading ``/``): the sorted paths and their number,
    ordered by count descending, then folder with NULL last."""
    return (
        tree.where(F.col("type") == zone)
        .select(path_element("abs_filename", index).alias("col_ts_dir"), "abs_filename")
        .groupBy("col_ts_dir")
        .agg(
            F.sort_array(F.collect_list("abs_filename")).alias("array_agg"),
            F.count(F.lit(1)).alias("count"),
        )
        .orderBy(F.desc("count"), F.asc_nulls_last("col_ts_dir"))
    )


def latest_extension_counts(history: DataFrame) -> DataFrame:
    """Newest snapshot row of each extension: ``file_type, cnt, ts``.  That ``ts``
    predates the newest report run when the type has vanished since."""
    return history.groupBy("file_type").agg(
        F.max_by("cnt", "ts").alias("cnt"), F.max("ts").alias("ts")
    )


def unexpected_files(
    history: DataFrame, tree: DataFrame, expected: Iterable[str] = EXPECTED_EXTENSIONS
) -> DataFrame:
    """Extensions from report history outside ``expected`` (compared lower-cased),
    with their last count and time and the catalog paths that carry them.

    A path carries an extension when it ends in ``.`` plus the extension or equals
    it, literally and case-sensitively.  That test is an equi-join between the
    extensions and every dot-suffix of every path, not a pattern join.
    """
    latest = latest_extension_counts(history).where(~F.lower("file_type").isin(*expected))
    candidates = tree.select(
        "abs_filename",
        F.array_union(dot_suffixes("abs_filename"), F.array("abs_filename")).alias("keys"),
    ).select("abs_filename", F.explode("keys").alias("file_type"))
    matches = candidates.join(latest.select("file_type"), "file_type", "left_semi")
    carried = matches.groupBy("file_type").agg(
        F.sort_array(F.collect_set("abs_filename")).alias("abs_filenames")
    )
    return latest.join(carried, "file_type", "left").select(
        "file_type",
        "cnt",
        F.col("ts").alias("last_seen"),
        F.coalesce("abs_filenames", F.array().cast("array<string>")).alias("abs_filenames"),
    )
