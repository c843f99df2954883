"""The crawl of the three storage zones: union, admission rule and validation.

A zone listing is the raw output of the crawler.  The *admitted listing* is
the union of the three listings, tagged with their zone, without repeated
rows, restricted to media files.  It is the input of every catalog change.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediahouse.functions.paths import ascii_lower, last_dot_part
from mediahouse.sources.tables import ZONED_LISTING

# File extensions the catalog admits, compared ignoring ASCII letter case.
MEDIA_EXTENSIONS = ("RW2", "JPG", "JPEG", "HEIC", "NEF", "GIF", "PNG", "MP4", "MOV")

LISTING_COLUMNS = tuple(f.name for f in ZONED_LISTING.fields)


def tag_zones(listings: Mapping[str, DataFrame]) -> DataFrame:
    """All rows of the zone listings, each tagged with its zone in column ``type``,
    repeated rows kept."""
    tagged = [
        df.select(F.lit(zone).alias("type"), *LISTING_COLUMNS[1:]) for zone, df in listings.items()
    ]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def is_media_file(
    abs_filename: str = "abs_filename",
    size: str = "size",
    extensions: Iterable[str] = MEDIA_EXTENSIONS,
):
    """The admission rule as a predicate column.

    A path passes when its size is not 0; it does not contain ``/captureone/``
    in any ASCII letter case, nor ``/.`` exactly; it does not end in ``.xmp``
    (any case) or ``/tree.csv``; and it ends in ``.`` plus one of
    ``extensions``, ignoring ASCII letter case.
    """
    p = F.col(abs_filename)
    lp = ascii_lower(p)
    exts = [e.lower() for e in extensions]
    return (
        (F.col(size) != 0)
        & ~lp.contains("/captureone/")
        & ~p.contains("/.")
        & ~lp.endswith(".xmp")
        & ~p.endswith("/tree.csv")
        & p.contains(".")
        & last_dot_part(lp).isin(exts)
    )


def media_filter(tagged: DataFrame, extensions: Iterable[str] = MEDIA_EXTENSIONS) -> DataFrame:
    """Rows that pass the admission rule, unchanged, repeated rows kept."""
    return tagged.where(is_media_file(extensions=extensions))


def listing_union(listings: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct zone-tagged listing rows over all seven columns, unfiltered."""
    return tag_zones(listings).distinct()


def admitted_listing(
    listings: Mapping[str, DataFrame], extensions: Iterable[str] = MEDIA_EXTENSIONS
) -> DataFrame:
    """Distinct zone-tagged rows that pass the admission rule.

    The rule is applied before the de-duplication so that the scan is filtered
    before any row is shuffled.  The rows are hash-partitioned by path, which
    also satisfies the de-duplication, so every later join on the path (new and
    vanished files, conflicts) reuses this one shuffle of the crawl.  Rows of one
    path that differ in any column (an older snapshot, another size) stay
    separate.
    """
    return distinct_rows(media_filter(tag_zones(listings), extensions))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Rows without repeats, dealt by path."""
    return rows.repartition("abs_filename").distinct()


def listing_conflicts(admitted: DataFrame, tree: DataFrame) -> DataFrame:
    """Admitted paths listed with more than one distinct row.

    ``rows`` is their number of rows, ``snapshots`` the distinct snapshot times
    among them and ``known`` whether the catalog already holds the path.  An
    unknown path in this list would break the catalog key, so a sync refuses it.
    """
    per_path = (
        admitted.groupBy("abs_filename")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("snapshot_time").alias("snapshots"))
        .where(F.col("rows") > 1)
    )
    known = tree.select("abs_filename", F.lit(True).alias("known"))
    return per_path.join(known, "abs_filename", "left").select(
        "abs_filename", "rows", "snapshots", F.coalesce("known", F.lit(False)).alias("known")
    )
