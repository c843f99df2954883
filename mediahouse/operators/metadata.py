"""The metadata backlog, reply decoding, upserts and log stamps.

Work queues are not stored: the backlog is "catalog files with no metadata
yet", derived with an anti-join.  Replies of the metadata service are raw
rows (``abs_filename, status, body, received_ts``), whether they come from a
reply log or from live calls (:mod:`mediahouse.operators.enrich`).
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mediahouse.functions.ranking import global_position
from mediahouse.functions.replies import compact_json, decoded_reply
from mediahouse.functions.sieve import sieved

# Files of this many bytes or more are never enriched.
SIZE_CUTOFF = 1_000_000_000

# Backlog paths handed to the extractor per round.
METADATA_PAGE = 100

METADATA_COLUMNS = ["abs_filename", "hash", "exif", "preview"]


def skip_frame(spark: SparkSession, skip: Iterable[str] | DataFrame | None) -> DataFrame | None:
    """A skip list as a one-column ``abs_filename`` DataFrame (None when empty)."""
    if skip is None:
        return None
    if isinstance(skip, DataFrame):
        return skip.select("abs_filename")
    paths = list(skip)
    if not paths:
        return None
    return spark.createDataFrame([(p,) for p in paths], "abs_filename string")


def metadata_backlog(
    tree: DataFrame,
    metadata: DataFrame,
    skip: DataFrame | None = None,
    cutoff: int = SIZE_CUTOFF,
) -> DataFrame:
    """Catalog files in any zone below ``cutoff`` bytes with no metadata row and
    not in ``skip``: one ``abs_filename`` each."""
    backlog = (
        tree.where(F.col("size") < cutoff)
        .select("abs_filename")
        .join(metadata.select("abs_filename"), "abs_filename", "left_anti")
    )
    if skip is not None:
        backlog = backlog.join(skip, "abs_filename", "left_anti")
    return backlog


def metadata_backlog_page(backlog: DataFrame, n: int = METADATA_PAGE) -> DataFrame:
    """First ``n`` backlog paths in descending code-point order, with
    ``has_more_pages`` (the backlog holds ``n`` or more paths).

    The page is a distributed top-n.  The backlog holds ``n`` or more paths
    exactly when the page is full, so the flag is counted over the page (at
    most ``n`` rows) and the backlog is computed once.
    """
    page = backlog.orderBy(F.desc("abs_filename")).limit(n)
    whole_page = Window.partitionBy()
    return page.select(
        "abs_filename", (F.count(F.lit(1)).over(whole_page) >= n).alias("has_more_pages")
    )


def with_previews(files: DataFrame, metadata: DataFrame) -> DataFrame:
    """``files`` that have metadata (``abs_filename``), with their stored ``preview``.

    Previews are by far the largest values, so jobs choose their files by keys first
    and join previews last, by path."""
    return files.join(metadata.select("abs_filename", "preview"), "abs_filename")


def decode_replies(replies: DataFrame) -> DataFrame:
    """One row per reply: ``abs_filename, received_ts, hash, exif, preview, error``."""
    d = decoded_reply(F.col("status"), F.col("body")).alias("d")
    return replies.select("abs_filename", "received_ts", d).select(
        "abs_filename", "received_ts", "d.hash", "d.exif", "d.preview", "d.error"
    )


def earliest_usable(decoded: DataFrame) -> DataFrame:
    """Per path, its earliest usable reply by ``received_ts``:
    ``abs_filename, hash, exif, preview``."""
    best = F.min_by(F.struct("hash", "exif", "preview"), "received_ts")
    return (
        decoded.where(F.col("error").isNull())
        .groupBy("abs_filename")
        .agg(best.alias("r"))
        .select("abs_filename", "r.hash", "r.exif", "r.preview")
    )


def stored_from_replies(backlog: DataFrame, replies: DataFrame) -> DataFrame:
    """Metadata rows the replies provide for backlog paths (the earliest usable
    reply of each); replies for other paths are ignored."""
    relevant = replies.join(backlog.select("abs_filename"), "abs_filename", "left_semi")
    return earliest_usable(decode_replies(relevant))


def log_metadata_stamps(log: DataFrame, stored: DataFrame, run_ts: datetime) -> DataFrame:
    """Set ``metadata_add_ts = run_ts`` and ``hash`` on the log rows of stored
    paths; no row is added."""
    hit = stored.select("abs_filename", F.col("hash").alias("_hash"), F.lit(True).alias("_hit"))
    joined = log.join(hit, "abs_filename", "left")
    return joined.select(
        "abs_filename",
        "tree_add_ts",
        F.when(F.col("_hit"), F.lit(run_ts).cast("timestamp"))
        .otherwise(F.col("metadata_add_ts"))
        .alias("metadata_add_ts"),
        "caption_add_ts",
        F.when(F.col("_hit"), F.col("_hash")).otherwise(F.col("hash")).alias("hash"),
    )


def enrich_failures(backlog: DataFrame, stored: DataFrame, replies: DataFrame) -> DataFrame:
    """Backlog paths that got no usable reply, with the error of their latest
    reply (``no reply`` when there was none) and its time: ``abs_filename,
    error, received_ts``.  Kept as a table, so any number of failures stays
    distributed.

    Usable replies carry previews, so most of them are left out before the join.  (A semi
    join would not do: the optimizer moves it before that.)"""
    failed = backlog.select("abs_filename").join(stored.select("abs_filename"), "abs_filename", "left_anti")
    last = (
        decode_replies(sieved(replies, failed, "abs_filename").join(failed, "abs_filename"))
        .groupBy("abs_filename")
        .agg(F.max(F.struct("received_ts", "error")).alias("r"))
        .select("abs_filename", "r.error", "r.received_ts")
    )
    return failed.join(last, "abs_filename", "left").select(
        "abs_filename", F.coalesce("error", F.lit("no reply")).alias("error"), "received_ts"
    )


def enrich_summary(backlog: DataFrame, stored: DataFrame) -> DataFrame:
    """One row: ``total`` backlog paths attempted, ``failed`` without a usable
    reply, and ``failed_paths`` sorted by code point."""
    outcome = backlog.join(
        stored.select("abs_filename", F.lit(True).alias("_ok")), "abs_filename", "left"
    )
    failed = F.col("_ok").isNull()
    return outcome.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(failed).alias("failed"),
        F.sort_array(F.collect_list(F.when(failed, F.col("abs_filename")))).alias("failed_paths"),
    )


def metadata_upsert(metadata: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` rows by path, with the action taken.

    ``insert`` for a new path; ``update`` when hash, EXIF text or preview differ
    (NULL equals NULL), taking all three incoming values, a NULL preview
    included; ``keep`` otherwise with the stored values.  Stored paths absent
    from ``incoming`` are kept unchanged.
    """
    s = metadata.select(
        "abs_filename", F.lit(True).alias("s_in"), *[F.col(c).alias(f"s_{c}") for c in METADATA_COLUMNS[1:]]
    )
    i = incoming.select(
        "abs_filename", F.lit(True).alias("i_in"), *[F.col(c).alias(f"i_{c}") for c in METADATA_COLUMNS[1:]]
    )
    j = s.join(i, "abs_filename", "full_outer")
    differs = ~(
        F.col("s_hash").eqNullSafe(F.col("i_hash"))
        & F.col("s_exif").eqNullSafe(F.col("i_exif"))
        & F.col("s_preview").eqNullSafe(F.col("i_preview"))
    )
    stored = F.col("s_in").isNotNull()
    action = (
        F.when(~stored, F.lit("insert"))
        .when(F.col("i_in").isNotNull() & differs, F.lit("update"))
        .otherwise(F.lit("keep"))
    )
    take_incoming = action != "keep"
    return j.select(
        "abs_filename",
        *[
            F.when(take_incoming, F.col(f"i_{c}")).otherwise(F.col(f"s_{c}")).alias(c)
            for c in METADATA_COLUMNS[1:]
        ],
        action.alias("action"),
    )


def normalized_incoming(metadata: DataFrame, replies: DataFrame) -> DataFrame:
    """Incoming rows for an upsert: every stored row with its EXIF text compacted,
    plus the earliest usable reply of each path without a stored row."""
    restated = metadata.select(
        "abs_filename", "hash", compact_json(F.col("exif")).alias("exif"), "preview"
    )
    fresh = earliest_usable(decode_replies(replies)).join(
        metadata.select("abs_filename"), "abs_filename", "left_anti"
    )
    return restated.unionByName(fresh)


def backlog_rounds(backlog: DataFrame, n: int = METADATA_PAGE) -> DataFrame:
    """The round in which paging through ``backlog`` takes each path.

    Each round takes the first ``n`` remaining paths in descending order and
    every path leaves the backlog in its round (stored, or skipped for the rest
    of the run), so the pages are consecutive slices of the starting order and
    round = 1 + (position - 1) div n.
    """
    ranked = global_position(backlog.select("abs_filename"), F.desc("abs_filename"))
    return ranked.select(
        "abs_filename", (F.floor((F.col("position") - 1) / n) + 1).cast("int").alias("round")
    )
