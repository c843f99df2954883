"""Metadata jobs: the enrichment backlog, reply decoding, and the enrichment run.

The extraction service is represented by its replies (``abs_filename, status,
body, received_ts``): by default the reply log ``extractor_replies``, or live
calls made by :func:`mediahouse.operators.enrich.call_extractor`.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediahouse.operators import enrich, reports
from mediahouse.operators import metadata as md
from mediahouse.plans.calls import SLICE, call_in_slices
from mediahouse.plans.common import DEFAULT_RUN_TS, Changes, Inputs, source, state, warehouse
from mediahouse.sources.changes import ENRICHED
from mediahouse.sources.tables import EXTRACTOR_REPLIES
from mediahouse.sources.warehouse import Warehouse


def metadata_backlog(
    spark: SparkSession, folder: str, skip: Iterable[str] | DataFrame | None = None, root: str | None = None
) -> DataFrame:
    """Catalog files still waiting for a hash, EXIF and preview, minus ``skip``."""
    t = source(spark, folder, root)
    return md.metadata_backlog(t["media_tree"], t["media_metadata"], md.skip_frame(spark, skip))


def metadata_backlog_page(
    spark: SparkSession,
    folder: str,
    n: int = md.METADATA_PAGE,
    skip: Iterable[str] | DataFrame | None = None,
    root: str | None = None,
) -> DataFrame:
    """The first ``n`` paths of the metadata backlog, with the more-pages flag."""
    t = source(spark, folder, root)
    backlog = md.metadata_backlog(t["media_tree"], t["media_metadata"], md.skip_frame(spark, skip))
    return md.metadata_backlog_page(backlog, n)


def metadata_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every metadata-service reply decoded into typed values or an error."""
    return md.decode_replies(source(spark, folder)["extractor_replies"])


def exif_fields(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Camera tags of each stored EXIF document."""
    return reports.exif_fields(source(spark, folder, root)["media_metadata"])


def enrich_summary(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Attempted and failed paths of an enrichment run over the whole backlog."""
    t = source(spark, folder, root)
    backlog = md.metadata_backlog(t["media_tree"], t["media_metadata"])
    # The summary joins from the backlog, so replies for other paths drop out
    # there; the backlog is computed once.
    return md.enrich_summary(backlog, md.earliest_usable(md.decode_replies(t["extractor_replies"])))


def enrich_failures(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Backlog paths an enrichment run leaves unresolved, with their last error."""
    t = source(spark, folder, root)
    backlog = md.metadata_backlog(t["media_tree"], t["media_metadata"])
    replies = t["extractor_replies"]
    return md.enrich_failures(backlog, md.stored_from_replies(backlog, replies), replies)


def metadata_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Upsert of the stored rows (EXIF text compacted) plus the replies for
    paths without metadata, with the action taken per path."""
    t = source(spark, folder, root)
    incoming = md.normalized_incoming(t["media_metadata"], t["extractor_replies"])
    return md.metadata_upsert(t["media_metadata"], incoming)


def run_metadata_update(
    t: Inputs,
    wh: Warehouse,
    run_ts: datetime,
    replies: DataFrame | None = None,
    rounds: bool = False,
    markers: list[tuple[str, str, str]] | None = None,
    extractor: enrich.Extractor | None = None,
    partitions: int = enrich.DEFAULT_PARTITIONS,
    slice_size: int = SLICE,
) -> dict[str, str]:
    """Enrich the whole backlog from ``replies`` (default: the reply log), or by
    calling ``extractor`` once per backlog path in ``partitions`` parallel tasks.  Replies
    are kept after every ``slice_size`` paths, so a run after a crash doesn't ask for them again.

    Each backlog path takes its earliest usable reply; the others stay in the
    backlog.  Publishes, in one commit, the new metadata rows, the log's stamps
    ``metadata_add_ts`` and ``hash``, the run summary, the failed paths
    with their last error and, with
    ``rounds``, the page round of every attempted path.  The stored rows are
    written once and reused by all of them.  ``markers`` are extra commit
    entries (a stream records its batch id this way).
    """
    commit = wh.new_commit()
    waiting = wh.stage("metadata_backlog", md.metadata_backlog(t["media_tree"], t["media_metadata"]), commit)
    backlog = wh.read_path(waiting)
    staged = []
    if extractor is not None:
        call = partial(enrich.call_extractor, extractor=extractor, partitions=partitions)
        replies, place = call_in_slices(wh, "metadata_replies", backlog, "abs_filename", call, EXTRACTOR_REPLIES, slice_size)
        staged.append(("metadata_replies", "", place))
    elif replies is None:
        replies = t["extractor_replies"]
    stored_path = wh.stage("metadata_stored", md.stored_from_replies(backlog, replies), commit)
    stored = wh.read_path(stored_path)
    changes = Changes(t, commit)
    # Paths of the backlog have no row yet, so the table only grows.
    changes.append("media_metadata", stored.select(*md.METADATA_COLUMNS))
    changes.log(ENRICHED, stored.select("abs_filename", F.lit(run_ts).cast("timestamp").alias("metadata_add_ts"), "hash"))
    history = {
        # The failed paths are a table of their own, never one array.
        "enrich_summary": md.enrich_summary(backlog, stored).select("total", "failed"),
        "enrich_failures": md.enrich_failures(backlog, stored, replies),
    }
    if rounds:
        ok = stored.select("abs_filename", F.lit(True).alias("stored"))
        history["metadata_rounds"] = (
            md.backlog_rounds(backlog)
            .join(ok, "abs_filename", "left")
            .select("abs_filename", "round", F.coalesce("stored", F.lit(False)).alias("stored"))
        )
    return wh.publish(
        **changes.frames(),
        history=history,
        run_ts=run_ts,
        commit=commit,
        staged=staged + [("metadata_stored", "", stored_path)] + list(markers or []),
    )


def metadata_update(
    spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS, root: str | None = None
) -> DataFrame:
    """Enrich the whole backlog from the reply log; returns the next metadata table."""
    wh = warehouse(spark, root, "metadata", folder)
    run_metadata_update(state(spark, folder, wh, root), wh, run_ts)
    return wh.table("media_metadata")


def metadata_backlog_drain(
    spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS, root: str | None = None
) -> DataFrame:
    """Work the backlog page by page (100 paths, descending); returns the round
    and outcome of every path of the starting backlog."""
    wh = warehouse(spark, root, "metadata", folder)
    paths = run_metadata_update(state(spark, folder, wh, root), wh, run_ts, rounds=True)
    return wh.read_path(paths["metadata_rounds"])
