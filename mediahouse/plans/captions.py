"""Caption jobs: caption views, the current configuration, the caption backlog
and the captioning run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediahouse.functions.ranking import global_position
from mediahouse.operators import captions as cap
from mediahouse.operators import enrich
from mediahouse.operators.metadata import with_previews
from mediahouse.plans.calls import SLICE, call_in_slices
from mediahouse.plans.common import DEFAULT_RUN_TS, Changes, Inputs, source, state, warehouse
from mediahouse.sources.changes import CAPTIONED
from mediahouse.sources.warehouse import Warehouse

# Hashes handed to the captioner per round.
CAPTION_PAGE = 5


class NoCaptionConfiguration(RuntimeError):
    """No captioning configuration is selected (or the selected id is unknown)."""


def latest_caption(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Newest caption of each content hash."""
    return cap.latest_caption(source(spark, folder, root)["image_captions"])


def caption_versions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One caption per hash and creation time."""
    return cap.caption_versions(source(spark, folder, root)["image_captions"])


def current_conf_selection(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Configuration id of the newest selection event."""
    return cap.current_conf_selection(source(spark, folder, root)["caption_selections"])


def current_caption_conf(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Model and prompt of the selected configuration."""
    t = source(spark, folder, root)
    return cap.current_caption_conf(t["caption_configs"], t["caption_selections"])


def caption_backlog(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Uncaptioned previewed content, one representative file per hash."""
    t = source(spark, folder, root)
    return cap.caption_backlog(t["media_metadata"], t["image_captions"])


def collection_caption_backlog(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Uncaptioned previewed content of the collection zone."""
    t = source(spark, folder, root)
    return cap.collection_caption_backlog(t["media_tree"], t["media_metadata"], t["image_captions"])


def caption_backlog_page(spark: SparkSession, folder: str, n: int = CAPTION_PAGE, root: str | None = None) -> DataFrame:
    """First ``n`` hashes of the caption backlog with the more-pages flag."""
    t = source(spark, folder, root)
    return cap.caption_backlog_page(t["media_metadata"], t["image_captions"], n)


def caption_requests(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The model request of every backlog hash under the current configuration."""
    t = source(spark, folder, root)
    conf = cap.current_caption_conf(t["caption_configs"], t["caption_selections"])
    return enrich.caption_requests(cap.caption_backlog(t["media_metadata"], t["image_captions"]), conf)


def selected_conf(t: Inputs) -> tuple[int, DataFrame]:
    """The current configuration id and one-row DataFrame; fails when none is selected."""
    conf = cap.current_caption_conf(t["caption_configs"], t["caption_selections"])
    row = conf.select("id").collect()  # at most one row
    if not row:
        raise NoCaptionConfiguration("no captioning configuration is selected")
    return row[0]["id"], conf


def run_caption_update(
    t: Inputs,
    wh: Warehouse,
    run_ts: datetime,
    captioner: enrich.Captioner,
    partitions: int = enrich.DEFAULT_PARTITIONS,
    rounds: bool = False,
    slice_size: int = SLICE,
) -> dict[str, str]:
    """Caption every backlog hash once with the selected configuration.

    Each hash is requested once, in ``partitions`` parallel tasks; the results are kept after
    every ``slice_size`` hashes, so a run after a crash doesn't request them again.  They are written once and feed the new caption rows (``create_ts = run_ts``), the log
    stamp on each captioned hash's representative path, the run's counts and,
    with ``rounds``, the page round of every hash.  Failed hashes get no caption
    and stay in the backlog; ``caption_results`` keeps their errors.  Everything is published in one commit.
    """
    conf_id, conf = selected_conf(t)
    commit = wh.new_commit()
    pending = cap.pending_by_hash(t["media_metadata"], t["image_captions"])
    backlog = wh.read_path(wh.stage("caption_backlog", pending, commit))

    def call(pending: DataFrame) -> DataFrame:
        # They come in as many partitions as there may be calls at a time.
        return enrich.call_captioner(enrich.caption_requests(pending, conf), captioner, partitions=None)

    def attach(pending: DataFrame) -> DataFrame:
        previews = t.columns("media_metadata", "abs_filename", "preview", among=pending)
        return with_previews(pending, previews).select("hash", "preview")

    results, place = call_in_slices(
        wh, "caption_results", backlog, "hash", call, enrich.CAPTION_RESULT, slice_size, attach, partitions
    )
    ok = results.where(F.col("caption").isNotNull())
    new_rows = cap.caption_rows(ok, conf_id, run_ts)
    captioned_paths = backlog.join(ok.select("hash"), "hash", "left_semi").select("abs_filename")
    summary = results.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("caption").isNull()).alias("failed"),
    )
    history = {"caption_summary": summary}
    if rounds:
        ranked = global_position(backlog.select("hash"), F.asc("hash"))
        history["caption_rounds"] = ranked.join(
            results.select("hash", F.col("caption").isNotNull().alias("captioned")), "hash", "left"
        ).select(
            "hash",
            (F.floor((F.col("position") - 1) / CAPTION_PAGE) + 1).cast("int").alias("round"),
            F.coalesce("captioned", F.lit(False)).alias("captioned"),
        )
    changes = Changes(t, commit)
    changes.append("image_captions", new_rows)
    changes.log(CAPTIONED, captioned_paths.withColumn("caption_add_ts", F.lit(run_ts).cast("timestamp")))
    written = changes.frames()
    return wh.publish(
        tables=written["tables"] | {"caption_new_rows": new_rows},
        appends=written["appends"],
        history=history,
        run_ts=run_ts,
        commit=commit,
        staged=[("caption_results", "", place)],
    )


def caption_update(
    spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS, root: str | None = None
) -> DataFrame:
    """Caption the whole backlog with the offline describing captioner; returns
    the caption rows added."""
    wh = warehouse(spark, root, "captions", folder)
    paths = run_caption_update(state(spark, folder, wh, root), wh, run_ts, enrich.describe_captioner)
    return wh.read_path(paths["caption_new_rows"])


def caption_backlog_drain(
    spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS, root: str | None = None
) -> DataFrame:
    """Work the caption backlog page by page (5 hashes, ascending); returns the
    round and outcome of every hash of the starting backlog."""
    wh = warehouse(spark, root, "captions", folder)
    paths = run_caption_update(state(spark, folder, wh, root), wh, run_ts, enrich.describe_captioner, rounds=True)
    return wh.read_path(paths["caption_rounds"])
