"""One end-to-end run over the warehouse state: sync, enrich, caption, report.

Every step reads what the previous step wrote, all with the same run time, and everything is
published in one commit.  A rerun of the
same crawl is harmless: the sync finds no change, the backlogs hold only what
failed before, and the reports replace their rows for that run time.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from mediahouse.operators import enrich, lifecycle
from mediahouse.operators.sync import SyncConflict
from mediahouse.plans.captions import caption_update, run_caption_update
from mediahouse.plans.catalog import catalog_sync, run_catalog_sync
from mediahouse.plans.common import DEFAULT_RUN_TS, Inputs, warehouse
from mediahouse.plans.metadata import metadata_update, run_metadata_update
from mediahouse.plans.reports import run_mart_refresh
from mediahouse.sources.tables import ZONES
from mediahouse.sources.warehouse import Warehouse, run_key

SUMMARY_COLUMNS = (
    "new_files",
    "vanished_files",
    "catalog_files",
    "metadata_stored",
    "metadata_failed",
    "captions_added",
    "captions_failed",
)

HISTORY_SCHEMA = (
    "crawl_ts timestamp, refused boolean, new_files long, vanished_files long, stored long, failed long, captioned long"
)


def run_full_refresh(
    spark: SparkSession,
    seed: str | None,
    wh: Warehouse,
    run_ts: datetime,
    captioner: enrich.Captioner,
    crawl: str | dict[str, DataFrame] | None = None,
    partitions: int = enrich.DEFAULT_PARTITIONS,
    markers: list[tuple[str, str, str]] | None = None,
    extractor: enrich.Extractor | None = None,
    replies: DataFrame | None = None,
) -> DataFrame:
    """Sync the catalog with ``crawl``, enrich the metadata backlog (from
    ``replies``, by default the reply log, or by calling ``extractor``), caption new content, then refresh the six
    reports, and publish everything with a one-row summary of the run (plus any
    ``markers``) in one commit.  A refresh that fails changes nothing, but the services'
    answers are kept for the next one.  Tables not yet in the
    warehouse are read from ``seed``.  Returns the summary row."""

    t = Inputs(spark, seed=seed, wh=wh, crawl=crawl)
    # Each step reads what the ones before it wrote, and all of it is published at the end.
    with wh.one_commit():
        synced = run_catalog_sync(t, wh, run_ts)
        enriched = run_metadata_update(t, wh, run_ts, replies, extractor=extractor, partitions=partitions)
        captioned = run_caption_update(t, wh, run_ts, captioner, partitions)
        read = wh.read_path
        delta = read(synced["sync_delta"])
        figures = [
            delta.agg(
                F.count_if(F.col("change") == "new").alias("new_files"),
                F.count_if(F.col("change") == "vanished").alias("vanished_files"),
            ),
            t["media_tree"].agg(F.count(F.lit(1)).alias("catalog_files")),
            read(enriched["metadata_stored"]).agg(F.count(F.lit(1)).alias("metadata_stored")),
            read(enriched["enrich_summary"]).select(F.col("failed").alias("metadata_failed")),
            read(captioned["caption_new_rows"]).agg(F.count(F.lit(1)).alias("captions_added")),
            read(captioned["caption_summary"]).select(F.col("failed").alias("captions_failed")),
        ]
        summary = figures[0]
        for f in figures[1:]:
            summary = summary.crossJoin(f)  # one-row frames
        summary = summary.select(F.lit(run_ts).cast("timestamp").alias("run_ts"), *SUMMARY_COLUMNS)
        paths = run_mart_refresh(t, wh, run_ts, {"refresh_summary": summary}, markers)
    return wh.read_path(paths["refresh_summary"])


def full_refresh(
    spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS, root: str | None = None
) -> DataFrame:
    """One end-to-end run from the tables in ``folder``, or those that earlier runs published
    under the same ``root``, with the offline describing captioner; returns its summary."""
    wh = warehouse(spark, root, "full_refresh", folder)
    return run_full_refresh(spark, folder, wh, run_ts, enrich.describe_captioner)


def staged_refresh(
    spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS, root: str | None = None
) -> DataFrame:
    """Sync, enrich, caption and report as separate jobs, each on the tables the earlier
    ones published; returns where every file of the final catalog stands.  A job that
    fails stops the ones after it."""
    place = warehouse(spark, root, "staged_refresh", folder).root
    for job in (catalog_sync, metadata_update, caption_update):
        job(spark, folder, run_ts, root=place)
    wh = Warehouse(spark, place)
    t = Inputs(spark, seed=folder, wh=wh)
    run_mart_refresh(t, wh, run_ts)
    return lifecycle.file_standings(t["media_tree"], t["media_metadata"], t["image_captions"], t["file_log"])


def separate_crawls(
    listings: DataFrame, run_times: list[datetime], place: str
) -> Callable[[datetime], dict[str, DataFrame]]:
    """The listings by zone of each crawl in ``run_times``.

    A refresh reads its crawl several times.  Where there are several crawls, each is
    written to folders of its own first, so that no refresh reads the others'."""
    columns = listings.columns
    if len(run_times) > 1:
        wanted = listings.where(F.col("crawl_ts").isin(run_times))
        wanted.withColumns({"_crawl": F.unix_micros("crawl_ts"), "_zone": F.col("type")}).write.partitionBy(
            "_crawl", "_zone"
        ).parquet(place)
        kinds = StructType([*listings.schema.fields, StructField("_crawl", LongType()), StructField("_zone", StringType())])
        listings = listings.sparkSession.read.schema(kinds).parquet(place)

    def crawl(run_ts: datetime) -> dict[str, DataFrame]:
        if "_crawl" not in listings.columns:
            listed = listings.where(F.col("crawl_ts") == F.lit(run_ts))
            return {zone: listed.where(F.col("type") == zone) for zone in ZONES}
        listed = listings.where(F.col("_crawl") == F.unix_micros(F.lit(run_ts)))
        return {zone: listed.where(F.col("_zone") == zone).select(*columns) for zone in ZONES}

    return crawl


def refresh_summary(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Refresh the library once per complete crawl, oldest first, and return the history
    of what each refresh did.

    A crawl that would break the catalog's key is refused: it changes nothing, its
    counts are NULL, and later crawls still run.  Crawls already in the history are
    not run again.
    """
    wh = warehouse(spark, root, "refresh_summary", folder, lasting=True)
    t = Inputs(spark, seed=folder)
    # One row per crawl, each of which is a whole refresh below.
    times = [r[0] for r in t["crawls"].select(F.unix_micros("crawl_ts")).distinct().collect()]
    run_times = [datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=m) for m in sorted(times)]
    waiting = [run_ts for run_ts in run_times if not wh.has_entry("refresh_summary", run_key(run_ts))]
    listings = separate_crawls(t["crawl_listings"], waiting, f"{wh.root}/separate_crawls/c={wh.new_commit()}")
    for run_ts in waiting:
        crawl = listings(run_ts)
        replies = t["extractor_replies"].where(F.col("received_ts") <= F.lit(run_ts))
        try:
            run_full_refresh(spark, folder, wh, run_ts, enrich.describe_captioner, crawl, replies=replies)
        except SyncConflict:
            refused = spark.range(1).select(
                F.lit(run_ts).cast("timestamp").alias("run_ts"),
                *(F.lit(None).cast("long").alias(c) for c in SUMMARY_COLUMNS),
            )
            wh.publish(history={"refresh_summary": refused}, run_ts=run_ts)
    if not times:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return wh.history("refresh_summary").select(
        F.col("run_ts").alias("crawl_ts"),
        F.col("catalog_files").isNull().alias("refused"),
        "new_files",
        "vanished_files",
        F.col("metadata_stored").alias("stored"),
        F.col("metadata_failed").alias("failed"),
        F.col("captions_added").alias("captioned"),
    )
