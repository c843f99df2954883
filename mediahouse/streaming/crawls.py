"""Refreshing the warehouse for each complete crawl as it arrives.

Absence from a listing means deletion only in a complete crawl of all three
zones, so the stream does not read listing files directly.  A crawler writes
each crawl to its own folder (``listing_<zone>.parquet`` files) and then one
small completion marker ``{crawl_id, run_ts, listing_folder}`` to the marker
folder; the stream reads the markers, one per micro-batch, in arrival order,
and runs a full refresh per crawl with the crawl's own run time.  The tables
are the state; a crawl already committed is skipped when a batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mediahouse.operators import enrich
from mediahouse.plans.refresh import run_full_refresh
from mediahouse.streaming.common import already_applied, stream_root, stream_warehouse

CRAWL_MARKER = T.StructType(
    [
        T.StructField("crawl_id", T.StringType()),
        T.StructField("run_ts", T.TimestampType()),
        T.StructField("listing_folder", T.StringType()),
    ]
)
DONE_MARKER = "_crawl_done"


def start_crawl_stream(
    spark: SparkSession,
    markers_folder: str,
    seed: str | None,
    location: str,
    captioner: enrich.Captioner,
    extractor: enrich.Extractor | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Run a full refresh for every crawl marker arriving in ``markers_folder``.

    ``captioner`` captions new content.  ``extractor`` is asked about every file still
    without metadata; without one, the reply log of ``seed`` is used."""
    wh = stream_warehouse(spark, location)

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Markers are a few rows per batch: one per complete crawl.
        for m in batch.orderBy("run_ts", "crawl_id").collect():
            if already_applied(wh, DONE_MARKER, m["crawl_id"]):
                continue
            run_full_refresh(
                spark,
                seed,
                wh,
                m["run_ts"],
                crawl=m["listing_folder"],
                captioner=captioner,
                extractor=extractor,
                markers=[(DONE_MARKER, m["crawl_id"], m["listing_folder"])],
            )

    writer = (
        spark.readStream.schema(CRAWL_MARKER)
        .option("maxFilesPerTrigger", 1)
        .json(markers_folder)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{location}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def stream_catalog_refresh(
    spark: SparkSession,
    markers_folder: str,
    seed: str | None,
    root: str | None = None,
    captioner: enrich.Captioner = enrich.describe_captioner,
    extractor: enrich.Extractor | None = None,
) -> DataFrame:
    """Process every crawl marker available now, by default as a dry run that only
    describes previews; returns the summary of every refresh the stream has run so far."""
    location = stream_root(spark, root, "catalog_refresh", markers_folder)
    start_crawl_stream(spark, markers_folder, seed, location, captioner, extractor).awaitTermination()
    return stream_warehouse(spark, location).history("refresh_summary")
