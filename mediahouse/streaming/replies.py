"""Applying metadata-service replies as they arrive.

Each micro-batch of replies is one enrichment run: for every path still in
the backlog its earliest usable reply of the batch is stored, the log is
stamped, and both are published in one commit together with the batch id.  A
stored path leaves the backlog, so later replies for it are ignored, and a
replayed batch finds its id already committed and does nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mediahouse.plans.common import Inputs
from mediahouse.plans.metadata import run_metadata_update
from mediahouse.sources.tables import stream_table
from mediahouse.streaming.common import already_applied, stream_root, stream_warehouse

BATCH_MARKER = "_replies_batch"


def start_replies_stream(
    spark: SparkSession, seed: str, replies_folder: str, location: str, available_now: bool = True
) -> StreamingQuery:
    """Stream the replies in ``replies_folder`` into the metadata kept under
    ``location`` (tables not yet published there are read from ``seed``)."""
    wh = stream_warehouse(spark, location)

    def apply(batch: DataFrame, batch_id: int) -> None:
        key = str(batch_id)
        if already_applied(wh, BATCH_MARKER, key):
            return
        run_ts = batch.agg(F.max("received_ts")).first()[0]
        if run_ts is None:  # empty batch
            return
        run_metadata_update(
            Inputs(spark, seed=seed, wh=wh), wh, run_ts, replies=batch, markers=[(BATCH_MARKER, key, "")]
        )

    writer = (
        stream_table(spark, replies_folder, "extractor_replies")
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{location}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def stream_metadata_replies(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Apply the replies in ``folder`` to the catalog in ``folder`` as a stream and
    return the metadata table after the last batch."""
    location = stream_root(spark, root, "metadata_replies", folder)
    start_replies_stream(spark, folder, folder, location).awaitTermination()
    return Inputs(spark, seed=folder, wh=stream_warehouse(spark, location))["media_metadata"]
