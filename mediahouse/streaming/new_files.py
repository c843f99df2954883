"""Change detection as a stream: admitted files unknown to the catalog.

The three zone listings are read as file streams with their declared schema.
Each row is tagged with its zone, filtered by the admission rule and
anti-joined with the catalog (a static table during the run).

A listing repeats rows, also much later, and each row is reported once.  What must be
remembered for that is only what was reported and is still unknown to the catalog: once
the catalog holds a path, its rows are stopped there.  So every batch rewrites that short
table without the paths that the catalog has learned, and commits it together with the
batch's new rows and its number.  A replayed batch finds its number and does nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mediahouse.operators.listing import media_filter, tag_zones
from mediahouse.plans.common import source
from mediahouse.sources.tables import LISTING_TABLES, ZONED_LISTING, stream_table
from mediahouse.streaming.common import already_applied, stream_root, stream_warehouse

BATCH_MARKER = "_new_files_batch"
REPORTED = "new_files"
WAITING = "waiting_files"


def new_files_stream(spark: SparkSession, listing_folder: str, tree: DataFrame) -> DataFrame:
    """Streaming DataFrame of admitted rows whose path ``tree`` lacks, repeated rows included."""
    listings = {zone: stream_table(spark, listing_folder, table) for zone, table in LISTING_TABLES.items()}
    unknown = media_filter(tag_zones(listings)).join(tree.select("abs_filename"), "abs_filename", "left_anti")
    return unknown.select(*ZONED_LISTING.fieldNames())


def start_new_files_stream(
    spark: SparkSession, listing_folder: str, tree: DataFrame, location: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream into the tables ``new_files``, every row reported, and
    ``waiting_files``, those that ``tree`` lacks, of the warehouse under ``location``."""
    wh = stream_warehouse(spark, location)
    columns = ZONED_LISTING.fieldNames()

    def report(batch: DataFrame, batch_id: int) -> None:
        key = str(batch_id)
        if already_applied(wh, BATCH_MARKER, key):
            return
        waiting = wh.table(WAITING) if wh.published(WAITING) else spark.createDataFrame([], ZONED_LISTING)
        fresh = batch.dropDuplicates().join(waiting, columns, "left_anti")
        with wh.one_commit():
            written = wh.publish(appends={REPORTED: fresh}, staged=[(BATCH_MARKER, key, "")])
            # The folder may hold earlier rows too, where appended ones were merged.
            known = waiting.unionByName(wh.read_path(written[REPORTED])).dropDuplicates()
            wh.publish(tables={WAITING: known.join(tree.select("abs_filename"), "abs_filename", "left_anti").select(*columns)})

    writer = (
        new_files_stream(spark, listing_folder, tree)
        .writeStream.foreachBatch(report)
        .option("checkpointLocation", f"{location}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def stream_new_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the stream over the listings in ``folder`` until no file is left and
    return every row it has reported so far."""
    location = stream_root(spark, root, "new_files", folder)
    start_new_files_stream(spark, folder, source(spark, folder)["media_tree"], location).awaitTermination()
    wh = stream_warehouse(spark, location)
    if not wh.published(REPORTED):  # no listing has arrived yet
        return spark.createDataFrame([], ZONED_LISTING)
    return wh.table(REPORTED).select(*ZONED_LISTING.fieldNames())
