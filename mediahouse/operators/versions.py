"""When each file appeared, changed and disappeared, rebuilt from the crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mediahouse.operators.listing import is_media_file

VERSION = "abs_filename string, size bigint, last_modified_ts bigint, valid_from timestamp, valid_to timestamp"


def file_versions(listings: DataFrame, crawls: DataFrame, earlier: DataFrame | None = None, done: DataFrame | None = None) -> DataFrame:
    """One row per longest run of successive crawls that list a path with the same size and
    time: ``abs_filename, size, last_modified_ts, valid_from, valid_to``.

    ``crawls`` has the ``crawl_ts`` of every complete crawl and ``listings`` what they listed;
    other listings are ignored.  Of several rows for a path the newest counts.  To go on from
    earlier crawls, give their last ``crawl_ts`` as the one row of ``done``, their versions
    that were still valid then as ``earlier``, and only the crawls after it."""
    times = crawls.select("crawl_ts").distinct()
    if done is not None:
        times = times.unionByName(done.select("crawl_ts"))
    # One row per crawl.
    order = Window.orderBy("crawl_ts")
    times = times.select("crawl_ts", F.row_number().over(order).alias("number"), F.lead("crawl_ts").over(order).alias("next_ts"))

    newest = F.max(F.struct("snapshot_time", "last_modified_ts", "size")).alias("now")
    seen = listings.where(is_media_file()).groupBy("crawl_ts", "abs_filename").agg(newest)
    seen = seen.select("crawl_ts", "abs_filename", "now.size", "now.last_modified_ts", F.lit(None).cast("timestamp").alias("since"))
    if earlier is not None:
        # What was valid after the last crawl is what that crawl listed.
        last = earlier.select("abs_filename", "size", "last_modified_ts", F.col("valid_from").alias("since"))
        seen = seen.unionByName(last.crossJoin(F.broadcast(done.select("crawl_ts"))))  # one row
    seen = seen.join(times, "crawl_ts")

    path = Window.partitionBy("abs_filename").orderBy("number")
    before = F.lag(F.struct(F.col("number") + 1, "size", "last_modified_ts")).over(path)
    changed = ~F.struct("number", "size", "last_modified_ts").eqNullSafe(before)
    runs = seen.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(path))
    return runs.groupBy("abs_filename", "version").agg(
        F.first("size").alias("size"),
        F.first("last_modified_ts").alias("last_modified_ts"),
        F.min(F.coalesce("since", "crawl_ts")).alias("valid_from"),
        F.max_by("next_ts", "number").alias("valid_to"),
    ).drop("version")
