"""Grouping photos into events by the time they were taken."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediahouse.functions.paths import upper_kind
from mediahouse.operators.reports import COLLECTION, IMAGE_KINDS

TAKEN = "EXIF DateTimeOriginal"


def taken_ts(tag: str) -> Column:
    """The time in the text of a tag, read as UTC; NULL unless it is a real time written as
    ``YYYY:MM:DD HH:MM:SS``."""
    exact = F.col(tag).rlike(r"\A[0-9]{4}:[0-9]{2}:[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.try_to_timestamp(F.when(exact, F.concat(tag, F.lit("Z"))), F.lit("yyyy:MM:dd HH:mm:ssX"))


def photo_events(tree: DataFrame, metadata: DataFrame, gap: timedelta = timedelta(hours=6), zone: str = COLLECTION) -> DataFrame:
    """Every photo of a zone with ``taken_ts`` and its event: ``event_start, event_end`` and the
    number of ``photos``.  An event ends where no photo follows within ``gap``.

    Photos are put in stretches of time as long as the gap.  Those in one stretch are always
    one event, so only the stretches need to be gone through in order.  Their number
    depends on the years covered, not on the number of photos."""
    seconds = int(gap.total_seconds())
    if seconds < 1:
        raise ValueError("the gap between events must be a second or more")
    images = tree.where((F.col("type") == zone) & upper_kind("relative_path").isin(*IMAGE_KINDS)).select("abs_filename")
    taken = metadata.select("abs_filename", F.json_tuple("exif", TAKEN).alias("tag"))
    photos = images.join(taken, "abs_filename", "left").select("abs_filename", taken_ts("tag").alias("taken_ts"))
    stretch = F.floor(F.unix_seconds("taken_ts") / seconds).alias("stretch")
    stretches = (
        photos.where("taken_ts is not null")
        .groupBy(stretch)
        .agg(F.min("taken_ts").alias("first"), F.max("taken_ts").alias("last"), F.count("*").alias("number"))
    )
    in_order = Window.orderBy("stretch")
    apart = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(in_order)) > seconds
    event = Window.partitionBy("event")
    events = (
        stretches.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("event", F.sum("apart").over(in_order))
        .select(
            F.col("stretch").alias("of"),
            F.min("first").over(event).alias("event_start"),
            F.max("last").over(event).alias("event_end"),
            F.sum("number").over(event).alias("photos"),
        )
    )
    return photos.join(events, stretch == F.col("of"), "left").select("abs_filename", "taken_ts", "event_start", "event_end", "photos")
