"""Looking after the library: edited files, the trash, and its growth over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRASH = "trash"


def edited_files(admitted: DataFrame, tree: DataFrame, metadata: DataFrame) -> DataFrame:
    """Catalog files whose newest listed row has another size or time than the catalog:
    ``abs_filename``, the listed ``size`` and ``last_modified_ts``, and ``old_hash``."""
    newest = F.max(F.struct("snapshot_time", "last_modified_ts", "size")).alias("now")
    listed = admitted.groupBy("abs_filename").agg(newest)
    known = tree.select("abs_filename", F.struct("size", "last_modified_ts").alias("was"))
    edited = listed.join(known, "abs_filename").where(
        (F.col("now.size") != F.col("was.size")) | (F.col("now.last_modified_ts") != F.col("was.last_modified_ts"))
    )
    hashes = metadata.select("abs_filename", F.col("hash").alias("old_hash"))
    return edited.select("abs_filename", "now.size", "now.last_modified_ts").join(hashes, "abs_filename", "left")


def with_edits(tree: DataFrame, edited: DataFrame) -> DataFrame:
    """The catalog with the size and time of the edited files as listed now."""
    new = edited.select("abs_filename", F.struct("size", "last_modified_ts").alias("now"))
    joined = tree.join(new, "abs_filename", "left")
    return joined.withColumns(
        {c: F.coalesce(F.col(f"now.{c}"), F.col(c)) for c in ("size", "last_modified_ts")}
    ).select(*tree.columns)


def trash_review(tree: DataFrame, metadata: DataFrame) -> DataFrame:
    """Each file in the trash with the number of ``copies`` of its content elsewhere.
    ``last_copy`` tells that emptying the trash loses the content; both are NULL for a
    file without metadata, whose content is unknown."""
    hashes = metadata.select("abs_filename", "hash")
    elsewhere = tree.where(F.col("type") != TRASH).select("abs_filename").join(hashes, "abs_filename")
    copies = elsewhere.groupBy("hash").agg(F.count("*").alias("found"))
    trash = tree.where(F.col("type") == TRASH).select("abs_filename", "size").join(hashes, "abs_filename", "left")
    number = F.when(F.col("hash").isNotNull(), F.coalesce("found", F.lit(0).cast("long")))
    return trash.join(copies, "hash", "left").select(
        "abs_filename", "size", "hash", number.alias("copies"), (number == 0).alias("last_copy")
    )


def _month(stamp: str) -> Column:
    """First day of the UTC month of a timestamp, whatever the session's time zone."""
    day = F.expr(f"date_add(date'1970-01-01', cast(floor(unix_micros({stamp}) / 86400000000) as int))")
    return F.trunc(day, "month")


def library_history(log: DataFrame, deleted_log: DataFrame) -> DataFrame:
    """Per month: lives ``added, enriched, captioned, deleted`` in it, and those ``live``
    and ``waiting`` for metadata at its end.

    A life is one row of either log.  It becomes one row per event with the change that
    this makes to every figure, so only monthly sums are added up over time."""
    stamps = {"added": "tree_add_ts", "enriched": "metadata_add_ts", "captioned": "caption_add_ts", "deleted": "tree_del_ts"}
    lives = log.withColumn("tree_del_ts", F.lit(None).cast("timestamp")).select(*stamps.values())
    lives = lives.unionByName(deleted_log.select(*stamps.values())).select(*(_month(c).alias(k) for k, c in stamps.items()))
    # A life that ended, or got metadata, before it began was never live, or waiting.
    ends = {
        "live": F.greatest("added", "deleted"),
        "waiting": F.greatest("added", F.least("deleted", "enriched")),
    }
    over = {"live": F.col("deleted").isNotNull(), "waiting": F.coalesce("deleted", "enriched").isNotNull()}
    event = lambda month, kind, change: F.struct(month.alias("month"), F.lit(kind).alias("kind"), F.lit(change).alias("change"))
    events = [event(F.col(k), k, 1) for k in stamps]
    events += [event(F.when(F.col("added").isNotNull(), F.col("added")), k, 1) for k in ends]
    events += [event(F.when(over[k] & F.col("added").isNotNull(), ends[k]), k, -1) for k in ends]
    figures = [*stamps, *ends]
    changes = (
        lives.select(F.explode(F.array(*events)).alias("e"))
        .where("e.month is not null")
        .groupBy("e.month")
        .agg(*(F.sum(F.when(F.col("e.kind") == k, F.col("e.change")).otherwise(0)).alias(k) for k in figures))
    )
    span = changes.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null")
    months = span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    # One row per month: few enough for one running sum.
    so_far = Window.orderBy("month")
    monthly = months.join(changes, "month", "left").fillna(0, figures)
    return monthly.select("month", *stamps, *(F.sum(k).over(so_far).alias(k) for k in ends))
