"""Caption versions, the captioning configuration, and the caption backlog.

Captions hang off content hashes, so copies and moved files share them.
"First row per key" is written as a partial aggregation (``max`` over a
struct of the ordering keys), which combines map-side before the shuffle,
so a hash held by many rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mediahouse.operators.metadata import with_previews


def latest_caption(captions: DataFrame) -> DataFrame:
    """Newest caption per hash: greatest ``create_ts``, then ``caption_conf_id``,
    then ``caption`` by code point.  All configuration ids count."""
    best = F.max(F.struct("create_ts", "caption_conf_id", "caption"))
    return captions.groupBy("hash").agg(best.alias("best")).select("hash", "best.caption")


def caption_versions(captions: DataFrame) -> DataFrame:
    """One caption per distinct (create_ts, hash), so every version survives.

    Among rows of one pair the greatest ``caption_conf_id``, then ``caption``, wins.
    """
    best = F.max(F.struct("caption_conf_id", "caption"))
    return captions.groupBy("create_ts", "hash").agg(best.alias("best")).select(
        "hash", "best.caption"
    )


def current_conf_selection(selections: DataFrame) -> DataFrame:
    """``caption_conf_id`` of the newest selection; no row when there is none."""
    return (
        selections.groupBy()
        .agg(F.max_by("caption_conf_id", "selection_ts").alias("caption_conf_id"))
        .where(F.col("caption_conf_id").isNotNull())
    )


def current_caption_conf(configs: DataFrame, selections: DataFrame) -> DataFrame:
    """The selected configuration ``id, model, prompt``; no row without a selection
    or for an unknown id.  The selection is one row, so it is broadcast."""
    selected = F.broadcast(
        current_conf_selection(selections).select(F.col("caption_conf_id").alias("id"))
    )
    return configs.join(selected, "id").select("id", "model", "prompt")


def pending_by_hash(metadata: DataFrame, captions: DataFrame) -> DataFrame:
    """Uncaptioned previewed content, one row per hash.

    Columns ``hash, abs_filename`` (greatest path by code point) and ``files``
    (previewed rows of the hash).  Previewed files and caption hashes are grouped
    together by hash and a group is kept when it holds no caption: one shuffle
    whose rows are combined per hash on the map side, so a hash shared by many
    files or captions never lands whole in one task (an anti-join would shuffle
    every file row by hash).
    """
    files = metadata.where(F.col("preview").isNotNull()).select(
        "hash", "abs_filename", F.lit(1).alias("file"), F.lit(False).alias("captioned")
    )
    captioned = captions.select(
        "hash", F.lit(None).cast("string").alias("abs_filename"), F.lit(0).alias("file"), F.lit(True).alias("captioned")
    )
    return (
        files.unionByName(captioned)
        .groupBy("hash")
        .agg(
            F.max("abs_filename").alias("abs_filename"),
            F.sum("file").cast("long").alias("files"),
            F.max("captioned").alias("captioned"),
        )
        .where(~F.col("captioned") & (F.col("files") > 0))
        .drop("captioned")
    )


def caption_backlog(metadata: DataFrame, captions: DataFrame) -> DataFrame:
    """Hashes with a preview and no caption, with their representative file.  Previews
    are fetched by path once the files are chosen."""
    return with_previews(pending_by_hash(metadata, captions), metadata).select("hash", "preview", "abs_filename")


def collection_caption_backlog(
    tree: DataFrame, metadata: DataFrame, captions: DataFrame, zone: str = "collection"
) -> DataFrame:
    """The caption backlog restricted to files of one zone before the
    representative is chosen."""
    in_zone = tree.where(F.col("type") == zone).select("abs_filename")
    return caption_backlog(metadata.join(in_zone, "abs_filename", "left_semi"), captions)


def caption_backlog_page(metadata: DataFrame, captions: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` backlog hashes in ascending order, with ``has_more_pages``.

    The flag counts pending *files* (before one row is kept per hash) and is true
    when there are ``n`` or more.  The page is a distributed top-n, and the flag
    follows from the page alone: a full page means at least ``n`` files, and a
    short page is the whole backlog, whose files it sums.  So the backlog is
    computed once and the flag is counted over at most ``n`` rows.
    """
    page = pending_by_hash(metadata, captions).orderBy("hash").limit(n)
    whole_page = Window.partitionBy()
    full = F.count(F.lit(1)).over(whole_page) >= n
    enough_files = F.sum("files").over(whole_page) >= n
    page = page.withColumn("has_more_pages", full | enough_files)
    # The page is at most n rows, so it goes to the previews.
    found = with_previews(F.broadcast(page), metadata)
    return found.select("hash", "preview", "abs_filename", "has_more_pages").orderBy("hash").limit(n)


def caption_rows(generated: DataFrame, conf_id: int, run_ts) -> DataFrame:
    """Caption versions for ``generated`` (``hash, caption``) under configuration ``conf_id``,
    stamped ``run_ts``."""
    return generated.select(
        "hash",
        F.lit(conf_id).cast("long").alias("caption_conf_id"),
        "caption",
        F.lit(run_ts).cast("timestamp").alias("create_ts"),
    )


def caption_append(captions: DataFrame, generated: DataFrame, conf_id: int, run_ts) -> DataFrame:
    """The caption table with the new versions of ``generated``."""
    return captions.unionByName(caption_rows(generated, conf_id, run_ts))


def caption_log_stamps(log: DataFrame, captioned: DataFrame, run_ts) -> DataFrame:
    """Set ``caption_add_ts = run_ts`` on the log row of each captioned hash's
    representative path (``captioned`` holds ``abs_filename``); other rows unchanged."""
    hit = captioned.select("abs_filename", F.lit(True).alias("_hit"))
    return log.join(hit, "abs_filename", "left").select(
        "abs_filename",
        "tree_add_ts",
        "metadata_add_ts",
        F.when(F.col("_hit"), F.lit(run_ts).cast("timestamp"))
        .otherwise(F.col("caption_add_ts"))
        .alias("caption_add_ts"),
        "hash",
    )
