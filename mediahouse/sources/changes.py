"""Tables that are kept as their changes.

A run changes few rows of the catalog, the metadata and the file log, and metadata rows
carry previews.  So these tables are never written anew for a change.  Each run appends the
rows it adds and the paths it removes, with the run's number, and readers put the current
table together:

- ``media_tree`` and ``media_metadata`` are all rows without those whose path was removed by
  a later run;
- ``file_log`` has a row per path, folded from events that each carry only what they set.

Few removed paths go to the rows; many are joined to them by path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mediahouse.sources.tables import FILE_LOG, METADATA, TREE

_RUN = T.StructField("run", T.LongType(), False)

# Events of a file's life.  An added file starts with the stamps it comes with.
ADDED, ENRICHED, CAPTIONED, DELETED = "added", "enriched", "captioned", "deleted"

REMOVED = "removed_files"
EVENTS = "file_events"
STAMPS = [f.name for f in FILE_LOG.fields[1:]]

# The appended tables.
STORED = {
    "media_tree_rows": T.StructType([*TREE.fields, _RUN]),
    "media_metadata_rows": T.StructType([*METADATA.fields, _RUN]),
    REMOVED: T.StructType([T.StructField("abs_filename", T.StringType(), False), _RUN]),
    EVENTS: T.StructType(
        [
            T.StructField("abs_filename", T.StringType(), False),
            _RUN,
            T.StructField("event", T.StringType(), False),
            *[T.StructField(f.name, f.dataType) for f in FILE_LOG.fields[1:]],
        ]
    ),
}
# Which of them holds the rows of a table.
ROWS_OF = {"media_tree": "media_tree_rows", "media_metadata": "media_metadata_rows", "file_log": EVENTS}


def numbered(rows: DataFrame, run: int) -> DataFrame:
    """Rows added, or paths removed, by a run."""
    return rows.withColumn("run", F.lit(run).cast("long"))


def events(rows: DataFrame, event: str, run: int) -> DataFrame:
    """One event per path of ``rows``, with those log stamps that ``rows`` has."""
    kinds = {f.name: f.dataType for f in FILE_LOG.fields}
    stamps = (F.col(c) if c in rows.columns else F.lit(None).cast(kinds[c]).alias(c) for c in STAMPS)
    return rows.select("abs_filename", F.lit(run).cast("long").alias("run"), F.lit(event).alias("event"), *stamps)


def current_rows(rows: DataFrame, removed: DataFrame, columns: Sequence[Column | str] = ("*",)) -> DataFrame:
    """``columns``, the path among them, of the rows whose path no later run removed.

    The columns are computed before the rows meet the removed paths, so where only the length
    of a preview is wanted, no preview is shuffled however many paths were removed.  (An anti
    join would not do: the optimizer computes columns after it.)"""
    gone = removed.groupBy(F.col("abs_filename").alias("_path")).agg(F.max("run").alias("_removed"))
    wanted = rows.drop("run").select(*columns).columns
    return (
        rows.select(*columns, F.col("run").alias("_run"))
        .join(gone, F.col("abs_filename") == F.col("_path"), "left")
        .where(F.col("_removed").isNull() | (F.col("_removed") <= F.col("_run")))
        .select(*wanted)
    )


def folded_log(events: DataFrame) -> DataFrame:
    """The file log: a row for every path that was added and not deleted since.

    Each value comes from the newest event that sets it.  Events for paths without a row,
    such as files that were never logged, give none."""

    def newest(columns: list[str], *kinds: str):
        return F.max(F.when(F.col("event").isin(*kinds), F.struct("run", "event", *columns)))

    return (
        events.groupBy("abs_filename")
        .agg(
            newest(["tree_add_ts"], ADDED, DELETED).alias("life"),
            newest(["metadata_add_ts", "hash"], ADDED, ENRICHED).alias("enriched"),
            newest(["caption_add_ts"], ADDED, CAPTIONED).alias("captioned"),
        )
        .where(F.col("life.event") == ADDED)
        .select("abs_filename", "life.tree_add_ts", "enriched.metadata_add_ts", "captioned.caption_add_ts", "enriched.hash")
    )
