"""What the jobs share: the default run time and where tables come from and go."""

from __future__ import annotations

import hashlib
import os
import time
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession

from mediahouse.functions.sieve import sieved
from mediahouse.sources.changes import ADDED, EVENTS, REMOVED, ROWS_OF, events, numbered
from mediahouse.sources.tables import LISTING_TABLES, SCHEMAS, TableFolder, listing_scan
from mediahouse.sources.warehouse import Warehouse, default_root

# Run time used when a job is given none; a scheduler passes its own.
DEFAULT_RUN_TS = datetime(2026, 12, 1, 3, 0, 0, tzinfo=timezone.utc)


class Inputs:
    """The tables a job reads.

    A table comes from the warehouse when it has been published there, else from
    the ``seed`` folder (one ``<table>.parquet`` each).  The zone listings come
    from ``crawl``, a folder of the same layout (by default the seed folder) or
    DataFrames by zone.
    """

    def __init__(
        self,
        spark: SparkSession,
        seed: str | None = None,
        wh: Warehouse | None = None,
        crawl: str | dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.seed = TableFolder(spark, seed) if seed else None
        self.wh = wh
        self.crawl = crawl or seed

    def published(self, name: str) -> bool:
        return self.wh is not None and self.wh.published(name)

    def __getitem__(self, name: str) -> DataFrame:
        if self.published(name):
            return self.wh.table(name)
        if self.seed is None:
            raise LookupError(f"no source for table {name}")
        return self.seed[name]

    def columns(self, name: str, *columns: Column | str, among: DataFrame | None = None) -> DataFrame:
        """Columns of a table, the path among them, or values made of its columns.  Putting the
        table together shuffles only these, not the large values that they are made of.

        ``among`` leaves out most rows whose path it doesn't have, for a join with it."""
        if self.published(name):
            return self.wh.table(name, columns, among)
        rows = self[name]
        return (rows if among is None else sieved(rows, among, "abs_filename")).select(*columns)

    def extension_history(self) -> DataFrame:
        """Extension counts over time: the stored history and every report run published since."""
        stored = self["extension_history"]
        try:
            runs = self.wh.history("files_by_extension") if self.wh else None
        except LookupError:
            runs = None
        return stored.unionByName(runs) if runs else stored

    def listings(self) -> dict[str, DataFrame]:
        """The three zone listings of the crawl, keyed by zone."""
        if isinstance(self.crawl, dict):
            return self.crawl
        return {
            zone: listing_scan(self.spark, f"{self.crawl.rstrip('/')}/{table}.parquet")
            for zone, table in LISTING_TABLES.items()
        }


class Changes:
    """What one step changes in the tables of a warehouse.

    Only the changes are written.  Where a table isn't in the warehouse yet, its rows of
    before are written with them."""

    def __init__(self, t: Inputs, commit: str):
        self._inputs, self._run = t, int(commit)
        self._added: dict[str, DataFrame] = {}

    def _add(self, name: str, rows: DataFrame) -> None:
        self._added[name] = self._added[name].unionByName(rows) if name in self._added else rows

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows to a table; of the file log, use :meth:`log`."""
        self._add(ROWS_OF.get(name, name), numbered(rows, self._run) if name in ROWS_OF else rows)

    def remove(self, paths: DataFrame) -> None:
        """Take paths out of the catalog and the metadata.  Rows that this step appends stay."""
        self._add(REMOVED, numbered(paths.select("abs_filename"), self._run))

    def log(self, event: str, rows: DataFrame) -> None:
        """Note an event for each path, with the stamps that ``rows`` has."""
        self._add(EVENTS, events(rows, event, self._run))

    def _before(self, name: str) -> DataFrame | None:
        t = self._inputs
        if name == REMOVED:
            return None
        if name == EVENTS:
            return events(t["file_log"], ADDED, 0)
        table = next((table for table, rows in ROWS_OF.items() if rows == name), name)
        return t[table] if table == name else numbered(t[table], 0)

    def frames(self) -> dict[str, dict[str, DataFrame]]:
        """The arguments ``tables`` and ``appends`` of :meth:`Warehouse.publish`."""
        t, tables, appends = self._inputs, {}, {}
        if REMOVED in self._added:
            # Rows can only be removed from tables that the warehouse has.
            for table in ("media_tree", "media_metadata"):
                if ROWS_OF[table] not in self._added and not t.published(ROWS_OF[table]):
                    tables[ROWS_OF[table]] = self._before(ROWS_OF[table])
        for name, rows in self._added.items():
            if t.published(name):
                appends[name] = rows
            else:
                before = self._before(name)
                tables[name] = rows if before is None else before.unionByName(rows)
        return {"tables": tables, "appends": appends}


# Runs that remove files after which the tables kept as changes are written whole.
SETTLE_AFTER = 50


def settle(t: Inputs, wh: Warehouse) -> None:
    """Write the tables kept as changes whole, once removals have piled up, so that readers
    don't carry them along for ever."""
    if not t.published(REMOVED) or wh.appended_count(REMOVED) < SETTLE_AFTER:
        return
    tables = {ROWS_OF[name]: numbered(t[name], 0) for name in ("media_tree", "media_metadata")}
    tables |= {EVENTS: events(t["file_log"], ADDED, 0), REMOVED: wh.table(REMOVED).limit(0)}
    wh.publish(tables=tables)


def source(spark: SparkSession, folder: str, root: str | None = None) -> Inputs:
    """The tables of a job that publishes nothing: those that other jobs published under
    ``root``, if given, and the rest from ``folder`` (one ``<table>.parquet`` each)."""
    return Inputs(spark, seed=folder, wh=Warehouse(spark, root) if root else None)


def state(spark: SparkSession, folder: str, wh: Warehouse, root: str | None) -> Inputs:
    """The input tables of a job that publishes to ``wh``.

    Jobs given the same ``root`` build on each other: tables published there come
    first.  Without one, every run starts from ``folder``."""
    return Inputs(spark, seed=folder, wh=wh if root else None)


def namespace(folder: str) -> str:
    """A stable folder name for the tables read from ``folder``."""
    digest = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:10]
    return f"{os.path.basename(folder.rstrip('/')) or 'root'}-{digest}"


def warehouse(spark: SparkSession, root: str | None, job: str, folder: str, lasting: bool = False) -> Warehouse:
    """Where a job publishes: ``root`` when given, else a new folder under the session's
    warehouse root, so that every run starts from ``folder``.  ``lasting`` keeps to one
    folder per job and input folder instead, for jobs that add to a history."""
    place = f"{default_root(spark)}/{job}/{namespace(folder)}"
    return Warehouse(spark, root or (place if lasting else f"{place}-{time.time_ns()}"))


__all__ = ["DEFAULT_RUN_TS", "Changes", "Inputs", "SCHEMAS", "source", "state", "warehouse"]
