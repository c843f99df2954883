"""Publishing several tables together over plain Parquet folders.

Parquet tables cannot be updated in place, and Spark refuses to overwrite a
folder it is reading.  A job therefore writes every table it changes to a
fresh folder and then writes one small *commit* that names those folders.
Readers follow the newest commit of each table, so a job that fails before
its commit leaves the published state untouched, and the tables of one
commit always become visible together.

Append-only report histories are stored the same way, one folder per run
time; a rerun with the same run time replaces that run's entry instead of
adding rows.  Rows appended to a table (new caption versions) are also one
folder per commit, read together with the table's newest full version, so an
append never rewrites the table.

A job of several steps can publish them together (:meth:`Warehouse.one_commit`): each
step reads what the ones before it wrote, and nobody else sees any of it until all are done.

Layout under ``root``::

    <table>/c=<commit>/part-*.parquet        table versions
    _commits/c=<commit>/part-*.json          one row per folder published
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mediahouse.functions.sieve import sieved
from mediahouse.sources.changes import EVENTS, REMOVED, ROWS_OF, STORED, current_rows, folded_log
from mediahouse.sources.tables import SCHEMAS

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("commit", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("run_key", T.StringType()),
        T.StructField("path", T.StringType()),
    ]
)

CURRENT = ""  # run_key of a table's current full version
APPENDED = "+"  # run_key prefix of rows appended to a table
MERGED = APPENDED + "merged"  # run_key of rows that replace all earlier appended ones
MAX_APPENDS = 64  # appended folders after which they are merged with each other

# Tables written in one folder per value of these columns, so filters on them
# (the zone of a catalog file) skip whole folders.
PARTITION_COLUMNS = {"media_tree_rows": ["type"]}


def run_key(run_ts: datetime) -> str:
    """Stable text key of a run time, used to make report appends idempotent.

    An aware time is keyed by its UTC instant, so one run time written in two
    zones is one run; a naive time is taken as UTC.
    """
    if run_ts.tzinfo is not None:
        run_ts = run_ts.astimezone(timezone.utc)
    return run_ts.strftime("%Y%m%dT%H%M%S%fZ")


def default_root(spark: SparkSession) -> str:
    """Warehouse root of the session: ``spark.mediahouse.warehouse`` when set;
    else a ``mediahouse`` folder in the shared folder the cluster names in
    ``spark.checkpoint.dir``; else one under ``spark.sql.warehouse.dir``."""
    root = spark.conf.get("spark.mediahouse.warehouse", None)
    if root:
        return root.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if shared:
        return shared.rstrip("/") + "/mediahouse"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/mediahouse"


class Warehouse:
    """Versioned tables and report histories under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cached: list[tuple[str, str, str, str]] | None = None
        self._held: list[tuple[str, str, str, str]] | None = None
        self._staged: dict[str, tuple[str, T.StructType]] = {}

    # -- writing -----------------------------------------------------------------

    def new_commit(self) -> str:
        """A fresh commit id; ids sort in the order the commits were started."""
        return f"{time.time_ns():020d}"

    def stage(self, name: str, df: DataFrame, commit: str) -> str:
        """Write ``df`` as a new, not yet visible version of ``name``; returns its folder."""
        path = f"{self.root}/{name}/c={commit}"
        writer = df.write.mode("errorifexists")
        if name in PARTITION_COLUMNS:
            writer = writer.partitionBy(*PARTITION_COLUMNS[name])
        writer.parquet(path)
        self._staged[path] = (name, df.schema)
        return path

    def read_path(self, path: str) -> DataFrame:
        """Read back a folder this object staged, with the schema it was written
        with (an empty or partitioned output has no file to infer one from)."""
        name, schema = self._staged[path]
        if name in SCHEMAS or name in STORED:
            return self.read(name, path)
        return self.spark.read.schema(schema).parquet(path)

    def read(self, name: str, *paths: str) -> DataFrame:
        """Read folders of table ``name`` with its declared schema and column order."""
        schema = SCHEMAS.get(name) or STORED.get(name)
        if schema is not None:
            # Several folders that are partitioned in themselves need to know their common root.
            reader = self.spark.read.option("basePath", f"{self.root}/{name}") if name in PARTITION_COLUMNS else self.spark.read
            return reader.schema(schema).parquet(*paths).select(*schema.fieldNames())
        return self.spark.read.parquet(*paths)

    def commit(self, commit: str, entries: list[tuple[str, str, str]]) -> None:
        """Make staged folders visible: ``entries`` holds ``(name, run_key, path)``.

        The commit file is written last; until it exists nothing of the commit is read.
        """
        rows = [(commit, name, key, path) for name, key, path in entries]
        if self._held is None:
            self._write_commit(commit, rows)
        else:
            self._held += rows
        if self._cached is not None:
            # This object is the only writer: fold the new entries in.
            newer = {(name, key): (name, key, path, commit) for name, key, path in entries}
            kept = [e for e in self._cached if (e[0], e[1]) not in newer]
            self._cached = kept + list(newer.values())

    def _write_commit(self, commit: str, rows: list[tuple[str, str, str, str]]) -> None:
        (
            self.spark.createDataFrame(rows, COMMIT_SCHEMA)
            .coalesce(1)
            .write.mode("errorifexists")
            .json(f"{self.root}/_commits/c={commit}")
        )

    @contextmanager
    def one_commit(self) -> Iterator[None]:
        """Publish everything committed inside at once at the end, or nothing if it fails.
        Inside, this object reads the tables as its own commits have left them."""
        before, self._held = self._entries(), []
        try:
            yield
            if self._held:
                self._write_commit(self._held[-1][0], self._held)
        except BaseException:
            self._cached = before
            raise
        finally:
            self._held = None

    def stage_all(
        self,
        frames: list[tuple[str, str, DataFrame]],
        commit: str,
        check: Callable[[], None] | None = None,
    ) -> list[tuple[str, str, str]]:
        """Stage ``(name, run_key, df)`` frames concurrently; returns commit entries.

        The writes are independent jobs, so they are submitted from separate
        threads and share the cluster instead of queueing one after another.
        ``check`` runs alongside them; if it raises, the error propagates and
        the staged folders are never committed.
        """
        if not frames and check is None:
            return []
        with ThreadPoolExecutor(max_workers=min(len(frames) + 1, 8)) as pool:
            checked = pool.submit(check) if check is not None else None
            paths = list(pool.map(lambda f: self.stage(f[0], f[2], commit), frames))
            if checked is not None:
                checked.result()
        return [(name, key, path) for (name, key, _), path in zip(frames, paths)]

    def publish(
        self,
        tables: dict[str, DataFrame] | None = None,
        history: dict[str, DataFrame] | None = None,
        run_ts: datetime | None = None,
        appends: dict[str, DataFrame] | None = None,
        commit: str | None = None,
        staged: list[tuple[str, str, str]] | None = None,
        check: Callable[[], None] | None = None,
    ) -> dict[str, str]:
        """Write the next version of each table in ``tables``, the rows to append
        to each table in ``appends`` and one run of each report in ``history``
        (keyed by ``run_ts``), then commit them together with any ``staged``
        entries already written under ``commit``.  ``check`` runs while the
        tables are written and stops the commit if it raises.

        Returns the folder written for each name.
        """
        commit = commit or self.new_commit()
        frames = [(name, CURRENT, df) for name, df in (tables or {}).items()]
        for name, df in (appends or {}).items():
            appended = [e[2] for e in self._appended(name)]
            if len(appended) >= MAX_APPENDS:
                frames.append((name, MERGED, self.read(name, *appended).unionByName(df)))
            else:
                frames.append((name, APPENDED + commit, df))
        if history:
            if run_ts is None:
                raise ValueError("report history needs a run time")
            frames += [(name, run_key(run_ts), df) for name, df in history.items()]
        entries = list(staged or []) + self.stage_all(frames, commit, check)
        self.commit(commit, entries)
        return {name: path for name, _, path in entries}

    # -- reading -----------------------------------------------------------------

    def _commits(self) -> DataFrame | None:
        """Every committed entry, or None before the first commit."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits")
        except Exception as exc:  # no commit yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def _latest(self, commits: DataFrame) -> DataFrame:
        """Newest committed ``name, run_key, path, commit`` per (name, run_key)."""
        return commits.groupBy("name", "run_key").agg(
            F.max_by(F.struct("path", "commit"), "commit").alias("e")
        ).select("name", "run_key", "e.path", "e.commit")

    def _entries(self) -> list[tuple[str, str, str, str]]:
        """The entries needed to read tables: each table's newest full version and
        the rows appended after it.  Report runs and markers stay in the commit
        log and are queried there, so what reaches the driver is bounded by the
        number of tables.  Read once and kept current by this object's own
        commits (one writer per root).
        """
        if self._cached is None:
            self._cached = self._read_entries()
        return self._cached

    def _read_entries(self) -> list[tuple[str, str, str, str]]:
        commits = self._commits()
        if commits is None:
            return []
        latest = self._latest(commits.where((F.col("run_key") == CURRENT) | F.col("run_key").startswith(APPENDED)))
        base = latest.where(F.col("run_key") == CURRENT).select("name", F.col("commit").alias("_base"))
        wanted = latest.join(base, "name", "left").where(
            (F.col("run_key") == CURRENT) | F.col("_base").isNull() | (F.col("commit") > F.col("_base"))
        )
        return [(r["name"], r["run_key"], r["path"], r["commit"]) for r in wanted.collect()]

    def has_entry(self, name: str, run_key: str) -> bool:
        """Whether some commit holds the entry ``(name, run_key)`` (a marker)."""
        commits = self._commits()
        if commits is None:
            return False
        hit = commits.where((F.col("name") == name) & (F.col("run_key") == run_key)).limit(1)
        return bool(hit.collect())

    def _appended(self, name: str) -> list[tuple[str, str, str, str]]:
        """Entries appended to ``name`` since its newest full version, in order."""
        entries = sorted((e for e in self._entries() if e[0] == name), key=lambda e: e[3])
        since = max((e[3] for e in entries if e[1] == CURRENT), default="")
        merged = max((e[3] for e in entries if e[1] == MERGED and e[3] > since), default=since)
        return [e for e in entries if e[1].startswith(APPENDED) and (e[3] > merged or e[1] == MERGED and e[3] > since)]

    def newest(self, name: str) -> str:
        """The commit that last wrote table ``name``, or 0."""
        return max((e[3] for e in self._entries() if e[0] == name), default="0")

    def appended_count(self, name: str) -> int:
        """Folders appended to ``name`` since its newest full version."""
        return len(self._appended(name))

    def table_paths(self, name: str) -> list[str]:
        """Folders of the current version of ``name``: its newest full version and
        the rows appended after it."""
        full = [e for e in self._entries() if e[0] == name and e[1] == CURRENT]
        return [e[2] for e in full + self._appended(name)]

    def published(self, name: str) -> bool:
        """Whether table ``name`` can be read from here."""
        names = {e[0] for e in self._entries()}
        return name in names or ROWS_OF.get(name) in names

    def table(self, name: str, columns: Sequence[Column | str] = ("*",), among: DataFrame | None = None) -> DataFrame:
        """Current version of ``name``, or ``columns`` of it, its path among them.  ``among``
        leaves out most rows whose path it doesn't have, before any row is shuffled."""
        rows = ROWS_OF.get(name)
        if rows is not None and self.published(rows):
            if rows == EVENTS:
                return folded_log(self.table(EVENTS, among=among)).select(*columns)
            stored = self.table(rows, among=among)
            if self.published(REMOVED):
                return current_rows(stored, self.table(REMOVED), columns)
            return stored.drop("run").select(*columns)
        paths = self.table_paths(name)
        if not paths:
            raise LookupError(f"table {name} has never been published under {self.root}")
        found = self.read(name, *paths)
        return (found if among is None else sieved(found, among, "abs_filename")).select(*columns)

    def history(self, name: str) -> DataFrame:
        """Every committed run of report ``name``, one entry per run time.

        All run folders of the report are read as one partitioned table and kept
        when their commit is the newest for their run time; the commit log is
        joined, never collected.
        """
        commits = self._commits()
        runs = None
        if commits is not None:
            runs = self._latest(
                commits.where(
                    (F.col("name") == name)
                    & (F.col("run_key") != CURRENT)
                    & ~F.col("run_key").startswith(APPENDED)
                )
            ).select(F.col("commit").cast("decimal(20,0)").alias("_commit"))
        if runs is None or not runs.limit(1).collect():
            raise LookupError(f"report {name} has no committed run under {self.root}")
        folders = self.spark.read.parquet(f"{self.root}/{name}")
        return (
            folders.withColumn("_commit", F.col("c").cast("decimal(20,0)"))
            .join(runs, "_commit", "left_semi")
            .drop("c", "_commit")
        )
