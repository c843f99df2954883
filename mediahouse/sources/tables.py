"""Declared schemas of the warehouse tables and readers that apply them.

Every table has a fixed schema; nothing is inferred at read time.  A folder
that holds one ``<table>.parquet`` per table (an export of the warehouse, or
a test snapshot) is read through :class:`TableFolder`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


S, L, I, TS, B = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType(), T.BinaryType()

# Raw crawl of one zone, as written by the file crawler.
LISTING = _schema(
    ("abs_filename", S, False),
    ("last_modified_ts", L, False),
    ("size", L, False),
    ("snapshot_time", TS, False),
    ("base_path", S, False),
    ("relative_path", S, False),
)

# A listing row tagged with its zone.
ZONED_LISTING = _schema(("type", S, False), *[(f.name, f.dataType, f.nullable) for f in LISTING.fields])

# The catalog of known files, keyed by abs_filename.
TREE = _schema(
    ("abs_filename", S, False),
    ("size", L, False),
    ("last_modified_ts", L, False),
    ("type", S, False),
    ("base_path", S, False),
    ("relative_path", S, False),
)

# Enrichment result per catalog file, keyed by abs_filename.
METADATA = _schema(
    ("abs_filename", S, False),
    ("hash", S, False),
    ("exif", S, True),
    ("preview", B, True),
)

# Append-only caption versions per content hash.
CAPTIONS = _schema(
    ("hash", S, False),
    ("caption_conf_id", L, False),
    ("caption", S, False),
    ("create_ts", TS, False),
)

CAPTION_CONFIGS = _schema(("id", L, False), ("model", S, False), ("prompt", S, False))

CAPTION_SELECTIONS = _schema(("selection_ts", TS, False), ("caption_conf_id", L, False))

# Lifecycle stamps per live file, keyed by abs_filename.
FILE_LOG = _schema(
    ("abs_filename", S, False),
    ("tree_add_ts", TS, False),
    ("metadata_add_ts", TS, True),
    ("caption_add_ts", TS, True),
    ("hash", S, True),
)

# Lifecycle of deleted files, keyed by (abs_filename, tree_del_ts).
FILE_DELETED_LOG = _schema(
    ("abs_filename", S, False),
    ("tree_del_ts", TS, False),
    ("tree_add_ts", TS, False),
    ("metadata_add_ts", TS, True),
    ("caption_add_ts", TS, True),
    ("hash", S, True),
)

# Per-extension file counts of past report runs.
EXTENSION_HISTORY = _schema(("ts", TS, False), ("file_type", S, False), ("cnt", L, False))

# Raw replies of the metadata service.
EXTRACTOR_REPLIES = _schema(
    ("abs_filename", S, False),
    ("status", I, False),
    ("body", S, True),
    ("received_ts", TS, False),
)

# Crawls that ended, and what each crawl listed in all zones together.
CRAWLS = _schema(("crawl_ts", TS, False))
CRAWL_LISTINGS = _schema(
    *[(f.name, f.dataType, f.nullable) for f in LISTING.fields], ("type", S, False), ("crawl_ts", TS, False)
)

SCHEMAS: dict[str, T.StructType] = {
    "listing_collection": LISTING,
    "listing_archive": LISTING,
    "listing_trash": LISTING,
    "media_tree": TREE,
    "media_metadata": METADATA,
    "image_captions": CAPTIONS,
    "caption_configs": CAPTION_CONFIGS,
    "caption_selections": CAPTION_SELECTIONS,
    "file_log": FILE_LOG,
    "file_deleted_log": FILE_DELETED_LOG,
    "extension_history": EXTENSION_HISTORY,
    "extractor_replies": EXTRACTOR_REPLIES,
    "crawls": CRAWLS,
    "crawl_listings": CRAWL_LISTINGS,
}

# Declared keys (used by the constraint audit).
KEYS: dict[str, tuple[str, ...]] = {
    "media_tree": ("abs_filename",),
    "media_metadata": ("abs_filename",),
    "caption_configs": ("id",),
    "caption_selections": ("selection_ts",),
    "file_log": ("abs_filename",),
    "file_deleted_log": ("abs_filename", "tree_del_ts"),
}

# The storage zones and the listing table of each.
ZONES = ("collection", "archive", "trash")
LISTING_TABLES = {zone: f"listing_{zone}" for zone in ZONES}


def listing_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one zone's six-column listing with its declared schema.

    ``fmt`` is ``parquet`` or ``csv`` (header row, declared schema, no inference).
    """
    reader = spark.read.schema(LISTING)
    if fmt == "csv":
        return reader.option("header", True).option("multiLine", True).csv(path)
    return reader.format(fmt).load(path)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a warehouse table stored as Parquet at ``path`` with the schema of ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class TableFolder:
    """The warehouse tables of one folder, one ``<name>.parquet`` each, read lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.path(name), name)
        return self._cache[name]

    def listings(self) -> dict[str, DataFrame]:
        """The three zone listings, keyed by zone."""
        return {zone: self[table] for zone, table in LISTING_TABLES.items()}


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream table ``name`` as its files arrive in ``folder``, with its declared schema.

    The table is ``<name>.parquet`` and any later ``<name>*.parquet``, each a single
    file or a folder of part files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")
