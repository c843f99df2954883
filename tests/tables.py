"""Building small warehouse folders for tests."""

from datetime import datetime, timezone

import pyarrow.parquet as pq

from mediahouse.sources.tables import SCHEMAS

T0 = datetime(2026, 11, 30, 12, 0, tzinfo=timezone.utc)
T1 = datetime(2026, 12, 1, 2, 0, tzinfo=timezone.utc)
RUN = datetime(2026, 12, 1, 3, 0, tzinfo=timezone.utc)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def write_folder(spark, folder, **tables):
    """Write every warehouse table to ``folder``; tables not given are empty."""
    for name in SCHEMAS:
        pq.write_table(frame(spark, name, tables.get(name, [])).toArrow(), f"{folder}/{name}.parquet")
    return folder


def listed(path, size=1000, ts=1_600_000_000, snap=T1):
    zone_root = "/".join(path.split("/")[:4])
    return (path, ts, size, snap, zone_root, path[len(zone_root) + 1 :])


def tree_row(path, size=1000, ts=1_600_000_000, zone=None):
    parts = path.split("/")
    zone_root = "/".join(parts[:4])
    zone = zone or (parts[3] if len(parts) > 4 else "collection")
    return (path, size, ts, zone, zone_root, path[len(zone_root) + 1 :])
