"""Where a stream keeps its output, checkpoint and state."""

from __future__ import annotations

from pyspark.sql import SparkSession

from mediahouse.plans.common import namespace
from mediahouse.sources.warehouse import Warehouse, default_root


def stream_root(spark: SparkSession, root: str | None, job: str, folder: str) -> str:
    """Folder of one stream: ``root`` when given, else one per job and input
    folder under the session's warehouse root.  Restarting the job with the same
    folder resumes from its checkpoint there."""
    return (root or f"{default_root(spark)}/streams/{job}/{namespace(folder)}").rstrip("/")


def stream_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """The tables a stream maintains."""
    return Warehouse(spark, f"{location}/warehouse")


def already_applied(wh: Warehouse, marker: str, key: str) -> bool:
    """Whether a commit of ``wh`` carries the marker entry ``(marker, key)``."""
    return wh.has_entry(marker, key)
