"""Calling a service about many keys so that a crash loses little.

Keys are called in slices of bounded size, and what a slice brought is written before the
next one begins.  A run that begins where another one died finds those results and asks
only about the keys without one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from mediahouse.operators.enrich import DEFAULT_PARTITIONS
from mediahouse.sources.warehouse import Warehouse

SLICE = 100_000  # keys


def call_in_slices(
    wh: Warehouse,
    name: str,
    keys: DataFrame,
    key: str,
    call: Callable[[DataFrame], DataFrame],
    schema: str,
    size: int = SLICE,
    attach: Callable[[DataFrame], DataFrame] | None = None,
    partitions: int = DEFAULT_PARTITIONS,
) -> tuple[DataFrame, str]:
    """Results of ``call`` (rows with ``key``) for all of ``keys``, and their folder.

    ``attach`` adds what a call needs besides the key, such as previews.  It runs once for
    all keys, however many slices there are.  ``call`` gets its rows in at most ``partitions``
    partitions.  Results count until a run that used them publishes the table ``name``; later
    runs ask about every key again.
    """
    spark = keys.sparkSession
    place = f"{wh.root}/{name}/since={wh.newest(name)}"

    def kept() -> DataFrame:
        return spark.read.schema(schema).parquet(place)

    try:
        left = keys.join(kept().select(key), key, "left_anti")
        resumed = True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        spark.createDataFrame([], schema).write.parquet(place)
        left, resumed = keys, False
    count = left.count()
    if count:
        wanted = attach(left) if attach else left
        if count <= size:
            parts = iter([wanted.repartition(partitions)])
        else:
            parts = dealt(wanted, size, partitions, f"{wh.root}/{name}_slices/c={wh.new_commit()}")
        for part in parts:
            call(part).write.mode("append").parquet(place)
    # The keys may have changed since the run that died.
    return (kept().join(keys.select(key), key, "left_semi") if resumed else kept()), place


def dealt(rows: DataFrame, size: int, partitions: int, place: str) -> Iterator[DataFrame]:
    """``rows`` in parts of at most ``size``, each in at most ``partitions`` partitions.

    They are written to small files under ``place``, and a part is a few of these, so that
    reading the parts one by one reads every row once and shuffles none."""
    files = min(partitions, size)
    rows.write.option("maxRecordsPerFile", size // files).parquet(place)
    written = rows.sparkSession.read.schema(rows.schema)
    names = sorted(file.rsplit("/", 1)[1] for file in written.parquet(place).inputFiles())
    for n in range(0, len(names), files):
        yield written.parquet(*(f"{place}/{name}" for name in names[n : n + files])).coalesce(partitions)
