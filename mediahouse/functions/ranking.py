"""Positions in a total order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by Spark's distributed sort;
each partition is counted, the (tiny) per-partition counts are turned into
offsets, and every row gets ``offset + position within its partition``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediahouse.functions.checkpoints import checkpointed

_ROW_BITS = 33  # monotonically_increasing_id() = partition index << 33 | row index


def global_position(df: DataFrame, *order: Column | str, name: str = "position") -> DataFrame:
    """Add ``name``, the 1-based position of each row in the order ``order``.

    The order must be total (unique keys).  The numbered rows feed both the
    per-partition counts and the final join, so they are checkpointed once; a lost
    executor then cannot renumber them differently.
    """
    ordered = checkpointed(
        df.orderBy(*order).select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total is over a handful of rows.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    local = F.col("_id") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + local + F.lit(1))
        .drop("_part", "_id", "_offset")
    )
