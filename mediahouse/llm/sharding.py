"""Dealing documents into shards that all have the mixture of the whole.

Rows are shuffled within their source and numbered there.  Sorting all rows by that
number as a fraction of their source interleaves the sources in proportion, so any
stretch of the order has the sources' shares, and cutting it evenly gives shards
that all match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediahouse.functions.ranking import global_position


def proportional_shards(rows: DataFrame, stratum: str, key: str, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0), in place of
    columns of ``rows`` with these names.

    Shard sizes differ by one row at most; repeated rows are all dealt, and an empty table
    gives no rows.  ``key`` seeds the shuffle, so the same
    rows are always dealt alike; a null ``stratum`` is a source of its own.  Both
    orders are distributed sorts, so neither a large source nor a shard is ever in
    one task.
    """
    drawn = rows.select(F.struct("*").alias("row")).select(
        "row", F.col(f"row.{stratum}").alias("stratum"), F.xxhash64(F.lit(seed), f"row.{key}").alias("draw")
    )
    # Rows that share a key are told apart by a hash, since sort keys are sampled on the driver.
    drawn = drawn.withColumn("row_hash", F.xxhash64("row"))
    ranked = global_position(drawn, "stratum", "draw", "row_hash", name="rank")
    sizes = ranked.groupBy("stratum").agg(F.min("rank").alias("first"), F.count("*").alias("size"))
    sizes = sizes.withColumnRenamed("stratum", "of")
    mixed = ranked.join(sizes, ranked["stratum"].eqNullSafe(sizes["of"])).select(
        "row", "draw", "row_hash", ((F.col("rank") - F.col("first") + 0.5) / F.col("size")).alias("fraction")
    )
    placed = global_position(mixed, "fraction", "draw", "row_hash", name="place")
    total = rows.count()
    place = F.col("place") - 1
    shard = F.expr(f"(place - 1) * {shards} div {max(total, 1)}")
    start = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (
        placed.withColumn("shard", shard.cast("int"))
        .withColumn("slot", place - start)
        .select(*(f"row.`{c}`" for c in rows.columns if c.lower() not in ("shard", "slot")), "shard", "slot")
    )
