"""Bulk import and export of warehouse tables through JDBC.

Tables that live in a relational database are read in parallel slices of a
numeric or time column and written back in batches, with Spark's JDBC source.
Reading applies the table's declared schema so a later job sees the same
types as from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediahouse.sources.tables import SCHEMAS


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    dbtable: str,
    name: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: str | int | None = None,
    upper_bound: str | int | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``dbtable`` as warehouse table ``name``.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries that run in parallel; without them it is one
    query.  Columns are cast to the declared schema of ``name``.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", dbtable)
        .option("fetchsize", fetch_size)
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", num_partitions)
        )
    df = reader.load()
    schema = SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_jdbc_table(
    df: DataFrame,
    url: str,
    dbtable: str,
    mode: str = "append",
    properties: dict[str, str] | None = None,
    num_partitions: int = 8,
    batch_size: int = 10_000,
) -> None:
    """Write ``df`` to ``dbtable`` with at most ``num_partitions`` concurrent
    connections, ``batch_size`` rows per insert batch."""
    writer = (
        df.coalesce(num_partitions)
        .write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", dbtable)
        .option("batchsize", batch_size)
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
