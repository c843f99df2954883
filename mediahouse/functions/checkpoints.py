"""Cutting lineage in storage that every executor can reach."""

from __future__ import annotations

from pyspark.sql import DataFrame


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's checkpoint folder and read from there.

    The folder is the one ``spark.checkpoint.dir`` names.  Where that is unset,
    a folder of the session's warehouse is used, which a cluster shares too.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{df.sparkSession.conf.get('spark.sql.warehouse.dir')}/checkpoints")
    return df.checkpoint(eager=True)
