"""Cutting lineage of iterative jobs by writing a table to the checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def stash(df: DataFrame, label: str = "stash") -> DataFrame:
    """Writes ``df`` as Parquet under the session's checkpoint folder and reads it back.

    The result has no lineage beyond the written files, so iterative jobs stay
    short and a lost executor recomputes nothing before the write. The
    checkpoint folder must be shared storage on a cluster; it is read from the
    session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
    """
    spark = df.sparkSession
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set a shared checkpoint folder on the session (spark.checkpoint.dir)")
    path = f"{base.rstrip('/')}/tables/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
