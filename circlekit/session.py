"""Session helpers: the shared checkpoint folder and scratch locations.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()``, which writes
to the folder named by ``spark.checkpoint.dir``.  On a cluster that folder is
shared storage that every executor can reach, so a lost executor never loses
checkpointed state.  The library only reads the setting; callers (and tests)
set it when the cluster has not.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class CheckpointDirMissing(RuntimeError):
    """Raised when a job needs ``spark.checkpoint.dir`` and none is set."""


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, or raise if unset."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise CheckpointDirMissing(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set."""
    try:
        return checkpoint_dir(spark)
    except CheckpointDirMissing:
        spark.sparkContext.setCheckpointDir(fallback)
        return checkpoint_dir(spark)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str = "state") -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back: what a round leaves to the next.

    ``DataFrame.checkpoint()`` cuts the lineage too, but carries on Spark's estimate of the
    size.  A join multiplies the estimates of its sides, so from round to round the
    number gets twice as many digits, until it fills the driver's memory.  Files have a size.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
