"""Cutting the lineage of iterative jobs.

Iterative jobs (repeated trimming rounds, batch-by-batch merges) cut the
lineage of their state after each round so plans stay small and a lost
executor does not replay every earlier round. The state is checkpointed into
the shared folder the session names as its checkpoint directory
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``). When none is
set the state is persisted in memory and on disk instead, which still
avoids recomputation but replays the lineage after an executor loss.
"""

from __future__ import annotations

import gc
import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# PySpark sends the driver what Python has let go of about once a second.
RELEASE_SECONDS = 2


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None when none is configured."""
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and return a DataFrame that no longer replays its plan.

    The rows are cached while the checkpoint is written, so they are computed
    once rather than once for the count and again for the checkpoint files.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if checkpoint_dir(df.sparkSession) is None:
        kept.count()
        return kept
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def free_finished_steps(spark: SparkSession) -> None:
    """Let executors delete the shuffle files of steps whose results were cut from them.

    Spark deletes a shuffle's files once the driver has collected the objects
    that refer to it, which an idle driver may not do for a long time. Call
    this between steps that each shuffle a large part of the input.
    """
    gc.collect()
    time.sleep(RELEASE_SECONDS)
    spark.sparkContext._jvm.System.gc()
