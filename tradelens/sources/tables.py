"""Locating the Parquet tables of a data folder."""

from __future__ import annotations

import os


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def path_exists(spark, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def work_folder(spark, job: str) -> str:
    """A new folder for the working tables of one run of ``job``.

    It lies in the shared folder the session names for checkpoints
    (``spark.checkpoint.dir`` / ``setCheckpointDir``), or else in the session's
    warehouse folder, under ``tradelens-work/<job>/<run id>``. On a cluster, a
    warehouse on the driver's own disk is refused, as executors cannot see it.
    """
    import uuid

    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        on_disk = root.startswith(("file:", "/"))
        if on_disk and not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{root.rstrip('/')}/tradelens-work/{job}/{uuid.uuid4().hex}"


def is_committed(spark, path: str) -> bool:
    """Whether a Spark write to ``path`` completed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_parquet_once(df, path: str) -> bool:
    """Write ``df`` to ``path`` unless a completed write is already there.

    Used for outputs keyed by a batch or step id, whose content is fixed by
    that id: a replay finds the committed output and keeps it. Only an
    uncommitted partial attempt at ``path`` is replaced. Returns whether it wrote.
    """
    spark = df.sparkSession
    if is_committed(spark, path):
        return False
    df.write.mode("overwrite").parquet(path)
    return True
