"""What the jobs of this package need from their surroundings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tradelens.sources.tables import table_path


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names.

    Every executor must find the file at the same path.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError("name the folder of vocabulary files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder, in a session whose Python workers find this package.

    Workers that start on a machine where the package lies at the driver's
    path import it from there; elsewhere ship it with ``--py-files``.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [root, known]))
    return spark.read.parquet(table_path(tables_dir, name))
