"""The clean table of delivered trade records, and the job that writes it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators.clean_lines import clean_records
from tradelens.operators.file_checks import classify_lines
from tradelens.sources.lines import read_trade_files_table, read_trade_lines
from tradelens.sources.tables import path_exists


def clean_trade_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row for each delivered record, without repeats, headers and malformed lines."""
    return clean_records(read_trade_files_table(spark, tables_dir), read_trade_lines(spark, tables_dir))


def write_clean_trade_table(spark: SparkSession, tables_dir: str, output_dir: str) -> dict[str, str]:
    """Write the clean table to ``<output_dir>/records`` and malformed lines with their reason to ``<output_dir>/malformed``.

    An existing ``output_dir`` is refused. The records come last, so their
    ``_SUCCESS`` marker says that both tables are complete.
    """
    if path_exists(spark, output_dir):
        raise FileExistsError(f"output folder already exists: {output_dir}")
    paths = {name: os.path.join(output_dir, name) for name in ("malformed", "records")}
    malformed = classify_lines(read_trade_lines(spark, tables_dir)).where(F.col("reason").isNotNull())
    malformed.write.mode("errorifexists").parquet(paths["malformed"])
    clean_trade_table(spark, tables_dir).write.mode("errorifexists").parquet(paths["records"])
    return paths
