"""Command-line jobs: delivered files in, sorted tab-separated reports or a clean table out.

    python -m tradelens <report> <input> <output>
    python -m tradelens clean_table <tables> <output>

``<report>`` is one of the eight report names or ``all``; ``<input>`` is a
file, folder or glob of delivered ';'-separated text files; ``<output>`` is
the report folder (with ``all``, a folder receiving one folder per report).
``all_repaired`` writes all eight from lines whose quoted ';' separate no fields.
``clean_table`` reads the tables ``trade_files`` and ``trade_lines`` of the folder
``<tables>`` and writes the clean records and, beside them, the malformed lines.
The first line of every input file is dropped. An existing output folder is
refused, and any failure ends with a non-zero exit status.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.plans.clean_table import write_clean_trade_table
from tradelens.plans.delivered_reports import REPORT_NAMES, all_reports_from_fields, report_rows, write_reports
from tradelens.sources.delimited import read_delivered_files
from tradelens.sources.lines import FIELDS, repaired_parts, trimmed_line_fields
from tradelens.session import session_builder
from tradelens.sources.tables import path_exists

CLEAN_TABLE = "clean_table"
ALL, ALL_REPAIRED = "all", "all_repaired"
USAGE = f"usage: python -m tradelens <{'|'.join(REPORT_NAMES)}|{ALL}|{ALL_REPAIRED}|{CLEAN_TABLE}> <input> <output>"


def delivered_report_rows(spark: SparkSession, input_path: str, *, repaired: bool = False) -> DataFrame:
    """All eight reports' rows from the delivered files under ``input_path``.

    With ``repaired``, a ';' within a quoted text doesn't separate fields.
    """
    lines = read_delivered_files(spark, input_path)
    parts = repaired_parts(F.col("line")) if repaired else None
    return all_reports_from_fields(trimmed_line_fields(lines, FIELDS, parts=parts))


def run(spark: SparkSession, report: str, input_path: str, output_path: str) -> dict[str, str]:
    """Write ``report`` (or all eight, or the clean table) for the input at ``input_path``."""
    if report == CLEAN_TABLE:
        return write_clean_trade_table(spark, input_path, output_path)
    if report not in (ALL, ALL_REPAIRED, *REPORT_NAMES):
        raise ValueError(f"unknown report {report!r}")
    if path_exists(spark, output_path):
        raise FileExistsError(f"output folder already exists: {output_path}")
    if report in (ALL, ALL_REPAIRED):
        return write_reports(delivered_report_rows(spark, input_path, repaired=report == ALL_REPAIRED), output_path)
    fields = trimmed_line_fields(read_delivered_files(spark, input_path), FIELDS)
    parent, name = os.path.split(output_path.rstrip("/"))
    return write_reports(report_rows(report, fields), parent or ".", names=(report,), folder_names={report: name})


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 3:
        print(USAGE, file=sys.stderr)
        return 2
    report, input_path, output_path = args
    spark = session_builder(f"tradelens {report}").getOrCreate()
    try:
        run(spark, report, input_path, output_path)
    except Exception as error:  # report any failure through the exit status
        print(f"tradelens: {error}", file=sys.stderr)
        return 1
    return 0
