"""Readers for trade data and the writer of tab-separated reports."""

from tradelens.sources.lines import (
    FIELDS,
    body_lines,
    read_trade_files_table,
    read_trade_lines,
    split_fields,
    trimmed_line_fields,
)
from tradelens.sources.records import TEXT_FIELDS, read_trade_records, trimmed_record_fields
from tradelens.sources.tables import table_path

__all__ = [
    "FIELDS",
    "TEXT_FIELDS",
    "body_lines",
    "read_trade_files_table",
    "read_trade_lines",
    "read_trade_records",
    "split_fields",
    "table_path",
    "trimmed_line_fields",
    "trimmed_record_fields",
]
