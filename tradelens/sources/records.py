"""The columnar feed ``trade_records``: one row per record version.

Besides ``record_id``, ``batch_id``, ``reported_at`` and ``loaded_at`` it
carries the ten delivered text fields, untrimmed and possibly null. Jobs over
the feed read the fields through :func:`trimmed_record_fields`, where a null
field is blank and values are trimmed of U+0000..U+0020.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.functions.text import trimmed
from tradelens.sources.lines import FIELDS
from tradelens.sources.tables import table_path

TEXT_FIELDS = FIELDS

KEY_COLUMNS = ("record_id", "batch_id", "reported_at", "loaded_at")
ALL_COLUMNS = KEY_COLUMNS + TEXT_FIELDS


def read_trade_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``trade_records`` table with its fourteen columns."""
    return spark.read.parquet(table_path(tables_dir, "trade_records")).select(*ALL_COLUMNS)


def read_report_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``report_targets`` table of report requests."""
    return spark.read.parquet(table_path(tables_dir, "report_targets"))


def trimmed_record_fields(
    records: DataFrame,
    fields: tuple[str, ...] = TEXT_FIELDS,
    *,
    keep: tuple[str, ...] = ("record_id", "batch_id"),
) -> DataFrame:
    """``keep`` columns plus the requested text fields, trimmed, null as ''."""
    return records.select(*keep, *[trimmed(name).alias(name) for name in fields])
