"""Delivered trade lines: one row per text line of a delivered file.

A delivered file is ';'-separated text with ten fields per record line::

    country;year;code;commodity;flow;price;weight;unit;amount;category

The first line of every file is a header and is dropped whatever it holds (a
file without a header loses its first record; a header repeated later, or one
pushed to line 2 by a leading blank line, is data). Quotes are ordinary
characters, so ``"a;b"`` is two fields and shifts the later ones. Short lines
keep the fields they have and extra fields are ignored. :func:`repaired_parts`
reads a line the other way, with quoted texts kept whole.

The lines table has the columns ``file_id``, ``line_no`` (1-based) and
``line``. Splitting is Spark's ``split`` with a negative limit, so the whole
parse stays in generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.text import trimmed
from tradelens.sources.tables import table_path

# The ten positional fields of a record line, in file order.
FIELDS = (
    "country",
    "year",
    "field_2",
    "field_3",
    "flow",
    "price",
    "field_6",
    "field_7",
    "amount",
    "category",
)

SEPARATOR = ";"

# One field after its separator: a quoted text up to the first quote that ends a field, or all up to the next separator.
_QUOTED_OR_PLAIN = r';("[\s\S]*?"(?=;|\z)|[^;]*)'


def read_trade_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``trade_lines`` table: file_id, line_no, line."""
    return spark.read.parquet(table_path(tables_dir, "trade_lines")).select(
        "file_id", "line_no", "line"
    )


def read_trade_files_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``trade_files`` table: one row per delivered file."""
    return spark.read.parquet(table_path(tables_dir, "trade_files"))


def body_lines(lines: DataFrame) -> DataFrame:
    """Lines after each file's first line (the header position)."""
    return lines.where(F.col("line_no") > 1)


def _parts(line: Column) -> Column:
    return F.split(line, SEPARATOR, -1)


def starts_quoted(line: Column) -> Column:
    """Whether any field of the line starts with a quote; only such lines can hold a quoted ';'."""
    return F.concat(F.lit(SEPARATOR), line).contains(';"')


def repaired_parts(line: Column) -> Column:
    """The line's fields when a ';' within a quoted text doesn't separate them.

    A quoted text starts with a quote that is the first character of a field and
    ends at the next quote directly before a ';' or the line's end. Without such
    an end, the first quote is an ordinary character. Quotes stay in the field.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(SEPARATOR), line), F.lit(_QUOTED_OR_PLAIN), F.lit(1))
    return F.when(starts_quoted(line), fields).otherwise(_parts(line))


def split_fields(lines: DataFrame, *, keep: tuple[str, ...] = ("file_id", "line_no")) -> DataFrame:
    """Raw fields of each line: ``n_fields`` and the ten fields, untrimmed.

    A field that is empty or lies beyond the end of the line is null; fields
    after the tenth are dropped. ``n_fields`` is the number of ';' plus one.
    """
    parts = _parts(F.col("line"))
    raw = [F.get(parts, i) for i in range(len(FIELDS))]
    return lines.select(
        *keep,
        F.size(parts).cast("int").alias("n_fields"),
        *[F.when(r != "", r).alias(name) for r, name in zip(raw, FIELDS)],
    )


def trimmed_line_fields(
    lines: DataFrame,
    fields: tuple[str, ...] = FIELDS,
    *,
    keep: tuple[str, ...] = (),
    parts: Column | None = None,
) -> DataFrame:
    """Trimmed fields of each line, '' where blank or missing, plus ``n_fields``.

    Only the requested fields are produced, so Catalyst prunes the rest.
    ``parts`` is the array of a line's fields where it isn't split at every ';'.
    """
    parts = _parts(F.col("line")) if parts is None else parts
    index = {name: i for i, name in enumerate(FIELDS)}
    return lines.select(
        *keep,
        F.size(parts).cast("int").alias("n_fields"),
        *[trimmed(F.get(parts, index[name])).alias(name) for name in fields],
    )
