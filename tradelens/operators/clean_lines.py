"""From delivered lines to one clean, typed row for each trade record.

Delivered lines repeat in three ways: a file is sent again, a line follows
itself, and the header returns inside a file. All of these go, and of repeated
lines the first stays. Names written in several ways take the spelling that most of
the remaining lines use, so the result doesn't change when a file comes again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.numbers import parse_number
from tradelens.functions.text import folded, fully_trimmed
from tradelens.operators.file_checks import classify_lines, duplicate_deliveries
from tradelens.operators.lineage import cut_lineage
from tradelens.sources.lines import FIELDS, SEPARATOR

NAMES = ("country", "flow", "category")
MEASURES = ("price", "field_6", "amount")
YEAR_TEXT = r"^([0-9]{4})(?:\.0)?\z"


def _field(name: str, parts: Column) -> Column:
    return fully_trimmed(F.get(parts, FIELDS.index(name)))


def record_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """(file_id, line, line_no) of the well-formed lines that repeat nothing delivered before them."""
    copies = cut_lineage(duplicate_deliveries(files, lines).select("file_id"))
    parts = F.split("line", SEPARATOR, -1)
    is_header = (folded(_field("country", parts)) == "country") & (folded(_field("year", parts)) == "year")
    return (
        classify_lines(lines).where(F.col("reason").isNull() & ~is_header)
        .join(copies, "file_id", "left_anti")
        .groupBy("file_id", "line").agg(F.min("line_no").alias("line_no"))
    )


def respellings(fields: DataFrame) -> DataFrame:
    """(field, spelling, chosen) for each spelling that is not the most frequent one of its name.

    Spellings of one name differ in case only; of equally frequent ones, the
    first by its UTF-8 bytes is chosen.
    """
    named = F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).alias("spelling")) for name in NAMES])
    counted = fields.select(F.inline(named)).where("spelling != ''").groupBy("field", "spelling").agg(
        F.count(F.lit(1)).alias("n")
    )
    chosen = counted.groupBy("field", folded("spelling").alias("key")).agg(
        F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("chosen"), F.collect_list("spelling").alias("spellings")
    )
    return chosen.select("field", F.explode("spellings").alias("spelling"), "chosen").where("spelling != chosen")


def clean_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One typed row for each remaining line: file_id, line_no and the ten fields, null where blank or invalid."""
    # A column of its own, so that a line is split once and not for each field.
    kept = record_lines(files, lines).select("file_id", "line_no", F.split("line", SEPARATOR, -1).alias("parts"))
    fields = kept.select("file_id", "line_no", *[_field(name, F.col("parts")).alias(name) for name in FIELDS])
    # Few spellings are to be replaced, so the lines are not shuffled by name.
    changes = cut_lineage(respellings(kept.select(*[_field(name, F.col("parts")).alias(name) for name in NAMES])))
    for name in NAMES:
        change = changes.where(F.col("field") == name).select(F.col("spelling").alias(name), F.col("chosen").alias(f"_{name}"))
        fields = fields.join(change, name, "left")
    typed = {name: F.coalesce(f"_{name}", name) for name in NAMES}
    typed |= {name: parse_number(name, is_trimmed=True) for name in MEASURES}
    year = F.regexp_extract("year", YEAR_TEXT, 1)
    typed["year"] = F.when(year != "", year.cast("int"))
    value = lambda name: typed[name] if name in (*MEASURES, "year") else F.nullif(typed.get(name, F.col(name)), F.lit(""))
    return fields.select("file_id", "line_no", *[value(name).alias(name) for name in FIELDS])
