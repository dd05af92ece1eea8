"""Checks on delivered files and their lines.

All checks are grouped aggregates keyed by file or by (file, line text), so
their shuffles are spread over files. Duplicate deliveries are found by an
order-independent fingerprint of each file's (line_no, line) pairs -- the
line count plus two independent 64- and 32-bit hashes combined with XOR,
built with partial aggregation -- and every candidate copy is then verified
line by line against its original, so a reported copy is always exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.numbers import is_number
from tradelens.functions.text import WHITESPACE, trimmed
from tradelens.operators.lineage import cut_lineage
from tradelens.sources.lines import FIELDS

DAY_MICROS = 86_400 * 1_000_000


def period_start_micros(file_name: Column) -> Column:
    """Microseconds since the epoch of the YYYYMMDD date after 'tx_' at midnight
    UTC; null when the name has no valid date."""
    digits = F.regexp_extract(file_name, r"tx_([0-9]{8})", 1)
    day = F.try_to_date(F.when(digits != "", digits), "yyyyMMdd")
    return F.unix_date(day).cast("bigint") * F.lit(DAY_MICROS)


def late_deliveries(files: DataFrame, days: int = 30) -> DataFrame:
    """Files delivered more than ``days`` days after the period in their name."""
    delay = F.unix_micros("delivered_at") - period_start_micros(F.col("file_name"))
    return (
        files.select("file_id", "file_name", delay.alias("_delay"))
        .where(F.col("_delay") > F.lit(days * DAY_MICROS))
        .select("file_id", "file_name", F.floor(F.col("_delay") / F.lit(DAY_MICROS)).cast("bigint").alias("delay_days"))
    )


def manifest_check(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Declared against received line counts per file, with a status."""
    received = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = files.select("file_id", "declared_lines").join(received, "file_id", "left")
    actual = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    status = (
        F.when(actual == 0, "empty")
        .when(F.col("declared_lines").isNull(), "undeclared")
        .when(F.col("declared_lines") == actual, "ok")
        .otherwise("mismatch")
    )
    return joined.select("file_id", "declared_lines", actual.alias("actual_lines"), status.alias("status"))


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file with lines: line count and two order-independent content hashes."""
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("h64"),
        F.bit_xor(F.hash("line_no", "line")).alias("h32"),
    )


def duplicate_deliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """(file_id, original_file_id) for every file whose content repeats an
    earlier delivered file exactly; the original is the earliest delivered,
    ties by smallest file_id."""
    # One row per file: materialized once, then read by both uses below.
    prints = cut_lineage(file_fingerprints(lines).join(files.select("file_id", "delivered_at"), "file_id"))
    group = ["n_lines", "h64", "h32"]
    originals = prints.groupBy(*group).agg(
        F.min(F.struct("delivered_at", "file_id")).alias("_first"),
        F.count(F.lit(1)).alias("_members"),
    ).where(F.col("_members") > 1)
    candidates = cut_lineage(
        prints.join(originals, group)
        .where(F.col("file_id") != F.col("_first.file_id"))
        .select("file_id", F.col("_first.file_id").alias("original_file_id"), "n_lines")
    )
    # The lines of copies and originals come from one scan and meet where place and text agree.
    themselves = candidates.select(F.col("original_file_id").alias("file_id"), "original_file_id").distinct()
    members = candidates.select("file_id", "original_file_id").union(themselves)
    is_original = F.col("file_id") == F.col("original_file_id")
    alike = Window.partitionBy("original_file_id", "line_no", "line")
    agreeing = (
        lines.dropna(subset=["line_no", "line"]).join(members, "file_id")
        .withColumn("_originals", F.count(F.when(is_original, True)).over(alike))
        .where(~is_original)
        .groupBy("file_id", "original_file_id")
        .agg(F.sum("_originals").alias("_equal"))
    )
    return (
        candidates.join(agreeing, ["file_id", "original_file_id"])
        .where(F.col("_equal") == F.col("n_lines"))
        .select("file_id", "original_file_id")
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """(file_id, line) texts found at two or more positions after line 1."""
    body = lines.where((F.col("line_no") > 1) & (F.length("line") > 0))
    return (
        body.groupBy("file_id", "line")
        .agg(F.count(F.lit(1)).alias("n_copies"), F.min("line_no").alias("first_line_no"))
        .where(F.col("n_copies") >= 2)
    )


def invalid_measures(fields: DataFrame) -> DataFrame:
    """Frequency of each non-blank invalid price and amount text."""
    pairs = F.array(
        F.struct(F.lit("price").alias("field"), F.col("price").alias("value")),
        F.struct(F.lit("amount").alias("field"), F.col("amount").alias("value")),
    )
    values = fields.select(F.inline(pairs))
    return (
        values.where((F.col("value") != "") & ~is_number(F.col("value")))
        .groupBy("field", "value")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def parse_rates(fields: DataFrame) -> DataFrame:
    """Per file: lines after line 1, full records, valid prices, valid amounts."""
    return fields.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("n_fields") >= len(FIELDS), True)).alias("n_records"),
        F.count(F.when(is_number(F.col("price")), True)).alias("n_price_valid"),
        F.count(F.when(is_number(F.col("amount")), True)).alias("n_amount_valid"),
    )


def malformed_reason(line: Column) -> Column:
    """Why a line is not a well-formed ten-field record, or null when it is."""
    parts = F.split(line, ";", -1)
    n = F.size(parts)
    all_blank = F.forall(parts, lambda p: F.btrim(p, F.lit(WHITESPACE)) == "")
    return (
        F.when(F.length(line) == 0, "empty")
        .when(all_blank, "no_values")
        .when(n < len(FIELDS), "short")
        .when(n > len(FIELDS), "long")
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Lines after line 1 with ``reason`` (null for well-formed lines)."""
    return lines.where(F.col("line_no") > 1).select(
        "file_id", "line_no", "line", malformed_reason(F.col("line")).alias("reason")
    )


def trimmed_fields_of(lines: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    parts = F.split(F.col("line"), ";", -1)
    index = {name: i for i, name in enumerate(FIELDS)}
    return lines.select(
        "file_id",
        "line_no",
        F.size(parts).alias("n_fields"),
        *[trimmed(F.get(parts, index[f])).alias(f) for f in fields],
    )
