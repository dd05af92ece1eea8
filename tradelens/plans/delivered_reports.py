"""Reports over delivered trade files.

Every job here reads the delivered lines (``trade_lines``: file_id, line_no,
line), drops the first line of each file, splits the rest at every ';' and
trims the fields, then runs one of the eight analyses. The same analyses run
from text files on disk through ``sources.delimited.read_delimited_files``.

``all_reports`` computes the eight reports from one scan: each line is
expanded into its contributions to the reports it qualifies for, and a
single grouped aggregation (partial on the map side, one shuffle) produces
every report row at once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.formatting import cents_text, double_text
from tradelens.functions.numbers import parse_number
from tradelens.functions.text import equals_ignore_case
from tradelens.operators import analyses
from tradelens.operators.aggregates import nan_propagating_range
from tradelens.operators.ordering import sequence_numbers
from tradelens.sources.lines import (
    FIELDS,
    body_lines,
    read_trade_lines,
    repaired_parts,
    split_fields,
    starts_quoted,
    trimmed_line_fields,
)
from tradelens.sources.reports import write_report


@dataclass(frozen=True)
class ReportSpec:
    """How one report is keyed, valued and printed."""

    name: str
    keys: tuple[str, ...]
    kind: str  # "count", "mean", "price_range" or "amount_range"


REPORTS = (
    ReportSpec("brazil_transaction_count", ("country",), "count"),
    ReportSpec("transactions_by_year", ("year",), "count"),
    ReportSpec("transactions_by_category", ("category",), "count"),
    ReportSpec("transactions_by_flow", ("flow",), "count"),
    ReportSpec("brazil_avg_price_by_year", ("year",), "mean"),
    ReportSpec("brazil_price_range_2016", ("label",), "price_range"),
    ReportSpec("brazil_export_avg_price_by_year", ("year",), "mean"),
    ReportSpec("amount_range_by_country_year", ("country", "year"), "amount_range"),
)
REPORT_NAMES = tuple(spec.name for spec in REPORTS)
SPECS = {spec.name: spec for spec in REPORTS}

COUNTRY = "Brazil"
YEAR = "2016"
FLOW = "Export"


def delivered_fields(lines: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Trimmed fields of every line after the first of its file."""
    return trimmed_line_fields(body_lines(lines), fields)


def _fields(spark: SparkSession, tables_dir: str, fields: tuple[str, ...]) -> DataFrame:
    return delivered_fields(read_trade_lines(spark, tables_dir), fields)


# --- the eight reports, each from its own scan ------------------------------


def brazil_transaction_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose country is Brazil in any case: one row, or none."""
    return analyses.country_transaction_count(_fields(spark, tables_dir, ("country",)), COUNTRY)


def transactions_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per non-blank year text."""
    return analyses.transactions_by_year(_fields(spark, tables_dir, ("year",)))


def transactions_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per non-blank category text (the tenth field)."""
    return analyses.transactions_by_category(_fields(spark, tables_dir, ("category",)))


def transactions_by_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per non-blank flow text."""
    return analyses.transactions_by_flow(_fields(spark, tables_dir, ("flow",)))


def brazil_avg_price_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per year for Brazil over all flows."""
    fields = _fields(spark, tables_dir, ("country", "year", "price"))
    return analyses.country_avg_price_by_year(fields, COUNTRY)


def brazil_price_range_2016(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest non-NaN price of Brazil in 2016."""
    fields = _fields(spark, tables_dir, ("country", "year", "price"))
    return analyses.country_year_price_range(fields, COUNTRY, YEAR)


def brazil_export_avg_price_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean export price per year for Brazil."""
    fields = _fields(spark, tables_dir, ("country", "flow", "year", "price"))
    return analyses.country_flow_avg_price_by_year(fields, COUNTRY, FLOW)


def amount_range_by_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest amount per country and year; NaN propagates."""
    fields = _fields(spark, tables_dir, ("country", "year", "amount"))
    return analyses.amount_range_by_country_year(fields)


def read_trade_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten raw text fields per delivered line; first line of each file dropped.

    Zero-length lines are skipped; empty fields and fields beyond the line's
    end are null.
    """
    lines = body_lines(read_trade_lines(spark, tables_dir)).where(F.length("line") > 0)
    return split_fields(lines)


# --- all eight from one scan --------------------------------------------------


def _contribution(report: str, cond: Column, key_1: Column, key_2: Column | None, value: Column | None) -> Column:
    # Reports travel as small integer codes through the aggregation and get
    # their names back afterwards.
    return F.when(
        cond,
        F.struct(
            F.lit(REPORT_NAMES.index(report)).cast("tinyint").alias("report"),
            key_1.alias("key_1"),
            (key_2 if key_2 is not None else F.lit(None).cast("string")).alias("key_2"),
            (value if value is not None else F.lit(None).cast("double")).alias("value"),
        ),
    )


def report_contributions(fields: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per (line, report it counts in): ``carry`` columns, report,
    key_1, key_2, value.

    Parsed numbers and the country/flow tests are computed once per line in a
    projection; the expansion into report rows only combines them.
    """
    c, y, fl, cat = F.col("country"), F.col("year"), F.col("flow"), F.col("category")
    prepared = fields.select(
        *carry,
        "country",
        "year",
        "flow",
        "category",
        parse_number(F.col("price"), is_trimmed=True).alias("_price"),
        parse_number(F.col("amount"), is_trimmed=True).alias("_amount"),
        equals_ignore_case(c, COUNTRY).alias("_brazil"),
        equals_ignore_case(fl, FLOW).alias("_export"),
    )
    price, amount = F.col("_price"), F.col("_amount")
    price_ok, amount_ok = price.isNotNull(), amount.isNotNull()
    brazil = F.col("_brazil")
    parts = F.array(
        _contribution("brazil_transaction_count", brazil, F.lit(COUNTRY), None, None),
        _contribution("transactions_by_year", y != "", y, None, None),
        _contribution("transactions_by_category", cat != "", cat, None, None),
        _contribution("transactions_by_flow", fl != "", fl, None, None),
        _contribution("brazil_avg_price_by_year", brazil & price_ok, y, None, price),
        _contribution(
            "brazil_price_range_2016",
            brazil & (y == YEAR) & price_ok & ~F.isnan(price),
            F.lit(analyses.price_range_label(COUNTRY, YEAR)),
            None,
            price,
        ),
        _contribution("brazil_export_avg_price_by_year", brazil & F.col("_export") & price_ok, y, None, price),
        _contribution("amount_range_by_country_year", (c != "") & (y != "") & amount_ok, c, y, amount),
    )
    return prepared.select(*carry, F.inline(F.filter(parts, lambda p: p.isNotNull())))


def all_reports_from_fields(fields: DataFrame) -> DataFrame:
    """Every report row of the eight reports from one pass over ``fields``."""
    return _reports_by(fields, [])


def _reports_by(fields: DataFrame, extra: list[str]) -> DataFrame:
    """The eight reports from one pass, also grouped by the ``extra`` columns."""
    return _grouped_reports(report_contributions(fields, tuple(extra)), extra)


def _grouped_reports(contributions: DataFrame, extra: list[str]) -> DataFrame:
    kind = F.col("report")
    counts = kind.isin([s.name for s in REPORTS if s.kind == "count"])
    means = kind.isin([s.name for s in REPORTS if s.kind == "mean"])
    low, high = nan_propagating_range("value")
    named = F.element_at(F.array(*[F.lit(n) for n in REPORT_NAMES]), F.col("report").cast("int") + 1)
    grouped = contributions.groupBy(*extra, "report", "key_1", "key_2").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        low.alias("low"),
        high.alias("high"),
    )
    return grouped.withColumn("report", named).select(
        *extra,
        "report",
        "key_1",
        "key_2",
        F.when(counts, F.col("n")).alias("n_transactions"),
        F.when(means, F.col("mean")).when(~counts, F.col("low")).alias("value_1"),
        F.when(~counts & ~means, F.col("high")).alias("value_2"),
    )


def report_rows(name: str, fields: DataFrame) -> DataFrame:
    """One report's rows in the layout of ``all_reports_from_fields``, computed
    with that report's own analysis only."""
    null_text = F.lit(None).cast("string")
    null_count = F.lit(None).cast("bigint")
    null_value = F.lit(None).cast("double")
    if name == "brazil_transaction_count":
        df = analyses.country_transaction_count(fields, COUNTRY)
        cols = [F.col("country"), null_text, F.col("n_transactions"), null_value, null_value]
    elif name in ("transactions_by_year", "transactions_by_category", "transactions_by_flow"):
        key = SPECS[name].keys[0]
        df = analyses.transactions_by(fields, key)
        cols = [F.col(key), null_text, F.col("n_transactions"), null_value, null_value]
    elif name == "brazil_avg_price_by_year":
        df = analyses.country_avg_price_by_year(fields, COUNTRY)
        cols = [F.col("year"), null_text, null_count, F.col("avg_price"), null_value]
    elif name == "brazil_export_avg_price_by_year":
        df = analyses.country_flow_avg_price_by_year(fields, COUNTRY, FLOW)
        cols = [F.col("year"), null_text, null_count, F.col("avg_price"), null_value]
    elif name == "brazil_price_range_2016":
        df = analyses.country_year_price_range(fields, COUNTRY, YEAR)
        cols = [F.col("label"), null_text, null_count, F.col("min_price"), F.col("max_price")]
    elif name == "amount_range_by_country_year":
        df = analyses.amount_range_by_country_year(fields)
        cols = [F.col("country"), F.col("year"), null_count, F.col("min_amount"), F.col("max_amount")]
    else:
        raise ValueError(f"unknown report {name!r}")
    names = ["key_1", "key_2", "n_transactions", "value_1", "value_2"]
    return df.select(F.lit(name).alias("report"), *[c.alias(n) for c, n in zip(cols, names)])


def all_reports_one_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight delivered-file reports from a single read of the lines."""
    return all_reports_from_fields(_fields(spark, tables_dir, FIELDS))


def reports_with_repaired_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight reports as delivered, and as they are when a quoted ';' shifts no fields.

    One row per report and key that either reading gives; the other reading's
    values are null where it has no such row. Only lines with a quoted field are
    read twice. The contributions of all others count in both readings.
    """
    line, reading = F.col("line"), F.col("reading")
    as_delivered, as_repaired = F.array(F.lit(False)), F.array(F.lit(True))
    either = F.array(F.lit(False), F.lit(True))
    lines = body_lines(read_trade_lines(spark, tables_dir)).select(
        "line", F.explode(F.when(starts_quoted(line), F.array(as_delivered, as_repaired)).otherwise(F.array(either))).alias("reading")
    )
    parts = F.when(reading[0], repaired_parts(line)).otherwise(F.split(line, ";", -1))
    contributions = report_contributions(trimmed_line_fields(lines, FIELDS, keep=("reading",), parts=parts), ("reading",))
    both = _grouped_reports(contributions.withColumn("repaired", F.explode("reading")).drop("reading"), ["repaired"])
    values = ("n_transactions", "value_1", "value_2")
    return both.groupBy("report", "key_1", "key_2").agg(
        *[F.max(F.when(~F.col("repaired"), F.col(v))).alias(v) for v in values],
        *[F.max(F.when(F.col("repaired"), F.col(v))).alias(f"repaired_{v}") for v in values],
    )


# --- report text --------------------------------------------------------------


def _value_text(spec_kind: Column) -> Column:
    return (
        F.when(spec_kind == "count", F.col("n_transactions").cast("string"))
        .when(spec_kind == "mean", double_text("value_1"))
        .when(
            spec_kind == "price_range",
            F.concat(F.lit("Min: "), cents_text("value_1"), F.lit(", Max: "), cents_text("value_2")),
        )
        .otherwise(
            F.concat(
                F.lit("MinAmount: "), cents_text("value_1"), F.lit(", MaxAmount: "), cents_text("value_2")
            )
        )
    )


def _kinds() -> Column:
    mapping = F.create_map(*[x for s in REPORTS for x in (F.lit(s.name), F.lit(s.kind))])
    return mapping[F.col("report")]


def report_text_lines(all_reports: DataFrame) -> DataFrame:
    """Text of every report line with its 1-based position in the sorted report.

    Lines are numbered among those whose first key starts alike, so a report
    of any length is spread over tasks.
    """
    with_text = all_reports.select(
        "report",
        "key_1",
        "key_2",
        F.concat_ws("\t", "key_1", "key_2", _value_text(_kinds())).alias("line"),
        F.coalesce(F.substring("key_1", 1, 2), F.lit("")).alias("_start"),
    )
    numbered = sequence_numbers(with_text, "_start", ["key_1", "key_2"], alias="seq", within=["report"])
    return numbered.select("report", "seq", "line")


def report_files_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact lines each of the eight reports writes, in reading order."""
    return report_text_lines(all_reports_one_scan(spark, tables_dir))


def write_reports(
    all_reports: DataFrame,
    output_dir: str,
    names=REPORT_NAMES,
    folder_names: dict[str, str] | None = None,
) -> dict[str, str]:
    """Write each report to ``output_dir/<report name>``; refuses existing folders.

    ``folder_names`` renames a report's folder.

    ``all_reports`` is aggregated, so it is cached once and each report is a
    small write over the cached rows; the input is read a single time.
    """
    import os

    texts = report_text_lines(all_reports).cache()
    try:
        paths = {}
        for name in names:
            path = os.path.join(output_dir, (folder_names or {}).get(name, name))
            lines = texts.where(F.col("report") == name).select("seq", "line")
            write_report(lines, path, ["seq"])
            paths[name] = path
        return paths
    finally:
        texts.unpersist()


def report_changes_between_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight reports per delivery month, with the change from the
    previous delivery month that had the same report key.

    The delivery month comes from the YYYYMMDD date after 'tx_' in the file
    name; files without a valid date are reported under a null month, which
    has no previous one. All eight reports are computed in one pass (contributions keyed by month), and the lag window
    runs over aggregated rows, partitioned by report key.
    """
    from tradelens.operators.file_checks import DAY_MICROS, period_start_micros
    from tradelens.sources.lines import read_trade_files_table

    files = read_trade_files_table(spark, tables_dir)
    day = F.date_from_unix_date((period_start_micros(F.col("file_name")) / F.lit(DAY_MICROS)).cast("int"))
    periods = files.select("file_id", F.trunc(day, "month").alias("period"))
    lines = body_lines(read_trade_lines(spark, tables_dir)).join(periods, "file_id")
    fields = trimmed_line_fields(lines, FIELDS, keep=("period",))
    per_month = _reports_by(fields, ["period"])
    earlier = Window.partitionBy("report", "key_1", "key_2", F.col("period").isNull()).orderBy("period")
    return per_month.select(
        "period",
        "report",
        "key_1",
        "key_2",
        "n_transactions",
        "value_1",
        "value_2",
        F.lag("period").over(earlier).alias("previous_period"),
        (F.coalesce(F.col("n_transactions").cast("double"), F.col("value_1"))
         - F.lag(F.coalesce(F.col("n_transactions").cast("double"), F.col("value_1"))).over(earlier)).alias("change_1"),
        (F.col("value_2") - F.lag("value_2").over(earlier)).alias("change_2"),
    )
