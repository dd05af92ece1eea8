"""Estimates for what the feed doesn't hold: missing quantities, and records still to come."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.numbers import parse_positive
from tradelens.functions.text import text_key
from tradelens.operators.lineage import cut_lineage
from tradelens.operators.statistics import exact_median_by
from tradelens.operators.versions import current_version
from tradelens.sources.records import read_trade_records

# Which records are comparable, closest first: what they have in common.
COMPARABLE = {
    "year": ("code", "unit", "flow", "year"),
    "code": ("code", "unit"),
    "category": ("category", "unit"),
}
FEWEST_COMPARABLE = 5
DAY_MICROS = 86_400_000_000


def _groups() -> Column:
    """The groups a record belongs to, as (rank, keys); one with a blank text is none."""
    groups = [
        F.when(F.least(*[F.length(name) for name in names]) > 0, F.struct(F.lit(rank).alias("rank"), F.array(*names).alias("keys")))
        for rank, names in enumerate(COMPARABLE.values())
    ]
    return F.filter(F.array(*groups), lambda group: group.isNotNull())


def complete_amounts(records: DataFrame) -> DataFrame:
    """record_id, amount and basis for the current version of each record.

    A valid amount above 0 is kept, with basis 'reported'. Another one becomes
    the price divided by the median price per unit of the closest group of
    comparable records that has five with both measures; ``basis`` names that
    group. Without a valid price or such a group, both are null.
    """
    rows = cut_lineage(current_version(records).select(
        "record_id", parse_positive("price").alias("price"), parse_positive("amount").alias("amount"),
        text_key("field_2").alias("code"), text_key("field_7").alias("unit"), text_key("flow").alias("flow"),
        text_key("year").alias("year"), text_key("category").alias("category"),
    ).select("record_id", "price", "amount", _groups().alias("groups")))
    known = rows.where("price is not null and amount is not null").select(
        F.inline("groups"), (F.col("price") / F.col("amount")).alias("unit_value")
    )
    typical = exact_median_by(known, ["rank", "keys"], "unit_value", alias="typical", count="n").where(F.col("n") >= FEWEST_COMPARABLE)
    priced = rows.where("amount is null and price is not null").select("record_id", "price", F.inline("groups"))
    names = F.array(*[F.lit(name) for name in COMPARABLE])
    found = priced.join(typical, ["rank", "keys"]).groupBy("record_id").agg(
        F.min(F.struct("rank", (F.col("price") / F.col("typical")).alias("amount"))).alias("best")
    )
    estimated = rows.where("amount is null").select("record_id").join(found, "record_id", "left").select(
        "record_id", F.col("best.amount").alias("amount"), F.get(names, F.col("best.rank")).alias("basis")
    )
    return rows.where("amount is not null").select("record_id", "amount", F.lit("reported").alias("basis")).unionByName(estimated)


def completed_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity of each record, filled in from comparable records where it is missing."""
    return complete_amounts(read_trade_records(spark, tables_dir))


def _month_number(at: str) -> Column:
    """Months from year 0 to the UTC month of a timestamp."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(at) / F.lit(DAY_MICROS)).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def expected_by_month(records: DataFrame) -> DataFrame:
    """Per month of reporting: records loaded so far, and how many there will be in the end.

    A record counts once, when it was first loaded; one loaded before it was
    reported is left out, as is one reported before the first month of loading.
    Growth from one month of delay to the next is measured over all months that
    are old enough, and months that aren't grow by what they still lack.
    Only counts by month of reporting and of loading leave the first step.
    """
    first = records.groupBy("record_id").agg(F.min(F.struct("loaded_at", "batch_id", "reported_at")).alias("row")).select("row.*")
    counts = cut_lineage(
        first.where("loaded_at >= reported_at")
        .groupBy(_month_number("reported_at").alias("m"), _month_number("loaded_at").alias("loaded")).agg(F.count(F.lit(1)).alias("n"))
    )
    start, end = counts.agg(F.min("loaded"), F.max("loaded")).first()
    start, end = F.lit(start).cast("int"), F.lit(end).cast("int")
    cells = counts.where(F.col("m") >= start).withColumn("delay", F.col("loaded") - F.col("m"))
    # A record counts at every delay from its own on that its month has reached.
    reached = cells.select("n", "delay", F.explode(F.sequence("delay", end - F.col("m"))).alias("d"))
    before = F.sum(F.when(F.col("d") > F.col("delay"), F.col("n")))
    growth = reached.groupBy("d").agg((F.sum("n") / before).alias("growth"))
    months = cells.groupBy("m").agg(F.sum("n").alias("n_loaded"))
    ahead = F.when(F.col("m") > start, F.sequence(end - F.col("m") + 1, end - start))
    return months.select("m", "n_loaded", F.explode_outer(ahead).alias("d")).join(growth, "d", "left").groupBy("m", "n_loaded").agg(
        F.product(F.coalesce("growth", F.lit(1.0))).alias("factor")
    ).select(
        F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1)).alias("month"),
        "n_loaded", (F.col("n_loaded") * F.col("factor")).alias("n_expected"),
    )


def expected_records_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of each reported month that have arrived, and that will have in the end."""
    return expected_by_month(read_trade_records(spark, tables_dir))
