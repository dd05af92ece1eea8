"""The columnar feed read as a stream in load order.

De-duplication keeps every (record_id, batch_id) seen in Spark's state store
without expiry and appends each version once to a Parquet table; the file
sink's commit log makes the appends exactly-once across restarts. For large
feeds use the RocksDB state store provider.

Daily counts drop late rows: a row is late when its reported_at is more than
30 days before the greatest reported_at among rows loaded strictly earlier.
That rule follows the load order of single rows, so each micro-batch
(processed in load order) starts from a small carried summary of everything
before it -- the greatest reported_at before the last load time seen, that
last load time, and the greatest reported_at at it -- and resolves its own
rows with a running maximum over its distinct load times. Counted rows
become per-batch partial counts per UTC day, late rows go to a side table,
and the carried summary is saved per batch; every write is keyed by the
batch id, and a replayed batch keeps outputs already committed.
"""

from __future__ import annotations

import os
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.sources.tables import write_parquet_once
from tradelens.streaming.common import RECORD_SCHEMA, landing_stream, published_batches, run_until_caught_up

DAY_MICROS = 86_400_000_000
MINUTE_MICROS = 60_000_000
LATE_AFTER_DAYS = 30


def feed_stream(spark: SparkSession, landing_dir: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of the feed as their files land."""
    return landing_stream(spark, landing_dir, RECORD_SCHEMA, max_files_per_trigger=max_files_per_trigger)


def run_record_dedup(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str) -> None:
    """Append each (record_id, batch_id) the first time it is seen."""
    unique = feed_stream(spark, landing_dir).dropDuplicates(["record_id", "batch_id"])
    writer = unique.writeStream.format("parquet").option("path", table_dir).outputMode("append")
    run_until_caught_up(writer, checkpoint_dir)


def utc_day(ts: F.Column) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def _carried(spark: SparkSession, state_dir: str, batch_id: int):
    """Summary saved by the latest earlier batch, or None for the first one.

    Only folder names are listed; the one summary needed is read.
    """
    earlier = [b for b in published_batches(spark, state_dir) if b < batch_id]
    if not earlier:
        return None
    return spark.read.parquet(os.path.join(state_dir, f"batch={earlier[-1]}")).first()


def _earlier_in_batch(per_load: DataFrame) -> DataFrame:
    """Add ``_prior_batch``: the greatest ``_max_here`` of all earlier load times.

    It is the greatest of three: over earlier days, over earlier minutes of
    the day, and over earlier load times of the minute. So no window holds
    more than the load times of one minute, the minutes of one day, or the days.
    """

    def before(order: str, *inside: str):
        return Window.partitionBy(*inside).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    loaded = F.unix_micros("loaded_at")
    timed = per_load.select(
        "*", F.floor(loaded / F.lit(DAY_MICROS)).alias("_day"), F.floor(loaded / F.lit(MINUTE_MICROS)).alias("_minute")
    )
    minutes = timed.groupBy("_day", "_minute").agg(F.max("_max_here").alias("_max"))
    days = minutes.groupBy("_day").agg(F.max("_max").alias("_max"))
    return (
        timed.withColumn("_in_minute", F.max("_max_here").over(before("loaded_at", "_minute")))
        .join(minutes.select("_minute", F.max("_max").over(before("_minute", "_day")).alias("_in_day")), "_minute")
        .join(days.select("_day", F.max("_max").over(before("_day")).alias("_in_days")), "_day")
        .select(*per_load.columns, F.greatest("_in_minute", "_in_day", "_in_days").alias("_prior_batch"))
    )


def load_thresholds(per_load: DataFrame, carried) -> DataFrame:
    """Add ``_prior`` to each load time: the greatest reported_at among all rows loaded before it.

    ``per_load`` has the greatest reported_at at each load time of the batch as
    ``_max_here``. ``carried`` holds max_before_last, last_loaded_at and
    max_at_last from earlier batches (None at the start).
    """
    if carried is None:
        prior_carried = F.lit(None).cast("timestamp")
    else:
        before_last = F.lit(carried["max_before_last"]).cast("timestamp")
        through_last = F.greatest(before_last, F.lit(carried["max_at_last"]).cast("timestamp"))
        prior_carried = F.when(
            F.col("loaded_at") > F.lit(carried["last_loaded_at"]).cast("timestamp"), through_last
        ).otherwise(before_last)
    return _earlier_in_batch(per_load).select(
        "loaded_at",
        "_max_here",
        "_prior_batch",
        F.greatest(F.col("_prior_batch"), prior_carried).alias("_prior"),
    )


def flag_late_rows(batch: DataFrame, thresholds: DataFrame) -> DataFrame:
    """The rows of the batch with an ``is_late`` flag."""
    return batch.join(thresholds.select("loaded_at", "_prior"), "loaded_at").withColumn(
        "is_late",
        F.coalesce(
            F.unix_micros("reported_at") < F.unix_micros("_prior") - F.lit(LATE_AFTER_DAYS * DAY_MICROS),
            F.lit(False),
        ),
    ).drop("_prior")


def summary_to_carry(thresholds: DataFrame, carried) -> DataFrame:
    """What the next batch needs to know of this one and all before it, in one row."""
    # The last load time's running maximum is everything strictly before it.
    summary = thresholds.agg(
        F.max("loaded_at").alias("last_loaded_at"),
        F.max_by("_prior_batch", "loaded_at").alias("_before"),
        F.max_by("_max_here", "loaded_at").alias("max_at_last"),
    )
    if carried is None:
        before = F.col("_before")
        at_last = F.col("max_at_last")
    else:
        c_last = F.lit(carried["last_loaded_at"]).cast("timestamp")
        c_through = F.greatest(
            F.lit(carried["max_before_last"]).cast("timestamp"), F.lit(carried["max_at_last"]).cast("timestamp")
        )
        same_last = F.col("last_loaded_at") == c_last
        before = F.when(same_last, F.greatest(F.col("_before"), F.lit(carried["max_before_last"]).cast("timestamp"))).otherwise(
            F.greatest(F.col("_before"), c_through)
        )
        at_last = F.when(same_last, F.greatest(F.col("max_at_last"), F.lit(carried["max_at_last"]).cast("timestamp"))).otherwise(
            F.col("max_at_last")
        )
    return summary.select(
        before.alias("max_before_last"), "last_loaded_at", at_last.alias("max_at_last")
    )


def run_daily_counts(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str) -> None:
    """Daily counts of on-time rows; late rows to ``output_dir/late``.

    Files must land in load order; each micro-batch is resolved against the
    summary carried from the batches before it.
    """
    counts_dir = os.path.join(output_dir, "counts")
    late_dir = os.path.join(output_dir, "late")
    state_dir = os.path.join(output_dir, "state")

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        carried = _carried(session, state_dir, batch_id)
        with ExitStack() as held:

            def hold(rows: DataFrame) -> DataFrame:
                held.callback(rows.persist().unpersist)
                return rows

            batch = hold(batch)
            # The thresholds use the load times in several places, each of which would read the batch.
            per_load = hold(batch.groupBy("loaded_at").agg(F.max("reported_at").alias("_max_here")))
            per_load.count()
            # Complete before they are joined, so that the batch is only shuffled if they are many.
            thresholds = hold(load_thresholds(per_load, carried))
            thresholds.count()
            flagged = hold(flag_late_rows(batch, thresholds))
            on_time = flagged.where(~F.col("is_late"))
            counts = on_time.groupBy(utc_day(F.col("reported_at")).alias("day")).agg(
                F.count(F.lit(1)).alias("n_rows")
            )
            write_parquet_once(counts, os.path.join(counts_dir, f"batch={batch_id}"))
            write_parquet_once(
                flagged.where(F.col("is_late")).drop("is_late"), os.path.join(late_dir, f"batch={batch_id}")
            )
            # The carried summary is written last: it marks the batch as done.
            write_parquet_once(summary_to_carry(thresholds, carried), os.path.join(state_dir, f"batch={batch_id}"))

    writer = feed_stream(spark, landing_dir).writeStream.foreachBatch(process)
    run_until_caught_up(writer, checkpoint_dir)


def daily_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Counted rows per UTC day over every processed batch."""
    partial = spark.read.parquet(os.path.join(output_dir, "counts"))
    return partial.groupBy("day").agg(F.sum("n_rows").cast("bigint").alias("n_rows"))


def late_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Rows set aside as late."""
    return spark.read.parquet(os.path.join(output_dir, "late")).drop("batch")
