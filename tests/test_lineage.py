"""Steps of a job whose results were cut from them."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from tradelens.operators.lineage import cut_lineage, free_finished_steps


def shuffle_files(spark) -> set[str]:
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
    return {name for name in blocks.mkString(" ").split() if name.startswith("shuffle_")}


def test_shuffle_files_of_finished_steps_go(spark):
    before = shuffle_files(spark)
    counts = cut_lineage(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count())
    made = shuffle_files(spark) - before
    assert made
    free_finished_steps(spark)
    # Executors delete the files shortly after the driver lets go of them.
    for _ in range(50):
        if not made & shuffle_files(spark):
            break
        time.sleep(0.1)
    assert not made & shuffle_files(spark)
    assert {row["key"]: row["count"] for row in counts.collect()} == {k: 143 if k < 6 else 142 for k in range(7)}
