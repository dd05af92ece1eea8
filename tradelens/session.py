"""A SparkSession builder with the settings these jobs are designed for.

Adaptive execution re-plans joins and aggregations from measured sizes
(coalescing small shuffle partitions, splitting skewed ones, turning joins
with a small side into broadcast joins); the RocksDB state store keeps large
streaming state (the de-duplication stream holds every version key) off the
JVM heap. Settings already given to the session (spark-submit, defaults
files) are not overridden.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def session_builder(app_name: str = "tradelens", **overrides: str) -> SparkSession.Builder:
    """Builder with the recommended settings unless the environment sets them."""
    from pyspark import SparkConf

    given = SparkConf()
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**RECOMMENDED, **overrides}.items():
        if key in overrides or not given.contains(key):
            builder = builder.config(key, value)
    return builder
