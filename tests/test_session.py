"""The recommended session settings."""

from __future__ import annotations

from pyspark import SparkConf

from tradelens.session import RECOMMENDED, session_builder


def test_builder_applies_recommended_settings_and_overrides():
    builder = session_builder("check", **{"spark.sql.files.maxPartitionBytes": "64m"})
    options = builder._options
    given = SparkConf()
    assert options["spark.sql.files.maxPartitionBytes"] == "64m"
    for key, value in RECOMMENDED.items():
        if key != "spark.sql.files.maxPartitionBytes":
            # Settings the environment already gives are left to it.
            assert options.get(key) == value or given.contains(key), key
