"""Connected components of a link table of any size.

Two steps alternate until nothing changes: every node passes the smallest node
it knows to its larger neighbours, then to its smaller ones. Links turn into
stars around each component's smallest node within a few rounds, and every
round only joins and groups the links, so no component is gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators.lineage import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each linked node but the smallest of its component.

    ``links`` has two columns of one type; ``component`` is the smallest node
    reachable. Rows with a null are ignored.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = cut_lineage(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(a != b).distinct()
    )
    before = None
    while (state := _state(edges)) != before and state[0]:
        before = state
        both = edges.union(edges.select("low", "high"))
        lowest = both.groupBy("high").agg(F.min("low").alias("_low")).select(
            "high", F.least("high", "_low").alias("lowest")
        )
        passed = both.join(lowest, "high").where(F.col("low") > F.col("high")).select(
            F.col("low").alias("high"), F.col("lowest").alias("low")
        )
        lowest = passed.groupBy("high").agg(F.min("low").alias("lowest"))
        edges = cut_lineage(
            passed.join(lowest, "high").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
            .where(F.col("high") != F.col("low"))
            .union(lowest).distinct()
        )
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free digest of the links."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
