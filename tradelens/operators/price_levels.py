"""Levels of owners that share items, whatever mix of items each of them has.

Every value is taken as an owner's level plus an item's level. ``owner_levels``
finds the levels that leave the smallest sum of squared differences. Items drop
out of the equations, so what passes between rounds is one row for each owner;
the values stay where they are. Rounds follow the conjugate gradient method,
which settles in at most as many rounds as there are owners, mostly far fewer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.operators.lineage import cut_lineage

SETTLED = 1e-13
MOST_ROUNDS = 1_000


def linked_groups(shared: DataFrame, owner: str, items: Sequence[str]) -> DataFrame:
    """(owner, group): owners linked by items of ``shared``, directly or through others, under the smallest of them."""
    item = Window.partitionBy(*items)
    labels = shared.select(owner).distinct().withColumn("group", F.col(owner))
    while True:
        met = shared.join(labels, owner).select(owner, "group", F.min("group").over(item).alias("_met"))
        step = cut_lineage(met.groupBy(owner).agg(F.min("_met").alias("_met"), F.min("group").alias("group")))
        labels = step.select(owner, F.col("_met").alias("group"))
        if step.where("_met != group").isEmpty():
            return labels


def owner_levels(values: DataFrame, owner: str, items: Sequence[str], value: str, *, most_rounds: int = MOST_ROUNDS) -> DataFrame:
    """(owner, group, n_shared, level) from one ``value`` for each owner and item.

    Only owners linked by shared items can be compared: ``group`` is the smallest
    owner of those linked, and their levels have mean 0. ``n_shared`` counts the
    owner's items that others have too. An owner without any is a group of its
    own with level 0. An error says so if the levels don't settle.
    """
    item = Window.partitionBy(*items)
    known = cut_lineage(values.select(owner, *items, value, F.count(F.lit(1)).over(item).alias("_owners")))
    shared = known.where("_owners > 1")
    # Each value's distance from its item's mean; items that one owner alone has say nothing.
    gaps = shared.select(owner, "_owners", (F.col(value) - F.avg(value).over(item)).alias("_gap"))
    state = cut_lineage(gaps.groupBy(owner).agg(
        F.count(F.lit(1)).alias("n_shared"), F.sum(1 - 1 / F.col("_owners")).alias("_weight"), F.sum("_gap").alias("_left")
    )).select("*", F.lit(0.0).alias("level"), (F.col("_left") / F.col("_weight")).alias("_move"))
    missing = F.sum(F.col("_left") * F.col("_left") / F.col("_weight"))
    first = left = state.agg(missing).first()[0] or 0.0
    for _ in range(most_rounds):
        if left <= SETTLED**2 * first:
            break
        moved = shared.join(state.select(owner, "_move"), owner)
        effect = moved.select(owner, (F.col("_move") - F.avg("_move").over(item)).alias("_effect"))
        step = cut_lineage(state.join(effect.groupBy(owner).agg(F.sum("_effect").alias("_effect")), owner))
        length = left / step.agg(F.sum(F.col("_move") * F.col("_effect"))).first()[0]
        state = step.select(
            owner, "n_shared", "_weight", (F.col("level") + length * F.col("_move")).alias("level"),
            (F.col("_left") - length * F.col("_effect")).alias("_left"), "_move",
        )
        before, left = left, state.agg(missing).first()[0]
        state = state.withColumn("_move", F.col("_left") / F.col("_weight") + left / before * F.col("_move"))
    else:
        raise RuntimeError(f"levels do not settle within {most_rounds} rounds")
    grouped = state.join(linked_groups(shared, owner, items), owner)
    centred = grouped.withColumn("level", F.col("level") - F.avg("level").over(Window.partitionBy("group")))
    return known.select(owner).distinct().join(centred, owner, "left").select(
        owner, F.coalesce("group", owner).alias("group"), F.coalesce("n_shared", F.lit(0)).alias("n_shared"),
        F.coalesce("level", F.lit(0.0)).alias("level"),
    )
