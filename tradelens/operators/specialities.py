"""Who specialises in what, and how much that says about either side.

``specialities`` compares each owner's mix with everyone's: an item is a
speciality of an owner when its share of the owner's value reaches its share of
the value of all. ``mutual_scores`` scores both sides of such a table by each
other: an owner scores high with many specialities that few others have.
``openings`` scores the items an owner doesn't specialise in by how often they
go together with those it does.

All work on one row for each pair of owner and item, never on single records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.operators.lineage import cut_lineage

# Shares that differ by less than this part of their size count as equal.
EQUAL_SHARES = 1e-9
ROUNDS_PER_STEP = 5
MOST_STEPS = 400
SETTLED = 1e-12


def specialities(values: DataFrame, owner: str, item: str, value: str) -> DataFrame:
    """The pairs (owner, item) where the item's share of the owner's ``value`` is at least its share overall."""
    pairs = cut_lineage(values.groupBy(owner, item).agg(F.sum(value).alias("_value")))
    total = pairs.agg(F.sum("_value")).first()[0]
    own = F.col("_value") / F.sum("_value").over(Window.partitionBy(owner))
    overall = F.sum("_value").over(Window.partitionBy(item)) / F.lit(total)
    return pairs.select(owner, item, (own >= overall * (1 - EQUAL_SHARES)).alias("_special")).where("_special").drop("_special")


def mutual_scores(pairs: DataFrame, owner: str, item: str, *, alias: str = "fitness", most_steps: int = MOST_STEPS) -> DataFrame:
    """(owner, n_specialities, score) of a table of distinct pairs (owner, item).

    The scores are the only positive numbers with score(owner) = 1 + sum of
    1 / commonness over its items and commonness(item) = 1 + sum of 1 / score
    over its owners. Both are updated in turn until nothing moves by more than a
    trillionth; an error says so if that does not happen.
    """
    # A pair carries its owner's score, so a round only adds up over the pairs of an item, then of an owner.
    owners, items = Window.partitionBy(owner), Window.partitionBy(item)
    state = cut_lineage(pairs.select(owner, item, F.lit(1.0).alias(alias)))
    for _ in range(most_steps):
        updated = state.withColumn("_before", F.col(alias))
        for _ in range(ROUNDS_PER_STEP):
            updated = updated.withColumn("_common", 1 + F.sum(1 / F.col(alias)).over(items))
            updated = updated.withColumn(alias, 1 + F.sum(1 / F.col("_common")).over(owners))
        state = cut_lineage(updated.drop("_common"))
        moved = state.agg(F.max(F.abs(F.col(alias) / F.col("_before") - 1))).first()[0]
        state = state.drop("_before")
        if moved is None or moved <= SETTLED:
            return state.groupBy(owner).agg(F.count(F.lit(1)).alias("n_specialities"), F.max(alias).alias(alias))
    raise RuntimeError(f"scores still move by {moved:.1e} of their size after {most_steps * ROUNDS_PER_STEP} rounds")


def relatedness(pairs: DataFrame, owner: str, item: str) -> DataFrame:
    """(item, _other, _related) for different items that some owner specialises in together.

    It is the number of owners that ``pairs`` (owner, item) gives both items,
    divided by the number of owners of the more common one. The work depends on
    how many owners and items there are, not on the records behind them.
    """
    sized = pairs.join(pairs.groupBy(item).agg(F.count(F.lit(1)).alias("_owners")), item)
    others = sized.select(owner, F.col(item).alias("_other"), F.col("_owners").alias("_other_owners"))
    together = sized.join(others, owner).where(F.col(item) != F.col("_other"))
    return together.groupBy(item, "_other").agg(
        (F.count(F.lit(1)) / F.greatest(F.max("_owners"), F.max("_other_owners"))).alias("_related")
    )


def openings(pairs: DataFrame, owner: str, item: str, *, alias: str = "density") -> DataFrame:
    """(owner, item, density) for items outside the owner's specialities that are related to any of them.

    The density is the share of the item's relatedness to all other items that
    falls on the owner's specialities: 1 when it has every related item.
    """
    pairs = cut_lineage(pairs)
    related = cut_lineage(relatedness(pairs, owner, item))
    totals = related.groupBy(item).agg(F.sum("_related").alias("_total"))
    reached = related.join(pairs.withColumnRenamed(item, "_other"), "_other").groupBy(owner, item).agg(F.sum("_related").alias("_reached"))
    return reached.join(pairs, [owner, item], "left_anti").join(totals, item).select(
        owner, item, F.least(F.lit(1.0), F.col("_reached") / F.col("_total")).alias(alias)
    )
