"""Mixing sources in proportion to target weights.

Every source is cut into blocks of equally many words, and a schedule of slots says
whose block comes next. The slots follow a low-discrepancy sequence: any stretch
of the mix, from the first blocks on, holds the sources in nearly their target
shares, and in the end every source, however small, has met its target to the word.

Everything is a DataFrame operation. Sources may be of any size: positions in
a source's words come from blocks of rows, not from one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.running import running_totals
from tradelens.llm.settings import read_table
from tradelens.operators.lineage import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 1024
POINT_BITS = 40
GRID = 4096
SLOTS_TOGETHER = 1 << 16


def source_targets(
    sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS
) -> DataFrame:
    """Target words of each source of ``sized`` (source, size).

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times all words. No target exceeds ``most`` times its source's
    words; what is cut off goes to the others by weight until none is above.
    That is where every target is the smaller of its limit and one common
    level times its weight; the level follows from the sources in the order
    in which they reach their limits. Columns: source, source_no,
    source_size and target.
    """
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # Windows without partitions: one row for each source, not for each document.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(order)
    numbered = by_source.select("source", "source_size", number.alias("source_no")).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights) + 1)
    )
    full = (most * F.col("source_size") / F.col("weight")).alias("full")
    filling = Window.orderBy("full", "source_no")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    wanted = share * F.sum("source_size").over(everything)
    level = (wanted - F.coalesce(F.sum(most * F.col("source_size")).over(earlier), F.lit(0))) / F.sum("weight").over(later)
    levels = numbered.select("*", full).withColumn("level", level)
    reached = F.min(F.when(F.col("level") <= F.col("full") * (1 + 1e-12), F.struct("full", "source_no", "level"))).over(everything)
    target = F.least(most * F.col("source_size").cast("double"), F.col("weight") * reached["level"])
    return levels.select("source", "source_no", "source_size", target.alias("target"))


def low_discrepancy_points(number: Column) -> Column:
    """Van der Corput points of the numbers from 0 on: their binary digits mirrored at the point."""
    digits = F.reverse(F.lpad(F.bin(number), POINT_BITS, "0"))
    return F.conv(digits, 2, 10).cast("double") / (1 << POINT_BITS)


def schedule(sources: DataFrame) -> DataFrame:
    """Order of the mix: a row (source_no, block, position) for each of the ``blocks`` of each source.

    Slot after slot, a low-discrepancy point falls into one of the intervals
    that the sources hold in proportion to their blocks, and the source gives
    its next block. After any number of slots, every source has given nearly its
    share. At the end a few sources have a slot or two more than blocks, others fewer;
    the last slots of the former go to the latter, so each block has exactly one.
    """
    order = Window.orderBy("source_no")
    sources = cut_lineage(
        sources.where("blocks > 0").select("source_no", "blocks", F.sum("blocks").over(order).alias("until"))
    )
    total = sources.agg(F.coalesce(F.max("until"), F.lit(0))).first()[0]
    # Intervals meet points through the cells of a grid they reach into.
    cell = lambda bound: F.floor(bound * GRID / F.lit(max(total, 1))).cast("long")
    reached = sources.withColumn("since", F.col("until") - F.col("blocks")).select(
        "*", F.explode(F.sequence(cell(F.col("since")), cell(F.col("until")))).alias("cell")
    )
    place = low_discrepancy_points(F.col("id")) * total
    slots = sources.sparkSession.range(total).select(F.col("id").alias("position"), place.alias("place"))
    given = cut_lineage(
        slots.withColumn("cell", cell(F.col("place"))).join(reached, "cell").where("place >= since and place < until")
        .select("source_no", "blocks", "position", F.floor(F.col("position") / SLOTS_TOGETHER).alias("part"))
    )
    # Slots are numbered inside parts of the schedule, so no source is ordered as a whole.
    parts = given.groupBy("source_no", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("source_no").orderBy("part")) - F.col("n")
    inside = F.row_number().over(Window.partitionBy("source_no", "part").orderBy("position")) - 1
    ranked = cut_lineage(
        given.withColumn("inside", inside).join(parts.select("source_no", "part", before.alias("before")), ["source_no", "part"])
        .select("source_no", "blocks", "position", (F.col("before") + F.col("inside")).alias("block"))
    )
    held = ranked.groupBy("source_no").agg(F.count(F.lit(1)).alias("slots"))
    # Few rows: a source's slots differ from its blocks by the logarithm of all slots at most.
    missing = (
        sources.join(held, "source_no", "left").withColumn("slots", F.coalesce("slots", F.lit(0))).where("slots < blocks")
        .select("source_no", F.explode(F.sequence("slots", F.col("blocks") - 1)).alias("block"))
        .withColumn("n", F.row_number().over(Window.orderBy("block", "source_no")))
    )
    spare = ranked.where("block >= blocks").select("position", F.row_number().over(Window.orderBy("position")).alias("n"))
    return ranked.where("block < blocks").select("source_no", "block", "position").union(
        missing.join(spare, "n").select("source_no", "block", "position")
    )


def mix_pieces(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix in pieces: which words of which row of ``docs`` (doc_id, source, text) stand where.

    The documents of a source are laid end to end in shuffled order, a second time
    where the target asks for more than there is, and cut into blocks of
    ``block_words`` words; the last block ends at the target. The schedule
    says at which ``position`` of the mix a block stands; ``start_word`` and
    ``n_words`` tell which part of the document lies in it.

    A row that the mix takes nothing of has one piece with a null position and no
    words. ``row`` tells rows apart that repeat a doc_id. More columns: doc_id, source,
    size (words), source_size and target (of its source).
    """
    sized = cut_lineage(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
    ))
    wanted = F.round("target").cast("bigint")
    targets = cut_lineage(source_targets(sized).withColumn("wanted", wanted).withColumn("blocks", F.ceil(wanted / block_words)))
    named = sized.join(
        targets.select(F.col("source").alias("_source"), "source_no", "source_size", "target", "wanted"),
        F.col("source").eqNullSafe(F.col("_source")),
    ).drop("_source")
    placed = running_totals(named, ["source_no"], ["doc_id", "size"], F.col("size"), "start", rows=sized.count())
    laps = F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)))
    begin = F.col("lap") * F.col("source_size") + F.col("start")
    laid = placed.withColumn("lap", laps).select("*", begin.alias("begin"), F.least(begin + F.col("size"), "wanted").alias("end"))
    reach = F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words))
    cut = laid.withColumn("block", F.explode_outer(F.when(F.col("begin") < F.col("end"), reach))).where("block is not null or lap = 0")
    first = F.greatest("begin", F.col("block") * block_words)
    last = F.least("end", (F.col("block") + 1) * block_words)
    return cut.join(schedule(targets), ["source_no", "block"], "left").select(
        "row", "doc_id", "source", "size", "source_size", "target", "position",
        (first - F.col("begin")).alias("start_word"), F.coalesce(last - first, F.lit(0)).alias("n_words"),
    )


def mix(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Words that the mix takes of each row of ``docs`` (doc_id, source, text).

    Columns: doc_id, source, size (words; 0 for a null or blank text),
    source_size, target (of its source), taken (repeats counted; at most twice
    the size) and position (the first place in the mix, null if nothing is
    taken). The same rows give the same result in every run. Rows that repeat a
    doc_id count each on their own.
    """
    return mix_pieces(docs, block_words).groupBy("row", "doc_id", "source", "size", "source_size", "target").agg(
        F.sum("n_words").alias("taken"), F.min("position").alias("position")
    ).drop("row")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every row of the ``documents`` table."""
    return mix(read_table(spark, tables_dir, "documents")).drop("source")
