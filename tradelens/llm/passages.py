"""Long passages that repeat, exactly or nearly, across documents.

Each of a few hash functions orders the five-word shingles of a text. The
smallest value of every stretch of 50 words stands at a centre, and the
Cartesian tree over the centres gives each one its compact window: all
stretches around it, up to the next smaller value on either side, have that
smallest value. A text of n words has about n/23 windows under each function,
however many stretches they stand for.

Windows with the same centre shingle are matched with the group's first window
and with the one just before, so a passage in many documents costs two rows for each. Where many texts
that are hashed together share a centre, all but the first few are matched right
there, so that no group is large when it meets. For two
documents, windows that overlap along one alignment are joined across hash
functions; where enough functions agree, the two stretches are compared
shingle by shingle, which also tells where the passage begins and ends.

The first window of a group may hold only part of what later ones share. So every
stretch of 50 words around a centre that several documents have is also looked up
as a whole, and no exact repeat depends on which document came first. Repeats with
one changed word are looked up in the same way, by the words on both sides of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.settings import read_table
from tradelens.llm.shingles import SHINGLE_WORDS, Shingles, mix, shingles
from tradelens.operators.lineage import cut_lineage, free_finished_steps

PASSAGE_WORDS = 50
FUNCTIONS = 3
AGREEING = 1
SIMILARITY = 0.8
DRIFT = 12
SENT_PER_KEY = 8
PAIRS_AT_ONCE = 1_000
_LOW = np.uint64(0xFFFFFFFF)


def compact_windows(values: np.ndarray, first: np.ndarray, stretch: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre and first and last position of each compact window of at least ``stretch`` shingles.

    ``values`` are 32-bit hash values of texts laid end to end and ``first``
    their bounds. Of equal values the leftmost counts as smaller.
    """
    n = len(values)
    if n < stretch:
        none = np.zeros(0, np.int64)
        return none, none, none
    placed = (values.astype(np.uint64) << np.uint64(32)) | np.arange(n, dtype=np.uint64)
    low, width = placed, 1
    while width < stretch:
        step = min(width, stretch - width)
        low = np.minimum(low[: len(low) - step], low[step:])
        width += step
    length = np.diff(first)
    inside = np.zeros(n + 1, np.int64)
    long = length >= stretch
    np.add.at(inside, first[:-1][long], 1)
    np.add.at(inside, first[1:][long] - stretch + 1, -1)
    smallest = low[np.cumsum(inside)[: len(low)] > 0]
    smallest = smallest[np.append(True, smallest[1:] != smallest[:-1])] if len(smallest) else smallest
    centre = np.unique((smallest & _LOW).astype(np.int64))
    text = np.searchsorted(first, centre, "right") - 1
    left, right = first[text], first[text + 1] - 1
    # The Cartesian tree over the centres: each one's nearest smaller neighbours.
    order, owner = placed[centre].tolist(), text.tolist()
    before, after, stack = [-1] * len(order), [-1] * len(order), []
    for i, value in enumerate(order):
        if stack and owner[stack[-1]] != owner[i]:
            stack.clear()
        while stack and order[stack[-1]] > value:
            after[stack.pop()] = i
        if stack:
            before[i] = stack[-1]
        stack.append(i)
    before, after = np.array(before, np.int64), np.array(after, np.int64)
    left = np.where(before >= 0, centre[before] + 1, left)
    right = np.where(after >= 0, centre[after] - 1, right)
    return centre, left, right


def first_of_group(key: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the row of lowest ``rank`` with the same ``key``, and its own place among those rows."""
    order = np.lexsort((rank, key))
    new = np.append(True, key[order][1:] != key[order][:-1])[: len(key)]
    at = np.arange(len(key))
    head = np.maximum.accumulate(np.where(new, at, 0))
    first, place = np.empty(len(key), np.int64), np.empty(len(key), np.int64)
    first[order], place[order] = order[head], at - head
    return first, place


def window_table(docs: DataFrame, words: int = PASSAGE_WORDS, functions: int = FUNCTIONS) -> DataFrame:
    """Compact windows of each document: key, doc_id, two pairs of 32-bit numbers, and near.

    ``centre`` holds the function and the centre shingle, ``reach`` the first
    and the last shingle. ``near`` is the window of an earlier document with the
    same key; it is given where more than a few of the texts hashed together
    have that key. This table is the largest that is shuffled, so its rows are
    kept narrow.
    """
    window = [docs.schema["doc_id"], T.StructField("centre", T.LongType()), T.StructField("reach", T.LongType())]
    schema = T.StructType([T.StructField("key", T.LongType()), *window, T.StructField("near", T.StructType(window))])
    stretch = words - SHINGLE_WORDS + 1

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mix(np.arange(1, functions + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
        for batch in batches:
            for part in shingles(batch.column(1)):
                values = (part.hashes >> np.uint64(32)).astype(np.uint32)
                rank = pc.rank(batch.column(0).slice(part.row, len(part.words)), tiebreaker="dense").to_numpy()
                for function, factor in enumerate(factors):
                    centre, left, right = compact_windows(values * factor, part.first, stretch)
                    text = np.searchsorted(part.first, centre, "right") - 1
                    start = part.first[text]
                    key = mix(part.hashes[centre] + np.uint64(function)).view(np.int64)
                    first, place = first_of_group(key, rank[text])
                    own = [
                        batch.column(0).take(pa.array(text + part.row)),
                        pa.array((function << 32) + centre - start), pa.array((left - start << 32) + right - start),
                    ]
                    near = pa.StructArray.from_arrays(
                        [column.take(pa.array(first)) for column in own], names=schema.names[1:4],
                        mask=pa.array((place < SENT_PER_KEY) | (rank[text] == rank[text[first]])),
                    )
                    yield pa.RecordBatch.from_arrays([pa.array(key), *own, near], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(windows, schema)


def _join_intervals(agreeing: int, schema: T.StructType):
    """Stretches of a pair of documents on which at least ``agreeing`` functions agree."""
    names = schema.names

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            own, reach, other, other_reach = (lists.flatten().field(i).to_numpy() for i in range(4))
            pair = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            centre, other = own & 0xFFFFFFFF, other & 0xFFFFFFFF
            shift = centre - other
            begin = centre - np.minimum(centre - (reach >> 32), other - (other_reach >> 32))
            end = centre + np.minimum((reach & 0xFFFFFFFF) - centre, (other_reach & 0xFFFFFFFF) - other)
            # The order of hits within a pair varies from run to run; the result may not.
            order = np.lexsort((end, begin, shift, pair))
            pair, shift, begin, end = pair[order], shift[order], begin[order], end[order]
            function = np.int64(1) << (own[order] >> 32)
            new = np.ones(len(pair), bool)
            new[1:] = (pair[1:] != pair[:-1]) | (np.diff(shift) > DRIFT) | (begin[1:] > end[:-1])
            at = np.flatnonzero(new)
            if not len(at):
                continue
            agreed = np.bitwise_count(np.bitwise_or.reduceat(function, at)) >= agreeing
            low, high = np.minimum.reduceat(begin, at)[agreed], np.maximum.reduceat(end, at)[agreed]
            near, far = np.minimum.reduceat(shift, at)[agreed], np.maximum.reduceat(shift, at)[agreed]
            rows = pa.array(pair[at][agreed])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(rows), batch.column(1).take(rows),
                *[pa.array(x.astype(np.int32)) for x in (low, high + 1, np.maximum(low - far, 0), high - near + 1)],
            ], names=names)

    return join


def _stretches(schema: T.StructType):
    """The shingles of the wanted stretches of each text, as 32 bits of their hashes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in shingles(batch.column(0)):
                for t, wanted in enumerate(batch.column(1).slice(part.row, len(part.words)).to_pylist()):
                    own = part.hashes[part.first[t] : part.first[t + 1]].astype(np.uint32).view(np.int32)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([w["pair"] for w in wanted], pa.int64()),
                        pa.array([w["side"] for w in wanted], pa.int32()),
                        pa.array([own[w["begin"] : w["end"]] for w in wanted], pa.list_(pa.int32())),
                    ], names=schema.names)

    return cut


def shared_spans(found: np.ndarray, stretch: int, similarity: float = SIMILARITY) -> list[tuple[int, int]]:
    """First and last shingle of each span of a text that another nearly repeats.

    ``found`` says which shingles the other has. Every ``stretch`` shingles of a
    span share so many with it that the similarity of two such stretches is at
    least ``similarity``.
    """
    least, shared = 2 * similarity / (1 + similarity) * stretch, np.count_nonzero(found)
    if len(found) < stretch or shared < least:
        return []
    if shared == len(found):
        return [(0, shared - 1)]
    total = np.append(0, np.cumsum(found))
    good = total[stretch:] - total[:-stretch] >= least
    change = np.flatnonzero(np.diff(np.concatenate([[False], good, [False]]).astype(np.int8)))
    spans, matched = [], np.flatnonzero(found)
    for begin, end in change.reshape(-1, 2).tolist():
        inside = matched[(matched >= begin) & (matched < end - 1 + stretch)]
        if spans and inside[0] <= spans[-1][1]:
            spans[-1] = (spans[-1][0], int(inside[-1]))
        else:
            spans.append((int(inside[0]), int(inside[-1])))
    return spans


def _numbered(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The elements of all lists, each with its list's number in the upper half, and the lists' bounds."""
    length = lists.value_lengths().to_numpy()
    number = np.repeat(np.arange(len(lists)), length) << 32
    return number | lists.flatten().to_numpy().view(np.uint32), np.append(0, np.cumsum(length))


def _candidate_stretches(docs: DataFrame, words: int) -> DataFrame:
    """Numbered pairs of stretches, each of a document and of an earlier one, that may repeat each other."""
    kind = docs.schema["doc_id"].dataType
    window = F.struct("doc_id", "centre", "reach")
    earlier = Window.partitionBy("key").orderBy("doc_id", "centre").rowsBetween(Window.unboundedPreceding, -1)
    matched = F.col("near").isNotNull()
    # Windows that are matched already need not meet their group, so they go anywhere.
    anywhere = F.when(matched, F.xxhash64("doc_id", "centre")).otherwise(F.col("key"))
    met = (
        window_table(docs, words).withColumn("key", anywhere)
        .withColumn("first", F.coalesce("near", F.first(window).over(earlier)))
        .withColumn("before", F.when(~matched, F.last(window).over(earlier)))
        .where(F.col("first.doc_id") != F.col("doc_id"))
    )
    # The first window may hold only a part of the passage, so the one just before is tried as
    # well, unless the first reaches exactly as far to both sides, as only the same text does.
    moved = F.col("centre") - F.col("first.centre")
    alike = F.col("reach") - F.col("first.reach") == moved * F.lit((1 << 32) + 1)
    again = ~alike & (F.col("before.doc_id") != F.col("doc_id")) & (F.col("before.doc_id") != F.col("first.doc_id"))
    partners = F.when(again, F.array("first", "before")).otherwise(F.array("first"))
    hits = met.withColumn("first", F.explode(partners))
    hit = F.struct("centre", "reach", F.col("first.centre").alias("other"), F.col("first.reach").alias("other_reach"))
    schema = T.StructType([
        T.StructField("doc_id", kind), T.StructField("first_id", kind),
        *[T.StructField(c, T.IntegerType()) for c in ("begin", "end", "first_begin", "first_end")],
    ])
    return cut_lineage(
        hits.groupBy("doc_id", F.col("first.doc_id").alias("first_id")).agg(F.collect_list(hit).alias("hits"))
        .mapInArrow(_join_intervals(AGREEING, schema), schema)
        .withColumn("pair", F.monotonically_increasing_id())
    )


def _reached(spans: pa.ListArray, first: np.ndarray) -> np.ndarray:
    """For each word of texts laid end to end, where the farthest known passage ends that begins there or before.

    ``spans`` are the passages of each text, and ``first`` the texts' bounds in words.
    """
    reached, length = np.zeros(first[-1] + 1, np.int64), np.diff(first)
    text = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy())
    begin, end = (spans.flatten().field(i).to_numpy() for i in range(2))
    # Rows that share a doc_id have each other's passages; a shorter text ends before some.
    inside = begin < length[text]
    text, begin, end = text[inside], begin[inside], end[inside]
    np.maximum.at(reached, begin + first[text], np.minimum(end, length[text]) + first[text])
    return np.maximum.accumulate(reached)


def _window_places(windows: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Text and first word of every stretch in the given windows of each text."""
    text = np.repeat(np.arange(len(windows)), windows.value_lengths().to_numpy())
    low, high = (windows.flatten().field(i).to_numpy().astype(np.int64) for i in range(2))
    return np.repeat(text, high - low + 1), _each(low, high)


def _each(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers from each ``low`` to its ``high``, one range after the other."""
    count = high - low + 1
    return np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())


def _unknown_stretches(place: np.ndarray, begin: np.ndarray, end: np.ndarray, reached: np.ndarray, words: int) -> np.ndarray:
    """Which stretches of ``words`` words from ``place`` on no known passage holds."""
    return reached[place] < place + words


def _unknown_changes(
    place: np.ndarray, begin: np.ndarray, end: np.ndarray, reached: np.ndarray, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """For which runs of half of ``words`` from ``place`` on a change just behind, or just before, may be news.

    That is where no known passage holds all the words that are looked up together
    around the change. ``begin`` and ``end`` are the bounds of the run's text.
    """
    half, behind, before = words // 2, np.zeros(len(place), bool), np.zeros(len(place), bool)
    for left, right in _sides(words):
        if left >= half:
            low, high = place + half - left, place + half + right
            behind |= (low >= begin) & (high <= end) & (reached[np.maximum(low, 0)] < np.minimum(high + 1, end))
        else:
            low, high = place - left, place + right
            before |= (low >= begin) & (high <= end) & (reached[np.maximum(low - 1, begin)] < high)
    return behind, before


def _sides(words: int) -> list[tuple[int, int]]:
    """How many words before and behind a change are looked up together."""
    equal = words - SHINGLE_WORDS
    return [(left, equal - left) for left in range(SHINGLE_WORDS, equal - SHINGLE_WORDS + 1, SHINGLE_WORDS)]


def _document_windows(docs: DataFrame, words: int) -> DataFrame:
    """Each text's compact windows for ``words`` words, without the text: doc_id, its number of words, and two lists.

    ``keys`` holds the centre shingles. A text's windows follow each other without a
    gap, so ``highs``, the first words of their last stretches, say where all of them lie.
    """
    schema = T.StructType([
        docs.schema["doc_id"], T.StructField("words", T.LongType()),
        T.StructField("keys", T.ArrayType(T.LongType())), T.StructField("highs", T.ArrayType(T.IntegerType())),
    ])
    stretch = words - SHINGLE_WORDS + 1

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in shingles(batch.column(1)):
                centre, _, right = compact_windows((part.hashes >> np.uint64(32)).astype(np.uint32), part.first, stretch)
                text, count = np.unique(np.searchsorted(part.first, centre, "right") - 1, return_counts=True)
                high = np.minimum(centre, right - stretch + 1) - np.repeat(part.first[text], count)
                bounds = pa.array(np.append(0, np.cumsum(count)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(text + part.row)), pa.array(part.words[text]),
                    pa.ListArray.from_arrays(bounds, pa.array(part.hashes[centre].view(np.int64))),
                    pa.ListArray.from_arrays(bounds, pa.array(high.astype(np.int32))),
                ], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(windows, schema)


def _marked_windows(docs: DataFrame, spans: DataFrame, words: int, unknown: Callable[..., np.ndarray]) -> DataFrame:
    """One row for each compact window: key, doc_id, the first words of its first and last stretch, and open.

    ``open`` tells whether ``unknown`` holds for a stretch of the window. That follows from
    the known passages (``spans``) and the text's length, so the texts need not meet them.
    """
    schema = T.StructType([
        T.StructField("key", T.LongType()), docs.schema["doc_id"], T.StructField("low", T.IntegerType()),
        T.StructField("high", T.IntegerType()), T.StructField("open", T.BooleanType()),
    ])

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, highs = batch.column("keys"), batch.column("highs").flatten().to_numpy().astype(np.int64)
            count, first = keys.value_lengths().to_numpy(), np.append(0, np.cumsum(batch.column("words").to_numpy()))
            text, low = np.repeat(np.arange(len(keys)), count), np.append(0, highs[:-1] + 1)
            low[np.cumsum(count) - count] = 0
            own = np.repeat(text, highs - low + 1)
            news = unknown(_each(low, highs) + first[own], first[own], first[own + 1], _reached(batch.column("spans"), first))
            yield pa.RecordBatch.from_arrays([
                keys.flatten(), batch.column("doc_id").take(pa.array(text)),
                pa.array(low.astype(np.int32)), pa.array(highs.astype(np.int32)),
                pa.array(np.logical_or.reduceat(news, np.cumsum(highs - low + 1) - (highs - low + 1))),
            ], names=schema.names)

    return _document_windows(docs, words).join(spans, "doc_id", "left").mapInArrow(marked, schema)


def _shared_windows(docs: DataFrame, spans: DataFrame, words: int, unknown: Callable[..., np.ndarray]) -> DataFrame:
    """Each document's compact windows for ``words`` words whose centre may lead to a passage that is not known yet.

    Such a centre is in several documents, and in one that is not the first of them
    ``unknown`` holds for a stretch around it. Copies of a document whose known
    passages (``spans``) cover them thus need not be looked at again. A window is given
    by the first words of its first and last stretch.
    """
    # Kept only until those that are wanted are written, as checkpoints of all windows would stay on disk.
    windows = _marked_windows(docs, spans, words, unknown).persist(StorageLevel.MEMORY_AND_DISK)
    # Materialized, so that the join can split the windows of a very common centre.
    several = cut_lineage(
        windows.groupBy("key").agg(F.min("doc_id").alias("first"), F.max(F.when(F.col("open"), F.col("doc_id"))).alias("last"))
        .where("last > first").select("key")
    )
    wanted = cut_lineage(
        windows.join(several, "key", "left_semi").groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("windows"))
    )
    windows.unpersist()
    return wanted


def _known_spans(known: DataFrame) -> DataFrame:
    """The ``known`` passages of each document as one list."""
    return known.groupBy("doc_id").agg(F.collect_set(F.struct("start_word", "end_word")).alias("spans"))


def _whole_stretches(words: int, schema: T.StructType):
    """Hash and first word of the stretches of the given windows that no known passage holds.

    Of equal stretches in texts that are hashed together only those of the first
    document go on to meet others, known or not; the rest have it as ``near``.
    """
    stretch = words - SHINGLE_WORDS + 1

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in shingles(batch.column(1)):
                whole, width = part.hashes, 1
                while width < stretch:
                    step = min(width, stretch - width)
                    whole = mix(whole[: max(len(whole) - step, 0)] * np.uint64(0x9E3779B97F4A7C15) + whole[step:])
                    width += step
                windows, spans = (batch.column(i).slice(part.row, len(part.words)) for i in (2, 3))
                text, at = _window_places(windows)
                # Rows that share a doc_id get each other's windows; a shorter text does not have them all.
                inside = at + words <= part.words[text]
                text, at = text[inside], at[inside]
                first = np.append(0, np.cumsum(part.words))
                unknown = _unknown_stretches(at + first[text], first[text], first[text + 1], _reached(spans, first), words)
                value = whole[at + part.first[text]]
                rank = pc.rank(batch.column(0).slice(part.row, len(part.words)), tiebreaker="dense").to_numpy()[text]
                first, place = first_of_group(value, rank)
                kept = np.flatnonzero(unknown | (place == 0))
                other = first[kept]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(text[kept] + part.row)), pa.array(value[kept].view(np.int64)),
                    pa.array(at[kept].astype(np.int32)), pa.array(unknown[kept]),
                    batch.column(0).take(pa.array(text[other] + part.row, mask=rank[kept] == rank[other])),
                ], names=schema.names)

    return hashed


def _exact_repeats(docs: DataFrame, known: DataFrame, words: int) -> DataFrame:
    """Exact repeats of ``words`` words or more that the ``known`` passages do not hold, in their columns.

    Equal stretches have the same smallest shingle, so only windows whose centre
    several documents have are looked at.
    """
    kind = docs.schema["doc_id"].dataType
    spans = _known_spans(known)
    wanted = _shared_windows(docs, spans, words, partial(_unknown_stretches, words=words))
    schema = T.StructType([
        T.StructField("doc_id", kind), T.StructField("whole", T.LongType()),
        T.StructField("at", T.IntegerType()), T.StructField("open", T.BooleanType()), T.StructField("near", kind),
    ])
    stretches = (
        docs.join(wanted.join(spans, "doc_id", "left"), "doc_id").select("doc_id", "text", "windows", "spans")
        .mapInArrow(_whole_stretches(words, schema), schema)
    )
    anywhere = F.when(F.col("near").isNotNull(), F.xxhash64("doc_id", "at")).otherwise(F.col("whole"))
    first = F.coalesce("near", F.first("doc_id").over(Window.partitionBy("whole").orderBy("doc_id")))
    repeats = stretches.withColumn("whole", anywhere).withColumn("first_id", first).where("open and first_id != doc_id")
    # Stretches that follow each other make one passage.
    order = Window.partitionBy("doc_id", "first_id").orderBy("at")
    run = F.col("at") - F.dense_rank().over(order)
    return repeats.withColumn("run", run).groupBy("doc_id", "first_id", "run").agg(
        F.min("at").alias("start_word"), (F.max("at") + words).cast("int").alias("end_word")
    ).select("doc_id", "start_word", "end_word", "first_id")


class _Runs:
    """Hashes of any runs of words of texts laid end to end, each from a few array lookups."""

    def __init__(self, values: np.ndarray):
        factor = np.uint64(0x9E3779B97F4A7C15)
        self.power = np.cumprod(np.append(np.uint64(1), np.full(len(values), factor)))
        self.inverse = np.cumprod(np.append(np.uint64(1), np.full(len(values), np.uint64(pow(int(factor), -1, 1 << 64)))))
        self.total = np.append(np.uint64(0), np.cumsum(values * self.power[:-1]))

    def __call__(self, begin: np.ndarray, length: int) -> np.ndarray:
        return (self.total[begin + length] - self.total[begin]) * self.inverse[begin]


def _half_runs(words: int, schema: T.StructType):
    """Hash and place of the runs of half of ``words`` in the given windows, and the words beside each.

    Two more columns say where a change behind or before the run may be news.
    """
    half = words // 2

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in shingles(batch.column(1), 1):
                windows, spans = (batch.column(i).slice(part.row, len(part.words)) for i in (2, 3))
                text, at = _window_places(windows)
                # Rows that share a doc_id get each other's windows; a shorter text does not have them all.
                inside = at + half <= part.words[text]
                at, text = at[inside], text[inside]
                place, beside = at + part.first[text], np.append(part.hashes, np.uint64(0)).view(np.int64)
                after = np.where(place + half < part.first[text + 1], beside[place + half], 0)
                before = np.where(at > 0, beside[place - 1], 0)
                news = _unknown_changes(place, part.first[text], part.first[text + 1], _reached(spans, part.first), words)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(text + part.row)), pa.array(at.astype(np.int32)),
                    pa.array(mix(_Runs(part.hashes)(place, half)).view(np.int64)),
                    pa.array(before.astype(np.int32)), pa.array(after.astype(np.int32)), *map(pa.array, news),
                ], names=schema.names)

    return hashed


def _around_changes(words: int, schema: T.StructType):
    """Hashes of the words on both sides of each place where a shared run ends, with and without the word there.

    Of equal ones in texts that are hashed together only those of the first document
    go on to meet others if a known passage holds them.
    """
    half = words // 2

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in shingles(batch.column(1), 1):
                lists, spans = (batch.column(i).slice(part.row, len(part.words)) for i in (2, 3))
                text, reached = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), _reached(spans, part.first)
                at, ends, begins = (lists.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(3))
                place, run = at + part.first[text], _Runs(part.hashes)
                ranks = pc.rank(batch.column(0).slice(part.row, len(part.words)), tiebreaker="dense").to_numpy()
                for left, right in _sides(words):
                    found = []
                    for skipped in (0, 1):
                        # The longer side is a part of the shared run; the change lies just beyond it.
                        stop = place + half if left >= half else place - skipped
                        begin, end = stop - left, stop + skipped + right
                        inside = (begin >= part.first[text]) & (end <= part.first[text + 1]) & (ends if left >= half else begins)
                        own, begin, stop = text[inside], begin[inside], stop[inside]
                        key = mix(run(begin, left) + mix(run(stop + skipped, right) + np.uint64(left)))
                        found.append((own, key, begin, end[inside]))
                    own, key, begin, end = (np.concatenate(column) for column in zip(*found, strict=True))
                    rank, unknown = ranks[own], reached[begin] < end
                    first, nth = first_of_group(key, rank)
                    kept = np.flatnonzero(unknown | (nth == 0))
                    other, start = first[kept], part.first[own[kept]]
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(own[kept] + part.row)), pa.array(key[kept].view(np.int64)),
                        pa.array((begin[kept] - start).astype(np.int32)), pa.array((end[kept] - start).astype(np.int32)),
                        pa.array(unknown[kept]), batch.column(0).take(pa.array(own[other] + part.row, mask=rank[kept] == rank[other])),
                    ], names=schema.names)

    return hashed


def _changed_repeats(docs: DataFrame, known: DataFrame, words: int) -> DataFrame:
    """Repeats with one word changed, added or left out that no ``known`` passage holds, in their columns.

    On one side of the change half of the words are the same, and behind them the
    documents differ. Only at such places are the words on both sides looked up
    together. Whoever has the same ones repeats the passage, so the first document
    is partner enough and no pairs are compared, however common a passage is.
    """
    kind = docs.schema["doc_id"].dataType
    half = words // 2
    schema = T.StructType([
        T.StructField("doc_id", kind), T.StructField("at", T.IntegerType()), T.StructField("run", T.LongType()),
        T.StructField("before", T.IntegerType()), T.StructField("after", T.IntegerType()),
        T.StructField("news_after", T.BooleanType()), T.StructField("news_before", T.BooleanType()),
    ])
    spans = _known_spans(known)
    wanted = _shared_windows(docs, spans, half, lambda *run: np.logical_or(*_unknown_changes(*run, words)))
    free_finished_steps(docs.sparkSession)
    runs = (
        docs.join(wanted.join(spans, "doc_id", "left"), "doc_id").select("doc_id", "text", "windows", "spans")
        .mapInArrow(_half_runs(words, schema), schema).persist(StorageLevel.MEMORY_AND_DISK)
    )

    def differ(side: str) -> Column:
        # Only a document behind the first one can have news.
        news = F.max(F.when(F.col(f"news_{side}"), F.col("doc_id"))) > F.min("doc_id")
        return (F.min(side) != F.max(side)) & F.coalesce(news, F.lit(False))

    differing = runs.groupBy("run").agg(differ("after").alias("ends"), differ("before").alias("begins")).where("ends or begins")
    places = cut_lineage(runs.join(cut_lineage(differing), "run").groupBy("doc_id").agg(
        F.collect_list(F.struct("at", "ends", "begins")).alias("places")
    ))
    runs.unpersist()
    del runs, differing
    free_finished_steps(docs.sparkSession)
    schema = T.StructType([
        T.StructField("doc_id", kind), T.StructField("key", T.LongType()),
        T.StructField("start_word", T.IntegerType()), T.StructField("end_word", T.IntegerType()),
        T.StructField("open", T.BooleanType()), T.StructField("near", kind),
    ])
    around = (
        docs.join(places.join(spans, "doc_id", "left"), "doc_id").select("doc_id", "text", "places", "spans")
        .mapInArrow(_around_changes(words, schema), schema)
    )
    anywhere = F.when(F.col("near").isNotNull(), F.xxhash64("doc_id", "start_word")).otherwise(F.col("key"))
    first = F.coalesce("near", F.first("doc_id").over(Window.partitionBy("key").orderBy("doc_id")))
    repeats = around.withColumn("key", anywhere).withColumn("first_id", first).where("open and first_id != doc_id")
    # Those that overlap make one passage.
    order = Window.partitionBy("doc_id", "first_id").orderBy("start_word", "end_word")
    reached = F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("start_word") > F.col("reached"), F.lit(True)).cast("int")
    return repeats.withColumn("reached", reached).withColumn("passage", F.sum(new).over(order)).groupBy(
        "doc_id", "first_id", "passage"
    ).agg(F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word")).select(
        "doc_id", "start_word", "end_word", "first_id"
    )


def repeated_passages(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """Passages of at least about ``words`` words of ``docs`` that an earlier document has too.

    One row for each passage and earlier document: doc_id, start_word and
    end_word (from 0, end not included), and first_id, a document with a smaller
    doc_id that holds the passage. Null, empty and short texts have none; a
    passage that repeats only within its document is not reported.

    Exact repeats are all found, and so are those with one word changed, added or
    left out that has five words or more of the passage on either side. With a change
    closer to an end, one can be missed where three or more documents share its centre shingle.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    kind = docs.schema["doc_id"].dataType
    pairs = _candidate_stretches(docs, words)
    free_finished_steps(docs.sparkSession)
    wanted = pairs.select("doc_id", F.struct("pair", F.lit(0).alias("side"), "begin", "end").alias("part")).union(
        pairs.select("first_id", F.struct("pair", F.lit(1), "first_begin", "first_end"))
    ).groupBy("doc_id").agg(F.collect_list("part").alias("parts"))
    cut = T.StructType([
        T.StructField("pair", T.LongType()), T.StructField("side", T.IntegerType()),
        T.StructField("shingles", T.ArrayType(T.IntegerType())),
    ])
    parts = docs.join(wanted, "doc_id").select("text", "parts").mapInArrow(_stretches(cut), cut)
    both = parts.groupBy("pair").agg(
        F.max(F.when(F.col("side") == 0, F.col("shingles"))).alias("own"),
        F.max(F.when(F.col("side") == 1, F.col("shingles"))).alias("other"),
    ).join(pairs.select("pair", "doc_id", "first_id", "begin"), "pair").drop("pair")
    result = T.StructType([
        T.StructField("doc_id", kind), T.StructField("start_word", T.IntegerType()),
        T.StructField("end_word", T.IntegerType()), T.StructField("first_id", kind),
    ])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch = words - SHINGLE_WORDS + 1
        for batch in (whole.slice(at, PAIRS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, PAIRS_AT_ONCE)):
            rows, starts, ends = [], [], []
            begins = batch.column("begin").to_pylist()
            own, bounds = _numbered(batch.column("own"))
            found = np.isin(own, _numbered(batch.column("other"))[0])
            for row, (first, last) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                for low, high in shared_spans(found[first:last], stretch):
                    rows.append(row)
                    starts.append(begins[row] + low)
                    ends.append(begins[row] + high + SHINGLE_WORDS)
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(rows), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()),
                batch.column("first_id").take(rows),
            ], names=result.names)

    found = cut_lineage(both.mapInArrow(verify, result).distinct())
    free_finished_steps(docs.sparkSession)
    found = cut_lineage(found.unionByName(_exact_repeats(docs, found, words)))
    free_finished_steps(docs.sparkSession)
    return found.unionByName(_changed_repeats(docs, found, words))


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the given passages (doc_id, start_word, end_word) cut out of their texts.

    Other columns stay as they are. A document of which nothing is left goes;
    documents without passages are unchanged.
    """
    spans = passages.groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_list(F.struct("start_word", "end_word")).alias("_spans")
    )

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        left = [None] * len(texts)
        for part in shingles(texts, 1):
            for t in range(len(part.words)):
                own = spans[part.row + t].as_py()
                if own:
                    left[part.row + t] = _cut(texts[part.row + t].as_py(), part, t, own)
        return pa.array(left, pa.string())

    # Only texts that lose something go through Python.
    given, touched = [F.col(f"`{c}`") for c in docs.columns], F.col("_spans").isNotNull()
    marked = docs.join(spans, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
    cut_text = cut.asNondeterministic()(F.when(touched, F.col("text")), "_spans")
    left = marked.withColumn("_left", cut_text).where(~touched | (F.btrim("_left", F.lit(" \t\n\v\f\r")) != ""))
    return left.withColumn("text", F.when(touched, F.col("_left")).otherwise(F.col("text"))).select(*given)


def _cut(text: str, part: Shingles, t: int, spans: list[dict]) -> str:
    """``text`` without the words of ``spans``; ``part`` holds each word's bytes."""
    data, kept, at = text.encode("utf-8"), [], 0
    begin, end = part.begin[part.first[t] : part.first[t + 1]], part.end[part.first[t] : part.first[t + 1]]
    for span in sorted(spans, key=lambda s: s["start_word"]):
        kept.append(data[at : max(at, begin[span["start_word"]])])
        at = max(at, int(end[span["end_word"] - 1]))
    return b"".join([*kept, data[at:]]).decode("utf-8")


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of the whole ``documents`` table."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
