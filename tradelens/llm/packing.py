"""Packing tokenized documents into full training sequences.

Documents become token ids with an end mark, longer ones are cut, and the
pieces are put into as few sequences of a fixed capacity as possible.

Which piece goes where depends only on how many pieces of each length there
are, a table of at most ``capacity`` rows whatever the corpus holds. Sequences
are planned on that table by minimum bin slack: the largest piece left opens a
sequence, and a subset-sum dynamic program over a bitset of reachable sums
finds the fullest combination of the lengths still available. The combination
is removed as often as the counts allow, so there are few distinct plans. Each
piece then finds its sequence from its length and its number among the pieces
of that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.running import running_totals
from tradelens.llm.settings import read_table, tokenizer_file
from tradelens.llm.tokens import encoder
from tradelens.operators.lineage import cut_lineage

CAPACITY = 2048
END_OF_TEXT = 0
SLICE_ROWS = 256


def token_pieces(
    docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, *, end: int = END_OF_TEXT, keep_ids: bool = False
) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of each document.

    A document is its text's ids and then ``end``; a null text counts as
    empty. Only documents above the capacity are cut: the first piece takes
    the remainder, all others are full. Columns: doc_id, piece (from 0),
    start (ids before it), length, ids_crc32 (of the ids as little-endian
    unsigned 32-bit integers) and, with ``keep_ids``, the ids themselves.
    """
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
        *([T.StructField("ids", T.ArrayType(T.IntegerType()))] if keep_ids else []),
    ])
    mark = int(end).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(at, SLICE_ROWS)
                texts = [text or "" for text in rows.column(1).to_pylist()]
                source, numbers, starts, lengths, sums, ids = [], [], [], [], [], []
                for row, data in enumerate(encode(texts)):
                    data += mark
                    total = len(data) // 4
                    start, stop, number = 0, total % capacity or capacity, 0
                    while start < total:
                        part = data[4 * start : 4 * stop]
                        source.append(row)
                        numbers.append(number)
                        starts.append(start)
                        lengths.append(stop - start)
                        sums.append(zlib.crc32(part))
                        if keep_ids:
                            ids.append(np.frombuffer(part, "<i4"))
                        start, stop, number = stop, stop + capacity, number + 1
                columns = [
                    rows.column(0).take(pa.array(source, pa.int64())), pa.array(numbers, pa.int32()),
                    pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64()),
                ]
                if keep_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def fullest(lengths: list[int], counts: dict[int, int], room: int) -> dict[int, int]:
    """Copies of each available length whose sum comes nearest to ``room`` from below.

    ``lengths`` descend. Bit s of ``reach`` says that sum s can be made;
    a length's copies are offered in powers of two.
    """
    reach, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in lengths:
        if length > room:
            continue
        left, copies = min(counts[length], room // length), 1
        while left > 0:
            copies = min(copies, left)
            grown = (reach | reach << length * copies) & mask
            if grown != reach:
                steps.append((length, copies, reach))
                reach = grown
            left -= copies
            copies *= 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + copies
            total -= length * copies
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """(number of sequences, copies of each length in one) until nothing is left."""
    counts = {length: n for length, n in counts.items() if n > 0}
    lengths = sorted(counts, reverse=True)
    plans = []
    while lengths:
        first = lengths[0]
        counts[first] -= 1
        combination = fullest(lengths, counts, capacity - first)
        counts[first] += 1
        combination[first] = combination.get(first, 0) + 1
        repeats = min(counts[length] // copies for length, copies in combination.items())
        plans.append((repeats, combination))
        for length, copies in combination.items():
            counts[length] -= repeats * copies
        lengths = [length for length in lengths if counts[length]]
    return plans


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id (from 0) and offset, the piece's place in its sequence.

    ``pieces`` has doc_id, piece, length and ids_crc32, and is read more than
    once. Offsets leave no gap. Repeated rows are packed each on its own.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    before, total = {}, 0
    for length in sorted(counts):
        before[length] = total
        total += counts[length]
    next_piece = dict(before)
    table, sequence = [], 0
    for repeats, combination in plan_sequences(counts, capacity):
        offset = 0
        for length, copies in sorted(combination.items(), reverse=True):
            table.append((next_piece[length], sequence, copies, offset))
            next_piece[length] += repeats * copies
            offset += length * copies
        sequence += repeats
    first, sequences, copies, offsets = np.array(sorted(table), np.int64).reshape(-1, 4).T
    base = np.zeros(capacity + 1, np.int64)
    for length, start in before.items():
        base[length] = start

    given = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            number = base[length] + batch.column("_number").to_numpy()
            plan = np.searchsorted(first, number, "right") - 1
            inside = number - first[plan]
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in given]
                + [pa.array(sequences[plan] + inside // copies[plan]),
                   pa.array(offsets[plan] + inside % copies[plan] * length)],
                names=[*given, "sequence_id", "offset"],
            )

    schema = T.StructType([
        *pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())
    ])
    numbered = running_totals(
        pieces, ["length"], ["doc_id", "piece", "ids_crc32"], F.lit(1), "_number", rows=total
    )
    return numbered.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, *, keep_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack every piece; see the two steps above."""
    return pack(cut_lineage(token_pieces(docs, vocabulary, capacity, keep_ids=keep_ids)), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pieces of the ``documents`` table with their places in packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))
