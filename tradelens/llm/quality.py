"""Quality of texts by weak supervision: many rough rules, weighed by how right each one is.

Every rule looks at one property of a text and votes for good or bad, or abstains
where the property says little. No rule decides alone, and nobody labels
texts: expectation-maximisation finds how often each rule votes bad on good
texts and on bad ones, from how the rules agree over the whole corpus. A text
stays when its probability of being good, given all its votes, is high enough.

Votes take few distinct patterns, so the corpus is counted by pattern and the
estimation works on these counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.settings import read_table
from tradelens.llm.shingles import mix, text_bytes, text_shingles, word_starts
from tradelens.operators.lineage import cut_lineage

LEAST_WORDS = 50
MOST_REPEATED = 0.5
GOOD_ENOUGH = 0.5
REPEAT_WORDS = 3

# Property, and the ranges of values that speak for a good and for a bad text.
# Between the two the rule abstains.
RULES = {
    "word_length": ((3.0, 9.0), (0.0, 2.5), (12.0, np.inf)),
    "symbols_per_word": ((0.0, 0.02), (0.1, np.inf)),
    "letter_share": ((0.85, 1.0), (0.0, 0.7)),
    "lettered_word_share": ((0.9, 1.0), (0.0, 0.8)),
    "repeated_word_share": ((0.0, 0.1), (0.25, 1.0)),
    "repeated_line_share": ((0.0, 0.05), (0.3, 1.0)),
    "sentence_ends_per_word": ((0.02, 0.25), (0.0, 0.003), (0.5, np.inf)),
}
BAD, ABSTAIN, GOOD = 0, 1, 2

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SPACES = b" \t\n\v\f\r"
_BYTE = np.arange(256)
_IS_SYMBOL = np.isin(_BYTE, list(b"#*$%&|<>"))
_IS_END = np.isin(_BYTE, list(b".!?"))
_STARTS_CHARACTER = (_BYTE < 0x80) | (_BYTE >= 0xC0)
# ASCII letters, and all characters beyond ASCII.
_IS_LETTER = (_BYTE >= 0xC0) | np.isin(_BYTE & 0xDF, range(65, 91)) & (_BYTE < 0x80)


def _per_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring ``ends``."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[ends])


def repeated_words(row: int, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a run of three words found twice or more in it."""
    runs = text_shingles(row, data, offsets, REPEAT_WORDS, fold=False)
    text = np.repeat(np.arange(len(runs.words)), np.diff(runs.first))
    key = runs.hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key)
    same = np.diff(key[order]) == 0
    again = np.zeros(len(key), bool)
    again[order] = np.append(same, False) | np.append(False, same) if len(key) else False
    ends = np.append(0, np.cumsum(runs.words))
    at = (np.arange(len(key)) - runs.first[text] + ends[text])[again]
    covered = np.zeros(ends[-1] + REPEAT_WORDS, np.int64)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + REPEAT_WORDS, -1)
    return _per_text(np.cumsum(covered) > 0, ends)


def repeated_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word in each text, and how many of them equal an earlier one."""
    lines, repeated = np.zeros((2, len(offsets) - 1), np.int64)
    whole = data.tobytes()
    for t, (begin, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        written = [line for line in whole[begin:end].split(b"\n") if line.strip(_SPACES)]
        lines[t], repeated[t] = len(written), len(written) - len(set(written))
    return lines, repeated


def measure(row: int, data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Counts of each text, and the properties that the rules look at."""
    start, space = word_starts(data, offsets)
    first = np.searchsorted(start, offsets)
    n = np.diff(first)
    chars = _per_text(_STARTS_CHARACTER[data] & ~space[:-1], offsets)
    lettered = np.add.reduceat(_IS_LETTER[data].astype(np.int64), start) > 0 if len(start) else np.zeros(0, bool)
    lines, repeated = repeated_lines(data, offsets)
    counts = dict(zip(COUNTS, (
        n, chars, _per_text(_IS_SYMBOL[data], offsets), repeated, repeated_words(row, data, offsets)
    ), strict=True))
    words, characters = np.maximum(n, 1), np.maximum(chars, 1)
    properties = {
        "word_length": chars / words,
        "symbols_per_word": counts["n_symbols"] / words,
        "letter_share": _per_text(_IS_LETTER[data], offsets) / characters,
        "lettered_word_share": _per_text(lettered, first) / words,
        "repeated_word_share": counts["n_repeat_words"] / words,
        # A single line has nothing to repeat, which the rule takes as no evidence.
        "repeated_line_share": np.where(lines > 1, repeated / np.maximum(lines, 1), np.nan),
        "sentence_ends_per_word": _per_text(_IS_END[data], offsets) / words,
    }
    return counts, properties


def votes(properties: dict[str, np.ndarray]) -> np.ndarray:
    """The votes of all rules on each text as one number, a digit to base 3 for each rule."""
    pattern = 0
    for name, (good, *bad) in RULES.items():
        value = properties[name]
        within = lambda bounds: (value >= bounds[0]) & (value <= bounds[1])
        vote = np.where(within(good), GOOD, np.where(np.any([within(b) for b in bad], axis=0), BAD, ABSTAIN))
        pattern = pattern * 3 + vote
    return pattern


def text_votes(docs: DataFrame) -> DataFrame:
    """doc_id, the counts of ``COUNTS`` and ``votes`` of each row of ``docs`` (doc_id, text); null counts as empty."""
    names = ["doc_id", *COUNTS, "votes"]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_bytes(batch.column(1)):
                counts, properties = measure(row, data, offsets)
                columns = [*counts.values(), votes(properties)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(offsets) - 1), *[pa.array(c.astype(np.int64)) for c in columns]], names=names
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        measured, f"doc_id {kind}, " + ", ".join(f"{name} long" for name in names[1:])
    )


def probability_good(patterns: np.ndarray, n: np.ndarray, rounds: int = 500) -> np.ndarray:
    """How likely a text with each pattern of votes is good; ``n`` texts have the pattern.

    Each rule has two unknowns: how often it votes bad on good texts and on bad
    ones, where it votes at all. They start from the belief that a rule rarely
    blames a good text and catches half of the bad ones. A little of that belief
    stays, so that a rule that never votes keeps defined values.
    """
    vote = patterns[:, None] // 3 ** np.arange(len(RULES))[::-1] % 3
    blames, votes_at_all = vote == BAD, vote != ABSTAIN
    belief = np.array([0.02, 0.5])
    error, prior = np.tile(belief[:, None], len(RULES)), np.array([0.8, 0.2])
    good = np.zeros(len(n))
    for _ in range(rounds):
        before = good
        log = np.log(prior) + blames @ np.log(error).T + (votes_at_all & ~blames) @ np.log(1 - error).T
        good = 1 / (1 + np.exp(np.clip(log[:, 1] - log[:, 0], -700, 700)))
        weight = np.array([good, 1 - good]) * n
        error = (weight @ blames + 10 * belief[:, None]) / (weight @ votes_at_all + 10)
        prior = (weight.sum(1) + [8, 2]) / (n.sum() + 10)
        if np.abs(good - before).max(initial=0) < 1e-9:
            break
    return good


def judge(docs: DataFrame, good_enough: float = GOOD_ENOUGH) -> DataFrame:
    """Counts, base_failed, quality and kept of each row of ``docs`` (doc_id, text).

    ``base_failed`` marks texts of fewer than 50 words and those of which more
    than half the words stand in repeated runs of three; null and empty texts
    are among them. They are never kept, and the rules learn from the others
    only. ``quality`` is the probability that a text is good given its votes.
    Rows that repeat a doc_id are judged each on their own.
    """
    measured = cut_lineage(text_votes(docs))
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    # At most one row for each way in which the rules can vote.
    seen = measured.where(~failed).groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()
    patterns = np.arange(3 ** len(RULES))
    n = np.zeros(len(patterns))
    for row in seen:
        n[row["votes"]] = row["n"]
    good = probability_good(patterns, n).tolist()
    quality = F.element_at(F.lit(good), (F.col("votes") + 1).cast("int"))
    return measured.select(
        "doc_id", *COUNTS, failed.alias("base_failed"), (~failed & (quality >= good_enough)).alias("kept"), quality.alias("quality")
    )


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every row of the ``documents`` table."""
    return judge(read_table(spark, tables_dir, "documents"))
