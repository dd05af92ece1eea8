"""Hashed word shingles of whole texts, straight from Arrow's text buffers.

Letters A-Z count as lower case, and words are what white space (U+0020 and
U+0009 to U+000D) separates. A shingle is a run of consecutive words; a text
with fewer words than a shingle has one shingle of all its words, and a text
without words has none. All hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.isin(np.arange(256), [0x20, 0x9, 0xA, 0xB, 0xC, 0xD])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Shingles:
    """Shingles of consecutive texts, laid end to end.

    Text ``t`` owns ``hashes[first[t]:first[t + 1]]``. ``begin`` and ``end``
    give each shingle's bytes in its text; ``words[t]`` counts words.
    """

    row: int
    hashes: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    words: np.ndarray


def text_bytes(texts: pa.Array, chunk: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, offsets) of some texts at a time; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk, "right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def shingles(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[Shingles]:
    """Shingles of each text in order, some texts at a time; null counts as empty."""
    for row, data, offsets in text_bytes(texts):
        yield text_shingles(row, data, offsets, width)


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word, and which bytes are white space (with one more at the end)."""
    space = np.ones(len(data) + 1, bool)
    space[:-1] = _IS_SPACE[data]
    starts = ~space[:-1]
    starts[1:] &= space[:-2]
    first_byte = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[first_byte] = ~space[first_byte]
    return np.flatnonzero(starts), space


def text_shingles(row: int, data: np.ndarray, offsets: np.ndarray, width: int, fold: bool = True) -> Shingles:
    """Shingles of texts laid end to end; without ``fold``, case matters."""
    start, space = word_starts(data, offsets)
    texts = len(offsets) - 1
    if not len(start):
        none = np.zeros(0, np.int64)
        return Shingles(row, none.astype(np.uint64), np.zeros(texts + 1, np.int64), none, none, np.zeros(texts, np.int64))
    # A word's hash weights its bytes by place; white space after it weighs nothing.
    span = np.diff(np.append(start, len(data)))
    place = np.arange(start[0], len(data)) - np.repeat(start, span)
    weights = mix(np.arange(1, span.max() + 1, dtype=np.uint64))
    letter = data[start[0] :]
    values = ((_LOWER[letter] if fold else letter).astype(np.uint64) + np.uint64(1)) * weights[place]
    values[space[start[0] : -1]] = 0
    word = mix(np.add.reduceat(values, start - start[0]))
    letters = np.add.reduceat((~space[start[0] : -1]).astype(np.int64), start - start[0])
    # Words of the same text from each word on, at most ``width``.
    after = np.searchsorted(start, offsets[1:])
    count = np.diff(np.append(0, after))
    left = np.repeat(after, count) - np.arange(len(word))
    hashes = np.zeros(len(word), np.uint64)
    factors = mix(np.arange(11, 11 + width, dtype=np.uint64)) | np.uint64(1)
    for k in range(width):
        inside = left > k if k else slice(None)
        hashes[inside] += np.roll(word, -k)[inside] * factors[k]
    whole = left >= width
    first_word = (after - count)[(count > 0) & (count < width)]
    whole[first_word] = True
    kept = np.flatnonzero(whole)
    last = kept + np.minimum(left[kept], width) - 1
    text_start = np.repeat(offsets[:-1], count)
    return Shingles(
        row, mix(hashes[kept]), np.searchsorted(kept, np.append(0, after)),
        start[kept] - text_start[kept], start[last] + letters[last] - text_start[last], count,
    )
