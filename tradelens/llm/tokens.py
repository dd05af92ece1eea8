"""Token ids of whole texts at the speed of a word table.

A byte-level BPE vocabulary first splits a text into pieces (words with their
leading space, numbers, punctuation, white space) and then encodes each
piece on its own. A corpus repeats its pieces, so this module splits a batch
of texts with array operations, encodes every distinct piece once and joins
the ids. The ids are those that the ``tokenizers`` library gives for the same
vocabulary file; texts that contain a special token's string are handed to
that library as they are.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4

# Code points that the split pattern's \s matches.
WHITE_SPACE = [
    0x9, 0xA, 0xB, 0xC, 0xD, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]

# The split pattern of byte-level BPE vocabularies of this kind.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_CHARS = 2_000_000
PIECE_SLOTS = 1 << 20
STORED_IDS = 1 << 22


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    table = np.full(0x110000, OTHER, np.uint8)
    for point in range(0x110000):
        kind = unicodedata.category(chr(point))[0]
        if kind == "L":
            table[point] = LETTER
        elif kind == "N":
            table[point] = NUMBER
    table[WHITE_SPACE] = SPACE
    return table


def piece_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the split pattern begins a piece, over texts laid end to end.

    ``points`` are code points, ``text_starts`` the first position of each
    non-empty text, ascending from 0.
    """
    n = len(points)
    kind = _classes()[points]
    first = np.zeros(n + 1, bool)
    first[text_starts] = True
    first[n] = True
    change = np.empty(n + 1, bool)
    change[0] = change[n] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:n])
    change |= first
    runs = np.flatnonzero(change)
    start, end = runs[:-1], runs[1:]
    run_kind = kind[start]
    begins = change
    # The last white space before other text leaves its run: a plain space
    # joins what follows, any other character stands alone.
    spaces = (run_kind == SPACE) & ~first[end]
    last = end[spaces] - 1
    begins[last] = True
    plain = last[points[last] == 0x20]
    begins[plain + 1] = False
    # Contractions: an apostrophe that begins a piece takes s, t, m, d, re, ve or ll.
    quote = start[(run_kind == OTHER) & (end - start == 1) & (points[start] == 0x27)]
    quote = quote[begins[quote] & (quote + 1 < n)]
    quote = quote[(kind[quote + 1] == LETTER) & ~first[quote + 1]]
    if len(quote):
        one = points[quote + 1]
        inside = (quote + 2 < n) & ~first[np.minimum(quote + 2, n)]
        two = np.where(inside, points[np.minimum(quote + 2, n - 1)], 0)
        taken = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, 0)
        for a, b in ("re", "ve", "ll"):
            taken[(one == ord(a)) & (two == ord(b))] = 2
        quote, taken = quote[taken > 0], taken[taken > 0]
        begins[quote + 1] = False
        begins[quote + 1 + taken] = True
    return np.flatnonzero(begins[:n])


class TextEncoder:
    """Ids of whole texts under one vocabulary file, with a table of known pieces."""

    def __init__(self, vocabulary: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(vocabulary)
        with open(vocabulary, encoding="utf-8") as f:
            stated = json.load(f)
        self.special = [t["content"] for t in stated["added_tokens"]]
        self.pieces = tiktoken.Encoding(
            "pieces", pat_str=SPLIT, special_tokens={},
            mergeable_ranks={
                _piece_bytes(piece): rank
                for piece, rank in stated["model"]["vocab"].items() if piece not in self.special
            },
        )
        self.line_break = self.pieces.encode_ordinary("\n")[0]
        # Known pieces: each slot holds the last piece whose key ends in its number.
        self.key = np.zeros(PIECE_SLOTS, np.uint64)
        self.place = np.zeros(PIECE_SLOTS, np.int64)
        self.length = np.zeros(PIECE_SLOTS, np.int64)
        self.ids = np.zeros(0, "<u4")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        chunk: list[str] = []
        chars = 0
        for text in texts:
            chunk.append(text)
            chars += len(text)
            if chars >= CHUNK_CHARS:
                out += self._encode(chunk)
                chunk, chars = [], 0
        return out + self._encode(chunk)

    def _encode(self, texts: list[str]) -> list[bytes]:
        out = [b""] * len(texts)
        plain = []
        for i, text in enumerate(texts):
            if any(s in text for s in self.special):
                ids = self.whole.encode(text, add_special_tokens=False).ids
                out[i] = np.asarray(ids, "<u4").tobytes()
            elif text:
                plain.append(i)
        if not plain:
            return out
        joined = "".join([texts[i] for i in plain])
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        ends = np.cumsum([len(texts[i]) for i in plain])
        starts = piece_starts(points, np.concatenate([[0], ends[:-1]]))
        place, length = self._look_up(joined, _piece_keys(points, starts), starts)
        after = np.cumsum(length)
        ids = self.ids[np.arange(after[-1]) + np.repeat(place - after + length, length)]
        data, begin = ids.tobytes(), 0
        for i, cut in zip(plain, (after[np.searchsorted(starts, ends) - 1] * 4).tolist(), strict=True):
            out[i] = data[begin:cut]
            begin = cut
        return out

    def _look_up(self, text: str, keys: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and length of each piece's ids in ``self.ids``; new pieces are encoded once."""
        if len(self.ids) > STORED_IDS:
            self.key[:] = 0
            self.ids = self.ids[:0]
        slot = (keys & np.uint64(PIECE_SLOTS - 1)).astype(np.int64)
        place, length = self.place[slot], self.length[slot]
        missing = np.flatnonzero(self.key[slot] != keys)
        if len(missing):
            new, where, which = np.unique(keys[missing], return_index=True, return_inverse=True)
            piece = missing[where]
            ends = np.append(starts, len(text))[piece + 1]
            ids, new_place, new_length = self._encode_pieces(
                [text[b:e] for b, e in zip(starts[piece].tolist(), ends.tolist(), strict=True)]
            )
            new_place = new_place + len(self.ids)
            self.ids = np.concatenate([self.ids, ids])
            place[missing], length[missing] = new_place[which], new_length[which]
            slot = (new & np.uint64(PIECE_SLOTS - 1)).astype(np.int64)
            slot, last = np.unique(slot, return_index=True)
            self.key[slot], self.place[slot], self.length[slot] = new[last], new_place[last], new_length[last]
        return place, length

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces, and each one's place and length among them.

        All pieces are encoded in one text with a line break after each. No
        piece but white space holds a line break, and a line break ends any
        other piece, so each has its own ids between two breaks.
        """
        encode = self.pieces.encode_ordinary
        blank = np.array([p.isspace() for p in pieces])
        ids = np.array(encode("\n".join([*(p for p in pieces if not p.isspace()), ""])), "<u4")
        breaks = np.flatnonzero(ids == self.line_break)
        place, length = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        place[~blank] = np.concatenate([[0], breaks[:-1] + 1]) if len(breaks) else 0
        length[~blank] = breaks - place[~blank]
        parts, after = [ids], len(ids)
        for p in np.flatnonzero(blank).tolist():
            parts.append(np.array(encode(pieces[p]), "<u4"))
            place[p], length[p] = after, len(parts[-1])
            after += len(parts[-1])
        return np.concatenate(parts), place, length


def _piece_keys(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each piece: its code points weighted by place, and its length."""
    lengths = np.diff(np.append(starts, len(points)))
    place = np.arange(len(points)) - np.repeat(starts, lengths)
    weights = _mix(np.arange(1, lengths.max() + 2, dtype=np.uint64))
    keys = np.add.reduceat(points * weights[place], starts)
    return _mix(keys + weights[lengths])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_of_letter() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Printable bytes stand for themselves; the others take the code points
    from 256 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _piece_bytes(piece: str) -> bytes:
    table = _byte_of_letter()
    return bytes(table[c] for c in piece)


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> TextEncoder:
    """The encoder of a vocabulary file, loaded once in each Python process."""
    return TextEncoder(vocabulary)
