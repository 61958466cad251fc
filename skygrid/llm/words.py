"""Words of whole texts as 64-bit hashes, computed a batch at a time with numpy.

Texts arrive as Arrow string arrays.  The words of a batch are found in its
UTF-8 bytes without making a Python object for each word: a table gives the
class of each byte, and a prefix sum of byte values times powers of
an odd base gives the hash of any stretch of bytes in constant time.  The hash
of a word depends on its bytes alone, so every task and run agrees on it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: An odd base for the byte polynomial and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15 | 5
BASE_INVERSE = pow(BASE, -1, 1 << 64)

#: Bytes of text handled at once; a longer document is a chunk of its own.
CHUNK_BYTES = 1 << 20


def _lower_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def word_classes(separators: bytes, punctuation: bytes = b"", glue: bytes = b"") -> np.ndarray:
    """Class of every byte value.

    0 separates words, 1 is an ordinary word byte, 2 is punctuation that is a
    word of its own next to bytes of class 1, and 3 joins either.
    """
    table = np.ones(256, dtype=np.uint8)
    table[list(separators)] = 0
    table[list(punctuation)] = 2
    table[list(glue)] = 3
    return table


LOWER = _lower_table()
#: Words are runs of ASCII letters and all characters beyond ASCII.
LETTERS = word_classes(bytes(b for b in range(128) if not chr(b).isalpha()))
BLANKS = b" \t\n\x0b\x0c\r"
#: Words are what stands between ASCII white space.
WHITE_SPACE = word_classes(BLANKS)
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = word_classes(bytes(b for b in range(128) if not chr(b).isalnum()))

_powers = {"base": np.ones(1, dtype=np.uint64), "inverse": np.ones(1, dtype=np.uint64)}


def _power_table(kind: str, size: int) -> np.ndarray:
    """Powers 0..size-1 of the base or its inverse, kept for later batches."""
    table = _powers[kind]
    if len(table) < size:
        factor = BASE if kind == "base" else BASE_INVERSE
        while len(table) < size:
            table = np.concatenate([table, table * np.uint64(pow(factor, len(table), 1 << 64))])
        _powers[kind] = table
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


@dataclass
class Words:
    """Words of consecutive documents.

    ``hashes`` holds one value per word; ``bounds[i]:bounds[i + 1]`` are the
    words of document ``first + i`` of the batch; ``starts`` and ``ends`` are
    byte positions in ``data``, the text as it was given, in which document
    ``first + i`` is ``offsets[i]:offsets[i + 1]``.
    """

    first: int
    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text bytes of a batch and the byte bounds of its rows; null is empty."""
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data, offsets


def words_of(
    texts: pa.Array, classes: np.ndarray, cased: bool = False, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[Words]:
    """Yields the words of all texts, a few documents at a time.

    Words that differ only in the case of A-Z have one hash unless ``cased``.
    """
    if not len(texts):
        return
    data, offsets = _bytes_of(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1)
        yield _chunk(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], row, classes, cased)
        row = end


def _chunk(data: np.ndarray, offsets: np.ndarray, first: int, classes: np.ndarray, cased: bool) -> Words:
    size = len(data)
    folded = data if cased else LOWER[data]
    kinds = np.zeros(size + 2, dtype=np.uint8)
    kinds[1:-1] = classes[data]
    pairs = kinds[1:] * kinds[:-1]
    cut = (pairs == 0) | (pairs == 2)
    cut[offsets] = True
    inside = kinds[1:-1] > 0
    starts, ends = np.flatnonzero(cut[:-1] & inside), np.flatnonzero(cut[1:] & inside) + 1
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum((folded.astype(np.uint64) + np.uint64(1)) * _power_table("base", size), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power_table("inverse", size + 1)[starts])
    return Words(first, hashes, np.searchsorted(starts, offsets), starts, ends, data, offsets)


def spelled(words: Words) -> pa.LargeStringArray:
    """The words themselves, lower-cased in A-Z, one string for each."""
    lengths = words.ends - words.starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    inside = np.repeat(words.starts - offsets[:-1], lengths)
    inside += np.arange(len(inside))
    return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(LOWER[words.data[inside]]))


def shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words."""
    if len(hashes) < length:
        return np.zeros(0, dtype=np.uint64)
    last = len(hashes) - length + 1
    joined = hashes[:last]
    for k in range(1, length):
        joined = joined * np.uint64(BASE) + hashes[k : k + last]
    return mix(joined)


class WordTable:
    """Values of words that a worker process has met, computed once per word.

    ``values_of`` takes distinct word texts and returns how many values each
    has and all values in one array.  The table starts afresh when it would
    hold more than ``limit`` words, which bounds its memory.
    """

    def __init__(self, values_of: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 4_000_000):
        self.values_of, self.limit = values_of, limit
        self._clear()

    def _clear(self) -> None:
        self.keys, self.rows = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.lengths = self.starts = self.values = np.zeros(0, dtype=np.int64)
        self.size = 0

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Number of values of each word, and the values of all words in order."""
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if self.size + len(distinct) > self.limit:
            self._clear()
        at = np.searchsorted(self.keys, distinct)
        new = np.ones(len(distinct), dtype=bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != distinct[inside]
        if new.any():
            self._add(distinct[new], at[new], first[new], words)
            at = np.searchsorted(self.keys, distinct)
        rows = self.rows[at][which]
        lengths = self.lengths[rows]
        skip = np.repeat(self.starts[rows] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
        return lengths, self.values[skip + np.arange(len(skip))]

    def _add(self, keys: np.ndarray, at: np.ndarray, first: np.ndarray, words: Words) -> None:
        raw = words.data.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(words.starts[first], words.ends[first])]
        lengths, values = self.values_of(texts)
        self.rows = np.insert(self.rows, at, np.arange(self.size, self.size + len(keys)))
        self.keys = np.insert(self.keys, at, keys)
        self.size += len(keys)
        self.lengths = np.concatenate([self.lengths, lengths])
        self.values = np.concatenate([self.values, values])
        self.starts = np.cumsum(self.lengths) - self.lengths
