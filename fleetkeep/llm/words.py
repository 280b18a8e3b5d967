"""Words and word n-grams of whole Arrow batches, hashed with numpy.

Texts are cut into words on their UTF-8 bytes, so no Python object is made per
word.  A *fold* is a table of 256 bytes that maps every byte of a word to the
byte it is compared as, and every separator to 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _space_fold(lower: bool) -> np.ndarray:
    fold = np.arange(256, dtype=np.uint8)
    fold[0] = 0xFF  # NUL is a word character; 0xFF never occurs in UTF-8
    if lower:
        fold[65:91] += 32
    fold[list(SPACE)] = 0
    return fold


#: Words between ASCII white space, as written and with A-Z lower-cased.
EXACT_WORDS = _space_fold(lower=False)
LOWER_WORDS = _space_fold(lower=True)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finishing steps of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = np.ones(1, np.uint64)
        self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << max(n - 1, 1).bit_length()
            self.up = np.cumprod(np.concatenate(([np.uint64(1)], np.full(size - 1, _BASE))), dtype=np.uint64)
            self.down = np.cumprod(np.concatenate(([np.uint64(1)], np.full(size - 1, _INVERSE))), dtype=np.uint64)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for every span, the same wherever it stands."""
    up, down = _POWERS.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """The words of consecutive rows of a batch.

    ``first`` and ``rows`` say which rows of the batch these are; word ``i`` belongs
    to row ``first + row[i]``, spans ``data[start[i]:end[i]]`` and has the 64-bit
    hash ``code[i]``.  Row ``first + r`` starts at ``edges[r]`` in ``data`` and its words
    are ``bounds[r]`` to ``bounds[r + 1]``.
    """

    first: int
    rows: int
    data: np.ndarray
    edges: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    row: np.ndarray
    bounds: np.ndarray

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``n`` consecutive words at every word that starts such a run
        within the chunk, and whether the run lies in one row."""
        count = max(len(self.code) - n + 1, 0)
        at = np.arange(count)
        return _spans(self.code, at, at + n), self.row[:count] == self.row[n - 1:n - 1 + count]


def _filled(column: pa.Array) -> pa.Array:
    if column.null_count:
        column = pc.fill_null(column, "")
    return column


def split_words(column: pa.Array, fold: np.ndarray) -> Iterator[Words]:
    """Cut a string column into chunks of whole rows, about ``CHUNK_BYTES`` of text each.

    A row longer than that is a chunk of its own.  A null text has no words.
    """
    column = _filled(column)
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        edges = (offsets[first:last + 1] - offsets[first]).astype(np.int64)
        yield _cut(data[offsets[first]:offsets[last]], edges, fold, first)
        first = last


def _cut(data: np.ndarray, edges: np.ndarray, fold: np.ndarray, first: int) -> Words:
    folded = fold[data]
    word = folded != 0
    starts, ends = word.copy(), word.copy()
    starts[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    inner = edges[(edges > 0) & (edges < len(data))]
    starts[inner] |= word[inner]
    ends[inner - 1] |= word[inner - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    bounds = np.searchsorted(start, edges)
    row = np.repeat(np.arange(len(edges) - 1), np.diff(bounds))
    return Words(first, len(edges) - 1, data, edges, start, end, _spans(folded.astype(np.uint64), start, end), row, bounds)


def shingles(words: Words, r: int, n: int) -> np.ndarray:
    """Sorted distinct ``n``-word shingles of one row; with fewer words the whole sequence is one."""
    codes = words.code[words.bounds[r]:words.bounds[r + 1]]
    if not len(codes):
        return codes
    size = min(n, len(codes))
    at = np.arange(len(codes) - size + 1)
    return np.unique(_spans(codes, at, at + size))
