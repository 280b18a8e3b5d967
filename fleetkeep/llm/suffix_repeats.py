"""Maximal repeats of a set of byte strings, from an enhanced suffix array.

The suffixes are sorted by doubling the length that their ranks cover.  A scan with a
stack over the common prefixes of neighbours yields the tree of intervals: all suffixes
of one interval share a prefix.  An interval is a maximal repeat if its occurrences are
preceded by different bytes, for else a longer string repeats in all the same places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def _ranks(symbols: np.ndarray, longest: int) -> list[np.ndarray]:
    """For 8, 16, 32, ... symbols, the rank of what starts at each place; ends in zeros."""
    words = np.ndarray((len(symbols) - 7,), ">u8", symbols, strides=(1,)).astype(np.uint64)
    levels = [words]
    ranks = np.unique(words, return_inverse=True)[1]
    width = 8
    while width < longest:
        levels.append(ranks)
        after = np.concatenate((ranks[width:], np.zeros(min(width, len(ranks)), ranks.dtype)))
        ranks = np.unique(ranks << 32 | after, return_inverse=True)[1]
        width *= 2
    return [*levels, ranks]


def _common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols two sets of places have in common, pair by pair."""
    length = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, 0, -1):
        ranks = levels[level]
        last = len(ranks) - 1
        same = ranks[np.minimum(a + length, last)] == ranks[np.minimum(b + length, last)]
        length += same * (8 << level - 1)
    last = len(levels[0]) - 1
    differ = levels[0][np.minimum(a + length, last)] ^ levels[0][np.minimum(b + length, last)]
    return length + sum((differ < np.uint64(1 << 64 - 8 * byte)).astype(np.int64) for byte in range(1, 8))


def maximal_repeats(strings: list[bytes], shortest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Every maximal repeat of at least ``shortest`` bytes with all its occurrences.

    Yields its length, and the number of the string and the offset in it of each place
    where it stands.  What precedes a string counts as different everywhere.  Bytes 0xFE
    and 0xFF, which UTF-8 does not use, are not told apart.
    """
    sizes = np.array([len(s) for s in strings], np.int64)
    if not len(sizes) or sizes.max() < shortest:
        return
    # Each string ends in a zero, so its bytes are raised by one.
    data = np.frombuffer(b"\xff".join(strings) + b"\xff" * 16, np.uint8)
    first = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
    symbols = np.minimum(data, 254) + np.uint8(1)
    symbols[np.concatenate((first[1:] - 1, np.arange(len(data) - 16, len(data))))] = 0
    levels = _ranks(symbols, int(sizes.max()))
    counts = np.maximum(sizes - shortest + 1, 0)
    owner = np.repeat(np.arange(len(sizes)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    place = first[owner] + offset
    order = np.argsort(levels[-1][place], kind="stable")
    owner, offset, place = owner[order], offset[order], place[order]
    rest = sizes[owner] - offset
    common = np.minimum(_common(levels, place[:-1], place[1:]), np.minimum(rest[:-1], rest[1:]))
    before = np.where(offset > 0, symbols[place - 1], 0)
    varied = np.concatenate(([0], np.cumsum((before[:-1] != before[1:]) | (before[:-1] == 0))))
    open_intervals: list[tuple[int, int]] = []  # common prefix and first suffix
    near = np.flatnonzero(common >= shortest)
    ends = np.flatnonzero(np.diff(near, append=len(place) + 1) > 1)
    for at, length, last in zip(near.tolist(), common[near].tolist(), np.isin(np.arange(len(near)), ends).tolist()):
        start = at
        while open_intervals and open_intervals[-1][0] > length:
            shared, start = open_intervals.pop()
            if varied[at] > varied[start]:
                yield shared, owner[start:at + 1], offset[start:at + 1]
        if not open_intervals or open_intervals[-1][0] < length:
            open_intervals.append((length, start))
        while last and open_intervals:
            shared, start = open_intervals.pop()
            if varied[at + 1] > varied[start]:
                yield shared, owner[start:at + 2], offset[start:at + 2]
