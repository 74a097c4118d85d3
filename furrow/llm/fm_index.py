"""A compressed full-text index over sequences of integers.

The Burrows-Wheeler transform is kept in a wavelet matrix: one bit vector per bit of the
symbols, packed into 64-bit words with running counts. Searches run backwards through
many patterns at once.
"""

from __future__ import annotations

import numpy as np


class Bits:
    """A bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little").tobytes()
        self.words = np.frombuffer(packed + bytes(8 + -len(packed) % 8), "<u8")
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.concatenate(([0], np.cumsum(counts)[:-1])).astype(np.int32)
        self.zeros = len(bits) - int(counts.sum())

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FMIndex:
    """Index of ``text`` for patterns of at most ``depth`` symbols; symbols are 0 to ``size`` - 1."""

    def __init__(self, text: np.ndarray, size: int, depth: int):
        self.suffixes = _suffixes(text, depth)
        last = text[self.suffixes - 1]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=size))))
        self.levels = []
        self.bits = max(1, int(size - 1).bit_length())
        for bit in reversed(range(self.bits)):
            one = (last >> bit & 1).astype(bool)
            self.levels.append(Bits(one))
            last = np.concatenate((last[~one], last[one]))
        # Where each symbol's run starts after the last level.
        self.base = self._descend(np.arange(size), np.zeros(size, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, bit in zip(self.levels, reversed(range(self.bits))):
            ones = level.ones(at)
            at = np.where(symbol >> bit & 1, level.zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray):
        """Suffix ranges of the patterns with one more symbol in front."""
        both = self._descend(np.concatenate((symbol, symbol)), np.concatenate((low, high)))
        begin = self.first[symbol] - self.base[symbol]
        return begin + both[:len(symbol)], begin + both[len(symbol):]


def _suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by their next ``depth`` symbols, the text taken as a ring."""
    rank, length = text.astype(np.uint64), 1
    order = np.argsort(rank, kind="stable")
    while length < depth:
        step = min(length, depth - length)
        key = rank << np.uint64(32) | np.roll(rank, -step)
        order = np.argsort(key)
        ordered = key[order]
        rank[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1])).astype(np.uint64)
        length += step
    return order


def matches(index: FMIndex, text: np.ndarray, ends: np.ndarray, width: int):
    """Which of the patterns text[end - width:end] occur more than once, and their suffix ranges.

    A pattern leaves the search as soon as only one suffix is left.
    """
    alive = np.arange(len(ends))
    low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(text), np.int64)
    for back in range(1, width + 1):
        low, high = index.extend(text[ends[alive] - back], low, high)
        more = high - low > 1
        alive, low, high = alive[more], low[more], high[more]
    return alive, low, high
