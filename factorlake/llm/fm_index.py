"""A full-text index of word numbers that finds phrases by counting back through them.

Built by NumPy over texts of one task. Word numbers are from 1 to a stated most; 0
separates texts, and no phrase reaches across it.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in order; a suffix ends at its first separator (0), and earlier ends come first.

    Suffixes are ordered by their first 1, 2, 4, ... symbols; only those not yet told apart go on.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    # A suffix's rank is the place of the first one that equals it so far. Every separator differs from all others.
    new = np.concatenate([[True], (ordered[1:] != ordered[:-1]) | (ordered[1:] == 0)])[:n]
    rank = np.empty(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank[n] = -1
    open_ones, length = order[~(new & np.concatenate([new[1:], [True]])[:n])], 1
    while len(open_ones):
        first, second = rank[open_ones], rank[np.minimum(open_ones + length, n)]
        by = np.lexsort((second, first))
        open_ones, first, second = open_ones[by], first[by], second[by]
        group = np.concatenate([[True], first[1:] != first[:-1]])
        new = group | np.concatenate([[True], second[1:] != second[:-1]])
        place = np.arange(len(first))
        rank[open_ones] = first + np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(group, place, 0))
        open_ones = open_ones[~(new & np.concatenate([new[1:], [True]]))]
        length *= 2
    out = np.empty(n, np.int64)
    out[rank[:n]] = np.arange(n)
    return out


class Bits:
    """Bits that know how many ones come before a place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view(np.uint64)
        self.before = np.concatenate([[0], np.bitwise_count(self.words).cumsum(dtype=np.int64)])

    def ones(self, place: np.ndarray) -> np.ndarray:
        word, rest = place >> 6, (place & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << rest) - np.uint64(1)))

    def at(self, place: np.ndarray) -> np.ndarray:
        return (self.words[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


class WaveletTree:
    """Symbols by their bits, level by level: counts a symbol before a place, and reads the symbol at one."""

    def __init__(self, symbols: np.ndarray, most: int):
        self.shifts = range(max(1, int(most).bit_length()) - 1, -1, -1)
        self.levels: list[tuple[Bits, int]] = []
        for shift in self.shifts:
            ones = (symbols >> shift & 1).astype(bool)
            self.levels.append((Bits(ones), int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.starts = self._down(np.arange(most + 1), np.zeros(most + 1, np.int64))

    def _down(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for shift, (bits, zeros) in zip(self.shifts, self.levels):
            ones = bits.ones(places)
            places = np.where(symbols >> shift & 1, zeros + ones, places - ones)
        return places

    def count(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place."""
        return self._down(symbols, places) - self.starts[symbols]

    def read(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols at the places, and how often each occurs before."""
        symbols = np.zeros(len(places), np.int64)
        for bits, zeros in self.levels:
            one, ones = bits.at(places), bits.ones(places)
            places = np.where(one, zeros + ones, places - ones)
            symbols = symbols << 1 | one
        return symbols, places - self.starts[symbols]


class PhraseIndex:
    """Finds every occurrence of phrases in ``symbols`` (see above)."""

    def __init__(self, symbols: np.ndarray, most: int):
        order = suffix_order(symbols)
        before = np.where(order > 0, symbols[order - 1], 0) if len(order) else symbols
        self.size = len(symbols)
        self.tree = WaveletTree(before, most)
        self.starts = np.concatenate([[0], np.bincount(symbols, minlength=most + 1).cumsum()])
        # Every few places, and wherever a text begins, an occurrence's place is known.
        sampled = (order % SAMPLE_EVERY == 0) | (before == 0)
        self.sampled, self.samples = Bits(sampled), order[sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of the index that begin with a phrase: which phrases occur, their first row and the row after their last.

        Phrases are rows of word numbers, filled up with 0 in front.
        """
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for words in phrases.T[::-1]:
            word = words[which]
            low = np.where(word, self.starts[word] + self.tree.count(word, low), low)
            high = np.where(word, self.starts[word] + self.tree.count(word, high), high)
            left = low < high
            which, low, high = which[left], low[left], high[left]
        return which, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The places in the text where the suffixes of these rows begin."""
        out, steps, left = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        while len(left):
            known = self.sampled.at(rows)
            out[left[known]] = self.samples[self.sampled.ones(rows[known])] + steps
            left, rows = left[~known], rows[~known]
            word, earlier = self.tree.read(rows)
            rows, steps = self.starts[word] + earlier, steps + 1
        return out
