"""A compressed full-text index of word sequences (an FM-index).

The words of all texts in a row are sorted by what follows them. The word
before each place in that order, kept in a wavelet matrix, is enough to search
a phrase from its last word to its first, and to walk back from an occurrence
to one of the places whose position was stored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: One position in so many is stored.
STORED = 16


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The positions of a sequence of numbers from 0 up, ordered by what begins there."""
    n = len(symbols)
    base = int(symbols.max(initial=0)) + 2
    known = max(1, int(62 / np.log2(base)))  # symbols that fit in one sorting key
    padded = np.append(symbols.astype(np.int64) + 1, np.zeros(known, np.int64))
    key = np.zeros(n, np.int64)
    for k in range(known):
        key = key * base + padded[k:k + n]
    order = np.argsort(key)
    key = key[order]
    places, rank = np.arange(n), np.zeros(n + 1, np.int64)
    at = order
    while True:
        # A position's rank is the first place of its group; groups of one are settled.
        new = np.append(True, key[1:] != key[:-1]) if len(key) else np.zeros(0, bool)
        rank[at] = np.maximum.accumulate(np.where(new, places, 0)) + 1
        open_ = ~(new & np.append(new[1:], True)) if len(new) else new
        places = places[open_]
        if not len(places):
            return order
        at = order[places]
        key = (rank[at] << 32) | rank[np.minimum(at + known, n)]
        by = np.argsort(key)
        at, key = at[by], key[by]
        order[places] = at
        known *= 2


class Bits:
    """A row of bits that can count the ones before any place."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.before = np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64))

    @staticmethod
    def pack(flags: np.ndarray) -> np.ndarray:
        packed = np.packbits(flags, bitorder="little")
        return np.append(packed, np.zeros(8 + -len(packed) % 8, np.uint8)).view("<u8")

    def ones(self, place: np.ndarray) -> np.ndarray:
        word, bit = place >> 6, (place & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def __getitem__(self, place: np.ndarray) -> np.ndarray:
        return (self.words[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1


@dataclass
class PhraseIndex:
    """An index of texts; words are numbers from 1, and a 0 ends each text.

    ``starts`` says where each word's places begin in the order, ``levels``
    has the bits of the words before each place, highest first, ``marks``
    the places whose position is in ``positions``.
    """

    starts: np.ndarray
    levels: list[Bits]
    marks: Bits
    positions: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray) -> PhraseIndex:
        # Each text's end is a symbol of its own, so equal texts keep their order.
        ends = symbols == 0
        ordered = suffix_order(np.where(ends, np.cumsum(ends) - 1, symbols + ends.sum()))
        before = symbols[ordered - 1]
        starts = np.append(0, np.cumsum(np.bincount(symbols, minlength=1)))
        marked = (ordered % STORED == 0) | (before == 0)
        levels, rest = [], before
        for bit in reversed(range(int(symbols.max(initial=0)).bit_length())):
            ones = (rest >> bit) & 1 == 1
            levels.append(Bits(Bits.pack(ones)))
            rest = np.concatenate([rest[~ones], rest[ones]])
        return cls(starts, levels, Bits(Bits.pack(marked)), ordered[marked])

    def __post_init__(self):
        self.size = int(self.starts[-1])
        self.zeros = [self.size - int(level.before[-1]) for level in self.levels]
        # Where the lowest level begins to hold each word.
        words = np.arange(len(self.starts) - 1)
        self.bottom = self._down(words, np.zeros(len(words), np.int64))

    def _down(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        for depth, (level, zeros) in enumerate(zip(self.levels, self.zeros)):
            one = (word >> (len(self.levels) - 1 - depth)) & 1 == 1
            ones = level.ones(place)
            place = np.where(one, zeros + ones, place - ones)
        return place

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first place and the end of each phrase's occurrences in the order.

        ``phrases`` has a row for each, filled up with zeros at the front.
        """
        first, end = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        alive = np.arange(len(phrases))
        for word in reversed(phrases.T):
            alive = alive[(first[alive] < end[alive]) & (word[alive] > 0)]
            w = word[alive]
            for side in (first, end):
                side[alive] = self.starts[w] + self._down(w, side[alive]) - self.bottom[w]
        return first, end

    def locate(self, place: np.ndarray) -> np.ndarray:
        """The positions in the texts of places in the order."""
        found, steps, waiting = np.zeros(len(place), np.int64), 0, np.arange(len(place))
        while len(waiting):
            stored = self.marks[place]
            found[waiting[stored]] = self.positions[self.marks.ones(place[stored])] + steps
            waiting, place = waiting[~stored], place[~stored]
            word = np.zeros(len(place), np.int64)
            for level, zeros in zip(self.levels, self.zeros):
                one, ones = level[place], level.ones(place)
                word = 2 * word + one
                place = np.where(one, zeros + ones, place - ones)
            place, steps = self.starts[word] + place - self.bottom[word], steps + 1
        return found
