"""A trie of word triples in Elias-Fano coded levels.

Each level holds the last words of its n-grams, sorted within their context.  A
word is stored relative to its context, as ``context * size + word``, which makes
the whole level one rising sequence.  Pointers, which rise as well, tell where
the successors of a context lie in the next level.  Both kinds are Elias-Fano
coded: the low bits packed, the high bits as marks in a bit vector.  Smoothed
probabilities are stored next to them as 16-bit steps of their logarithm.

All arrays lie in memory maps, which the system takes back as soon as a trie is
gone, and are searched in place, many n-grams at a time.
"""

from __future__ import annotations

import mmap

import numpy as np

#: Steps of the stored logarithms for each factor of ten; code 0 stands for probability 0.
STEPS = 4096


def quantised(probabilities: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-STEPS * np.log10(probabilities)) + 1, 1, 65535).astype(np.uint16)


def restored(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, 10.0 ** ((1.0 - codes) / STEPS), 0.0)


def _mapped(array: np.ndarray) -> np.ndarray:
    if not array.nbytes:
        return array
    room = np.frombuffer(mmap.mmap(-1, array.nbytes), array.dtype)
    room[:] = array
    return room


class _Marks:
    """Bits of which the k-th one that is set can be found."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(-len(bits) % 64, bool)), bitorder="little")
        self.words = _mapped(packed.view("<u8"))
        self.before = _mapped(np.cumsum(np.append(0, np.bitwise_count(self.words[:-1]))).astype(np.uint32))

    def select(self, k: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.before, k.astype(np.uint32), "right") - 1
        word, left = self.words[at], k - self.before[at]
        place = at * 64
        for width in (32, 16, 8, 4, 2, 1):
            low = np.bitwise_count(word & np.uint64((1 << width) - 1))
            above = left >= low
            left = left - low * above
            word = word >> (above * width).astype(np.uint64)
            place += above * width
        return place


class _Coded:
    """A rising sequence: the low bits of its values, and where their high parts lie."""

    def __init__(self, values: np.ndarray):
        self.length = len(values)
        self.shift = max(int(values[-1] // self.length).bit_length() - 1, 0) if self.length else 0
        bits = values[:, None] >> np.arange(self.shift) & 1
        low = np.packbits(bits.astype(bool).ravel(), bitorder="little")
        self.low = _mapped(np.append(low, np.zeros(8, np.uint8)))
        self.high = values >> self.shift

    def _low(self, at: np.ndarray) -> np.ndarray:
        bit = at * self.shift
        # eight bytes from any byte on, without a copy
        eight = np.ndarray(len(self.low) - 7, "<u8", self.low, strides=(1,))
        return (eight[bit >> 3] >> (bit & 7).astype(np.uint64) & np.uint64((1 << self.shift) - 1)).astype(np.int64)

    def _marks(self) -> np.ndarray:
        marks = np.zeros(self.length + (int(self.high[-1]) if self.length else 0) + 1, bool)
        marks[self.high + np.arange(self.length)] = True
        del self.high
        return marks


class Pointers(_Coded):
    """A rising sequence that is read by position."""

    def __init__(self, values: np.ndarray):
        super().__init__(values)
        self.ones = _Marks(self._marks())

    def get(self, at: np.ndarray) -> np.ndarray:
        return self.ones.select(at) - at << self.shift | self._low(at)


class Successors(_Coded):
    """A strictly rising sequence that is searched by value."""

    def __init__(self, values: np.ndarray):
        super().__init__(values)
        self.last = int(self.high[-1]) if self.length else -1
        self.zeros = _Marks(~self._marks())

    def find(self, wanted: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where each value lies between its ``begin`` and ``end``, or -1."""
        high, low = wanted >> self.shift, wanted & (1 << self.shift) - 1
        inside = (begin < end) & (high <= self.last)
        found = np.full(len(wanted), -1)
        high, low, begin, end = high[inside], low[inside], begin[inside], end[inside]
        # the values that share the high part lie between two zeros of the bit vector
        begin = np.maximum(begin, np.where(high > 0, self.zeros.select(np.maximum(high - 1, 0)) + 1 - high, 0))
        stop = end = np.minimum(end, self.zeros.select(high) - high)
        while (begin < end).any():
            middle = begin + end >> 1
            less = (begin < end) & (self._low(np.minimum(middle, self.length - 1)) < low)
            begin, end = np.where(less, middle + 1, begin), np.where(less, end, np.minimum(middle, end))
        hit = (begin < stop) & (self._low(np.minimum(begin, self.length - 1)) == low)
        found[inside] = np.where(hit, begin, -1)
        return found


class NgramTrie:
    """Counts of word triples, given as numbers below ``size`` that may repeat.

    A pair has the share that it has of ``total``; a triple has the probability
    of its last word after the first two, smoothed by ``prior`` words that are
    left to shorter contexts.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, z: np.ndarray, counts: np.ndarray, size: int,
                 total: float, prior: float):
        self.size = size
        pairs, pair = np.unique(x * size + y, return_inverse=True)
        triples, triple = np.unique(pair * size + z, return_inverse=True)
        often = np.bincount(triple, counts, len(triples))
        context = triples // size
        pair_often = np.bincount(context, often, len(pairs))
        first, begins = np.unique(pairs // size, return_index=True)
        self.words = Successors(first)
        self.pairs_from = Pointers(np.append(begins, len(pairs)))
        self.pairs = Successors(np.repeat(np.arange(len(first)), np.diff(np.append(begins, len(pairs)))) * size
                                + pairs % size)
        self.pair_codes = _mapped(quantised(pair_often / max(total, 1)))
        self.triples_from = Pointers(np.searchsorted(context, np.arange(len(pairs) + 1)))
        self.triples = Successors(triples)
        self.triple_codes = _mapped(quantised(often / (pair_often[context] + prior)))

    def _below(self, node: np.ndarray, word: np.ndarray, pointers: Pointers, level: Successors) -> np.ndarray:
        """The successor ``word`` of each node, or -1."""
        known = np.flatnonzero(node >= 0)
        at, found = node[known], np.full(len(node), -1)
        found[known] = level.find(at * self.size + word[known], pointers.get(at), pointers.get(at + 1))
        return found

    def look_up(self, x: np.ndarray, y: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the pairs ``x, y`` and of the triples; 0 for those that never occurred."""
        pairs, pair = np.unique(x * self.size + y, return_inverse=True)
        first = self.words.find(pairs // self.size, np.zeros(len(pairs), int), np.full(len(pairs), self.words.length))
        node = self._below(first, pairs % self.size, self.pairs_from, self.pairs)
        leaf = self._below(node[pair], z, self.triples_from, self.triples)
        return _codes(self.pair_codes, node)[pair], _codes(self.triple_codes, leaf)


def _codes(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    out = np.zeros(len(at), np.uint16)
    out[at >= 0] = codes[at[at >= 0]]
    return out
