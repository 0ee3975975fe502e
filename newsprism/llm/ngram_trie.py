"""A compact trie of word n-grams: contexts, and the words that follow each.

Contexts are found by hash. The successors of a context are a range of the next
level, which holds a fingerprint and a quantised probability of each. The
ranges' bounds only grow and are kept in Elias-Fano form. A query looks for a
word among the successors of its context only.
"""

from __future__ import annotations

import numpy as np

STEPS = 1024  #: quantisation steps of a binary digit
#: Words that are looked up at once; each takes a few hundred bytes meanwhile.
LOOKUPS_AT_ONCE = 1 << 17


def quantise(values: np.ndarray) -> np.ndarray:
    """Probabilities as 16-bit numbers; 65535 stands for 0."""
    return np.where(values > 0, np.clip(np.round(-np.log2(np.maximum(values, 1e-300)) * STEPS), 0, 65534), 65535).astype(np.uint16)


def restore(steps: np.ndarray) -> np.ndarray:
    return np.where(steps == 65535, 0.0, np.exp2(-steps.astype(np.float64) / STEPS))


class Monotone:
    """A growing sequence in Elias-Fano form: low bits as they are, high bits in unary."""

    def __init__(self, values: np.ndarray):
        values = np.asarray(values, np.uint64)
        self.shift = max(int(values[-1]) // len(values), 1).bit_length() - 1
        self.width = max(self.shift, 1)
        low = ((values[:, None] >> np.arange(self.width, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
        high = np.zeros(-(-(int(values[-1] >> np.uint64(self.shift)) + len(values) + 1) // 64) * 64, np.uint8)
        high[(values >> np.uint64(self.shift)).astype(np.int64) + np.arange(len(values))] = 1
        self.ranks = np.r_[0, np.cumsum(high.reshape(-1, 64).sum(1))].astype(np.int64)
        self.low = np.r_[np.packbits(low.ravel(), bitorder="little"), np.zeros(8, np.uint8)]
        self.high = np.packbits(high, bitorder="little")

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        at = places * self.width
        window = np.zeros(len(places), np.uint64)
        for k in range(5):  # up to 32 low bits and 7 before them
            window |= self.low[(at >> 3) + k].astype(np.uint64) << np.uint64(8 * k)
        low = (window >> (at & 7).astype(np.uint64)) & np.uint64((1 << self.shift) - 1)
        word = np.searchsorted(self.ranks, places, "right") - 1
        left = places - self.ranks[word]
        counts = np.bitwise_count(self.high.reshape(-1, 8)[word]).astype(np.int64)
        sums = np.cumsum(counts, 1)
        byte = (sums <= left[:, None]).sum(1)
        left = left - np.where(byte > 0, np.take_along_axis(sums, np.maximum(byte - 1, 0)[:, None], 1)[:, 0], 0)
        found = word * 64 + byte * 8 + SELECT[self.high[word * 8 + byte], left]
        return ((found - places).astype(np.uint64) << np.uint64(self.shift)).astype(np.int64) + low.astype(np.int64)


#: Place of the k-th set bit of each byte.
SELECT = np.array([([k for k in range(8) if b >> k & 1] + [0] * 8)[:8] for b in range(256)])


class Trie:
    """Built from contexts (sorted hashes) with their counts, and from n-grams with theirs.

    An n-gram is the place of its context and the fingerprint of its last word,
    in order. A context leaves unseen successors a share that grows with the
    number of different ones seen.
    """

    def __init__(self, contexts: np.ndarray, counts: np.ndarray, places: np.ndarray, words: np.ndarray, times: np.ndarray):
        self.contexts, self.counts, self.words = contexts, counts, words
        different = np.bincount(places, minlength=len(contexts))
        total = np.bincount(places, times, len(contexts)) + different
        self.bounds = Monotone(np.r_[0, np.cumsum(different)])
        self.shares = quantise(times / total[places])
        self.left_over = quantise(np.where(different > 0, different / np.maximum(total, 1), 1))

    def find(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place of each context (-1: unknown), its count, and its quantised share for unseen successors."""
        if not len(self.contexts):
            return np.full(len(contexts), -1), np.zeros(len(contexts), np.int64), np.zeros(len(contexts), np.uint16)
        place = np.minimum(np.searchsorted(self.contexts, contexts), len(self.contexts) - 1)
        known = self.contexts[place] == contexts
        return np.where(known, place, -1), np.where(known, self.counts[place], 0), np.where(known, self.left_over[place], 0).astype(np.uint16)

    def successors(self, places: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Quantised share of each word among the successors of the context at its place."""
        shares = np.full(len(places), 65535, np.uint16)
        for k in range(0, len(places), LOOKUPS_AT_ONCE):
            part = slice(k, k + LOOKUPS_AT_ONCE)
            self._look_up(places[part], words[part], shares[part])
        return shares

    def _look_up(self, places: np.ndarray, words: np.ndarray, shares: np.ndarray) -> None:
        """Put the shares of the words that are found into ``shares``."""
        active = np.flatnonzero(places >= 0)
        low, high = self.bounds[places[active]], self.bounds[places[active] + 1]
        while len(active):
            open_ = low < high
            active, low, high = active[open_], low[open_], high[open_]
            middle = (low + high) >> 1
            seen, wanted = self.words[middle], words[active]
            hit = seen == wanted
            shares[active[hit]] = self.shares[middle[hit]]
            low, high = np.where(seen < wanted, middle + 1, low), np.where(seen < wanted, high, middle)
            active, low, high = active[~hit], low[~hit], high[~hit]
