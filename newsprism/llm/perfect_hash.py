"""A minimal perfect hash over 128-bit keys, built and probed as numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Bits per key at each level; more bits place more keys at once.
_SPARSITY = 2


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class PerfectHash:
    """Maps n known keys one to one onto 0 to n - 1; other keys get any number or -1.

    Level by level, each key sets a bit at a hashed place; keys alone at theirs
    are done, the others go on to the next level.  A key's number is the count
    of set bits before its own.
    """

    bits: np.ndarray  # 64 places to a word, all levels one after another
    ranks: np.ndarray  # set bits before each word
    level_words: np.ndarray  # words of each level

    @staticmethod
    def build(high: np.ndarray, low: np.ndarray) -> PerfectHash:
        levels = []
        while high.size:
            words = -(-_SPARSITY * high.size // 64)
            at = _places(high, low, len(levels), words)
            alone = np.bincount(at, minlength=words * 64) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            rest = ~alone[at]
            high, low = high[rest], low[rest]
        bits = np.concatenate(levels) if levels else np.empty(0, np.uint64)
        counts = np.bitwise_count(bits).astype(np.int64)
        return PerfectHash(bits, np.cumsum(counts) - counts, np.array([len(level) for level in levels], dtype=np.int64))

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        found, open_ = np.full(high.size, -1, dtype=np.int64), np.arange(high.size)
        start = 0
        for level, words in enumerate(self.level_words):
            at = _places(high[open_], low[open_], level, int(words))
            word, bit = start + (at >> 6), (at & 63).astype(np.uint64)
            there = (self.bits[word] >> bit) & np.uint64(1) == 1
            below = self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[open_[there]] = (self.ranks[word] + np.bitwise_count(below))[there]
            open_, start = open_[~there], start + int(words)
        return found


def _places(high: np.ndarray, low: np.ndarray, level: int, words: int) -> np.ndarray:
    return (mix(high ^ (low * np.uint64(2 * level + 1))) % np.uint64(words * 64)).astype(np.int64)
