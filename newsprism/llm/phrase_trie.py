"""A trie of words that counts phrases in hash containers, which burst as they fill and leave memory by whole subtrees."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

# Words of a phrase at most; a phrase is packed into one number, its first word on top.
MAX_WORDS = 3
WORD_BITS = 21
MAX_IDS = (1 << WORD_BITS) - 1
# A container with more phrases bursts into two.
BURST = 50_000
# Phrases in memory, of about 100 bytes each, before subtrees are written out.
MAX_PHRASES = 2_000_000


def pack(ids: np.ndarray, starts: int) -> np.ndarray:
    """Every phrase of one to ``MAX_WORDS`` words that begins at one of the first ``starts`` word ids, sorted.

    Ids start from 1; a 0 is a place that no phrase crosses.
    """
    padded = np.concatenate([ids, np.zeros(MAX_WORDS, np.int64)])
    key, whole, found = np.zeros(starts, np.int64), np.ones(starts, bool), []
    for n in range(MAX_WORDS):
        word = padded[n : n + starts]
        whole = whole & (word > 0)
        key = key | word << (WORD_BITS * (MAX_WORDS - 1 - n))
        found.append(key[whole])
    return np.sort(np.concatenate(found))


class PhraseTrie:
    """Counts packed phrases.

    The trie is kept shallow: an ordered row of containers, each a hash table of
    all phrases from its own ``low`` up to that of the next.  One container
    thus serves many rare first words.  A full one bursts where a new subtree
    begins: at a first word if it has several, else at a second or third one.
    """

    def __init__(self) -> None:
        self.lows = np.zeros(1, np.int64)
        self.containers = [Counter()]

    def __len__(self) -> int:
        return sum(map(len, self.containers))

    def add(self, phrases: np.ndarray) -> None:
        """Count sorted phrases."""
        cuts = np.r_[np.searchsorted(phrases, self.lows), len(phrases)]
        lows, containers = [], []
        for low, container, a, b in zip(self.lows.tolist(), self.containers, cuts[:-1], cuts[1:], strict=True):
            if b > a:
                container.update(phrases[a:b].tolist())
            for part_low, part in self._burst(low, container):
                lows.append(part_low)
                containers.append(part)
        self.lows, self.containers = np.array(lows, np.int64), containers

    def _burst(self, low: int, container: Counter) -> Iterator[tuple[int, Counter]]:
        if len(container) <= BURST:
            yield low, container
            return
        keys = np.sort(np.fromiter(container, np.int64, len(container)))
        for depth in range(1, MAX_WORDS + 1):
            prefix = keys >> (WORD_BITS * (MAX_WORDS - depth))
            heads = np.flatnonzero(np.diff(prefix)) + 1
            if heads.size:
                break
        cut = int(prefix[heads[np.argmin(np.abs(heads - len(keys) // 2))]]) << (WORD_BITS * (MAX_WORDS - depth))
        yield from self._burst(low, Counter({k: n for k, n in container.items() if k < cut}))
        yield from self._burst(cut, Counter({k: n for k, n in container.items() if k >= cut}))

    def take(self, leave: int) -> tuple[np.ndarray, np.ndarray]:
        """Take the largest containers out until no more than ``leave`` phrases stay: their phrases in order, and the counts."""
        left, taken = len(self), []
        for i in sorted(range(len(self.containers)), key=lambda i: -len(self.containers[i])):
            if left <= leave:
                break
            taken.append(i)
            left -= len(self.containers[i])
        keys, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for i in sorted(taken):
            container, self.containers[i] = self.containers[i], Counter()
            own = np.fromiter(container, np.int64, len(container))
            order = np.argsort(own)
            keys.append(own[order])
            counts.append(np.fromiter(container.values(), np.int64, len(container))[order])
        return np.concatenate(keys), np.concatenate(counts)
