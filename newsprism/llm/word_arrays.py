"""Texts as arrays of word hashes, and what the corpus operators compute from them."""

from __future__ import annotations

import functools

import numpy as np

from newsprism.llm.perfect_hash import mix

BASE = 0x9E3779B97F4A7C15 & ~7 | 5

_GAPS = b" \t\n\v\f\r"  # white space of ASCII separates words
_IS_GAP = bytes(c in _GAPS for c in range(256))
_SLICE_BYTES = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n - 1, base % 2**64, np.uint64))])


@functools.cache
def _byte_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, as many as ``bits`` can number."""
    return _powers(BASE, 1 << bits), _powers(pow(BASE, -1, 2**64), 1 << bits)


def word_hashes(text: bytes | None, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of every word of a text in UTF-8, in order, with A-Z in lower case if so wished.

    A word's hash is the sum of its bytes times powers by place, taken from
    running sums over the text, so no word is looked at on its own.
    """
    text = text or b""
    if lower:
        text = text.lower()
    found, start = [np.empty(0, np.uint64)], 0
    while start < len(text):
        # A slice ends where a word does.
        end = start + _SLICE_BYTES
        while end < len(text) and text[end] not in _GAPS:
            end += 1
        found.append(_slice_hashes(text[start:end]))
        start = end
    return np.concatenate(found) if len(found) > 2 else found[-1]


def _slice_hashes(text: bytes) -> np.ndarray:
    powers, inverses = _byte_powers(max(12, len(text).bit_length()))
    gap = np.frombuffer(b"\x01" + text.translate(_IS_GAP) + b"\x01", np.uint8)
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    first, end = edges[::2], edges[1::2]
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * powers[: len(text)], out=sums[1:])
    return mix((sums[end] - sums[first]) * inverses[first])


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words, put together from runs of 1, 2, 4, ... words."""
    total, done, power, n = np.zeros(max(len(words) - length + 1, 0), np.uint64), 0, words, 1
    while n <= length:
        if length & n:
            total += power[done : done + len(total)] * np.uint64(pow(BASE, done, 2**64))
            done += n
        power = power[: max(len(power) - n, 0)] + power[n:] * np.uint64(pow(BASE, n, 2**64))
        n *= 2
    return mix(total)


def smallest_at(values: np.ndarray, width: int) -> np.ndarray:
    """Where the first smallest of each ``width`` neighbouring values is."""
    at, n = np.arange(len(values)), 1
    while n < width:
        step = min(n, width - n)
        left, right = at[: len(at) - step], at[step:]
        at, n = np.where(values[right] < values[left], right, left), n + step
    return at


def ranges(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, one range after another."""
    ends = np.cumsum(length)
    return np.repeat(first - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)
