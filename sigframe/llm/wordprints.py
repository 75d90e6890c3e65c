"""Fingerprints of word sequences: what the operators on repeated passages share."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

BASE = 0x9E3779B97F4A7C15
HELD_WORDS = 500_000


class WordCodes(dict):
    """A 64-bit code per word, kept for the words met so far; another ``seed`` gives independent codes."""

    def __init__(self, seed: int = 0):
        super().__init__()
        self.seed = seed

    def __missing__(self, word: bytes) -> int:
        if len(self) > HELD_WORDS:
            self.clear()
        code = self[word] = xxhash.xxh64_intdigest(word, self.seed)
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


class Fingerprints:
    """64-bit fingerprints of all runs of some words in a sequence of codes.

    A run's fingerprint is a polynomial in ``BASE`` modulo 2^64, taken as the
    difference of two running sums, so its cost doesn't depend on its length.
    """

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            def powers(base: int) -> np.ndarray:
                factors = np.full(2 * size, base, np.uint64)
                factors[0] = 1
                return np.multiply.accumulate(factors)

            self.powers, self.inverses = powers(BASE), powers(pow(BASE, -1, 1 << 64))

    def runs(self, codes: np.ndarray, length: int) -> np.ndarray:
        """Fingerprint of the ``length`` words from each position on; empty for shorter sequences."""
        count = len(codes) - length + 1
        if count <= 0:
            return np.zeros(0, np.uint64)
        self._grow(len(codes) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.add.accumulate(codes * self.powers[:len(codes)])])
        found = (sums[length:] - sums[:count]) * self.inverses[:count]
        # Multiplication never moves high bits down; mix them in.
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(32))


def minimisers(prints: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` consecutive fingerprints, the position of the smallest (the first of equal ones).

    Equal passages have it at the same place, whatever surrounds them.
    """
    if len(prints) < width:
        return np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(prints, width)
    return np.arange(len(windows)) + windows.argmin(axis=1)


def text_key(text: str | Column) -> Column:
    """A 64-bit key that copies of a text share; null counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))
