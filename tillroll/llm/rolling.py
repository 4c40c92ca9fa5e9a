"""Hashes of any part of a byte string after one pass over it."""

from __future__ import annotations

import numpy as np

FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LETTERS = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(n: int) -> list[np.ndarray]:
    """The factor's powers and their inverses modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = 1 << n.bit_length()
        for i, base in enumerate((FACTOR, _INVERSE)):
            _powers[i] = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, base))])
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of ``h``."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(31))


class RollingHash:
    """64-bit hashes of parts of ``letters``, an array of bytes; equal parts hash alike anywhere."""

    def __init__(self, letters: np.ndarray):
        up, self._down = _power(len(letters) + 1)
        self._sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(_LETTERS[letters] * up[:len(letters)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def every(self, size: int) -> np.ndarray:
        """Hash of each part of ``size`` bytes, by its start."""
        n = len(self._sums) - size
        return mixed((self._sums[size:] - self._sums[:n]) * self._down[:n])
