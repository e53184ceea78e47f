"""Rabin-Karp rolling hashes with O(1) lookup for any range of a sequence."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# NumPy uint64 arithmetic wraps modulo 2**64, so the base must be odd to have a modular inverse.
BASE = 0x9E3779B97F4A7C15
_CACHED_POWERS = 1 << 20


class RollingHash:
    """Polynomial hash where ``values[start:end]`` hashes to the sum of ``values[start + j] * BASE**j``, modulo 2**64.

    Uses prefix sums instead of the usual incremental update, so hashing is vectorized across all windows.
    """

    def __init__(self, values: np.ndarray) -> None:
        size = len(values)
        powers, self._inverse_powers = (
            _common_powers() if size <= _CACHED_POWERS else _powers(size)
        )
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values * powers[:size], out=self._sums[1:])

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of each non-empty range ``[start, end)``."""
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]

    def windows(self, window_size: int) -> np.ndarray:
        """Return the hash of every sliding window of ``window_size`` values, in order."""
        n_windows = max(len(self._sums) - window_size, 0)
        return self.between(
            slice(0, n_windows), slice(window_size, window_size + n_windows)
        )


def _powers(size: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(size, base, np.uint64))
        for base in (BASE, pow(BASE, -1, 2**64))
    )


@lru_cache(maxsize=1)
def _common_powers() -> tuple[np.ndarray, ...]:
    return _powers(_CACHED_POWERS)
