"""A minimal perfect hash function over byte strings."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from stationflow.llm.arrays import splitmix64


class PerfectHash:
    """Maps each of ``n`` distinct keys to a unique slot from 0 to ``n - 1``, without storing the keys.

    Each level hashes the remaining keys into an equal number of buckets, and colliding keys move on to the
    next level. A key's slot is the rank of its bucket among the occupied ones (Limasset et al., "Fast and
    scalable minimal perfect hashing for massive key sets", 2017).
    """

    def __init__(self, keys: Sequence[bytes]) -> None:
        pending = _hashes(keys)
        if len(np.unique(pending)) < len(keys):
            raise ValueError("keys must be distinct")
        self._levels: list[np.ndarray] = []
        while len(pending):
            buckets = self._cells(pending, len(self._levels), len(pending))
            is_singleton = np.bincount(buckets, minlength=len(pending)) == 1
            ranks = len(keys) - len(pending) + np.cumsum(is_singleton) - 1
            self._levels.append(np.where(is_singleton, ranks, -1).astype(np.int32))
            pending = pending[~is_singleton[buckets]]

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return each key's slot. Unknown keys map to arbitrary slots, so callers must verify the stored key."""
        hashes = _hashes(keys)
        slots = np.zeros(len(keys), np.int32)
        pending = np.arange(len(keys))
        for level, ranks in enumerate(self._levels):
            key_ranks = ranks[self._cells(hashes[pending], level, len(ranks))]
            slots[pending] = np.maximum(key_ranks, 0)
            pending = pending[key_ranks < 0]
        return slots

    @staticmethod
    def _cells(hashes: np.ndarray, level: int, n_buckets: int) -> np.ndarray:
        return (splitmix64(hashes, level) % np.uint64(n_buckets)).astype(np.intp)


def _hashes(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))
