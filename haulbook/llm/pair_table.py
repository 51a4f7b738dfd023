"""A hash table mapping pairs of small integers to row indices, with vectorized lookups."""

from __future__ import annotations

import numpy as np
import pandas as pd


class PairTable:
    """An index of distinct pairs ``(left[i], right[i])`` of non-negative 31-bit integers."""

    def __init__(self, left: np.ndarray, right: np.ndarray):
        self._keys = pd.Index(_keys(left, right))

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the row index of each pair, or -1 if it is not found."""
        if not len(left):
            return np.zeros(0, np.int64)
        return self._keys.get_indexer(_keys(left, right))


def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # An odd multiplier keeps the keys distinct and spreads them across hash buckets.
    return (left.astype(np.int64) << 32 | right) * 0x2545F4914F6CDD1D
