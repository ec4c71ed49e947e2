"""A keyed permutation of ``range(size)`` that each task can evaluate independently (Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tastegrid.kernels import arrays

N_ROUNDS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """A balanced Feistel network over a domain of ``size`` rounded up to a power of four.

    Cycle-walking (re-permuting out-of-range results) keeps the mapping bijective and averages fewer than four steps.
    """

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys())

    def inverse(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(self.key.encode()).digest(8 * N_ROUNDS), "<u8"
        )

    def _walk(self, indices: np.ndarray, round_keys: Sequence[np.uint64]) -> np.ndarray:
        values = indices.astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} are permuted.")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (
                    arrays.hash_int64(right ^ round_key) & mask
                )
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)
