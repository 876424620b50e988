"""A minimal perfect hash function over 128-bit keys, using about 3.3 bits per key.

Based on Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017).
Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys are
rehashed into the next, smaller level. A key's slot is the number of set bits before its own.
"""

from typing import Self

import numpy as np

from rosterline.llm import arrays

_BITS_PER_KEY = 2


class PerfectHash:
    """Maps ``n`` distinct keys, each a row of two unsigned integers, to the slots 0 to n - 1."""

    def __init__(self, level_sizes: list[int], bits: np.ndarray):
        self.level_sizes = level_sizes
        self.bits = bits
        self._set_before = arrays.lengths_to_offsets(np.bitwise_count(bits))

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build the hash function for ``keys``, which must be distinct."""
        levels = []
        while len(keys):
            size = -(-len(keys) * _BITS_PER_KEY // 64) * 64
            positions = _bit_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(
            np.concatenate([np.empty(0, bool), *levels]), bitorder="little"
        )
        return cls([len(level) for level in levels], bits.view("<u8"))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key gets either -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending, level_offset = np.arange(len(keys)), 0
        for level, size in enumerate(self.level_sizes):
            word, bit = np.divmod(
                level_offset + _bit_positions(keys[pending], level, size), 64
            )
            mask = np.uint64(1) << bit.astype(np.uint64)
            rank = self._set_before[word] + np.bitwise_count(
                self.bits[word] & (mask - 1)
            )
            is_set = (self.bits[word] & mask) != 0
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + size
        return slots


def _bit_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        arrays.hash_combine(arrays.hash_combine(keys[:, 0], level), keys[:, 1]) % size
    ).astype(np.int64)
