"""A minimal perfect hash function built from multi-level bit arrays (Limasset et al., 2017).

Each level hashes the remaining keys into a bit array. Keys without a collision set their bit, and
colliding keys move to the next level. A key's slot is its rank: the number of set bits before it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps n distinct keys one-to-one to the slots 0 to n - 1, in about 3.3 bits per key."""

    levels: list[bytes]

    @classmethod
    def build(cls, keys: Sequence[bytes]) -> "PerfectHash":
        """Build a minimal perfect hash function for the given distinct keys."""
        if len(set(keys)) < len(keys):
            raise ValueError("The keys of a perfect hash must be distinct")
        levels = []
        while keys:
            num_bits = 8 * (_BITS_PER_KEY * len(keys) // 8 + 1)
            positions = _hash_to_slots(keys, len(levels), num_bits)
            collision_free = np.bincount(positions, minlength=num_bits) == 1
            levels.append(np.packbits(collision_free).tobytes())
            keys = [keys[index] for index in np.flatnonzero(~collision_free[positions])]
        return cls(levels)

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or, as often, to another key's slot."""
        slots = np.full(len(keys), -1)
        pending, rank_offset = np.arange(len(keys)), 0
        for level, packed in enumerate(self.levels):
            bits = np.unpackbits(np.frombuffer(packed, np.uint8)).astype(bool)
            positions = _hash_to_slots(
                [keys[index] for index in pending], level, len(bits)
            )
            hit = bits[positions]
            slots[pending[hit]] = rank_offset + np.cumsum(bits)[positions[hit]] - 1
            pending, rank_offset = pending[~hit], rank_offset + np.count_nonzero(bits)
        return slots


def _hash_to_slots(keys: Sequence[bytes], level: int, num_bits: int) -> np.ndarray:
    return np.array(
        [xxh3_64_intdigest(key, level) % num_bits for key in keys], np.int64
    )
