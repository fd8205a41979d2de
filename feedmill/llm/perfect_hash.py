"""A minimal perfect hash function for integer keys.

The construction follows Limasset, Rizk, Chikhi and Peterlongo, "Fast and scalable minimal perfect
hashing for massive key sets" (SEA 2017). It takes about 3.3 bits per key and 1.6 probes per lookup.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from feedmill.llm.arrays import mix64, lengths_to_offsets

_CELLS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps n known keys to 0 .. n - 1 without storing them.

    Keys are hashed into the cells of a level. A key with no collision sets its cell's bit, and colliding
    keys are rehashed at the next level. A key's slot is the rank of its bit: the number of set bits before it.
    """

    level_cells: np.ndarray
    bits: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for ``keys``, independent of their order. Duplicates raise ``ValueError``."""
        if len(np.unique(keys)) < len(keys):
            raise ValueError("keys must be distinct")
        levels = []
        while len(keys):
            size = 64 * (_CELLS_PER_KEY * len(keys) // 64 + 1)
            cells = _hash_to_cells(keys, len(levels), size)
            levels.append(np.bincount(cells, minlength=size) == 1)
            keys = keys[~levels[-1][cells]]
        bits = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        )
        return cls(np.array([len(level) for level in levels], "<u8"), bits.view("<u8"))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        unresolved, level_offset = np.arange(len(keys)), 0
        for level, size in enumerate(self.level_cells.tolist()):
            word, bit = np.divmod(
                level_offset + _hash_to_cells(keys[unresolved], level, size), 64
            )
            mask = np.uint64(1) << bit.astype(np.uint64)
            found = (self.bits[word] & mask) != 0
            slots[unresolved[found]] = (
                self._ranks[word] + np.bitwise_count(self.bits[word] & (mask - 1))
            )[found]
            unresolved = unresolved[~found]
            level_offset = level_offset + size
            if not len(unresolved):
                break
        return slots

    def to_bytes(self) -> bytes:
        """Serialize the level count, level sizes and bits as little-endian 64-bit words."""
        return (
            len(self.level_cells).to_bytes(8, "little")
            + self.level_cells.tobytes()
            + self.bits.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        """Deserialize the output of ``to_bytes``."""
        words = np.frombuffer(data, "<u8")
        return cls(*np.split(words[1:], [int(words[0])]))

    @cached_property
    def _ranks(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.bits))


def _hash_to_cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(mix64(keys) + np.uint64(level)) % np.uint64(size)).astype(np.int64)
