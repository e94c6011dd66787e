"""A minimal perfect hash that maps n distinct keys to the slots 0 to n - 1.

Each level hashes its keys into twice as many cells. Keys without a collision take the next slots
in cell order, and colliding keys are rehashed on the next, smaller level.

Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017).
"""

import numpy as np

from orderloom.llm.arrays import mix64

CELLS_PER_KEY = 2
ABSENT = -1


class PerfectHash:
    """Map each distinct 128-bit key to a slot. Keys are the columns of a 2 by n integer array."""

    def __init__(self, keys: np.ndarray) -> None:
        # One array per level, mapping each cell to its slot, or ABSENT if empty or in collision.
        self._levels: list[np.ndarray] = []
        assigned_keys = [keys[:, :0]]
        while keys.shape[1]:
            cell = _hash_to_cells(
                keys, len(self._levels), CELLS_PER_KEY * keys.shape[1]
            )
            key_idx = np.full(CELLS_PER_KEY * keys.shape[1], ABSENT)
            key_idx[cell] = np.arange(len(cell))
            key_idx[cell[(keys[:, key_idx[cell]] != keys).any(axis=0)]] = ABSENT
            occupied = key_idx != ABSENT
            first_slot = sum(part.shape[1] for part in assigned_keys)
            self._levels.append(
                np.where(occupied, first_slot + np.cumsum(occupied) - 1, ABSENT)
            )
            assigned_keys.append(keys[:, key_idx[occupied]])
            keys = keys[:, ~occupied[cell]]
        # The key in each slot.
        self.keys = np.hstack(assigned_keys)

    def __len__(self) -> int:
        return self.keys.shape[1]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, verified against the stored key, or ``ABSENT`` if unknown."""
        slots = np.full(keys.shape[1], ABSENT)
        pending = np.arange(keys.shape[1])
        for level_idx, level in enumerate(self._levels):
            slots[pending] = level[
                _hash_to_cells(keys[:, pending], level_idx, len(level))
            ]
            pending = pending[slots[pending] == ABSENT]
        found = np.flatnonzero(slots != ABSENT)
        slots[found[(self.keys[:, slots[found]] != keys[:, found]).any(axis=0)]] = (
            ABSENT
        )
        return slots


def _hash_to_cells(keys: np.ndarray, level: int, n_cells: int) -> np.ndarray:
    high, low = keys.astype(np.uint64)
    return (mix64(mix64(high + level) ^ low) % n_cells).astype(np.int64)
