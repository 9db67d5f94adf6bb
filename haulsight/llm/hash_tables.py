"""Hash tables keyed by 64-bit hashes, for vectorized lookups within a task."""

import numpy as np

MISSING = -1


def build_slots(keys: np.ndarray) -> np.ndarray:
    """Build an open-addressing index of distinct `keys` with a load factor of at most 0.25."""
    slots = np.full(4 << len(keys).bit_length(), MISSING, np.int32)
    pending = np.arange(len(keys))
    positions = keys.view(np.int64) & len(slots) - 1
    while pending.size:
        is_empty = slots[positions] == MISSING
        slots[positions[is_empty]] = pending[is_empty]
        collided = slots[positions] != pending
        pending = pending[collided]
        positions = positions[collided] + 1 & len(slots) - 1
    return slots


def lookup_keys(
    keys: np.ndarray, slots: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Return the index in `keys` of each query key, or `MISSING` if it is absent."""
    positions = query_keys.view(np.int64) & len(slots) - 1
    key_indices = slots[positions]
    pending = np.flatnonzero(key_indices != MISSING)
    while (pending := pending[keys[key_indices[pending]] != query_keys[pending]]).size:
        positions[pending] = positions[pending] + 1 & len(slots) - 1
        key_indices[pending] = slots[positions[pending]]
        pending = pending[key_indices[pending] != MISSING]
    return key_indices
