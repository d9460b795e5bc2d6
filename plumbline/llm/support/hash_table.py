"""Hash tables backed by two flat arrays, for compact broadcasts and vectorized lookups."""

import numpy as np

from plumbline.llm.support.arrays import GOLDEN_RATIO_64, mix


class HashTable:
    """Maps up to `capacity` 64-bit hashes to signed integers using linear probing."""

    MISSING = -1

    def __init__(self, capacity: int, dtype=np.int32):
        bits = max(2 * capacity - 1, 2**14).bit_length()
        self.capacity = capacity
        self._shift = 64 - bits
        self._keys = np.zeros(2**bits, np.uint64)
        self._values = np.full(2**bits, self.MISSING, dtype)

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray | None = None) -> "HashTable":
        """Build a table from distinct keys. Values default to the indices of the keys."""
        values = np.arange(len(keys), dtype=np.int32) if values is None else values
        table = cls(len(keys), values.dtype)
        table.put(keys, values)
        return table

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or `MISSING` if it is absent."""
        return self._values[self._slots(keys | 1)]

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert distinct keys with their values. The caller must not exceed `capacity`."""
        keys = keys | 1  # Zero is reserved for empty slots.
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or the first empty slot probed if the key is absent."""
        slots = (keys >> self._shift).view(np.int64)
        stored_keys = self._keys[slots]
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys != 0))
        while len(pending):
            slots[pending] = (slots[pending] + 1) & (len(self._keys) - 1)
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys != 0)]
        return slots


class KeyIndexer:
    """Assigns sequential ids from 0 to up to `capacity` 128-bit keys, comparing both halves."""

    MISSING = -1

    def __init__(self, capacity: int):
        bits = max(2 * capacity - 1, 2**14).bit_length()
        self.capacity, self.size = capacity, 0
        self._shift = 64 - bits
        self._numbers = np.full(2**bits, self.MISSING, np.int32)
        self._keys = np.zeros((capacity + 1, 2), np.uint64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the id for each key, or `MISSING` if it is absent."""
        return self._search(keys)[1]

    def add(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign ids to unseen keys.

        Returns the id of every key and, for each new id in order, an index of its key in `keys`.
        The caller must not exceed `capacity`.
        """
        slots, ids = self._search(keys)
        pending = np.flatnonzero(ids == self.MISSING)
        new_indices = [np.zeros(0, np.int64)]
        while len(pending):
            self._numbers[slots[pending]] = pending
            new_indices.append(
                inserted := pending[self._numbers[slots[pending]] == pending]
            )
            self._numbers[slots[inserted]] = self.size + np.arange(len(inserted))
            self._keys[self.size : self.size + len(inserted)] = keys[inserted]
            self.size += len(inserted)
            slots[pending], ids[pending] = self._search(keys[pending])
            pending = pending[ids[pending] == self.MISSING]
        return ids, np.concatenate(new_indices)

    def _search(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probe for each key and return its final slot and the id stored there."""

        def is_collision(ids: np.ndarray, probe_keys: np.ndarray) -> np.ndarray:
            mismatch = self._keys.take(ids, axis=0) != probe_keys
            return (mismatch[:, 0] | mismatch[:, 1]) & (ids != self.MISSING)

        slots = (mix(keys[:, 0] ^ keys[:, 1] * GOLDEN_RATIO_64) >> self._shift).view(
            np.int64
        )
        ids = self._numbers[slots]
        pending = np.flatnonzero(is_collision(ids, keys))
        while len(pending):
            slots[pending] = (slots[pending] + 1) & (len(self._numbers) - 1)
            ids[pending] = self._numbers[slots[pending]]
            pending = pending[is_collision(ids[pending], keys.take(pending, axis=0))]
        return slots, ids
