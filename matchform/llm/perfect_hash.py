"""Minimal perfect hashing of byte strings using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchform.functions.hashing import splitmix64
from matchform.llm.words import word_hashes

_KEYS_PER_BUCKET = 2


class PerfectHash:
    """Maps each of n distinct ``keys`` to a unique slot from 0 to n - 1, so a lookup takes a single probe.

    Keys are hashed into small buckets. Each bucket, largest first, gets a displacement that maps all its keys to free
    slots. A single-key bucket stores one of the remaining slots directly, encoded as a negative displacement.
    """

    def __init__(self, keys: pa.Array):
        hashes = word_hashes(keys)
        self._n_slots = len(keys)
        if not len(keys) or len(np.unique(hashes)) < len(keys):
            raise ValueError(
                "a perfect hash needs at least one key, and no two with the same hash"
            )
        self._displacements = np.zeros(len(keys) // _KEYS_PER_BUCKET + 1, np.int32)
        buckets = self._buckets(hashes)
        is_free = np.ones(len(keys), bool)
        bucket_sizes = np.bincount(buckets)[buckets]
        for size in range(bucket_sizes.max(), 1, -1):
            key_indices = np.flatnonzero(bucket_sizes == size)
            self._displace(
                hashes[key_indices[np.argsort(buckets[key_indices])]].reshape(-1, size),
                is_free,
            )
        self._displacements[buckets[bucket_sizes == 1]] = ~np.flatnonzero(is_free)
        self._places = np.argsort(self.slots(keys))
        self._keys = keys.cast(pa.large_binary()).take(self._places)

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._displacements)).astype(np.int64)

    def _displaced(
        self, hashes: np.ndarray, displacement: np.ndarray | int
    ) -> np.ndarray:
        return (splitmix64(hashes + displacement) % self._n_slots).astype(np.int64)

    def _displace(self, pending: np.ndarray, is_free: np.ndarray) -> None:
        """Assign slots to the ``pending`` buckets (one row of hashes each), trying each displacement on all at once."""
        displacement = 0
        while len(pending):
            slots = self._displaced(pending, displacement)
            fits = (is_free[slots] & (np.bincount(slots.ravel())[slots] == 1)).all(
                axis=1
            )
            self._displacements[self._buckets(pending[fits, 0])] = displacement
            is_free[slots[fits]] = False
            pending = pending[~fits]
            displacement = displacement + 1

    def slots(self, values: pa.Array) -> np.ndarray:
        """Return the slot of each value. Values outside the key set map to an arbitrary key's slot."""
        hashes = word_hashes(values)
        displacements = self._displacements[self._buckets(hashes)]
        return np.where(
            displacements < 0,
            ~displacements,
            self._displaced(hashes, displacements.astype(np.uint64)),
        )

    def find(self, values: pa.Array) -> np.ndarray:
        """Return each value's index in the keys, or -1 if absent. Matches are verified byte for byte."""
        slots = self.slots(values)
        is_key = pc.equal(
            self._keys.take(slots), values.cast(pa.large_binary())
        ).to_numpy(zero_copy_only=False)
        return np.where(is_key, self._places[slots], -1)
