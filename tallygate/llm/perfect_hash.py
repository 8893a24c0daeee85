"""A minimal perfect hash for a fixed set of byte strings, using the hash-and-displace algorithm.

See Belazzougui et al., "Hash, displace, and compress" (ESA 2009).
"""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallygate.llm.arrays import chain, runs, hash_to_slot
from tallygate.llm.words import hash_strings

_TRIAL_BATCH_SIZE = 32


class PerfectHash:
    """Maps n distinct keys to n slots without collisions, so a lookup takes a single probe.

    Keys are hashed into buckets. Each bucket, largest first, gets a displacement that maps its keys
    to free slots. Single-key buckets store a remaining slot directly, encoded as a negative number.
    """

    def __init__(self, keys: pa.Array):
        fingerprints = hash_strings(keys)
        if not len(keys) or len(np.unique(fingerprints)) < len(keys):
            raise ValueError("a perfect hash needs distinct keys, and at least one")
        self._keys = keys
        self._displacements = np.zeros(len(keys), np.int64)

        sorted_fingerprints = np.sort(fingerprints)
        buckets = hash_to_slot(sorted_fingerprints, len(keys))
        starts, sizes = runs(buckets)
        is_free = np.ones(len(keys), bool)
        for run in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            bucket_fingerprints = sorted_fingerprints[
                starts[run] : starts[run] + sizes[run]
            ]
            self._displacements[buckets[starts[run]]] = _place_bucket(
                bucket_fingerprints, is_free
            )
        self._displacements[buckets[starts[sizes == 1]]] = ~np.flatnonzero(is_free)
        self._occupants = np.argsort(self.slots(keys))

    def slots(self, strings: pa.Array) -> np.ndarray:
        """Return each string's slot. Strings outside the key set map to an arbitrary slot."""
        fingerprints = hash_strings(strings)
        displacements = self._displacements[hash_to_slot(fingerprints, len(self._keys))]
        displaced_slots = hash_to_slot(
            chain(fingerprints, displacements.view(np.uint64)), len(self._keys)
        )
        return np.where(displacements < 0, ~displacements, displaced_slots)

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return each string's index in the key array, or -1 if it is not a key."""
        key_indices = self._occupants[self.slots(strings)]
        is_match = pc.equal(self._keys.take(key_indices), strings).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_match, key_indices, -1)


def _place_bucket(fingerprints: np.ndarray, is_free: np.ndarray) -> int:
    """Find the first displacement mapping a bucket to distinct free slots, and mark them used."""
    for batch_start in itertools.count(0, _TRIAL_BATCH_SIZE):
        displacements = np.arange(
            batch_start, batch_start + _TRIAL_BATCH_SIZE, dtype=np.uint64
        )
        slots = hash_to_slot(chain(fingerprints, displacements[:, None]), len(is_free))
        for trial in np.flatnonzero(is_free[slots].all(axis=1)):
            if len(set(slots[trial].tolist())) == len(fingerprints):
                is_free[slots[trial]] = False
                return batch_start + trial
