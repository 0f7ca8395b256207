"""A minimal perfect hash that maps n byte strings to n slots, with no probing on lookup.

It is built by "hash and displace" (Belazzougui, Botelho and Dietzfelbinger, 2009). Keys are hashed
into buckets, and each bucket, largest first, is assigned the first displacement that maps all its
keys to free slots. A single-key bucket stores the index of a free slot directly.
"""

from collections import defaultdict
from collections.abc import Mapping
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

NOT_FOUND = -1

_PRIME = (1 << 31) - 1


class PerfectHashMap:
    """An immutable map from byte strings to non-negative integers, with vectorized lookups."""

    def __init__(self, entries: Mapping[bytes, int]):
        size = len(entries)
        buckets = defaultdict(list)
        for key in entries:
            digest = xxh3_64_intdigest(key)
            buckets[digest % size].append((digest, key))

        keys: list[bytes | None] = [None] * size
        free_slots = (slot for slot in range(size) if keys[slot] is None)
        self._displacements = np.zeros(size, np.int32)
        for bucket, members in sorted(buckets.items(), key=lambda item: -len(item[1])):
            if len(members) == 1:
                slots = [next(free_slots)]
                displacement = ~slots[0]
            else:
                for displacement in count():
                    slots = [
                        _displaced_slot(digest, displacement, size)
                        for digest, _ in members
                    ]
                    if len({slot for slot in slots if keys[slot] is None}) == len(
                        members
                    ):
                        break
            self._displacements[bucket] = displacement
            for slot, (_, key) in zip(slots, members):
                keys[slot] = key
        self._keys = pa.array(keys, pa.large_binary())
        self._values = np.array([entries[key] for key in keys], np.int32)

    def slots(self, keys: pa.Array) -> np.ndarray:
        """Return the slot of each key. A key that is not in the map collides with another key's slot."""
        digests = np.fromiter(
            map(xxh3_64_intdigest, keys.to_numpy(False)), np.uint64, len(keys)
        )
        displacements = self._displacements[digests % len(self._keys)]
        displaced_slots = _displaced_slot(
            digests, displacements.astype(np.uint64), len(self._keys)
        )
        return np.where(
            displacements < 0, ~displacements, displaced_slots.astype(np.int32)
        )

    def find(self, keys: pa.Array) -> np.ndarray:
        """Return the value of each key, or ``NOT_FOUND`` if it is not in the map."""
        slots = self.slots(keys)
        is_present = pc.equal(self._keys.take(slots), keys).to_numpy(False)
        return np.where(is_present, self._values[slots], NOT_FOUND)


def _displaced_slot(digest, displacement, size: int):
    return ((digest & 0xFFFFFFFF) + displacement * (digest >> 32)) % _PRIME % size
