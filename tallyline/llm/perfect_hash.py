"""A minimal perfect hash function using hash-and-displace (Belazzougui et al., 2009).

It maps ``n`` distinct 64-bit fingerprints one-to-one onto the slots 0 to ``n - 1``. Fingerprints
are hashed into small buckets, and each bucket stores a *pilot*: a seed that hashes its keys to
free slots or, if negative, the bitwise complement of its only key's slot. A lookup reads one pilot.
"""

from itertools import count

import numpy as np

from tallyline.llm.numerics import splitmix64

PILOT_DTYPE = np.dtype("<i4")

_KEYS_PER_BUCKET = 2


def pilot_count(num_keys: int) -> int:
    """Return the number of pilots needed for ``num_keys`` fingerprints."""
    return num_keys // _KEYS_PER_BUCKET + 1


def compute_buckets(fingerprints: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each fingerprint's bucket, which is its index into the pilot table."""
    return (splitmix64(fingerprints) % pilot_count(num_keys)).astype(np.int64)


def compute_slots(
    fingerprints: np.ndarray, pilots: np.ndarray, num_keys: int
) -> np.ndarray:
    """Return each fingerprint's slot given its pilot. Unknown fingerprints get arbitrary slots."""
    hashed = splitmix64(fingerprints ^ splitmix64(pilots.astype(np.uint64))) % num_keys
    return np.where(pilots < 0, ~pilots, hashed.astype(np.int64))


def find_pilots(fingerprints: np.ndarray) -> np.ndarray:
    """Find pilots for distinct unsigned fingerprints.

    The largest buckets are placed first, while most slots are still free.
    """
    num_keys = len(fingerprints)
    if len(np.unique(fingerprints)) < num_keys:
        raise ValueError("fingerprints must be distinct")
    buckets = compute_buckets(fingerprints, num_keys)
    sorted_keys = fingerprints[np.argsort(buckets, kind="stable")]
    bucket_sizes = np.bincount(buckets, minlength=pilot_count(num_keys))
    offsets = bucket_sizes.cumsum() - bucket_sizes
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    occupied = np.zeros(num_keys, bool)
    for size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == size)
        seeds = count(1)
        while len(pending):
            pilot = np.array([next(seeds)])
            slots = compute_slots(
                sorted_keys[offsets[pending, None] + np.arange(size)], pilot, num_keys
            )
            is_first_occurrence = np.zeros(slots.shape, bool)
            is_first_occurrence.flat[np.unique(slots, return_index=True)[1]] = True
            placed = (is_first_occurrence & ~occupied[slots]).all(axis=1)
            pilots[pending[placed]] = pilot
            occupied[slots[placed]] = True
            pending = pending[~placed]
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
