"""Minimal perfect hashing of 64-bit keys by hash and displace (Belazzougui et al., 2009).

n keys are hashed into n buckets, each with one *pilot*. A positive pilot is a seed that maps all of
the bucket's keys to free slots. A negative pilot directly encodes the slot of a single-key bucket.
"""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash_keys(keys: np.ndarray, seed: np.ndarray | int = 0) -> np.ndarray:
    """Hash keys with SplitMix64. Distinct keys never collide under the same seed."""
    mixed = keys.astype(np.uint64) + np.atleast_1d(seed).astype(np.uint64) * _INCREMENT
    mixed = (mixed ^ (mixed >> 30)) * _MULTIPLIERS[0]
    mixed = (mixed ^ (mixed >> 27)) * _MULTIPLIERS[1]
    return mixed ^ (mixed >> 31)


def compute_buckets(keys: np.ndarray, size: int) -> np.ndarray:
    """Return each key's bucket index in a table of ``size`` pilots."""
    return (hash_keys(keys) % size).astype(np.int64)


def compute_slots(keys: np.ndarray, pilots: np.ndarray | int, size: int) -> np.ndarray:
    """Return each key's slot from its bucket's pilot. An unknown key maps to another key's slot."""
    return np.where(
        pilots < 0, ~pilots, (hash_keys(keys, pilots) % size).astype(np.int64)
    )


def lookup_slots(keys: np.ndarray, pilots: np.ndarray) -> np.ndarray:
    """Look up each key's slot using the full pilot table."""
    return compute_slots(keys, pilots[compute_buckets(keys, len(pilots))], len(pilots))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots that map n distinct keys to slots 0 to n - 1 without collisions.

    The largest buckets are placed first, while most slots are free. Buckets of equal size are
    processed together.
    """
    size = len(keys)
    if len(np.unique(keys)) < size:
        raise ValueError("a perfect hash needs distinct keys")
    keys = keys[np.argsort(compute_buckets(keys, size), kind="stable")]
    buckets = compute_buckets(keys, size)
    loads = np.bincount(buckets, minlength=size)
    pilots = np.zeros(size, "<i4")
    occupied = np.zeros(size, bool)
    for load in range(loads.max(initial=0), 1, -1):
        pending = np.flatnonzero(loads[buckets] == load).reshape(-1, load)
        pilot = 1
        while len(pending):
            candidates = compute_slots(keys[pending], pilot, size)
            is_first = np.zeros(candidates.size, bool)
            is_first[np.unique(candidates, return_index=True)[1]] = True
            placed = (is_first.reshape(candidates.shape) & ~occupied[candidates]).all(
                axis=1
            )
            occupied[candidates[placed]] = True
            pilots[buckets[pending[placed, 0]]] = pilot
            pending, pilot = pending[~placed], pilot + 1
    pilots[loads == 1] = ~np.flatnonzero(~occupied)
    return pilots
