"""A cuckoo filter over pairs of 64-bit hashes, for whole arrays at a time.

Every key leaves a 32-bit fingerprint in one of two buckets of four slots, so
keys can be taken out again.  The filter has no false negatives; how often it
takes an unknown key for a known one is about 2 in a billion.
"""

from __future__ import annotations

import numpy as np

from tidewater.llm.text_bytes import mix

SLOTS = 4
#: Passes over the keys that still look for a slot, before a filter counts as full.
MAX_MOVES = 500


def new_filter(keys: int) -> np.ndarray:
    """An empty filter with room for ``keys`` keys, at most 80 % full."""
    buckets = 1 << max(0, int(keys / (0.8 * SLOTS)).bit_length())
    return np.zeros((buckets, SLOTS), np.uint32)


def _addresses(h1: np.ndarray, h2: np.ndarray, mask: np.ndarray | int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint, first and second bucket of each key."""
    prints = np.maximum(h2.view(np.uint64) >> np.uint64(32), np.uint64(1)).astype(np.uint32)
    first = mix(h1.view(np.uint64)).astype(np.int64) & mask
    return prints, first, _other(first, prints, mask)


def _other(bucket: np.ndarray, prints: np.ndarray, mask: np.ndarray | int) -> np.ndarray:
    return (bucket ^ mix(prints.astype(np.uint64)).astype(np.int64)) & mask


def _place(table: np.ndarray, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Put fingerprints in free slots of their buckets; returns which found one."""
    order = np.argsort(bucket, kind="stable")
    place = np.empty(len(bucket), np.int64)
    place[order] = np.arange(len(bucket)) - np.searchsorted(bucket[order], bucket[order])
    free = table[bucket] == 0
    fits = place < free.sum(axis=1)
    # the n-th newcomer of a bucket takes its n-th free slot
    slot = np.argmax(np.cumsum(free[fits], axis=1) == place[fits, None] + 1, axis=1)
    table[bucket[fits], slot] = prints[fits]
    return fits


def insert(table: np.ndarray, h1: np.ndarray, h2: np.ndarray) -> bool:
    """Add keys that are not in the filter; false if it is full, and then useless."""
    mask = len(table) - 1
    prints, bucket, second = _addresses(h1, h2, mask)
    left = ~_place(table, bucket, prints)
    prints, bucket = prints[left], second[left]
    for move in range(MAX_MOVES):
        left = ~_place(table, bucket, prints)
        prints, bucket = prints[left], bucket[left]
        if not len(prints):
            return True
        # one newcomer of each full bucket drives out a fingerprint, which moves to its other bucket
        _, lead = np.unique(bucket, return_index=True)
        slot = (prints[lead] + np.uint32(move)) % SLOTS
        driven = table[bucket[lead], slot]
        table[bucket[lead], slot] = prints[lead]
        prints[lead] = driven
        bucket = _other(bucket, prints, mask)
    return False


def remove(table: np.ndarray, h1: np.ndarray, h2: np.ndarray) -> None:
    """Take out keys that were inserted before."""
    prints, first, second = _addresses(h1, h2, len(table) - 1)
    while len(prints):
        # of equal fingerprints in one bucket, each pass takes out one
        _, lead = np.unique(np.minimum(first, second) << 32 | prints, return_index=True)
        bucket = np.where((table[first[lead]] == prints[lead, None]).any(axis=1), first[lead], second[lead])
        found = table[bucket] == prints[lead, None]
        if not found.any(axis=1).all():
            raise KeyError("the filter does not hold a key that is to be removed")
        table[bucket, np.argmax(found, axis=1)] = 0
        rest = np.ones(len(prints), bool)
        rest[lead] = False
        prints, first, second = prints[rest], first[rest], second[rest]


def contains(slots: np.ndarray, h1: np.ndarray, h2: np.ndarray, base: np.ndarray | int = 0, mask: np.ndarray | int | None = None) -> np.ndarray:
    """Which keys the filter may hold.  Several filters can lie in ``slots``, one
    after the other: ``base`` and ``mask`` then say for each key where its own is."""
    mask = len(slots) - 1 if mask is None else mask
    prints, first, second = _addresses(h1, h2, mask)
    return ((slots[base + first] == prints[:, None]) | (slots[base + second] == prints[:, None])).any(axis=1)
