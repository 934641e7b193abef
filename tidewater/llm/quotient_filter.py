"""Counting quotient filters of n-grams of word ids.

An n-gram's ids are permuted so that the first number, the address, is spread
evenly; the permutation can be undone, so a filter loses nothing.  The top bits
of an address name its shard and slot and aren't stored: a filter holds how many
entries each slot has, then in the order of the addresses their low bytes, the
other ids in full, and the counts.  Filters of one shard merge by adding up.

Ids have ``id_bytes`` bytes: eight if they are hashes, fewer if words are numbered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tidewater.llm.text_bytes import mix

#: A shard has at least this many bits of slots.
MIN_SLOT_BITS = 4
#: Counts from here on take eight bytes more.
LARGE = 255


def permute(ids: list[np.ndarray], id_bytes: int = 8) -> list[np.ndarray]:
    """Address and other ids of each n-gram; given those, its ids."""
    spread = np.uint64(0)
    for others in ids[1:]:
        spread = mix(others ^ spread) + np.uint64(0x632BE59BD9B4E019)
    return [ids[0] ^ (spread >> np.uint64(64 - 8 * id_bytes)), *ids[1:]]


def _changes(entries: list[np.ndarray]) -> list[np.ndarray]:
    return [numbers[1:] != numbers[:-1] for numbers in entries]


def add_up(entries: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct entries in the order of their addresses, and their summed counts."""
    if not len(counts):
        return entries, counts
    order = np.argsort(entries[0], kind="stable")
    ordered = [numbers[order] for numbers in entries]
    address, *others = _changes(ordered)
    if any((change & ~address).any() for change in others):
        # different n-grams share an address: order by all their numbers
        order = np.lexsort(entries[::-1])
        ordered = [numbers[order] for numbers in entries]
    first = np.flatnonzero(np.append(True, np.logical_or.reduce(_changes(ordered))))
    return [numbers[first] for numbers in ordered], np.add.reduceat(counts[order], first)


def _named_bits(shard_bits: int) -> int:
    """Top bits of an address that shard and slot stand for, in whole bytes."""
    return -(-(shard_bits + MIN_SLOT_BITS) // 8) * 8


def _low_bytes(numbers: np.ndarray, kept: int) -> np.ndarray:
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8)[:, :kept]


def pack(entries: list[np.ndarray], counts: np.ndarray, shard_bits: int, id_bytes: int = 8) -> Iterator[tuple[int, bytes]]:
    """The filter of each shard that has some of the added-up entries."""
    named = _named_bits(shard_bits)
    slots = 1 << (named - shard_bits)
    top = (entries[0] >> np.uint64(8 * id_bytes - named)).astype(np.int64)
    stored = [_low_bytes(entries[0], id_bytes - named // 8), *(_low_bytes(ids, id_bytes) for ids in entries[1:])]
    bounds = np.searchsorted(top, np.arange((1 << shard_bits) + 1) * slots)
    for shard in np.flatnonzero(np.diff(bounds)):
        part = slice(bounds[shard], bounds[shard + 1])
        runs = np.bincount(top[part] - shard * slots, minlength=slots).astype(np.uint32)
        numbers = [runs, *(numbers[part] for numbers in stored)]
        numbers += [np.minimum(counts[part], LARGE).astype(np.uint8), counts[part][counts[part] >= LARGE]]
        yield int(shard), b"".join(n.tobytes() for n in numbers)


def unpack(packed: bytes, width: int, shard: int, shard_bits: int, id_bytes: int = 8) -> tuple[list[np.ndarray], np.ndarray]:
    """Entries and counts of the filter of one shard, for n-grams of ``width`` ids."""
    named = _named_bits(shard_bits)
    slots = 1 << (named - shard_bits)
    runs = np.frombuffer(packed, np.uint32, slots)
    size, at = int(runs.sum()), runs.nbytes
    entries = []
    for kept in (id_bytes - named // 8, *[id_bytes] * (width - 1)):
        numbers = np.zeros((size, 8), np.uint8)
        numbers[:, :kept] = np.frombuffer(packed, np.uint8, size * kept, at).reshape(size, kept)
        entries.append(numbers.view(np.uint64)[:, 0])
        at += size * kept
    entries[0] |= np.repeat(np.arange(shard * slots, (shard + 1) * slots, dtype=np.uint64), runs) << np.uint64(8 * id_bytes - named)
    counts = np.frombuffer(packed, np.uint8, size, at).astype(np.int64)
    counts[counts == LARGE] = np.frombuffer(packed, np.int64, offset=at + size)
    return entries, counts
