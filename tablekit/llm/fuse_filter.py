"""A static binary-fuse filter over 64-bit keys: about nine bits a key, one false positive in 256.

Every key owns one slot in each of three neighbouring segments, and the XOR of the
three slots is the key's fingerprint. The filter is built once for a fixed key set.
Slots that only one key uses are peeled off in rounds, and filled in reverse order.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np


class FuseFilter(NamedTuple):
    seed: int
    segment: int
    segments: int
    table: bytes


def _mixed(h: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots (one row per key) and the fingerprint of each key."""
    h = _mixed(keys.view(np.uint64) ^ _mixed(np.array([seed], np.uint64)))
    more = _mixed(h)
    within = np.uint64(segment - 1)
    first = (h >> np.uint64(32)) % np.uint64(segments)
    inside = np.stack([h & within, more & within, (more >> np.uint64(28)) & within], axis=1)
    slots = (first[:, None] + np.arange(3, dtype=np.uint64)) * np.uint64(segment) + inside
    return slots.astype(np.int64), (more >> np.uint64(56)).astype(np.uint8)


def build(keys: np.ndarray) -> FuseFilter:
    """A filter that contains every key; repeated keys count once."""
    keys = np.unique(keys)
    n = max(len(keys), 2)
    segment = 1 << max(2, int(math.log(n) / math.log(3.33) + 2.25))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    segments = max(1, math.ceil(room / segment) - 2)
    for seed in range(1, 200):
        slots, prints = _slots(keys, seed, segment, segments)
        size = segment * (segments + 2)
        users = np.bincount(slots.ravel(), minlength=size)
        owner = np.zeros(size, np.int64)
        np.add.at(owner, slots.ravel(), np.repeat(np.arange(len(keys)), 3))
        rounds, left, alone = [], len(keys), np.flatnonzero(users == 1)
        while len(alone):
            peeled, at = np.unique(owner[alone], return_index=True)
            rounds.append((peeled, alone[at]))
            left -= len(peeled)
            touched = slots[peeled].ravel()
            np.subtract.at(users, touched, 1)
            np.subtract.at(owner, touched, np.repeat(peeled, 3))
            alone = np.unique(touched[users[touched] == 1])
        if not left:
            table = np.zeros(size, np.uint8)
            for peeled, slot in reversed(rounds):
                table[slot] = prints[peeled] ^ np.bitwise_xor.reduce(table[slots[peeled]], axis=1)
            return FuseFilter(seed, segment, segments, table.tobytes())
        if seed % 20 == 0:
            segments += max(1, segments // 8)
    raise ValueError("no seed builds the filter")


def contains(fuse: FuseFilter, keys: np.ndarray) -> np.ndarray:
    """True for every key of the filter, and for about one other key in 256."""
    slots, prints = _slots(keys, fuse.seed, fuse.segment, fuse.segments)
    return np.bitwise_xor.reduce(np.frombuffer(fuse.table, np.uint8)[slots], axis=1) == prints
