"""Static binary-fuse filters: about nine bits per key, no false negatives, one false positive in 256.

Each key has one slot in each of three neighbouring segments. The filter is filled so that the XOR of a key's three
slots equals its 8-bit fingerprint (Graf and Lemire, "Binary Fuse Filters", 2022, which also gives the sizes).
"""

from __future__ import annotations

import math

import numpy as np

HEADER = 16


def _mix(x: np.ndarray, seed: int) -> np.ndarray:
    """Well-mixed 64-bit hashes of integer keys."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & (2 ** 64 - 1))
    for multiplier, shift in ((0xBF58476D1CE4E5B9, 30), (0x94D049BB133111EB, 27)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(multiplier)
    return x ^ (x >> np.uint64(31))


def _slots(keys: np.ndarray, seed: int, length: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Three slots (as rows) and the fingerprint of each key."""
    h, offsets = _mix(keys, seed), _mix(keys, seed + 1)
    first = ((h >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
    within = [((offsets >> np.uint64(20 * i)) & np.uint64(length - 1)).astype(np.int64) for i in range(3)]
    return np.stack([(first + i) * length + within[i] for i in range(3)]), h.astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """Filter of distinct 64-bit keys, as bytes."""
    n = max(len(keys), 2)
    length = 1 << min(max(int(math.log(n) / math.log(3.33) + 2.25), 2), 18)
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    segments = max(math.ceil(room / length) - 2, 1)
    seed = 0
    while (order := _peel(slots := _slots(keys, seed, length, segments), (segments + 2) * length)) is None:
        seed += 2
    table, (at, marks) = np.zeros((segments + 2) * length, np.uint8), slots
    for members, own in reversed(order):
        table[own] = 0
        table[own] = marks[members] ^ table[at[0, members]] ^ table[at[1, members]] ^ table[at[2, members]]
    return np.array([seed, length, segments, 0], "<u4").tobytes() + table.tobytes()


def _peel(slots: tuple[np.ndarray, np.ndarray], size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Waves of keys that have a slot to themselves once the waves before are gone; None if some never do."""
    at = slots[0]
    n = at.shape[1]
    count = np.bincount(at.ravel(), minlength=size)
    held = np.zeros(size, np.int64)
    for row in at:
        np.bitwise_xor.at(held, row, np.arange(n))
    waves, left, alone = [], n, np.flatnonzero(count == 1)
    while len(alone):
        members, index = np.unique(held[alone], return_index=True)
        waves.append((members, alone[index]))
        left -= len(members)
        touched = at[:, members]
        np.subtract.at(count, touched.ravel(), 1)
        np.bitwise_xor.at(held, touched.ravel(), np.tile(members, 3))
        touched = np.unique(touched)
        alone = touched[count[touched] == 1]
    return None if left else waves


def may_contain(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key, False only if the filter was built without it."""
    seed, length, segments, _ = np.frombuffer(filter_bytes, "<u4", 4).tolist()
    table = np.frombuffer(filter_bytes, np.uint8, offset=HEADER)
    at, marks = _slots(keys, seed, length, segments)
    return table[at[0]] ^ table[at[1]] ^ table[at[2]] == marks
