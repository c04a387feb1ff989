"""A minimal perfect hash over distinct 64-bit keys, as plain numpy arrays.

Keys are placed level by level: a key alone on its slot of a level's bit array
stays there, the others go on to the next level. The rank of a key's bit is
its index, so values sit in dense arrays without gaps and without the keys.
"""

from __future__ import annotations

import numpy as np

from tidemark.llm.words import mix

SLOTS_PER_KEY = 2


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> list[np.ndarray]:
    """The bit array of each level, for keys without repeats."""
    levels = []
    while len(keys):
        size = SLOTS_PER_KEY * len(keys) + 1
        slots = _slots(keys, len(levels), size)
        alone = np.bincount(slots, minlength=size) == 1
        levels.append(alone)
        keys = keys[~alone[slots]]
    return levels


def pack(levels: list[np.ndarray]) -> tuple[bytes, list[int]]:
    """The levels as bytes (one bit a slot) and the number of slots of each."""
    return b"".join(np.packbits(x).tobytes() for x in levels), [len(x) for x in levels]


def unpack(data: bytes, sizes: list[int]) -> list[np.ndarray]:
    levels, at = [], 0
    for size in sizes:
        width = (size + 7) // 8
        levels.append(np.unpackbits(np.frombuffer(data[at : at + width], np.uint8), count=size).astype(bool))
        at += width
    return levels


def lookup(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Each key's index; -1 or a foreign index for keys that were not built in."""
    found = np.full(len(keys), -1, np.int64)
    left, base = np.arange(len(keys)), 0
    for level, bits in enumerate(levels):
        slots = _slots(keys[left], level, len(bits))
        rank = np.cumsum(bits) - 1 + base
        here = bits[slots]
        found[left[here]] = rank[slots[here]]
        left, base = left[~here], base + int(bits.sum())
    return found
