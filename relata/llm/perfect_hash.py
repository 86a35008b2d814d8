"""A minimal perfect hash: n keys get the places 0 to n - 1, in about six bits a key and without storing the keys.

Keys that meet no other key at their place of a level set a bit there; the others go to the next, smaller level. A key's
place is the number of bits set before its own. A key that the index was not built from gets some place or none.
"""

from __future__ import annotations

import numpy as np

from relata.llm.words import mix

SPREAD = 1.5
_WORD = np.uint64(63)


def _spots(keys: np.ndarray, checks: np.ndarray, level: int, bits: int) -> np.ndarray:
    return (mix(keys + checks * np.uint64(level + 1)) % np.uint64(bits)).astype(np.int64)


def build(keys: np.ndarray, checks: np.ndarray) -> np.ndarray:
    """The index of distinct (key, check) pairs of 64-bit numbers: level sizes, bits, and bits set before each word."""
    levels = []
    while len(keys):
        spots = _spots(keys, checks, len(levels), bits := 64 * int(np.ceil(SPREAD * len(keys) / 64)))
        alone = np.bincount(spots, minlength=bits) == 1
        levels.append(np.packbits(alone, bitorder="little").view("<u8"))
        left = ~alone[spots]
        keys, checks = keys[left], checks[left]
    words = np.concatenate([np.zeros(0, np.uint64), *levels])
    before = np.cumsum(np.bitwise_count(words), dtype=np.uint64) - np.bitwise_count(words)
    sizes = np.array([len(levels), *map(len, levels)], np.uint64)
    return np.concatenate([sizes, np.stack([words, before], 1).ravel()])


def places(index: np.ndarray, keys: np.ndarray, checks: np.ndarray) -> np.ndarray:
    """The place of each key, -1 for one that meets no bit on any level."""
    levels = int(index[0])
    table, start = index[1 + levels:].reshape(-1, 2), 0
    out, open_keys = np.full(len(keys), -1), np.arange(len(keys))
    for level, size in enumerate(index[1: 1 + levels].tolist()):
        if not len(open_keys):
            break
        spots = _spots(keys[open_keys], checks[open_keys], level, 64 * size)
        words, before = table[start + (spots >> 6)].T
        bit = spots.astype(np.uint64) & _WORD
        found = (words >> bit) & np.uint64(1) == 1
        lower = words & ((np.uint64(1) << bit) - np.uint64(1))
        out[open_keys[found]] = (before + np.bitwise_count(lower))[found]
        open_keys, start = open_keys[~found], start + size
    return out
