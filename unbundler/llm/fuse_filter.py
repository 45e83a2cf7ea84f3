"""Static binary-fuse filters: one byte a key and a little more, no false negatives, 1 in 256 false positives."""

from __future__ import annotations

import math
import struct

import numpy as np

from unbundler.llm.words import mix

_HEADER = struct.Struct("<QQQ")


def _cells(keys: np.ndarray, seed: int, length: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three cells of each key, one in each of three neighbouring segments, and its fingerprint."""
    with np.errstate(over="ignore"):
        h = mix(keys + np.uint64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
    first = ((h >> np.uint64(32)) * np.uint64(length * segments) >> np.uint64(32)).astype(np.int64)
    low = (h & np.uint64(0xFFFFFFFF)).astype(np.int64)
    mask = length - 1
    cells = np.stack([first, (first + length) ^ (low & mask), (first + 2 * length) ^ (low >> 14 & mask)])
    return cells, (mix(h) & np.uint64(0xFF)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """A filter over 64-bit keys; repeated keys count once."""
    keys = np.unique(keys.astype(np.uint64))
    n = len(keys)
    length = 1 << min(14, max(2, math.floor(math.log(max(n, 2)) / math.log(3.33) + 2.25)))
    factor = max(1.125, 0.875 + 0.25 * math.log(1_000_000) / math.log(max(n, 3)))
    segments = max(1, math.ceil(n * factor / length) - 2 + 1)
    for seed in range(1, 1_000):
        cells, prints = _cells(keys, seed, length, segments)
        rounds = _peel(cells, (segments + 2) * length)
        if rounds is not None:
            break
    else:
        raise RuntimeError("no seed places every key")
    table = np.zeros((segments + 2) * length, np.uint8)
    for who, where in reversed(rounds):
        table[where] = prints[who] ^ table[cells[0, who]] ^ table[cells[1, who]] ^ table[cells[2, who]]
    return _HEADER.pack(seed, length, segments) + table.tobytes()


def _peel(cells: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, cells) in which each key was alone in its cell; None if some keys never are."""
    n = cells.shape[1]
    degree = np.bincount(cells.ravel(), minlength=size)
    # The exclusive or of a cell's keys names the last one left.
    holder = np.zeros(size, np.int64)
    for row in cells:
        np.bitwise_xor.at(holder, row, np.arange(n))
    rounds, left = [], n
    alone = np.flatnonzero(degree == 1)
    while len(alone):
        who, at = np.unique(holder[alone], return_index=True)
        rounds.append((who, alone[at]))
        left -= len(who)
        for row in cells[:, who]:
            np.subtract.at(degree, row, 1)
            np.bitwise_xor.at(holder, row, who)
        touched = np.unique(cells[:, who])
        alone = touched[degree[touched] == 1]
    return None if left else rounds


def contains(data: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter."""
    seed, length, segments = _HEADER.unpack_from(data)
    table = np.frombuffer(data, np.uint8, offset=_HEADER.size)
    cells, prints = _cells(keys.astype(np.uint64), seed, length, segments)
    return table[cells[0]] ^ table[cells[1]] ^ table[cells[2]] == prints
