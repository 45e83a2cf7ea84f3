"""Word hashes of whole Arrow text columns, without a Python object per text or word.

A word is a run of bytes other than space and the controls 0x09-0x0D, with A-Z lower-cased.
Its 64-bit hash is a polynomial over random byte values, read off prefix sums of the column's
UTF-8 buffer, so that a batch costs a few numpy passes whatever the number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes hashed at once; bounds the working memory of a task (about 60 bytes for each).
CHUNK_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, wrapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    lowered = np.arange(256, dtype=np.uint64)
    lowered[ord("A") : ord("Z") + 1] += np.uint64(32)
    return mix(lowered + np.uint64(1))


_VALUES = _byte_values()


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offsets in them; a null text is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, bounds


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``limit`` bytes of text; a longer text makes a range of its own."""
    _, bounds = text_buffer(column)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), len(column))
        yield start, end
        start = end


@dataclass
class Words:
    """The words of some texts: text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray


def words_of(column: pa.Array) -> Words:
    raw, bounds = text_buffer(column)
    low, high = int(bounds[0]), int(bounds[-1])
    raw, bounds = raw[low:high], bounds - low
    if not len(raw):
        return Words(np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64))
    inside = ~_SPACE[raw]
    starts_text = np.zeros(len(raw) + 1, bool)
    starts_text[bounds] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | starts_text[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | starts_text[1:-1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    with np.errstate(over="ignore"):
        powers = np.full(len(raw) + 1, _BASE, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_VALUES[raw] * powers[:-1], out=sums[1:])
        # Dividing by the power at its start makes a word's hash independent of its place.
        hashes = mix((sums[end] - sums[begin]) * _inverse_powers(begin))
    return Words(hashes, np.searchsorted(begin, bounds))


_INVERSE = pow(_BASE, -1, 1 << 64)
_LOW = None
_HIGH = None


def _inverse_powers(at: np.ndarray) -> np.ndarray:
    """``_BASE ** -at`` by two small tables, for offsets below 2 ** 32."""
    global _LOW, _HIGH
    if _LOW is None:
        low = np.full(1 << 16, _INVERSE, np.uint64)
        low[0] = 1
        _LOW = np.multiply.accumulate(low)
        high = np.full(1 << 16, pow(_INVERSE, 1 << 16, 1 << 64), np.uint64)
        high[0] = 1
        _HIGH = np.multiply.accumulate(high)
    return _LOW[at & 0xFFFF] * _HIGH[at >> 16]


def slice_hashes(text: str, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the slices ``text[begin:end]``; equal slices have equal hashes."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    with np.errstate(over="ignore"):
        powers = np.full(len(codes) + 1, _BASE, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(mix(codes + np.uint64(1)) * powers[:-1], out=sums[1:])
        return mix((sums[end] - sums[begin]) * _inverse_powers(begin))


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct ``size``-word shingles, sorted within the text, and their bounds.

    A text with fewer words has its whole sequence as one shingle; one without words has none.
    """
    counts = np.diff(words.first)
    with np.errstate(over="ignore"):
        rolled = np.zeros(max(0, len(words.hashes) - size + 1), np.uint64)
        for k in range(size):
            rolled = (rolled + words.hashes[k : k + len(rolled)]) * np.uint64(_BASE)
        rolled = mix(rolled)
        per_text = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
        owner = np.repeat(np.arange(len(counts)), per_text)
        before = np.concatenate([[0], np.cumsum(per_text)])
        at = np.arange(before[-1]) - np.repeat(before[:-1], per_text) + np.repeat(words.first[:-1], per_text)
        values = rolled[np.minimum(at, len(rolled) - 1)] if len(rolled) else np.zeros(len(at), np.uint64)
        for i in np.flatnonzero((counts > 0) & (counts < size)):
            whole = np.uint64(counts[i])
            for h in words.hashes[words.first[i] : words.first[i + 1]]:
                whole = (whole + h) * np.uint64(_BASE)
            values[before[i]] = mix(np.array([whole], np.uint64))[0]
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[new], owner[new]
    return values, np.searchsorted(owner, np.arange(len(counts) + 1))
