"""64-bit keys of the words in a column of texts, computed over whole Arrow batches.

Words are runs of bytes other than ASCII white space, with A-Z in lower case. A
word's key is a polynomial over random values of its bytes, so all words of a batch
come out of a few passes over its buffer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = b"\t\n\x0b\x0c\r "
BASE = 0x9E3779B97F4A7C15 | 1
SLICE_BYTES = 1_000_000  # text that is hashed at a time; a longer text is a slice of its own


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    """A random 64-bit value for each byte; 0 for white space, one value for both cases of a letter."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[list(SPACES)] = 0
    return values


POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64; kept for the next batch."""
    known = POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base % 2**64, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if len(known) <= 2 * SLICE_BYTES:
            POWERS[base] = known
    return known[:n]


def word_keys(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of the column: (first row, keys of all words, words before each row and in all).

    A null text has no words. The third array has one entry more than the slice has rows.
    """
    column = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(column))
        starts = offsets[first : last + 1] - offsets[first]
        yield first, *keys_of(data[offsets[first] : offsets[last]], starts)
        first = last


def keys_of(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(starts), np.int64)
    values = byte_values()[data]
    inside = values != 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    new_row = starts[:-1][starts[:-1] < len(data)]
    opens[new_row] = inside[new_row]  # words don't run on into the next text
    at = np.flatnonzero(opens)
    if not len(at):
        return np.empty(0, np.uint64), np.zeros(len(starts), np.int64)
    values *= powers(BASE, len(data))
    sums = np.add.reduceat(values, at)
    keys = mix(sums * powers(pow(BASE, -1, 2**64), len(data))[at])
    return keys, np.searchsorted(at, starts)
