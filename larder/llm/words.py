"""Hashed words and word n-grams of whole Arrow string columns, computed with numpy.

A word hash is a polynomial over the word's bytes modulo 2**64 with random
byte values, followed by a mixing step, so equal words give equal hashes in
every task and different words collide with a chance of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACES = (0x20, *range(0x09, 0x0E))
#: Text is hashed in pieces of about this many bytes (a longer text is one piece).
PIECE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_STEP = np.uint64(0xD1342543DE82EF95)
_SEED = 20240607


def _byte_values(word_bytes: np.ndarray) -> np.ndarray:
    """A random value for each byte of a word, the same for both cases of A-Z; 0 for other bytes."""
    values = np.random.Generator(np.random.PCG64(_SEED)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    return np.where(word_bytes, values, np.uint64(0))


def _all_but(excluded) -> np.ndarray:
    mask = np.ones(256, bool)
    mask[list(excluded)] = False
    return mask


#: Words are runs of anything but white space.
SPACED = _byte_values(_all_but(_SPACES))
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
LETTERS = _byte_values(_all_but([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse, grown on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            inverse = np.uint64(pow(int(_BASE), -1, 2**64))
            self.up, self.down = (
                np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, b)])) for b in (_BASE, inverse))
        return self.up, self.down


_powers = _Powers()


def pieces(column: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row + 1, bytes, row offsets into them) of consecutive rows; a null reads as ''."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64) \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + piece_bytes, "right")) - 1)
        own = offsets[first:last + 1]
        yield first, last, data[own[0]:own[-1]], own - own[0]
        first = last


def word_hashes(data: np.ndarray, rows: np.ndarray, values: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, the words' row offsets (rows + 1 values), and each word's first byte."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(rows), np.int64), np.zeros(0, np.int64)
    v = values[data]
    inside = v != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = rows[:-1][rows[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    up, down = _powers.get(len(data))
    hashes = np.add.reduceat(v * up[:len(data)], starts) * down[starts] if len(starts) else np.zeros(0, np.uint64)
    return mix(hashes), np.searchsorted(starts, rows), starts


def ngrams(words: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's n consecutive words, and their row offsets.

    A row of fewer words, but not none, gives one hash of its whole sequence.
    """
    counts = np.diff(rows)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    if not len(words):
        return words, offsets
    at = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - rows[:-1], sizes)
    total = np.zeros(len(at), np.uint64)
    short = np.repeat(counts < n, sizes)
    ends = np.repeat(rows[1:], sizes) if short.any() else None
    last = len(words) - 1
    for j in range(n):
        if ends is None:
            total = total * _STEP + words[at + j]
        else:
            total = np.where(at + j < ends, total * _STEP + words[np.minimum(at + j, last)], total)
    return mix(total + np.uint64(n)), offsets


def row_of(offsets: np.ndarray) -> np.ndarray:
    """The row of each value of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
