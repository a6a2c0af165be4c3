"""Hashed words and word shingles of whole Arrow text columns, computed with numpy.

A word is a maximal run of characters other than ASCII white space, with A-Z
lower-cased; a null text has no words. Hashes are 64-bit and the same in every
process. Texts are handled in blocks of about 128 kB, so memory stays
bounded however many rows a batch has; a longer text is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


_BYTE_VALUES = mixed(_LOWER.astype(np.uint64) + np.uint64(0x1234567))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended as longer texts arrive."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, 2 * BLOCK_BYTES)
            inverse = pow(_BASE, -1, 1 << 64)
            self.up, self.down = (
                np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n - 1, b, np.uint64))]) for b in (_BASE, inverse)
            )
        return self.up, self.down


_POWERS = _Powers()


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the n + 1 offsets between them; a null text is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def blocks(offsets: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together have about block_bytes bytes; every text is in one range."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        last = min(last, n)
        yield first, last
        first = last


def block_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of one block of texts, and the n + 1 positions in them where each text starts."""
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    fresh = np.ones(len(data) + 1, bool)
    fresh[1:-1] = ~inside[:-1]
    fresh[offsets] = True
    starts = np.flatnonzero(inside & fresh[:-1])
    ends = np.flatnonzero(inside & np.append(~inside[1:], True) | (inside & fresh[1:])) + 1
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets)


def text_words(column: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order, one array per text."""
    data, offsets = text_buffer(column)
    for first, last in blocks(offsets):
        words, at = block_words(data, offsets[first : last + 1])
        for i in range(last - first):
            yield words[at[i] : at[i + 1]]


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of `size` words; fewer words are one shingle, no words none."""
    if not len(words):
        return words
    width = min(size, len(words))
    n = len(words) - width + 1
    h = np.full(n, width, np.uint64)
    for k in range(width):
        h = h * np.uint64(_BASE) + words[k : k + n]
    return mixed(h)
