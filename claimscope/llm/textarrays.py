"""Text columns as flat numpy arrays, so that a task handles thousands of documents at once.

A ``TextBlock`` holds the UTF-8 bytes of some documents back to back. ``words``
finds the words of all of them in a few array operations and hashes each word to
64 bits; a window of consecutive words is hashed from its word hashes. Nothing
here joins text of two documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text is processed in blocks of about this many bytes; one longer document is a block of its own.
BLOCK_BYTES = 4 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Membership table over the 256 byte values for inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return end a word.
WHITE = byte_set((0x20, 0x20), (0x09, 0x0D))


class TextBlock:
    """Bytes of several documents; document ``i`` is ``data[offsets[i]:offsets[i + 1]]``. Null text is empty."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        buffers = column.buffers()
        offsets = np.frombuffer(buffers[1], np.int64)[column.offset : column.offset + len(column) + 1]
        first, last = (int(offsets[0]), int(offsets[-1])) if len(offsets) else (0, 0)
        self.data = np.frombuffer(buffers[2], np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
        self.offsets = offsets - first if len(offsets) else np.zeros(1, np.int64)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_document(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array over each document."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def characters(self) -> np.ndarray:
        """True at the first byte of each code point."""
        return (self.data & 0xC0) != 0x80


def blocks(batch: pa.RecordBatch, column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text (one row at least)."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start, before = 0, 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(sizes, before + limit, "right")))
        yield batch.slice(start, end - start)
        start, before = end, int(sizes[end - 1])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    inverse = pow(int(_BASE), -1, 1 << 64)
    up = np.full(1 << bits, _BASE)
    down = np.full(1 << bits, np.uint64(inverse))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _byte_codes(lower: bool) -> np.ndarray:
    codes = np.arange(1, 257, dtype=np.uint64)
    if lower:
        codes[65:91] = codes[97:123]
    return mix(codes * _STEP)


_CODES = {lower: _byte_codes(lower) for lower in (False, True)}


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hash of each byte span; ``lower`` ignores the case of A-Z."""
    up, down = _powers(max(16, int(len(data)).bit_length()))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_CODES[lower][data] * up[: len(data)], dtype=np.uint64)))
    length = (ends - starts).astype(np.uint64)
    return mix((total[ends] - total[starts]) * down[starts] + length * _STEP)


class Words:
    """Words of a block: byte spans, and the index of each document's first word in ``first``."""

    def __init__(self, block: TextBlock, separators: np.ndarray = WHITE):
        inside = ~separators[block.data]
        edge = np.zeros(len(inside) + 1, bool)
        edge[block.offsets] = True
        before = np.concatenate(([False], inside[:-1]))
        after = np.concatenate((inside[1:], [False]))
        self.starts = np.flatnonzero(inside & (~before | edge[:-1]))
        self.ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.first = np.searchsorted(self.starts, block.offsets)
        self.inside = inside

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def window_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` consecutive words within a document.

    Returns the hashes and, like ``first`` for words, the index of each document's first window.
    """
    counts = np.maximum(np.diff(first) - size + 1, 0)
    bounds = np.concatenate(([0], np.cumsum(counts)))
    if not bounds[-1]:
        return np.zeros(0, np.uint64), bounds
    whole = words[: len(words) - size + 1].copy()
    for k in range(1, size):
        whole = whole * _BASE + words[k : len(words) - size + 1 + k]
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], counts)
    return mix(whole[at]), bounds
