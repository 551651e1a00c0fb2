"""Vectorised word and shingle hashing over Arrow text columns.

A column of texts is handled as one byte buffer with row offsets, in blocks
that fit the processor cache, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_CODES = np.random.RandomState(7).randint(1, 1 << 62, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
PUNCTUATION = SPACE.copy()
PUNCTUATION[[b for b in range(128) if not chr(b).isalnum()]] = True

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash multiplier and of its inverse, for n + 1 exponents."""
    size = max(BLOCK_BYTES, 1 << int(n).bit_length()) + 1
    if size not in _powers:
        if len(_powers) > 1:
            _powers.clear()  # tables of one very long text are not kept for good
        tables = []
        for base in (_MULTIPLIER, _INVERSE):
            t = np.full(size, base, np.uint64)
            t[0] = 1
            tables.append(np.multiply.accumulate(t))
        _powers[size] = (tables[0], tables[1])
    return _powers[size]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its n + 1 row offsets; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def row_blocks(offsets: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``block_bytes`` each; a longer text is a block of its own."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = int(np.searchsorted(offsets, offsets[lo] + block_bytes, side="right")) - 1
        hi = min(n, max(hi, lo + 1))
        yield lo, hi
        lo = hi


def byte_sums(buf: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any run of bytes follows."""
    up, _ = _power_tables(len(buf))
    sums = np.zeros(len(buf) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[buf] * up[:len(buf)], out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes from ``start`` up to ``end``; equal runs have equal hashes wherever they stand."""
    _, down = _power_tables(len(sums) - 1)
    return mix((sums[end] - sums[start]) * down[start])


@dataclass
class Words:
    """Words of some texts in order: byte spans, 64-bit hashes and the row of each;
    ``first`` has the n + 1 offsets of the rows into the words."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    row: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    def stems(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of each word; a word that is no longer has its own hash."""
        return run_hashes(self.sums, self.start, np.minimum(self.end, self.start + size))


def hash_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE) -> Words:
    """Split texts (bytes ``data[offsets[i]:offsets[i+1]]``) into runs of
    non-separator bytes and hash each run. Words never cross texts."""
    base = int(offsets[0])
    rel = offsets - base
    buf = data[base:int(offsets[-1])]
    n = len(buf)
    edge = np.zeros(n + 1, bool)
    edge[rel] = True
    inside = ~separators[buf]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:n]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | edge[1:n]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = byte_sums(buf)
    h = run_hashes(sums, start, end)
    first = np.searchsorted(start, rel)
    row = np.repeat(np.arange(len(rel) - 1), np.diff(first))
    return Words(start, end, h, row, first, sums)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the n + 1 row offsets into them.
    A text with fewer words, but at least one, has one shingle of all its words."""
    h, first = words.hash, words.first
    counts = np.diff(first)
    total = len(h)
    rolled = np.zeros(total, np.uint64)
    for j in range(size):
        part = h[j:] * np.uint64(pow(_MULTIPLIER, 2 * j + 1, 1 << 64))
        rolled[:len(part)] += part
    position = np.arange(total) - first[words.row] if total else np.zeros(0, np.int64)
    keep = position <= np.maximum(counts[words.row] - size, 0) if total else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < size))
    for r in short:  # at most size - 1 words each
        value = 0
        for j in range(int(counts[r])):
            value += int(h[first[r] + j]) * pow(_MULTIPLIER, 2 * j + 1, 1 << 64)
        rolled[first[r]] = (value + int(counts[r])) & 0xFFFFFFFFFFFFFFFF
    rows = words.row[keep]
    return mix(rolled[keep]), np.searchsorted(rows, np.arange(len(counts) + 1))
