"""Words of many texts at once, as NumPy arrays of 64-bit hashes.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return.  Texts arrive as Arrow columns; their bytes are
hashed in place, so no Python object is made per word.

Hashes are polynomials modulo 2**64 over random byte codes, followed by a
mixing step.  Differences of running sums give the hash of any stretch, which
is how words, word prefixes and windows of words are all hashed in a few array
passes.  Two different words share a hash with probability about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time: small enough for the arrays to stay in cache.
CHUNK_BYTES = 1 << 20

SPACES = b" \t\n\x0b\x0c\r"
IS_SPACE = np.isin(np.arange(256), list(SPACES))

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20240613).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_CODES = _CODES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64, kept for later calls."""
    known = _powers[base]
    while len(known) < count:
        step = np.uint64(pow(base, len(known), 1 << 64))
        known = np.concatenate([known, known * step])
    _powers[base] = known
    return known[:count]


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit keys over all their bits (a bijection)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


class Rolling:
    """Hashes of stretches of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers(_BASE, len(codes)), out=self.sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of codes[start:end] for each pair; equal stretches hash alike wherever they stand."""
        shift = powers(_INVERSE, len(self.sums))
        return mix((self.sums[end] - self.sums[start]) * shift[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of consecutive texts.  Word i spans bytes start[i]:end[i]; text t has words first[t]:first[t+1]."""

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    letters: Rolling

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """Index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return self.letters.between(self.start, self.end)

    def prefixes(self, length: int) -> np.ndarray:
        """Hash of the first `length` bytes of each word, or of the whole word if it is shorter."""
        return self.letters.between(self.start, np.minimum(self.start + length, self.end))

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(index of first word, hash) of every run of `size` words that lies within one text."""
        begin = np.flatnonzero(np.arange(len(hashes)) + size <= np.repeat(self.first[1:], self.counts))
        return begin, Rolling(hashes).between(begin, begin + size)


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the bounds of its rows; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(column: pa.Array, lower: bool = False) -> Words:
    """All words of a string column.  lower: hash A-Z as a-z."""
    data, bounds = column_bytes(column)
    space = IS_SPACE[data]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[bounds[:-1][bounds[:-1] < len(data)]] = True
    after[bounds[1:][bounds[1:] > 0] - 1] = True
    start = np.flatnonzero(before & ~space)
    end = np.flatnonzero(after & ~space) + 1
    first = np.searchsorted(start, bounds)
    return Words(data, bounds, start, end, first, Rolling((_LOWER_CODES if lower else _CODES)[data]))


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most `most_bytes` of text, or a single row."""
    for batch in batches:
        _, bounds = column_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most_bytes, side="right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def per_text_sum(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of values[first[t]:first[t+1]] for each text t, 0 for empty texts."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
