"""Texts in Arrow batches as flat byte arrays, and the words in them as hash arrays.

Tasks that look at every word of a corpus work on slices of a few megabytes: all texts
of a slice lie in one byte array, and words are found and hashed for the whole slice at
once. Memory per task depends on the slice size and the longest single text only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_MIX_A = np.uint64(0xFF51AFD7ED558CCD)
_MIX_B = np.uint64(0xC4CEB9FE1A85EC53)
_BASE = 0x9E3779B97F4A7C15  # odd, so its powers have inverses modulo 2^64
_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """The words of a slice in text order."""

    doc: np.ndarray  # row in the slice
    start: np.ndarray  # first byte, counted over the slice
    end: np.ndarray  # byte after the last
    hash: np.ndarray  # uint64


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(33))) * _MIX_A
    h = (h ^ (h >> np.uint64(33))) * _MIX_B
    return h ^ (h >> np.uint64(33))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """The first n powers of the base modulo 2^64."""
    return _powers(1 << max(21, (n - 1).bit_length() if n else 0), base)[:n]


class RangeHashes:
    """Fingerprints of any byte ranges of an array, from one running sum."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers(len(data)), out=self.sums[1:])
        self.shift = powers(len(data) + 1, _INVERSE)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.shift[start] + (end - start).astype(np.uint64))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into row ranges of at most ``limit`` text bytes; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = utf8(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each row begins (one more entry ends the last)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def byte_set(pattern: str) -> np.ndarray:
    """A table of 256 flags: which bytes belong to a word.

    ``space`` ends words at blanks and control white space, ``alnum`` at every ASCII
    character that is neither letter nor digit. Bytes of other scripts are always part of words.
    """
    table = np.ones(256, dtype=bool)
    if pattern == "space":
        table[[0x20, *range(0x09, 0x0E)]] = False
    elif pattern == "alnum":
        table[:128] = [chr(i).isalnum() for i in range(128)]
    else:
        raise ValueError(f"unknown kind of words: {pattern}")
    return table


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def find_words(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray) -> Words:
    """Words of a slice; a word never crosses the end of a text."""
    inside = in_word[data]
    n = len(data)
    edge = np.zeros(n + 1, dtype=bool)
    edge[bounds] = True
    before = np.zeros(n, dtype=bool)
    before[1:] = inside[:-1]
    after = np.zeros(n, dtype=bool)
    after[:-1] = inside[1:]
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    doc = np.searchsorted(bounds, start, side="right") - 1
    return Words(doc, start, end, RangeHashes(data).of(start, end) if n else np.zeros(0, np.uint64))


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive words within a text, and the index of each run's first word."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words.hash[i:i + n]
    at = np.flatnonzero(words.doc[:n] == words.doc[size - 1:size - 1 + n])
    return mix(total[at]), at
