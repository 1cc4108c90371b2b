"""Vectorised words and word shingles of Arrow text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Words and shingles are represented by 64-bit hashes that depend on
their bytes alone, so they compare across batches, tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Text is hashed in slices of about this many bytes, which keeps the work arrays in cache.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_powers = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64; grown when a longer slice asks for it."""
    got = _powers.get(base)
    if got is None or len(got) < n:
        steps = np.full(max(n, SLICE_BYTES + SLICE_BYTES // 4), base, np.uint64)
        steps[0] = 1
        got = np.multiply.accumulate(steps)
        if n <= 8 * SLICE_BYTES:
            _powers[base] = got
    return got[:n]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & ((1 << 64) - 1))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Text(NamedTuple):
    """The UTF-8 bytes of a text column; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of the texts in order; those of text i are first[i] to first[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> Text:
    """The bytes of a string or binary column; a null counts as empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Text(data[offsets[0] : offsets[-1]], (offsets - offsets[0]).astype(np.int64))


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes of text each; a longer text stands alone."""
    return ranges(text_bytes(column).offsets[1:], size)


def ranges(ends: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each, for rows that end at the bytes ``ends``."""
    at = 0
    while at < len(ends):
        begin = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, begin + size, "right")))
        yield at, to
        at = to


def span_hashes(text: Text, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span, whatever its place in the column."""
    n = len(text.data)
    sums = np.zeros(n + 1, np.uint64)
    np.multiply(text.data, _power(_BASE, n), out=sums[1:])
    np.cumsum(sums, out=sums)
    return mix((sums[ends] - sums[starts]) * _power(_UNBASE, n + 1)[starts] + (ends - starts).astype(np.uint64))


def words(text: Text) -> Words:
    """Every word of every text."""
    inside = np.zeros(len(text.data) + 2, bool)
    inside[1:-1] = (text.data != 0x20) & (text.data - np.uint8(0x09) > 4)
    change = inside[1:] != inside[:-1]
    # a word also ends where its text does, and the next text may begin with one
    joined = text.offsets[inside[text.offsets] & inside[text.offsets + 1]]
    joined = joined[np.flatnonzero(np.diff(joined, prepend=-1))]
    marks = np.flatnonzero(change)
    if len(joined):
        marks = np.sort(np.concatenate([marks, joined, joined]))
    starts, ends = marks[::2], marks[1::2]
    return Words(span_hashes(text, starts, ends), starts, ends, np.searchsorted(starts, text.offsets))


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the index of each run's first word."""
    n = len(found.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = found.hashes[:n].copy()
    for k in range(1, size):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += found.hashes[k : k + n]
    last = np.repeat(found.first[1:], np.diff(found.first))[:n]
    at = np.flatnonzero(np.arange(n) + size <= last)
    return mix(total[at], size), at


def shingles(found: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts, and where those of each text begin.

    A text of one to ``size`` - 1 words has one shingle, made of all its words; a text
    without words has none.
    """
    hashes, at = windows(found, size)
    counts = np.diff(found.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        own = np.array([_whole(found.hashes[found.first[i] : found.first[i + 1]]) for i in short], np.uint64)
        place = np.searchsorted(at, found.first[short])
        hashes = np.insert(hashes, place, own)
    each = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    return hashes, np.concatenate([[0], np.cumsum(each)])


def _whole(hashes: np.ndarray) -> int:
    total = len(hashes)
    for h in hashes.tolist():
        total = (total * 0xA0761D6478BD642F + h) & ((1 << 64) - 1)
    return total
