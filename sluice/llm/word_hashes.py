"""64-bit hashes of words and word shingles for whole batches of texts, without Python strings.

Works on the UTF-8 bytes of an Arrow string array. A word is a run of bytes other than space, tab,
line feed, vertical tab, form feed and carriage return; A-Z count as lower case. The hash of a word
is a polynomial in an odd number modulo 2^64, taken from one running sum over the bytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_VALUE = np.random.RandomState(7).randint(1, 1 << 62, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_VALUE[ord("A"):ord("Z") + 1] = _VALUE[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


class Words(NamedTuple):
    """Words of a batch: those of text i are ``offsets[i]:offsets[i+1]``. ``start`` and ``end`` are
    byte positions in ``data``."""
    hashes: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array, null as empty, and where each text starts (one more at the end)."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def words_of(texts: pa.Array) -> Words:
    if not len(texts):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(1, np.int64), none, none, np.zeros(0, np.uint8))
    data, bounds = string_bytes(texts)
    data, bounds = data[bounds[0]:bounds[-1]], bounds - bounds[0]
    inner = np.zeros(len(data) + 2, bool)  # inner[i + 1]: byte i belongs to a word
    inner[1:-1] = ~_SPACE[data]
    starts = inner[1:] & ~inner[:-1]
    starts[bounds[:-1]] |= inner[1:][bounds[:-1]]
    ends = inner[:-1] & ~inner[1:]
    ends[bounds[1:]] |= inner[:-1][bounds[1:]]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)

    hashes = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):  # chunks end between words; only a word longer than a chunk makes one larger
        stop = max(at + 1, int(np.searchsorted(end, start[at] + CHUNK_BYTES, "right")))
        first, last = start[at], end[stop - 1]
        total = np.zeros(last - first + 1, np.uint64)
        np.cumsum(_VALUE[data[first:last]] * _power_table(last - first)[0], out=total[1:])
        part = total[end[at:stop] - first] - total[start[at:stop] - first]
        hashes[at:stop] = part * _power_table(last - first)[1][start[at:stop] - first]
        at = stop
    return Words(mixed(hashes + (end - start).astype(np.uint64)), np.searchsorted(start, bounds), start, end, data)


_tables: list[tuple[np.ndarray, np.ndarray]] = []


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; the table for usual chunks is kept."""
    if n > CHUNK_BYTES:
        return _powers(_BASE, n), _powers(_INVERSE, n)
    if not _tables:
        _tables.append((_powers(_BASE, CHUNK_BYTES), _powers(_INVERSE, CHUNK_BYTES)))
    return _tables[0][0][:n], _tables[0][1][:n]


def windows(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash for each run of ``size`` words; with fewer words, one for all of them, with none, none."""
    n = len(hashes)
    if n < size:
        return windows(hashes, n) if n else hashes
    total = np.full(n - size + 1, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k:n - size + 1 + k]
    return mixed(total)
