"""Vectorized word and shingle hashing over Arrow text columns.

Words are runs of characters other than space and the controls 0x09-0x0D, with A-Z taken as
a-z.  Hashes are 64 bits and equal on every machine.  Work runs over slices of a few
megabytes, so memory stays bounded however many rows an Arrow batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
SLICE_ROWS = 1 << 14
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE[65:91] = _BYTE[97:123]


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, as many as were asked for."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES)
            inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
            self.up, self.down = (np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size, x, np.uint64)])) for x in (_ODD, inverse))
        return self.up, self.down


_POWERS = _Powers()


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges holding about ``size`` bytes of text each; a longer text stands alone."""
    first, total = 0, 0
    for row, length in enumerate(np.diff(_offsets(texts)).tolist()):
        if total and total + length > size or row - first == SLICE_ROWS:
            yield first, row
            first, total = row, 0
        total += length
    if first < len(texts):
        yield first, len(texts)


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def _spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The rows' bytes, start and end of every word in them, and the number of words per row."""
    texts = texts.fill_null("")
    bounds = _offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    if not len(data):
        return data, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    word = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before, after = np.concatenate([[False], word[:-1]]), np.concatenate([word[1:], [False]])
    starts = np.flatnonzero(word & (~before | edge[:-1]))
    ends = np.flatnonzero(word & (~after | edge[1:])) + 1
    return data, starts, ends, np.diff(np.searchsorted(starts, bounds))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in row order, and the number of words of each row (null: none)."""
    hashes, _, counts = word_hashes_and_endings(texts)
    return hashes, counts


def word_hashes_and_endings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``word_hashes``, with a number from 0 to 1023 for the last two bytes of each word between."""
    data, starts, ends, counts = _spans(texts)
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * up[: len(data)])])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    last, previous = _BYTE[data[ends - 1]], _BYTE[data[np.maximum(ends - 2, starts)]]
    return hashes, ((last + previous * _ODD) >> np.uint64(54)).astype(np.int64), counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a row, in order, and their number per row.

    A row with fewer words has its whole sequence as its only shingle; one without words none.
    """
    ends = np.cumsum(counts)
    starts = ends - counts
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    total = int(made.sum())
    firsts = np.arange(total) + np.repeat(starts - (np.cumsum(made) - made), made)
    stops = np.repeat(ends, made)
    out = np.zeros(total, np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        at = firsts + k
        out = out * _ODD + np.where(at < stops, padded[at], np.uint64(k + 1))
    return mix(out), made


def distinct_per_row(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of every row in ascending order, and their number per row.

    Values keep their upper 50 bits, which leaves room for the row number in one sort key.
    """
    rows = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    keys = np.sort((rows << np.uint64(50)) | (values >> np.uint64(14)))
    keep = np.ones(len(keys), bool)
    keep[1:] = keys[1:] != keys[:-1]
    keys = keys[keep]
    sizes = np.bincount((keys >> np.uint64(50)).astype(np.int64), minlength=len(counts))
    return keys & np.uint64((1 << 50) - 1), sizes


def per_row(reduce: np.ufunc, values: np.ndarray, counts: np.ndarray, empty: int = 0) -> np.ndarray:
    """``reduce`` over the values of every row; ``empty`` for rows without values."""
    out = np.full(len(counts), empty, values.dtype)
    full = counts > 0
    if full.any():
        out[full] = reduce.reduceat(values, (np.cumsum(counts) - counts)[full])
    return out


def binary_rows(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value per row, holding that row's part of ``values``."""
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64) * values.itemsize
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends), data])
