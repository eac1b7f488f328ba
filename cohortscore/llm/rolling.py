"""Rolling 64-bit hashes over the UTF-8 bytes of many texts at once, with NumPy.

The texts of an Arrow array already lie end to end in one buffer. Prefix sums
of ``code * base**i`` over such a buffer give the hash of any stretch of it in
constant time, so n-grams, words and windows of thousands of documents are
hashed without a Python loop over bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 1
SLICE_BYTES = 1 << 19
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all its bits."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _power_table(direction: str, n: int) -> np.ndarray:
    """``base**i`` (or its inverse) for i below n; grown when a longer text needs it."""
    if len(_powers[direction]) < n:
        step = BASE if direction == "up" else pow(BASE, -1, 1 << 64)
        table = np.full(max(n, SLICE_BYTES + 1), step, np.uint64)
        table[0] = 1
        _powers[direction] = np.cumprod(table)
    return _powers[direction][:n]


class PrefixHash:
    """Hashes of any stretch of a symbol sequence, independent of where it stands."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _power_table("up", len(codes)), out=self.sums[1:])
        self._down = _power_table("down", len(codes) + 1)

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self._down[start])

    def grams(self, n: int) -> np.ndarray:
        """The hash of the n symbols from each position on."""
        if len(self.sums) <= n:
            return np.empty(0, np.uint64)
        return mix((self.sums[n:] - self.sums[:-n]) * self._down[:len(self.sums) - n])


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, bounds)`` for runs of rows of about ``limit`` bytes.

    ``bounds[i]`` to ``bounds[i + 1]`` are the bytes of row ``first + i``. A null
    text is empty; a longer text than the limit comes alone and whole.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and for each text the number of words before it.

    A word is a run of bytes other than space, tab, line feed, vertical tab, form
    feed and carriage return; it never crosses the end of a text.
    """
    inside = ~WHITE_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 50_000) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows of a partition that is sorted by ``key``, each with whole groups of it."""
    kept: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        kept.append(batch)
        size += len(batch)
        if size >= rows:
            table = pa.Table.from_batches(kept)
            keys = table[key].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield table.slice(0, cut)
                kept = table.slice(cut).combine_chunks().to_batches()
                size = len(table) - cut
    if size:
        yield pa.Table.from_batches(kept)
