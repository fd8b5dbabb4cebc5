"""Vectorised scans of text columns inside Arrow batches.

Texts of a batch are looked at as one byte array with document bounds, so that
words, lines and their hashes cost a few array passes instead of a Python loop.
Words are runs of bytes other than the ASCII white space 0x20 and 0x09-0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer document is handled alone.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 9, 10, 11, 12, 13]] = True
#: Bytes that begin a character of a word.
WORD_CHARACTERS = ~_SPACE & ((np.arange(256) & 0xC0) != 0x80)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# random odd multiplier and byte values of the polynomial hashes below
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_POWERS: dict[int, np.ndarray] = {}


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, "Texts"]]:
    """Slices of the batches with their texts, each of about CHUNK_BYTES; null texts are empty."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, "right")) - 1)
            held = texts.buffers()[2]
            data = np.frombuffer(held, np.uint8)[bounds[first] : bounds[last]] if held else np.zeros(0, np.uint8)
            yield batch.slice(first, last - first), Texts(data, bounds[first : last + 1] - bounds[first])
            first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int) -> np.ndarray:
    if base not in _POWERS:
        steps = np.full(CHUNK_BYTES + 1, base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.cumprod(steps)
    return _POWERS[base]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
    """64-bit hash of each sequence values[start:end], equal for equal sequences.

    Neither starts nor ends may decrease.  With a ``table``, values are looked up
    in it first.  At most CHUNK_BYTES values are worked on at once.
    """

    def sums(low: int, high: int) -> np.ndarray:
        part = values[low:high] if table is None else table[values[low:high]]
        out = np.zeros(high - low + 1, np.uint64)
        np.cumsum(part * _powers(_BASE)[: high - low], out=out[1:])
        return out

    hashes = np.empty(len(starts), np.uint64)
    most = np.iinfo(ends.dtype).max
    i = 0
    while i < len(starts):
        low = int(starts[i])
        # searching for a value of another type would copy all ends
        j = int(np.searchsorted(ends, ends.dtype.type(min(low + CHUNK_BYTES, most)), "right"))
        if j > i:
            part = sums(low, max(low, int(ends[j - 1])))
            first, last = starts[i:j] - low, ends[i:j] - low
            hashes[i:j] = mix((part[last] - part[first]) * _powers(_BASE_INVERSE)[first])
        else:
            j, total = i + 1, 0
            for at in range(low, int(ends[i]), CHUNK_BYTES):
                total += int(sums(at, min(at + CHUNK_BYTES, int(ends[i])))[-1]) * pow(_BASE, at - low, 1 << 64)
            hashes[i:j] = mix(np.array([total % (1 << 64)], np.uint64))
        i = j
    return hashes


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of values[bounds[i]:bounds[i + 1]] for each i."""
    total = np.zeros(len(bounds) - 1, np.int64)
    full = bounds[1:] > bounds[:-1]
    if full.any():
        total[full] = np.add.reduceat(values, bounds[:-1][full], dtype=np.int64)
    return total


class Texts:
    """The texts of some documents: their bytes and the bounds between them."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds
        self.n = len(bounds) - 1
        starts, ends = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
        for low in range(0, len(data), CHUNK_BYTES):
            high = min(low + CHUNK_BYTES, len(data))
            # one more byte on both sides tells whether a word goes on there
            space = np.ones(high - low + 2, bool)
            left, right = max(low - 1, 0), min(high + 1, len(data))
            space[left - low + 1 : right - low + 1] = _SPACE[data[left:right]]
            cut = np.zeros(high - low + 1, bool)
            cut[bounds[np.searchsorted(bounds, low) : np.searchsorted(bounds, high, "right")] - low] = True
            word = ~space[1:-1]
            starts.append((np.flatnonzero(word & (space[:-2] | cut[:-1])) + low).astype(np.int32))
            ends.append((np.flatnonzero(word & (space[2:] | cut[1:])) + low + 1).astype(np.int32))
        #: Byte bounds of every word, in order.
        self.starts, self.ends = np.concatenate(starts), np.concatenate(ends)
        #: Index of each document's first word, and the number of words at the end.
        self.first = np.searchsorted(self.starts, bounds)

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    def word_hashes(self, fold_case: bool = False) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends, _BYTE_VALUES[_LOWER] if fold_case else _BYTE_VALUES)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Number of bytes in each document that are flagged in a table of all 256."""
        return sums_between(flags[self.data], self.bounds)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every non-empty \\n-separated line, and its document."""
        cuts = np.unique(np.concatenate([self.bounds, np.flatnonzero(self.data == 10) + 1]))
        starts, ends = cuts[:-1], cuts[1:]
        ends = ends - (self.data[ends - 1] == 10)
        return starts, ends, np.searchsorted(self.bounds, starts, "right") - 1

    def byte_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return span_hashes(self.data, starts, ends, _BYTE_VALUES)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which of the keys occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    out = np.zeros(len(keys), bool)
    for at in range(0, len(keys), CHUNK_BYTES):
        part = keys[at : at + CHUNK_BYTES]
        out[at : at + CHUNK_BYTES] = twice[np.minimum(np.searchsorted(twice, part), len(twice) - 1)] == part
    return out
