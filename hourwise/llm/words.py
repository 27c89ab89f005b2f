"""Vectorised words and rolling hashes over batches of texts.

A word is a run of bytes other than the six ASCII blanks, so UTF-8 texts can be cut as bytes.
All hashes are 64-bit polynomials over a fixed table of random values, taken modulo 2**64, so equal
words and equal word windows have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 4095

_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if base not in _POWERS or len(_POWERS[base]) < n:
        steps = np.full(1 << max(12, (n - 1).bit_length()), base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.multiply.accumulate(steps)
    return _POWERS[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    return x * np.uint64(0xFF51AFD7ED558CCD) ^ (x >> np.uint64(31))


def rolling(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[s:e] for each pair of starts and ends."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:]) if len(values) else None
    found = (sums[ends] - sums[starts]) * powers(_INVERSE, len(values) + 1)[starts]
    return mixed(found + (ends - starts).astype(np.uint64))


def byte_values(data: np.ndarray) -> np.ndarray:
    """What `rolling` takes to hash strings of bytes."""
    return _VALUES[data]


def byte_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all windows of `size` bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers(_BASE, len(data)), out=sums[1:])
    found = (sums[size:] - sums[:-size]) * powers(_INVERSE, len(data) + 1)[: len(data) - size + 1]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    found ^= found >> np.uint64(32)
    return found


@dataclass
class Words:
    """Words of several texts in a row; the words of text i are first[i]:first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def window_starts(self, size: int) -> np.ndarray:
        """First words of all windows of `size` words that lie in one text."""
        counts = np.maximum(np.diff(self.first) - size + 1, 0)
        return np.arange(counts.sum()) + np.repeat(self.first[:-1] - (np.cumsum(counts) - counts), counts)

    def window_hashes(self, starts: np.ndarray, size: int) -> np.ndarray:
        return rolling(self.hashes, starts, starts + size)

    def joined(self, kept: np.ndarray) -> pa.Array:
        """Each text's kept words with single spaces between them."""
        starts, ends = self.starts[kept], self.ends[kept]
        lengths = ends - starts + 1
        to = np.cumsum(lengths)
        data = np.full(to[-1] if len(to) else 0, 32, np.uint8)
        solid = np.ones(len(data), bool)
        solid[to - 1] = False
        data[solid] = self.data[covered(starts, ends, len(self.data))]
        words = np.concatenate([[0], np.cumsum(kept)])[self.first]
        last = np.concatenate([[0], to])[words]
        some = words[1:] > words[:-1]
        drop = last[1:][some] - 1
        data = np.delete(data, drop)
        offsets = last - np.concatenate([[0], np.cumsum(some)])
        return string_array(data, offsets)


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Whether each place of 0..size-1 lies in any of the ranges starts:ends."""
    return np.cumsum(np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1))[:size] > 0


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and each text's offsets; a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def split_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """Cut texts into words; with fold_case, A-Z hash like a-z."""
    solid = (data != 32) & ((data < 9) | (data > 13))
    before, after = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    before[1:], after[:-1] = solid, solid
    before[offsets] = False
    starts = np.flatnonzero(solid & ~before[:-1])
    after[offsets] = False
    ends = np.flatnonzero(solid & ~after[1:]) + 1
    values = (_FOLDED if fold_case else _VALUES)[data]
    return Words(data, starts, ends, np.searchsorted(starts, offsets), rolling(values, starts, ends))


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about `size` bytes of text, one row at least and SLICE_ROWS at most."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < len(batch):
        to = max(at + 1, min(at + SLICE_ROWS, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1))
        yield batch.slice(at, to - at)
        at = to


def string_array(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """Texts (or binary values) made of the bytes between offsets."""
    return pa.Array.from_buffers(kind or pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
