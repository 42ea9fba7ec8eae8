"""Whole-batch text work on numpy arrays: words, identifiers of runs, and sampled anchors.

Texts arrive as Arrow binary columns. A slice of documents is handled as one byte
array with document offsets, so nothing loops over documents or words in Python.
An identifier is a 64-bit hash; equal input always gets an equal identifier, in any
process and on any machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
"""Text handled at once, which bounds a worker's memory; a longer document is a slice of its own."""

WHITESPACE = b" \t\n\x0b\x0c\r"
_HIGH = np.uint64(0xFFFFFFFF00000000)
_LOW = np.uint64(0xFFFFFFFF)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Identifier of the pair (a, b), element by element."""
    x = a * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(31)
    x += b
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(30)
    return x


_BYTE_IDS = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def run_ids(ids: np.ndarray, at: np.ndarray, count: int, step: int = 1) -> np.ndarray:
    """Identifier of the run of ``count`` units, ``step`` apart, that begins at each position.

    A run's identifier is refined from the one of its first half and the one found at
    the later offset where its second half begins, down to single units.
    """
    if count == 1:
        return ids[at]
    half = count // 2
    return joined(run_ids(ids, at, half, step), run_ids(ids, at + half * step, count - half, step))


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by the start of the run."""
    size = 1
    while size * 2 <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    rest = width - size
    return np.minimum(x[: len(x) - rest], x[rest:]) if rest else x


@dataclass
class Texts:
    """A slice of documents: their bytes end to end, and where each begins."""

    keys: pa.Array
    data: np.ndarray
    offsets: np.ndarray
    rows: pa.RecordBatch

    def eights(self) -> np.ndarray:
        """The eight bytes from each position on as one integer, where a slice has so many."""
        size = max(0, len(self.data) - 7)
        return np.ndarray(size, np.uint64, np.ascontiguousarray(self.data), strides=(1,)) if size else np.empty(0, np.uint64)


def text_slices(batch: pa.RecordBatch, text: int = 1, key: int = 0) -> Iterator[Texts]:
    """Cut a batch into slices of about ``SLICE_BYTES`` of text; a null text counts as empty."""
    column = batch.column(text)
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    wide = pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(offset_buffer, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        part = offsets[at : to + 1]
        yield Texts(batch.column(key)[at:to], data[part[0] : part[-1]], part - part[0], batch.slice(at, to - at))
        at = to


@dataclass
class Words:
    """The words of a slice: byte bounds, the number of the first word of each document, identifiers."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    ids: np.ndarray


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_NOT_SPACE = np.ones(256, bool)
_NOT_SPACE[list(WHITESPACE)] = False
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(1 << max(0, n - 1).bit_length(), SLICE_BYTES)
    if size not in _POWERS:
        base = 0x9E3779B97F4A7C1B
        both = []
        for value in (base, pow(base, -1, 1 << 64)):
            x = np.full(size + 1, value, np.uint64)
            x[0] = 1
            both.append(np.multiply.accumulate(x))
        _POWERS.clear()
        _POWERS[size] = both[0], both[1]
    return _POWERS[size]


def split_words(texts: Texts, lower: bool = False) -> Words:
    """Words are runs of anything but ASCII white space; ``lower`` folds A-Z in the identifiers only."""
    data, offsets = texts.data, texts.offsets
    inside = _NOT_SPACE[data]
    fresh = inside.copy()
    fresh[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    fresh[begins] = inside[begins]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    ends = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    last[ends] = inside[ends]
    start, end = np.flatnonzero(fresh), np.flatnonzero(last) + 1
    power, inverse = _powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_IDS[_LOWER[data] if lower else data] * power[: len(data)], out=total[1:])
    ids = mixed((total[end] - total[start]) * inverse[start])
    return Words(start, end, np.searchsorted(start, offsets), ids)


@dataclass
class Anchored:
    """Blocks of consecutive windows that share an anchor: first window, number of windows, and the anchor's place."""

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def anchored_blocks(ids: np.ndarray, first: np.ndarray, length: int, choices: int) -> Anchored:
    """Group all windows of ``length`` units by their anchor, the least of the first ``choices`` ids in them.

    ``first`` holds the number of the first unit of each document and the total. No
    window crosses a document's end. Ties go to the leftmost, so equal windows have
    their anchor at the same place.
    """
    order = ids * np.uint64(0x9E3779B97F4A7C15)
    order &= _HIGH
    order |= np.arange(len(ids), dtype=np.uint64)
    if len(order) < choices:
        return Anchored(*[np.empty(0, np.int64)] * 3)
    anchor = (sliding_min(order, choices) & _LOW).astype(np.int64)
    inside = np.zeros(first[-1] + 1, bool)
    long = np.diff(first) >= length
    edge = np.zeros(first[-1] + 1, np.int8)
    edge[first[:-1][long]] += 1
    edge[(first[1:] - length + 1)[long]] -= 1
    inside = np.cumsum(edge, dtype=np.int8)[: len(anchor)] > 0
    new = inside.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    new[first[:-1][long]] = True
    start = np.flatnonzero(new)
    done = inside.copy()
    done[:-1] &= new[1:] | ~inside[1:]
    return Anchored(start, np.flatnonzero(done) - start + 1, anchor[start])


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` units lie in any of the half-open spans."""
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, ends, -1)
    return np.cumsum(edge[:-1]) > 0
