"""Vectorised access to the words of many texts at once.

Python code that touches every word costs about a microsecond per word. The functions
here work on the byte buffer of an Arrow column instead, so a task handles millions of
words with a few numpy operations. Words are runs of bytes other than the six ASCII
white-space characters; their 64-bit hashes depend on the bytes alone, so they agree
between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15 | 5
MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTES = np.arange(256, dtype=np.uint64)
SPACE = np.isin(BYTES, [9, 10, 11, 12, 13, 32])
UPPER = (BYTES >= 65) & (BYTES <= 90)
VALUES = mix(BYTES + np.uint64(1))
FOLDED_VALUES = VALUES[np.where(UPPER, BYTES + np.uint64(32), BYTES).astype(np.int64)]
_powers: dict[str, np.ndarray] = {}


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, at least ``count``."""
    if len(_powers.get("up", ())) < count:
        size = max(count, SLICE_BYTES + 1)
        for name, base in (("up", MULTIPLIER), ("down", pow(MULTIPLIER, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


class Texts(NamedTuple):
    """Some consecutive texts: their UTF-8 bytes end to end, and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def total(self, flags: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value per byte."""
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a text column into runs of at most ``size`` bytes (a longer text is one run).

    Null texts count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32) if offsets else np.zeros(1)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        part = offsets[first:last + 1]
        yield Texts(first, data[part[0]:part[-1]], part - part[0])
        first = last


class Spans(NamedTuple):
    """Start and end bytes of words or lines, and the text that holds each."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray

    def counts(self, texts: Texts) -> np.ndarray:
        return np.bincount(self.text, minlength=len(texts))


def spans(texts: Texts, gap: np.ndarray, breaks: np.ndarray | None = None) -> Spans:
    """Runs of bytes that are not gaps; no run crosses from one text into the next.

    ``breaks`` marks bytes at which a new run begins even without a gap.
    """
    size = len(texts.data)
    if not size:
        none = np.zeros(0, np.int64)
        return Spans(none, none, none)
    begins, ends = np.ones(size, bool), np.ones(size, bool)
    begins[1:], ends[:-1] = gap[:-1], gap[1:]
    edges = texts.offsets[(texts.offsets > 0) & (texts.offsets < size)]
    if breaks is not None:
        edges = np.concatenate((edges, np.flatnonzero(breaks[1:]) + 1))
    begins[edges], ends[edges - 1] = True, True
    starts = np.flatnonzero(begins & ~gap)
    text = np.searchsorted(texts.offsets, starts, side="right") - 1
    return Spans(starts, np.flatnonzero(ends & ~gap) + 1, text)


def words(texts: Texts) -> Spans:
    """The words of every text."""
    return spans(texts, SPACE[texts.data])


def hashes(texts: Texts, where: Spans, fold: bool = False) -> np.ndarray:
    """A 64-bit hash of every span's bytes; with ``fold``, A-Z count as a-z."""
    if not len(where.starts):
        return np.zeros(0, np.uint64)
    up, down = powers(len(texts.data) + 1)
    sums = np.zeros(len(texts.data) + 1, np.uint64)
    values = (FOLDED_VALUES if fold else VALUES)[texts.data]
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[where.ends] - sums[where.starts]) * down[where.starts])


def windows(keys: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` consecutive words of one text.

    Returns the index of each run's first word and the run's hash.
    """
    count = len(keys) - size + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.flatnonzero(text[:count] == text[size - 1:])
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * np.uint64(MULTIPLIER) + keys[i:i + count]
    return first, mix(total[first])


def repeats(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries occur more than once in their text, and which repeat an earlier one."""
    if not len(keys):
        return np.zeros(0, bool), np.zeros(0, bool)
    keys = keys ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later, several = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    several[order] = np.concatenate((same, [False])) | np.concatenate(([False], same))
    return several, later
