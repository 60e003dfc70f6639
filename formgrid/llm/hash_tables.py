"""Small files of sorted hashes, searched where they lie.

A table holds the hashes of one part of all keys: those whose top bits are equal. The next
bits choose a bucket of about sixteen hashes, so only the rest has to be stored. Of keys for
which a rare mix-up does no harm, 32 bits of the rest are kept: an absent key is taken for
another one about once in 300 million searches, however large the tables are.

Values repeat a lot. Each distinct row of values is stored once, and every key has a code
that names its row.
"""

from __future__ import annotations

import mmap
import os
import uuid
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from formgrid.llm.words import MULTIPLIER

PER_BUCKET_BITS = 4


class Table(NamedTuple):
    """``values`` has a row per code, and zeros at the end; ``first`` is where each bucket
    begins in ``rest``."""

    values: np.ndarray
    rest: np.ndarray
    first: np.ndarray
    code: np.ndarray


def part_of(keys: np.ndarray, bits: int) -> np.ndarray:
    """The top bits of every key."""
    return (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), int)


def bucket_and_rest(keys: np.ndarray, bits: int, bucket_bits: int, kind: np.dtype
                    ) -> tuple[np.ndarray, np.ndarray]:
    keys = keys << np.uint64(bits)
    rest = (keys << np.uint64(bucket_bits)) >> np.uint64(64 - 8 * kind.itemsize)
    return part_of(keys, bucket_bits), rest.astype(kind)


def row_codes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of values, and which of them each row is."""
    if not len(values):
        return values, np.zeros(0, np.int64)
    keys = fold(values.T)
    # Most rows are alike; only the others need sorting.
    common = np.partition(keys, len(keys) // 2)[len(keys) // 2]
    others = np.flatnonzero(keys != common)
    _, first, which = np.unique(keys[others], return_index=True, return_inverse=True)
    code = np.zeros(len(keys), np.int64)
    code[others] = which + 1
    return values[[int(np.argmax(keys == common)), *others[first]]], code


def fold(columns: np.ndarray) -> np.ndarray:
    """One number for the numbers of every row, different for different rows."""
    keys = np.zeros(columns.shape[1], np.uint64)
    for column in columns:
        keys = keys * np.uint64(MULTIPLIER) + column + np.uint64(1)
    return keys


def write_table(path: str, bits: int, keys: np.ndarray, values: np.ndarray, code: np.ndarray,
                exact: bool = False) -> None:
    """Write sorted, distinct keys; readers see the whole table or none."""
    bucket_bits = max(0, len(keys).bit_length() - PER_BUCKET_BITS)
    kind = np.dtype("<u8" if exact else "<u4")
    bucket, rest = bucket_and_rest(keys, bits, bucket_bits, kind)
    first = np.searchsorted(bucket, np.arange((1 << bucket_bits) + 1)).astype("<u4")
    code = code.astype(np.min_scalar_type(len(values)))
    values = np.concatenate((values, np.zeros_like(values, shape=(1, values.shape[1]))))
    head = [len(keys), bucket_bits, kind.itemsize, code.itemsize, *values.shape]
    os.makedirs(os.path.dirname(path), exist_ok=True)
    draft = f"{path}.{uuid.uuid4().hex}"
    with open(draft, "wb") as file:
        for array in (np.array(head, "<u8"), values.astype("<u8"), rest, first, code):
            file.write(array.tobytes())
    os.replace(draft, path)


def open_table(path: str) -> Table | None:
    """Map a table into memory; None if no key fell into its part.

    The mapping ends with the last use of the table. Opening it again is cheap, as its pages
    stay in the system's file cache, while mappings that are kept count as the worker's memory.
    """
    if not os.path.exists(path):
        return None
    with open(path, "rb") as file:
        data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    size, bucket_bits, rest, code, rows, columns = np.frombuffer(data, "<u8", 6).tolist()
    arrays, at = [], 48
    for kind, count in (("<u8", rows * columns), (f"<u{rest}", size),
                        ("<u4", (1 << bucket_bits) + 1), (f"<u{code}", size)):
        arrays.append(np.frombuffer(data, kind, count, at))
        at += arrays[-1].nbytes
    return Table(arrays[0].reshape(rows, columns), *arrays[1:])


def search(table: Table, keys: np.ndarray, bits: int) -> np.ndarray:
    """The code of every key, -1 where it is absent."""
    if not len(table.rest):
        return np.full(len(keys), -1)
    bucket, rest = bucket_and_rest(keys, bits, (len(table.first) - 1).bit_length() - 1,
                                   table.rest.dtype)
    low, end = table.first[bucket].astype(np.int64), table.first[bucket + 1].astype(np.int64)
    high, last = end, len(table.rest) - 1
    for _ in range(int((high - low).max()).bit_length()):
        middle = (low + high) >> 1
        less = (low < high) & (table.rest[np.minimum(middle, last)] < rest)
        low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
    at = np.minimum(low, last)
    return np.where((low < end) & (table.rest[at] == rest), table.code[at].astype(np.int64), -1)


def look_up(prefix: str, bits: int, keys: np.ndarray, columns: int
            ) -> tuple[np.ndarray, np.ndarray]:
    """Codes and rows of values of keys in the tables ``prefix`` + part; -1 and zeros if absent."""
    order = np.argsort(keys)
    keys = keys[order]
    codes, values = np.full(len(keys), -1), np.zeros((len(keys), columns), np.uint64)
    part = part_of(keys, bits)
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    for a, b in zip(edges, edges[1:]):
        table = open_table(f"{prefix}{part[a]}")
        if table:
            found = search(table, keys[a:b], bits)
            codes[order[a:b]] = found
            values[order[a:b]] = table.values[found]
    return codes, values


def pack(rows: np.ndarray) -> bytes:
    """Compress columns of whole numbers, sorted by the first one and best by the second too.

    Of the first column, and of the second where the first stays the same, only differences
    are kept. Equal bytes of all numbers lie together, and bytes that are always zero are
    left out.
    """
    first = np.diff(rows[0], prepend=np.uint64(0))
    second = np.where(first == 0, np.diff(rows[1], prepend=np.uint64(0)), rows[1])
    columns = [first, second, *rows[2:]]
    widths = [(int(c.max(initial=0)).bit_length() + 7) // 8 for c in columns]
    body = np.array([rows.shape[1], *widths], "<u8").tobytes() + b"".join(
        np.ascontiguousarray(c).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
        for c, width in zip(columns, widths, strict=True))
    return len(body).to_bytes(8, "little") + pa.compress(body, codec="zstd", asbytes=True)


def unpack(packed: bytes, columns: int) -> np.ndarray:
    body = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    size, *widths = np.frombuffer(body, "<u8", columns + 1).tolist()
    rows, at = np.zeros((columns, size), np.uint64), 8 * (columns + 1)
    for row, width in zip(rows, widths, strict=True):
        planes = np.frombuffer(body, np.uint8, size * width, at).reshape(width, size)
        for place, plane in enumerate(planes):
            row.view(np.uint8)[place::8] = plane
        at += size * width
    if size:
        begins = rows[0] != 0
        begins[0] = True
        sums = np.cumsum(rows[1], dtype=np.uint64)
        before = (sums - rows[1])[begins]
        rows[1] = sums - np.repeat(before, np.diff(np.flatnonzero(begins), append=size))
        rows[0] = np.cumsum(rows[0], dtype=np.uint64)
    return rows
