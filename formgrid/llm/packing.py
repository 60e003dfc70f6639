"""Packing of pieces of text into as few sequences of fixed length as possible.

Pieces are packed in groups of bounded size by best fit decreasing: longest first, each
into the fullest sequence that still has room. Dual feasible functions give a lower
bound on the number of sequences that any packing needs. While the packing needs more,
sequences with gaps, those with much room first, change groups together with all their
pieces, and the new groups are packed again. A group keeps its old packing unless the new
one needs fewer sequences, so no round makes matters worse; packing ends when the bound
is met or several rounds gain nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formgrid.llm.rows import settle

GROUP_SIZE = 50_000
# Packing ends after so many exchanges in a row that save no sequence.
IDLE_ROUNDS = 2


def lower_bound(counts: dict[int, int], capacity: int) -> int:
    """Sequences that pieces need at least; ``counts`` holds the pieces of each length.

    Takes the best of two families of dual feasible functions: one drops pieces below a
    limit and rounds up those that leave less than it free, the other rounds lengths to
    multiples of a k-th.
    """
    number = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        number[length] = count
    sizes = np.arange(capacity + 1)
    up_to = np.cumsum(number)
    filled = np.cumsum(number * sizes)
    best = -(-int(filled[-1]) // capacity)
    for limit in range(1, capacity // 2 + 1):
        large = int(up_to[-1] - up_to[capacity - limit])
        rest = int(filled[capacity - limit] - filled[limit - 1])
        best = max(best, large + -(-rest // capacity))
    for k in range(1, 101):
        whole = (k + 1) * sizes % capacity == 0
        value = np.where(whole, k * sizes, (k + 1) * sizes // capacity * capacity)
        best = max(best, -(-int((number * value).sum()) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of every piece; ``lengths`` must not increase."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_sizes, used = 0, 0
    result = np.zeros(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        fitting = open_sizes >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = room[free].pop()
            if not room[free]:
                open_sizes ^= 1 << free
        else:
            free, chosen = capacity, used
            used += 1
        result[i] = chosen
        free -= length
        if free:
            room[free].append(chosen)
            open_sizes |= 1 << free
    return result


def pack_group(group: pa.Table, capacity: int) -> pa.Table:
    """Pack one group again; keep what it had if that needs no more sequences."""
    item, length, old = (group.column(c).to_numpy() for c in ("item", "length", "sequence"))
    order = np.lexsort((item, -length))
    item, length, old = item[order], length[order], old[order]
    new = best_fit(length, capacity)
    if new.max(initial=-1) + 1 >= len(np.unique(old)):
        new = np.unique(old, return_inverse=True)[1]
    order = np.lexsort((item, new))
    item, length, new = item[order], length[order], new[order]
    first = np.flatnonzero(np.concatenate((new[:1] == new[:1], new[1:] != new[:-1])))
    size = np.diff([*first, len(new)])
    before = np.cumsum(length) - length
    return pa.table({
        "item": item, "length": length, "sequence": np.repeat(item[first], size),
        "offset": before - np.repeat(before[first], size),
        "free": np.repeat(capacity - np.add.reduceat(length, first), size)
        if len(first) else length})


def place_items(items: DataFrame, capacity: int, group_size: int = GROUP_SIZE) -> DataFrame:
    """Give every (item, length) a sequence and an offset; items are distinct numbers."""
    counts = dict(items.groupBy("length").count().collect())  # at most one row per length
    bound = lower_bound(counts, capacity)
    kind = "item long, length long, sequence long, offset long, free long"
    placed, free, before, turn, idle = None, 0, None, 0, 0
    pending, size = items.select("item", "length", F.col("item").alias("sequence")), items.count()
    while True:
        groups = max(1, -(-size // group_size))
        part = F.pmod(F.xxhash64("sequence", F.lit(turn)), F.lit(groups))
        packed = settle(pending.groupBy(part.alias("part")).applyInArrow(
            lambda group: pack_group(group, capacity), kind))
        placed = packed if placed is None else placed.where(F.col("free") < free).unionByName(packed)
        total = placed.where("item = sequence").count()
        idle = idle + 1 if free == 1 and total == before else 0
        if total <= bound or idle == IDLE_ROUNDS:
            return placed
        # Half-empty sequences first; when they gain nothing more, all with any gap.
        free = 1 if total == before or free == 1 else capacity // 16 + 1
        before, turn = total, turn + 1
        pending = placed.where(F.col("free") >= free).select("item", "length", "sequence")
        size = pending.count()


def pack_pieces(pieces: DataFrame, capacity: int, group_size: int = GROUP_SIZE) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` of 1 to ``capacity``.

    Every sequence is filled from offset 0 without gaps between its pieces. Other
    columns stay; they should be narrow, as they are stored once and joined back.
    """
    numbered = settle(pieces.select(F.struct("*").alias("piece"),
                                    F.monotonically_increasing_id().alias("item")))
    placed = place_items(numbered.select("item", F.col("piece.length").alias("length")),
                         capacity, group_size)
    return numbered.join(placed.select("item", "sequence", "offset"), "item").select(
        "piece.*", F.col("sequence").alias("sequence_id"), "offset")
