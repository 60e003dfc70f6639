"""Joins whose broadcast side is size-checked at run time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Input that one task is expected to take from a scan.
TASK_BYTES = 128 << 20

# Row limit for broadcasting a key set (keys of a few dozen bytes each).
MAX_BROADCAST_KEYS = 1_000_000


def filter_by_keys(rows: DataFrame, keys: DataFrame, on: list[str], how: str = "left_semi",
                   max_broadcast: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Semi- or anti-join ``rows`` with a key set, broadcasting the keys only when small.

    ``rows`` may be wide (file contents, decoded sheets); a broadcast keeps them where
    they are. Beyond ``max_broadcast`` keys the join falls back to a shuffle, which AQE
    can still split when a key is skewed.
    """
    key_set = keys.select(*on).distinct()
    if key_set.count() <= max_broadcast:
        return rows.join(F.broadcast(key_set), on, how)
    return rows.join(key_set, on, how)


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Give row-heavy work at least one task per core.

    A table stored in few large files scans as few partitions, which would run a
    per-row decode or explode in one or two tasks. Rows that are too few bytes for all
    cores, by the optimizer's estimate, are hash-partitioned by ``keys`` (deterministic
    under task retries) over the session's default parallelism; larger inputs are left
    as they are. Nothing is run to find out.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return df if size >= cores * TASK_BYTES else df.repartition(cores, *keys)
