"""Helpers for whole rows: identity of documents and joins on uneven keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgrid.session import checkpoint_root


def text_key(text: Column) -> Column:
    """Tells apart rows that share an id but not their text; null and empty are one."""
    text = F.coalesce(text, F.lit(""))
    return F.xxhash64(text, F.length(text))


def settle(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and keep them in the shared checkpoint folder.

    Lost executors cannot undo the result, and joins on it see plain shuffles, whose
    uneven partitions Spark splits at run time.
    """
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint(eager=True)


def same(left: Column, right: Column) -> Column:
    """Equality that treats two nulls as equal."""
    return left.eqNullSafe(right)
