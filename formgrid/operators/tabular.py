"""Filter, sort and projection of flat tables such as user lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_contains(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose ``column`` contains a match of the regular expression ``pattern``.

    Case-sensitive, no trimming or Unicode normalisation; null never matches. The
    predicate is a plain ``rlike``, so it stays in generated code.
    """
    return df.where(F.col(column).rlike(pattern))


def sort_rows(df: DataFrame, column: str, tiebreak: list[str] | None = None) -> DataFrame:
    """All rows ascending by ``column`` in code-point order, nulls last.

    Rows with equal values may come in any order; ``tiebreak`` columns are added to the
    sort key so that the range partitioner can split a very frequent value over several
    tasks instead of sending all its rows to one.
    """
    keys = [F.col(column).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak or []]
    return df.orderBy(*keys)


def rename_select(df: DataFrame, column: str, name: str) -> DataFrame:
    """A single column ``name`` holding ``column`` unchanged."""
    return df.select(F.col(column).alias(name))
