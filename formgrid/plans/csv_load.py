"""Filter, optionally sort, rename and append a user list as a one-column table.

Both variants are one lazy plan: the pattern filter reaches the Parquet scan as a
pushed predicate where the source is Parquet, only ``first_name`` is read, and the
sort (in the sorted variant) is the only shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formgrid.operators.tabular import filter_contains, rename_select, sort_rows
from formgrid.sinks.tables import LoadResult, append_table

DEFAULT_PATTERN = "ra"
DEFAULT_TARGET = "simple_csv"
SOURCE_COLUMN = "first_name"
TARGET_COLUMN = "field_name"


def selected_names(users: DataFrame, pattern: str = DEFAULT_PATTERN, sort: bool = False) -> DataFrame:
    """The ``field_name`` rows a load writes (sorted by code point when asked)."""
    matching = filter_contains(users, SOURCE_COLUMN, pattern)
    if sort:
        # Tiebreakers let the range partitioner split a very frequent name over tasks.
        ties = [c for c in ("export_file", "line_no") if c in users.columns]
        matching = sort_rows(matching, SOURCE_COLUMN, ties)
    return rename_select(matching, SOURCE_COLUMN, TARGET_COLUMN)


def csv_filter_load(users: DataFrame, target_path: str, pattern: str = DEFAULT_PATTERN,
                    sort: bool = False, target: str = DEFAULT_TARGET) -> LoadResult:
    """Append the matching first names to the table at ``target_path``."""
    return append_table(selected_names(users, pattern, sort), target_path, target)


def read_loaded(spark: SparkSession, target_path: str, sort: bool = False) -> DataFrame:
    """The rows of a loaded table, in code-point order when ``sort`` is set."""
    loaded = spark.read.parquet(target_path)
    if not sort:
        return loaded
    # The scan position is a stable tiebreaker that spreads equal names over tasks.
    positioned = loaded.withColumn("_position", F.monotonically_increasing_id())
    return sort_rows(positioned, TARGET_COLUMN, ["_position"]).drop("_position")
