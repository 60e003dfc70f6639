"""File names, extensions, energy types, routes and content hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extensions read as workbooks and as CSV; every other extension is skipped.
WORKBOOK_EXTENSIONS = ("xlsx", "xls")
CSV_EXTENSIONS = ("csv",)

# The energy tag in a file name: the leftmost "_Gas_" or "_Strom_", case-sensitive.
ENERGY_PATTERN = "_(Gas|Strom)_"


def file_name(object_key: Column) -> Column:
    """Text after the last '/', or the whole key when it has none."""
    return F.substring_index(object_key, "/", -1)


def extension(name: Column) -> Column:
    """Lower-cased text after the last '.'; the whole name when it has no dot."""
    return F.lower(F.substring_index(name, ".", -1))


def energy_type(name: Column) -> Column:
    """'Gas' or 'Strom' from the leftmost energy tag in the name, else 'Unknown'."""
    tag = F.regexp_extract(name, ENERGY_PATTERN, 1)
    return F.when(tag == "", F.lit("Unknown")).otherwise(tag)


def route(ext: Column) -> Column:
    """Reader for an extension: 'workbook', 'csv' or 'skip'. Content is not inspected."""
    return (
        F.when(ext.isin(*WORKBOOK_EXTENSIONS), F.lit("workbook"))
        .when(ext.isin(*CSV_EXTENSIONS), F.lit("csv"))
        .otherwise(F.lit("skip"))
    )


def content_hash(content: Column) -> Column:
    """Lower-case hex SHA-256 of the raw bytes; empty content hashes as empty input."""
    return F.sha2(content, 256)
