"""Records of delimited text files that many tasks read at once.

A quoted field may hold line breaks, so where a record ends depends on all quotes before it.
Each line either leaves the state (inside or outside of quotes) as it is, turns it round, or
fixes it, whatever it was. Such steps can be joined, so every block of a file is read on its
own first, for both states in which it can begin; the blocks' results, a row each, then tell
which one holds. Only records of several lines are put together by a shuffle of their own.

Quoting follows the usual CSV conventions: a field is quoted if it begins with a double quote,
a doubled quote stands for one, and other quotes are text. Lines end with ``\\n`` or
``\\r\\n``. A quote that is never closed takes in the rest of its file.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_INSIDE = r'[^"]*+(?:""[^"]*+)*+'
_BYTE_ORDER_MARK = "﻿"


def _plain(sep: str) -> str:
    return f"[^{re.escape(sep)}]*+"


def _closed_field(sep: str) -> str:
    return f'(?:"{_INSIDE}"{_plain(sep)}|(?!"){_plain(sep)})'


def ends_inside(line: Column, sep: str) -> tuple[Column, Column]:
    """Whether a quote is open after a line that began outside of quotes, or inside."""
    more = f"(?:{re.escape(sep)}{_closed_field(sep)})*+$"
    quoted = F.contains(line, F.lit('"'))
    outside = quoted & ~line.rlike(f"^{_closed_field(sep)}{more}")
    inside = ~quoted | line.rlike(f"^{_INSIDE}$") | ~line.rlike(f'^{_INSIDE}"{_plain(sep)}{more}')
    return outside, inside


def _states_before(rows: DataFrame, within: list[str], order: list[str]) -> DataFrame:
    """Add the states before each row, ``if_outside`` and ``if_inside``, by how its group begins.

    ``outside`` and ``inside`` say how each row ends after either state.
    """
    before = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    turns = F.col("outside") & ~F.col("inside")
    rows = rows.withColumn("_turns", F.count_if(turns).over(before))
    fixed = F.when(F.col("outside") == F.col("inside"), F.struct(F.col("outside").alias("state"), "_turns"))
    rows = rows.withColumn("_fixed", F.last(fixed, ignorenulls=True).over(before))
    turned = lambda state, count: state != (count % 2 == 1)
    known = turned(F.col("_fixed.state"), F.col("_turns") - F.col("_fixed._turns"))
    return rows.withColumns({
        "if_outside": F.coalesce(known, turned(F.lit(False), F.col("_turns"))),
        "if_inside": F.coalesce(known, turned(F.lit(True), F.col("_turns"))),
    }).drop("_turns", "_fixed")


def join_lines(lines: DataFrame, sep: str) -> DataFrame:
    """Records of lines: file, block and line of their start, ``text`` and ``first``.

    ``lines`` has file, block, line (a number that grows within a block) and value, without its
    line end. ``first`` marks the first record of a file. Blank lines between records are left
    out.
    """
    outside, inside = ends_inside(F.col("value"), sep)
    lines = _states_before(lines.withColumns({"outside": outside, "inside": inside}), ["file", "block"], ["line"])
    after = lambda state: F.when(F.col(state), F.col("inside")).otherwise(F.col("outside"))
    start = F.struct("block", "line")
    said = ~F.col("value").isin("", "\r")
    starts = lambda state: F.when(~F.col(state) & said, start)
    blocks = lines.groupBy("file", "block").agg(
        F.max_by(F.struct(after("if_outside").alias("o"), after("if_inside").alias("i")), "line").alias("ends"),
        F.max(starts("if_outside")).alias("last_if_outside"), F.max(starts("if_inside")).alias("last_if_inside"),
        F.min(starts("if_outside")).alias("first_start"))
    blocks = _states_before(blocks.select("*", F.col("ends.o").alias("outside"), F.col("ends.i").alias("inside")),
                            ["file"], ["block"])
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = F.when(F.col("if_outside"), F.col("last_if_inside")).otherwise(F.col("last_if_outside"))
    # The state before a file is outside, so that is what its blocks' rows assume.
    blocks = blocks.withColumn("last", last).select(
        F.col("file").alias("of_file"), F.col("block").alias("of_block"), F.col("if_outside").alias("begins_inside"),
        F.last("last", ignorenulls=True).over(earlier).alias("open_record"),
        F.first("first_start", ignorenulls=True).over(
            Window.partitionBy("file").orderBy("block").rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing)).alias("file_start"))

    lines = lines.join(blocks, (F.col("file") == F.col("of_file")) & (F.col("block") == F.col("of_block")))
    lines = lines.withColumn("within", F.when(F.col("begins_inside"), F.col("if_inside")).otherwise(F.col("if_outside")))
    lines = lines.withColumn("ends_within", F.when(F.col("within"), F.col("inside")).otherwise(F.col("outside")))
    lines = lines.where(F.col("within") | said)
    so_far = Window.partitionBy("file", "block").orderBy("line")
    record = F.coalesce(F.last(F.when(~F.col("within"), start), ignorenulls=True).over(so_far), "open_record")
    lines = lines.select("file", record.alias("record"), start.alias("place"), "value", "within", "ends_within",
                         (record == F.col("file_start")).alias("first"))
    whole = ~F.col("within") & ~F.col("ends_within")
    parts = lines.where(~whole).groupBy("file", "record", "first").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("place", "value"))), lambda p: p["value"]), "\n").alias("value"))
    found = lines.where(whole).select("file", "record", "first", "value").unionByName(parts)
    return found.select("file", "record.block", "record.line", "first",
                        F.regexp_replace("value", "\r$", "").alias("text"))


def fields(record: Column, sep: str) -> Column:
    """The fields of a record as an array of texts, without their quotes."""
    quoted = f'"{_INSIDE}(?:"{_plain(sep)}|$)'
    raw = F.regexp_extract_all(F.concat(F.lit(sep), record),
                               F.lit(f'{re.escape(sep)}({quoted}|(?!"){_plain(sep)})'), F.lit(1))

    def unquoted(field: Column) -> Column:
        inner = F.regexp_extract(field, f'^"({_INSIDE})', 1)
        rest = F.substr(field, F.length(inner) + 3)
        return F.when(F.startswith(field, F.lit('"')), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)
                      ).otherwise(field)

    return F.transform(raw, unquoted)


def read_records(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Records of all text files under ``path``: file, block, line, first and fields.

    Spark splits large files into blocks of ``spark.sql.files.maxPartitionBytes``, which
    different tasks read. Block and line give the order of a file's records. A byte order mark
    at the start of a line is left out.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), F.ltrim("value", F.lit(_BYTE_ORDER_MARK)).alias("value"))
    return join_lines(lines, sep).select("file", "block", "line", "first", fields(F.col("text"), sep).alias("fields"))
