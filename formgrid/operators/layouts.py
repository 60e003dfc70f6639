"""Form layouts as data.

A monthly form is a set of rectangular blocks: key ``first_key + i`` sits on row
``first_row + i`` and its January to December values on twelve consecutive columns
starting at ``first_col``. The tariff form has two blocks of seven grid levels. Layouts
compile to Spark column expressions (a cell's key and month follow from its row and
column by arithmetic), so applying a layout needs neither a join nor a lookup table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Block:
    """Keys first_key.. on rows first_row..last_row, months on 12 columns from first_col."""

    first_key: int
    first_row: int
    last_row: int
    first_col: int

    @property
    def keys(self) -> int:
        return self.last_row - self.first_row + 1


# Monthly layouts by sheet and family (columns are 1-based: C is 3, D is 4, ...).
# Key 2030 on gas balance row 33 is not read.
MONTHLY_LAYOUTS: dict[tuple[str, str], tuple[Block, ...]] = {
    ("MM_Bil", "Gas"): (Block(2022, 11, 14, 3), Block(2026, 29, 32, 3), Block(2031, 34, 35, 3)),
    ("MM_Bil", "other"): (Block(1633, 11, 29, 4),),
    ("MM_Wechsel", "Gas"): (Block(1652, 11, 24, 5), Block(1666, 35, 229, 5)),
    ("MM_Wechsel", "other"): (Block(1, 11, 26, 6), Block(17, 43, 929, 6)),
}

# Tariff form: per level i in 1..7, ckey 'B.2.8.i' on row i + 2 and ckey 'B.2.9.i' on
# row i + 12. Fields and their columns per block (None: the field is always null).
TARIFF_BLOCKS = (
    ("B.2.8", 2, {"ebene_titel": 4, "endverbraucher_wv": 5, "einspeiser": 6, "pumpspeicher": 7}),
    ("B.2.9", 12, {"ebene_titel": 4, "endverbraucher_wv": 8, "einspeiser": None, "pumpspeicher": None}),
)
TARIFF_LEVELS = 7

# The annual total of a balance key sits in the column after December.
TOTAL_COLUMN_OFFSET = 12


def blocks(sheet: str, family: str) -> tuple[Block, ...]:
    return MONTHLY_LAYOUTS[(sheet, family)]


def layout_size(sheet: str, family: str) -> int:
    """Number of (key, month) positions of a layout."""
    return sum(b.keys for b in blocks(sheet, family)) * 12


def _in_block(b: Block, row: Column, col: Column) -> Column:
    return row.between(b.first_row, b.last_row) & col.between(b.first_col, b.first_col + 11)


def position_index(sheet: str, family: str, row: Column, col: Column) -> Column:
    """0-based index of a cell in the layout (key-major, then month), null outside it."""
    expr = F.lit(None).cast("int")
    offset = 0
    cases = []
    for b in blocks(sheet, family):
        cases.append((_in_block(b, row, col), (row - b.first_row + offset) * 12 + (col - b.first_col)))
        offset += b.keys
    for cond, value in reversed(cases):
        expr = F.when(cond, value).otherwise(expr)
    return expr


def key_of_index(sheet: str, family: str, index: Column) -> Column:
    """Key (as text) of a layout index."""
    position = F.floor(index / 12)
    expr = F.lit(None).cast("string")
    offset = 0
    cases = []
    for b in blocks(sheet, family):
        cases.append((position < offset + b.keys, (position - offset + b.first_key).cast("string")))
        offset += b.keys
    for cond, value in reversed(cases):
        expr = F.when(cond, value).otherwise(expr)
    return expr


def month_of_index(index: Column) -> Column:
    """Month (1..12) of a layout index."""
    return (index % 12 + 1).cast("int")


def key_of_total_cell(sheet: str, family: str, row: Column, col: Column) -> Column:
    """Key of an annual-total cell (the column after December on a key row), else null."""
    expr = F.lit(None).cast("string")
    for b in reversed(blocks(sheet, family)):
        expr = F.when(
            row.between(b.first_row, b.last_row) & (col == b.first_col + TOTAL_COLUMN_OFFSET),
            (row - b.first_row + b.first_key).cast("string"),
        ).otherwise(expr)
    return expr
