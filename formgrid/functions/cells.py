"""Cell addresses and missing-value rules for spreadsheet cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that readers treat as a missing value (the pandas default NA strings); the
# text 'null' in any letter case is missing as well.
MISSING_TEXT_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def is_missing_text(text: Column) -> Column:
    """True for null, a missing-value token, or 'null' in any case. ' null' is kept."""
    return text.isNull() | (F.lower(text) == "null") | text.isin(*MISSING_TEXT_TOKENS)


def _letter(index0: Column) -> Column:
    return F.char(F.lit(65) + index0)


def column_letters(col: Column) -> Column:
    """1-based column number as letters: 1 is A, 26 is Z, 27 is AA, up to three letters."""
    n1 = F.floor((col - 1) / 26)
    n2 = F.floor((n1 - 1) / 26)
    last = _letter((col - 1) % 26)
    middle = F.when(n1 > 0, _letter((n1 - 1) % 26)).otherwise(F.lit(""))
    first = F.when(n2 > 0, _letter((n2 - 1) % 26)).otherwise(F.lit(""))
    return F.concat(first, middle, last)


def cell_address(row: Column, col: Column) -> Column:
    """A1-style address from 1-based row and column numbers."""
    return F.concat(column_letters(col), row.cast("string"))


# A stored address is a column followed by the decimal row number. The column is one
# character ('[' and on stand for columns past Z in older documents) or several letters.
# Trimming digits is much cheaper than a regular expression, and there are many cells.

def _stored_column(stored: Column) -> Column:
    return F.rtrim(stored, F.lit("0123456789"))


def _is_address(stored: Column) -> Column:
    lead = _stored_column(stored)
    return (F.length(stored) > F.length(lead)) & (
        (F.length(lead) == 1) | lead.rlike("^[A-Z]{2,3}$"))


def address_row(stored: Column) -> Column:
    """Row number of a stored address such as 'C11', 'AA5' or '[5'; null beyond int."""
    digits = F.substring(stored, F.length(_stored_column(stored)) + 1, F.length(stored))
    return F.when(_is_address(stored), digits.try_cast("int"))


def address_col(stored: Column) -> Column:
    """Column number of a stored address: A is 1, Z is 26, AA and '[' are 27."""
    lead = _stored_column(stored)
    digit = [F.ascii(F.substring(lead, i, 1)) - 64 for i in (1, 2, 3)]
    return F.when(_is_address(stored), F.when(F.length(lead) == 1, digit[0])
                  .when(F.length(lead) == 2, digit[0] * 26 + digit[1])
                  .otherwise((digit[0] * 26 + digit[1]) * 26 + digit[2]))


def last_value_map(pairs: Column) -> Column:
    """Map from an array of struct(k, v); of entries with one key, the last counts."""
    keys = F.transform(pairs, lambda p: p["k"])
    last = F.filter(pairs, lambda p, i: ~F.exists(
        F.slice(pairs, i + 2, F.size(pairs)), lambda q: q["k"] == p["k"]))
    unique = F.size(F.array_distinct(keys)) == F.size(keys)
    return F.map_from_entries(F.when(unique, pairs).otherwise(last))
