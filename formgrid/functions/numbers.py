"""Lenient number conversion with Python float() rules, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive repeats keep the match of very long digit strings off the stack.
_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
# Python's float() grammar: sign, digits with single '_' between them, optional
# fraction and exponent, or inf / infinity / nan in any case. Spark's own cast would
# also accept '1d' and hex floats and refuse '1_000', hence the guard.
FLOAT_TEXT_PATTERN = (
    rf"^[+-]?(?:(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
    r"|(?i:inf|infinity|nan))$"
)


def lenient_text_float(text: Column) -> Column:
    """A trimmed text read as a decimal number, or null when it is not one."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(
        trimmed.rlike(FLOAT_TEXT_PATTERN),
        F.regexp_replace(trimmed, "_", "").try_cast("double"),
    )


def lenient_float(value_type: Column, text: Column, number: Column) -> Column:
    """Number of a typed cell: numbers as they are, booleans 1.0 / 0.0, text parsed."""
    return (
        F.when(value_type == "number", number)
        .when(value_type == "boolean", F.when(text == "true", 1.0).otherwise(0.0))
        .when(value_type == "string", lenient_text_float(text))
    )
