"""Time rendering independent of the session time zone, and month labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formgrid.functions.cells import column_letters

_MICROS_PER_DAY = 86_400_000_000

# Austrian German month names, January to December.
MONTH_NAMES = (
    "Jänner", "Februar", "März", "April", "Mai", "Juni",
    "Juli", "August", "September", "Oktober", "November", "Dezember",
)

# Day 0 of spreadsheet serial dates in the 1900 date system is 1899-12-30, which lies
# this many days before 1970-01-01.
EXCEL_EPOCH_OFFSET_DAYS = 25569


def _iso_from_parts(unix_day: Column, micros_of_day: Column) -> Column:
    seconds = F.floor(micros_of_day / 1_000_000)
    fraction = micros_of_day - seconds * 1_000_000
    clock = F.concat_ws(
        ":",
        F.lpad(F.floor(seconds / 3600).cast("string"), 2, "0"),
        F.lpad(F.floor((seconds % 3600) / 60).cast("string"), 2, "0"),
        F.lpad((seconds % 60).cast("string"), 2, "0"),
    )
    text = F.concat(
        F.date_format(F.date_from_unix_date(unix_day.cast("int")), "yyyy-MM-dd"),
        F.lit("T"),
        clock,
    )
    return F.when(
        fraction != 0, F.concat(text, F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))
    ).otherwise(text)


def _utc_day_and_micros(ts: Column) -> tuple[Column, Column]:
    micros = F.unix_micros(ts)
    day = F.floor(micros / _MICROS_PER_DAY)
    return day, micros - day * _MICROS_PER_DAY


def utc_iso_text(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS' in UTC, plus '.ffffff' only when microseconds are not zero."""
    day, micros = _utc_day_and_micros(ts)
    return _iso_from_parts(day, micros)


def utc_month(ts: Column) -> Column:
    """Calendar month number (1..12) of a timestamp in UTC."""
    day, _ = _utc_day_and_micros(ts)
    return F.month(F.date_from_unix_date(day.cast("int")))


def utc_year_month(ts: Column) -> Column:
    """'YYYY-MM' of a timestamp in UTC."""
    day, _ = _utc_day_and_micros(ts)
    return F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM")


def excel_serial_iso(serial: Column) -> Column:
    """ISO text of a 1900-system serial date, with the time rounded to milliseconds.

    That system counts a 29 February 1900, so serials 1 to 59 lie a day nearer to later ones.
    """
    missing_day = F.when((serial >= 1) & (serial < 60), 1).otherwise(0)
    serial = serial + missing_day
    whole = F.floor(serial)
    millis = F.round((serial - whole) * 86_400_000).cast("long")
    carry = F.when(millis >= 86_400_000, 1).otherwise(0)
    unix_day = whole - EXCEL_EPOCH_OFFSET_DAYS + carry
    micros = (millis - carry * 86_400_000) * 1000
    return _iso_from_parts(unix_day, micros)


def month_name(month: Column) -> Column:
    """Austrian German month name for 1..12, else null."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.when(month.between(1, 12), F.element_at(names, month.cast("int")))


def month_cell(month: Column) -> Column:
    """First-row cell of a month in the balance form: 1 gives 'C11', 12 gives 'N11'."""
    return F.when(month.between(1, 12), F.concat(column_letters(month + 2), F.lit("11")))
