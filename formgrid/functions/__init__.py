"""Column expressions used across formgrid.

Every function here takes and returns ``pyspark.sql.Column`` objects built from Spark's
own functions, so they stay inside whole-stage code generation and never run Python
per row.
"""

from formgrid.functions.calendar import (
    excel_serial_iso,
    month_cell,
    month_name,
    utc_iso_text,
    utc_month,
    utc_year_month,
)
from formgrid.functions.cells import (
    MISSING_TEXT_TOKENS,
    address_col,
    address_row,
    cell_address,
    column_letters,
    is_missing_text,
)
from formgrid.functions.names import content_hash, energy_type, extension, file_name, route
from formgrid.functions.numbers import lenient_float, lenient_text_float

__all__ = [
    "MISSING_TEXT_TOKENS",
    "address_col",
    "address_row",
    "cell_address",
    "column_letters",
    "content_hash",
    "energy_type",
    "excel_serial_iso",
    "extension",
    "file_name",
    "is_missing_text",
    "lenient_float",
    "lenient_text_float",
    "month_cell",
    "month_name",
    "route",
    "utc_iso_text",
    "utc_month",
    "utc_year_month",
]
