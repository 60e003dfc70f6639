"""Staged sheet documents: one JSON object per sheet, from cell address to value.

A document is read in one pass per row, with no shuffle: ``from_json`` decodes the
addresses and string values in document order, and a regular expression over the same
text yields each value's JSON token, which tells strings, numbers and booleans apart
and keeps a number's text exactly as written (``from_json`` would respell 12345678.5 as
1.23456785E7). Both lists are in document order, so they are zipped by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgrid.functions import address_col, address_row, lenient_float
from formgrid.operators.joins import spread

# The names of the three sheets that feed fact tables, and their targets.
BALANCE_SHEET = "MM_Bil"
SWITCHING_SHEET = "MM_Wechsel"
TARIFF_SHEET = "Mengen für NV und Blindstrom"
SHEET_TARGETS = {
    BALANCE_SHEET: "mm_bil",
    SWITCHING_SHEET: "mm_wechsel",
    TARIFF_SHEET: "mengen_nv_blindstrom",
}

# A quoted string (escapes kept), and the token of a scalar value: a string or a literal.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SCALAR = rf'{_STRING}|[^\s,"\[\]{{}}]++'
# One "name": value pair, and a whole object of such pairs with nothing after it.
_PAIR = rf"{_STRING}\s*+:\s*+({_SCALAR})"
_OBJECT = (rf"^\s*+\{{\s*+(?:{_STRING}\s*+:\s*+(?:{_SCALAR})\s*+(?:,\s*+(?=\")|(?=\}})))*+"
           r"\}\s*+$")


def document_entries(json_data: Column) -> Column:
    """Array of struct(cell, decoded, raw) for a sheet document, in document order.

    ``raw`` is the value's JSON token and ``decoded`` its value as decoded text. The
    array is null when the text is not one JSON object of scalars. Typed views of an
    entry (``entry_type``, ``entry_text``, ``entry_number``, ``entry_float``) are plain
    column expressions, usable on an exploded entry or inside a lambda.
    """
    decoded = F.from_json(json_data, "map<string,string>")
    tokens = F.regexp_extract_all(json_data, F.lit(_PAIR), F.lit(1))
    zipped = F.arrays_zip(
        F.map_keys(decoded).alias("cell"),
        F.map_values(decoded).alias("decoded"),
        tokens.alias("raw"),
    )
    # The sizes come first: what is always evaluated is evaluated only once per row.
    aligned = (F.size(F.map_keys(decoded)) == F.size(tokens)) & json_data.rlike(_OBJECT)
    return F.when(aligned, zipped)


def entry_type(e: Column) -> Column:
    """'string', 'number' or 'boolean' from the entry's JSON token; null for JSON null."""
    raw = e["raw"]
    return (
        F.when(F.substring(raw, 1, 1) == '"', F.lit("string"))
        .when(raw.isin("true", "false"), F.lit("boolean"))
        .when(raw == "null", F.lit(None).cast("string"))
        .otherwise(F.lit("number"))
    )


def entry_text_value(e: Column) -> Column:
    """Decoded text of string entries and 'true'/'false' of booleans, else null."""
    return F.when(entry_type(e).isin("string", "boolean"), e["decoded"])


def entry_number(e: Column) -> Column:
    """JSON numbers as doubles, else null."""
    return F.when(entry_type(e) == "number", e["raw"].try_cast("double"))


def staged_cells(documents: DataFrame) -> DataFrame:
    """One row per stored cell of sheet documents (CSV documents have no sheet name).

    Columns: staging_id, file_id, sheet_name, cell, row, col, value_type, text,
    number, raw. Documents are exploded first; the typing is ordinary generated code.
    """
    sheets = spread(documents.where(F.col("sheet_name").isNotNull()), ["staging_id"])
    exploded = sheets.select(
        "staging_id", "file_id", "sheet_name",
        F.explode_outer(document_entries(F.col("json_data"))).alias("e"),
    ).where(F.col("e").isNotNull())
    typed = exploded.select(
        "staging_id", "file_id", "sheet_name",
        F.col("e.cell").alias("cell"),
        address_row(F.col("e.cell")).alias("row"),
        address_col(F.col("e.cell")).alias("col"),
        entry_type(F.col("e")).alias("value_type"),
        entry_text_value(F.col("e")).alias("text"),
        entry_number(F.col("e")).alias("number"),
        F.col("e.raw").alias("raw"),
    )
    return typed.where(F.col("value_type").isNotNull())


def entry_float(e: Column) -> Column:
    """Lenient number of a document entry."""
    return lenient_float(entry_type(e), entry_text_value(e), entry_number(e))


def entry_text(e: Column) -> Column:
    """Text of a document entry as stored: strings decoded, 'true'/'false', number tokens."""
    kind = entry_type(e)
    return F.when(kind == "string", e["decoded"]).when(kind.isNotNull(), e["raw"])


def sheet_target(sheet_name: Column) -> Column:
    """Fact table fed by a sheet, by exact name; null for any other sheet."""
    expr = F.lit(None).cast("string")
    for sheet, target in SHEET_TARGETS.items():
        expr = F.when(sheet_name == sheet, F.lit(target)).otherwise(expr)
    return expr
