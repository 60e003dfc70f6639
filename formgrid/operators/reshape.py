"""Form layouts applied to staged sheet documents: balance, switching and tariff facts.

* ``unpivot_balance`` (sheet ``MM_Bil``) is dense: one row per key and month of the
  file's layout, null where the cell is absent (120 rows for gas, 228 otherwise).
* ``unpivot_switching`` (sheet ``MM_Wechsel``) is sparse: one row per layout cell
  present in the document; text that is not a number gives a null value.
* ``extract_tariff_blocks`` (sheet ``Mengen für NV und Blindstrom``) is dense: 14
  wide rows per document, values kept as text.

A staged document holds every cell of one sheet, so each document is reshaped inside
its own row: the layout cells are picked by arithmetic on row and column, and dense
grids are filled from a small map of those cells. No join with a layout table and no
shuffle is needed; the only shuffle is attaching the ledger's energy type per file.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgrid.functions import address_col, address_row
from formgrid.functions.cells import last_value_map
from formgrid.operators import layouts as L
from formgrid.operators.joins import spread
from formgrid.sources.ledger import layout_family
from formgrid.sources.staged import (
    BALANCE_SHEET,
    SWITCHING_SHEET,
    TARIFF_SHEET,
    document_entries,
    entry_float,
    entry_text,
    entry_type,
)

# The reporting year written with every monthly fact.
DEFAULT_YEAR = "2024"

FACT_COLUMNS = ["file_data_id", "jähr", "monat", "key_data", "value_data"]
TARIFF_COLUMNS = [
    "ckey", "ebene", "ebene_titel", "endverbraucher_wv", "einspeiser", "pumpspeicher",
    "kommentar", "file_id",
]


def parsed_documents(documents: DataFrame, ledger: DataFrame, sheets: Iterable[str]) -> DataFrame:
    """Documents of the named sheets whose file has a ledger row, with its energy and family
    and the document's ``entries`` (null if it cannot be read).

    Documents without a ledger row are left out: they must not borrow a type.
    """
    docs = spread(documents.where(F.col("sheet_name").isin(*sheets)).select(
        "staging_id", "file_id", "sheet_name", "json_data"
    ), ["staging_id"])
    energy = ledger.select("file_id", "energy")
    return (
        docs.join(energy, "file_id")
        .withColumn("family", layout_family(F.col("energy")))
        .withColumn("entries", document_entries(F.col("json_data")))
        .drop("json_data")
    )


def documents_with_family(documents: DataFrame, ledger: DataFrame, sheet: str) -> DataFrame:
    """``parsed_documents`` of one sheet."""
    return parsed_documents(documents, ledger, [sheet])


def _per_family(sheet: str, build) -> Column:
    """Pick the expression of the row's family (families differ only in layout)."""
    return F.when(F.col("family") == "Gas", build(sheet, "Gas")).otherwise(build(sheet, "other"))


def _cell_index(sheet: str, family: str):
    return lambda e: L.position_index(sheet, family, address_row(e["cell"]), address_col(e["cell"]))


def _layout_pairs(sheet: str, family: str, entries: Column, value) -> Column:
    """Layout index and value of the document's cells inside the layout."""
    index = _cell_index(sheet, family)
    pairs = F.transform(entries, lambda e: F.struct(index(e).alias("k"), value(e).alias("v")))
    return F.filter(pairs, lambda p: p["k"].isNotNull())


def _dense_grid(sheet: str, family: str, values: Column) -> Column:
    grid = F.sequence(F.lit(0), F.lit(L.layout_size(sheet, family) - 1))
    return F.transform(
        grid,
        lambda i: F.struct(
            L.key_of_index(sheet, family, i).alias("key_data"),
            L.month_of_index(i).alias("month"),
            F.try_element_at(values, i).alias("value_data"),
        ),
    )


def balance_facts(documents: DataFrame, year: str | None = DEFAULT_YEAR) -> DataFrame:
    """Dense balance facts with staging_id and family, from ``documents_with_family``.

    The map of layout cells is built in its own projection, once per document, before
    the grid positions look their values up in it.
    """
    entries = F.col("entries")
    with_pairs = documents.select(
        "staging_id", "file_id", "family",
        _per_family(BALANCE_SHEET, lambda s, f: _layout_pairs(s, f, entries, entry_float)).alias("pairs"),
    )
    with_values = with_pairs.select(
        "staging_id", "file_id", "family", last_value_map(F.col("pairs")).alias("values"))
    rows = with_values.select(
        "staging_id", "file_id", "family",
        F.explode(_per_family(BALANCE_SHEET, lambda s, f: _dense_grid(s, f, F.col("values")))).alias("r"),
    )
    return rows.select(
        "staging_id", "family",
        F.col("file_id").alias("file_data_id"),
        F.lit(year).cast("string").alias("jähr"),
        F.col("r.month").cast("string").alias("monat"),
        F.col("r.key_data").alias("key_data"),
        F.col("r.value_data").alias("value_data"),
    )


def layout_cells(documents: DataFrame, sheet: str) -> DataFrame:
    """Cells of monthly-form documents (from ``documents_with_family``) inside the layout.

    One row per cell that holds a value (JSON null is none) with its entry ``e``,
    ``layout_index``, ``key_data``, ``month`` and lenient ``value``.
    """
    # explode_outer: a plain explode makes the optimizer infer a size(entries) > 0
    # filter and push it to the scan, which would parse every document twice.
    cells = documents.select(
        "staging_id", "file_id", "family",
        F.explode_outer("entries").alias("e"),
    ).where(F.col("e").isNotNull() & entry_type(F.col("e")).isNotNull())
    # inline keeps row and column computed once per cell; as plain columns, the filter on
    # the layout index would repeat them for every comparison with a block.
    place = F.struct(address_row(F.col("e.cell")).alias("row"), address_col(F.col("e.cell")).alias("col"))
    cells = cells.select("*", F.inline(F.array(place)))
    row, col = F.col("row"), F.col("col")
    index = _per_family(sheet, lambda s, f: L.position_index(s, f, row, col))
    with_index = cells.withColumn("layout_index", index).where(F.col("layout_index").isNotNull())
    key = _per_family(sheet, lambda s, f: L.key_of_index(s, f, F.col("layout_index")))
    return (
        with_index.withColumn("key_data", key)
        .withColumn("month", L.month_of_index(F.col("layout_index")))
        .withColumn("value", entry_float(F.col("e")))
    )


def switching_cells(documents: DataFrame) -> DataFrame:
    """Layout cells present in switching documents: one row per cell, with its entry."""
    return layout_cells(documents, SWITCHING_SHEET)


def switching_facts(documents: DataFrame, year: str | None = DEFAULT_YEAR) -> DataFrame:
    """Sparse switching facts with staging_id and family, from documents with family."""
    return switching_cells(documents).select(
        "staging_id", "family",
        F.col("file_id").alias("file_data_id"),
        F.lit(year).cast("string").alias("jähr"),
        F.col("month").cast("string").alias("monat"),
        "key_data",
        F.col("value").alias("value_data"),
    )


# Tariff cells are keyed row * _TARIFF_WIDTH + column inside the form's bounding box.
_TARIFF_WIDTH = 32
_TARIFF_ROWS = (
    min(offset for _, offset, _ in L.TARIFF_BLOCKS) + 1,
    max(offset for _, offset, _ in L.TARIFF_BLOCKS) + L.TARIFF_LEVELS,
)
_TARIFF_COLS = (
    min(c for _, _, cols in L.TARIFF_BLOCKS for c in cols.values() if c is not None),
    max(c for _, _, cols in L.TARIFF_BLOCKS for c in cols.values() if c is not None),
)


def _tariff_cells(entries: Column, value) -> Column:
    """Cell key and ``value(entry)`` of the document's cells inside the form."""
    def pair(e: Column) -> Column:
        row, col = address_row(e["cell"]), address_col(e["cell"])
        inside = row.between(*_TARIFF_ROWS) & col.between(*_TARIFF_COLS)
        return F.struct(F.when(inside, row * _TARIFF_WIDTH + col).alias("k"), value(e).alias("v"))

    return F.filter(F.transform(entries, pair), lambda p: p["k"].isNotNull())


def tariff_rows(documents: DataFrame) -> DataFrame:
    """Fourteen wide tariff rows per document, with staging_id and the end-consumer
    volume as a number (``endverbraucher_number``, converted as balance values are).

    The document's form cells become two small maps (as stored text, and as numbers) in
    their own projection; the 14 rows then look their fields up by cell key.
    """
    with_pairs = documents.select(
        "staging_id", "file_id",
        _tariff_cells(F.col("entries"), entry_text).alias("_text"),
        _tariff_cells(F.col("entries"), entry_float).alias("_number"),
    )
    with_maps = with_pairs.select(
        "staging_id", "file_id", *(last_value_map(F.col(c)).alias(c) for c in ("_text", "_number")))
    grid = []
    for prefix, row_offset, columns in L.TARIFF_BLOCKS:
        for level in range(1, L.TARIFF_LEVELS + 1):
            key = level + row_offset
            fields = [
                (F.try_element_at(F.col("_text"), F.lit(key * _TARIFF_WIDTH + c)) if c is not None
                 else F.lit(None).cast("string")).alias(name)
                for name, c in columns.items()
            ]
            volume = F.try_element_at(
                F.col("_number"), F.lit(key * _TARIFF_WIDTH + columns["endverbraucher_wv"])
            )
            grid.append(F.struct(
                F.lit(f"{prefix}.{level}").alias("ckey"), F.lit(str(level)).alias("ebene"),
                *fields, volume.alias("endverbraucher_number"),
            ))
    rows = with_maps.select("staging_id", "file_id", F.explode(F.array(*grid)).alias("r"))
    return rows.select(
        "staging_id",
        "r.ckey", "r.ebene", "r.ebene_titel", "r.endverbraucher_wv", "r.einspeiser",
        "r.pumpspeicher",
        F.lit(None).cast("string").alias("kommentar"),
        "file_id",
        "r.endverbraucher_number",
    )


def unpivot_balance(documents: DataFrame, ledger: DataFrame, year: str | None = DEFAULT_YEAR) -> DataFrame:
    """Monthly balance facts of every balance sheet with a ledger row."""
    docs = documents_with_family(documents, ledger, BALANCE_SHEET)
    return balance_facts(docs, year).select(*FACT_COLUMNS)


def unpivot_switching(documents: DataFrame, ledger: DataFrame, year: str | None = DEFAULT_YEAR) -> DataFrame:
    """Supplier-switching facts of every switching sheet with a ledger row."""
    docs = documents_with_family(documents, ledger, SWITCHING_SHEET)
    return switching_facts(docs, year).select(*FACT_COLUMNS)


def extract_tariff_blocks(documents: DataFrame, ledger: DataFrame) -> DataFrame:
    """Tariff rows of every volume and reactive-power sheet with a ledger row."""
    docs = documents_with_family(documents, ledger, TARIFF_SHEET)
    return tariff_rows(docs).select(*TARIFF_COLUMNS)


def balance_totals(documents: DataFrame) -> DataFrame:
    """Annual-total cells of balance documents (with family): file_id, key_data, total."""
    cells = documents.select(
        "file_id", "family", F.explode_outer("entries").alias("e")
    ).where(F.col("e").isNotNull())
    row = address_row(F.col("e.cell"))
    col = address_col(F.col("e.cell"))
    key = _per_family(BALANCE_SHEET, lambda s, f: L.key_of_total_cell(s, f, row, col))
    return cells.withColumn("key_data", key).where(F.col("key_data").isNotNull()).select(
        "file_id", "key_data", entry_float(F.col("e")).alias("annual_total")
    )
