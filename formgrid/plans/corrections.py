"""Corrected re-uploads: what changed between consecutive versions of a workbook.

A key uploaded again with new content is a correction of its previous upload. Both
versions are decoded, their kept cells are matched by sheet and position, and every
cell whose value differs, appears or disappears is listed. Versions are ordered per key
by upload time with a ``lag`` window over narrow (key, time) rows only; the cell
comparison is a full outer join on (key, version pair, sheet, row, column).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formgrid.functions import energy_type, file_name, lenient_float
from formgrid.operators import layouts as L
from formgrid.operators.joins import filter_by_keys
from formgrid.sources.bucket import UPLOAD_KEY
from formgrid.sources.ledger import layout_family
from formgrid.sources.staged import BALANCE_SHEET, SWITCHING_SHEET
from formgrid.sources.workbook import workbook_cells

CELL_VALUE = ["value_type", "text", "number"]


def with_form_position(cells: DataFrame, energy: Column) -> DataFrame:
    """Add key_data and monat (month as text) to workbook cells inside the monthly layout of
    their sheet and of the family of ``energy``; null elsewhere."""
    def per_layout(of: Callable[[str, str], Column]) -> Column:
        found = F.lit(None)
        for sheet, fam in L.MONTHLY_LAYOUTS:
            here = (F.col("sheet_name") == sheet) & (F.col("_family") == fam)
            found = F.when(here, of(sheet, fam)).otherwise(found)
        return found

    # inline keeps family and index computed once per cell; as plain columns, they would be
    # repeated for every block of every layout.
    cells = cells.select("*", F.inline(F.array(F.struct(layout_family(energy).alias("_family")))))
    index = per_layout(lambda s, f: L.position_index(s, f, F.col("row"), F.col("col")))
    cells = cells.select("*", F.inline(F.array(F.struct(index.alias("_index")))))
    return cells.withColumns({
        "key_data": per_layout(lambda s, f: L.key_of_index(s, f, F.col("_index"))),
        "monat": L.month_of_index(F.col("_index")).cast("string"),
    })


def current_figures(workbooks: DataFrame) -> DataFrame:
    """Monthly figures that count now: of every key the latest readable version, of equal
    contents the earliest upload (then the smallest key).

    Columns: object_key, uploaded_at, sheet_name, key_data, monat, value; a text that is
    no number and a date give a null value. Workbooks are decoded once and only their
    form sheets are kept; versions are chosen on narrow rows.
    """
    readable = workbooks.where(F.col("problem").isNull()).select(
        *UPLOAD_KEY, "hash", "energy", "problem",
        F.filter("sheets", lambda s: s["sheet_name"].isin(BALANCE_SHEET, SWITCHING_SHEET))
        .alias("sheets"),
    ).checkpoint(eager=True)
    latest = readable.groupBy("object_key").agg(
        F.max(F.struct("uploaded_at", "hash")).alias("version"))
    counting = latest.groupBy("version.hash").agg(
        F.min(F.struct("version.uploaded_at", "object_key")).alias("upload")).select("upload.*")
    forms = filter_by_keys(readable.where(F.size("sheets") > 0), counting, UPLOAD_KEY)
    cells = with_form_position(workbook_cells(forms, [*UPLOAD_KEY, "energy"]), F.col("energy"))
    value = lenient_float(F.col("value_type"), F.col("text"), F.col("number"))
    return cells.where(F.col("_index").isNotNull()).select(
        *UPLOAD_KEY, "sheet_name", "key_data", "monat", value.alias("value"))


def corrected_uploads(uploads: DataFrame, index: DataFrame) -> DataFrame:
    """The workbook uploads whose key arrived with more than one content; no others can differ
    from a previous version. ``index`` has their narrow columns."""
    keys = index.where(F.col("route") == "workbook").groupBy("object_key").agg(
        F.min("hash").alias("least"), F.max("hash").alias("most"))
    return filter_by_keys(uploads, keys.where(F.col("least") != F.col("most")), ["object_key"])


def correction_diff(workbooks: DataFrame) -> DataFrame:
    """Changed cells between each workbook version and the previous one of its key.

    ``workbooks`` are decoded workbook uploads carrying object_key, uploaded_at and hash.
    Columns: object_key, previous_uploaded_at, uploaded_at, sheet_name, cell, key_data
    and monat (the form position for cells inside the balance or switching layout of
    the family named by the file name, else null), change ('changed', 'added',
    'removed'), old_text, new_text, old_number, new_number.
    """
    versions = workbooks.where(F.col("problem").isNull()).select("object_key", "uploaded_at", "hash")
    ordered = versions.withColumn(
        "previous_uploaded_at",
        F.lag("uploaded_at").over(Window.partitionBy("object_key").orderBy("uploaded_at")),
    ).withColumn(
        "previous_hash", F.lag("hash").over(Window.partitionBy("object_key").orderBy("uploaded_at"))
    )
    pairs = ordered.where(
        F.col("previous_uploaded_at").isNotNull() & (F.col("previous_hash") != F.col("hash"))
    ).select("object_key", "previous_uploaded_at", "uploaded_at")

    # Versions are paired as whole rows, so that only the cells of pairs are listed.
    pair = ["object_key", "previous_uploaded_at", "uploaded_at"]
    listed = lambda books: workbook_cells(books, pair).select(
        *pair, "sheet_name", "row", "col", "cell", *CELL_VALUE)
    books = workbooks.select(*UPLOAD_KEY, "problem", "sheets")
    new = listed(books.join(pairs, UPLOAD_KEY))
    old = listed(books.withColumnRenamed("uploaded_at", "previous_uploaded_at").join(
        pairs, ["object_key", "previous_uploaded_at"]))
    position = [*pair, "sheet_name", "row", "col"]
    joined = new.alias("n").join(old.alias("o"), position, "full_outer")
    same = (
        F.col("n.value_type").eqNullSafe(F.col("o.value_type"))
        & F.col("n.text").eqNullSafe(F.col("o.text"))
        & F.col("n.number").eqNullSafe(F.col("o.number"))
    )
    change = (
        F.when(F.col("o.cell").isNull(), F.lit("added"))
        .when(F.col("n.cell").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    changed = with_form_position(joined.where(~same), energy_type(file_name(F.col("object_key"))))
    return changed.select(
        "object_key", "previous_uploaded_at", "uploaded_at", "sheet_name",
        F.coalesce("n.cell", "o.cell").alias("cell"),
        "key_data", "monat",
        change.alias("change"),
        F.col("o.text").alias("old_text"), F.col("n.text").alias("new_text"),
        F.col("o.number").alias("old_number"), F.col("n.number").alias("new_number"),
    )
