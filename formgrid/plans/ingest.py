"""Ingest: uploads to ledger registrations, staged documents, rejects and archive plan.

The plan is computed with DataFrames only:

1. Distinct uploads get names, energy type, route, size and content hash where they
   are read (``sources.bucket``).
2. Workbooks and CSV files are decoded (``sources.workbook``, ``sources.csvfile``), one
   upload per content, and not at all where an earlier batch judged the content and need
   not stage it again. Every upload takes over the status of its content (readable, has data).
3. Outcomes: ``rejected`` (unsupported extension, empty, unreadable, no data), else
   ``duplicate`` when the ledger already holds the content as ``Success`` or an earlier
   readable upload (by upload time, then key) has the same content, else ``ingested``.
   Only narrow rows are shuffled by hash; the per-hash minimum is a partial aggregate,
   so a hash held by a third of all uploads costs one row per task before the shuffle.
4. Ingested uploads get consecutive ledger ids after the largest existing one, in
   upload order (``operators.ids``), and their sheets and records become documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgrid.operators.ids import assign_ids, next_id
from formgrid.operators.joins import filter_by_keys, spread
from formgrid.sources.bucket import UPLOAD_KEY, distinct_uploads, with_names
from formgrid.sources.csvfile import csv_json, decode_csv
from formgrid.sources.workbook import (
    decode_workbooks,
    kept_cell,
    sheet_json,
    with_kept_cells,
)
from formgrid.functions import content_hash

CARRY = ["object_key", "uploaded_at", "file_name", "extension", "energy", "route",
         "size_bytes", "hash"]
OUTCOME_COLUMNS = ["object_key", "uploaded_at", "file_name", "extension", "hash", "energy",
                   "outcome"]


def prepared_uploads(raw: DataFrame, distinct: bool = False) -> DataFrame:
    """Distinct uploads with names, energy, route, size, hash and content.

    ``distinct`` says the events are already free of copies, so they are taken as
    they are.
    """
    uploads = with_names(raw if distinct else distinct_uploads(raw))
    return uploads.withColumn("size_bytes", F.length("content").cast("long")).withColumn(
        "hash", content_hash(F.col("content"))
    )


def decoded_workbooks(uploads: DataFrame) -> DataFrame:
    """Decoded non-empty workbook uploads, carrying the narrow upload columns."""
    books = uploads.where((F.col("route") == "workbook") & (F.col("size_bytes") > 0))
    return decode_workbooks(spread(books, UPLOAD_KEY), CARRY)


def decoded_csvs(uploads: DataFrame) -> DataFrame:
    """Decoded non-empty CSV uploads, carrying the narrow upload columns."""
    tables = uploads.where((F.col("route") == "csv") & (F.col("size_bytes") > 0))
    return decode_csv(spread(tables, UPLOAD_KEY), CARRY)


def has_kept_cell(sheets: Column) -> Column:
    return F.exists(sheets, lambda s: F.exists(s["cells"], kept_cell))


def content_reasons(workbooks: DataFrame, csvs: DataFrame) -> DataFrame:
    """Decoded uploads, narrow, with ``reason``: null when ingestible, else why not."""
    books = workbooks.select(
        *CARRY,
        F.when(F.col("problem").isNotNull(), F.lit("unreadable"))
        .when(~has_kept_cell(F.col("sheets")), F.lit("no data"))
        .alias("reason"),
    )
    tables = csvs.select(
        *CARRY,
        F.when(F.col("problem").isNotNull(), F.lit("unreadable"))
        .when(F.size("records") == 0, F.lit("no data"))
        .alias("reason"),
    )
    return books.unionByName(tables)


def needs_no_decoding() -> Column:
    return (F.col("route") == "skip") | (F.col("size_bytes") == 0)


def undecoded_reason() -> Column:
    return F.when(F.col("route") == "skip", F.lit("unsupported")).when(F.col("size_bytes") == 0, F.lit("empty"))


def upload_status(uploads: DataFrame, workbooks: DataFrame, csvs: DataFrame) -> DataFrame:
    """Narrow upload rows with ``reason``: null when ingestible, else why it is rejected."""
    unread = uploads.where(needs_no_decoding()).select(*CARRY, undecoded_reason().alias("reason"))
    return unread.unionByName(content_reasons(workbooks, csvs))


def uploads_to_decode(index: DataFrame, known: DataFrame, claimed: DataFrame) -> DataFrame:
    """The uploads whose content has to be decoded, by key: the first of every content.

    ``index`` has the narrow upload columns and ``known`` the contents judged before (hash,
    route and reason). A known content is decoded again only if it can be ingested and no
    registered file holds it, so that it has to be staged.
    """
    first = index.where(~needs_no_decoding()).groupBy("hash", "route").agg(
        F.min(F.struct("uploaded_at", "object_key")).alias("first"))
    held = known.join(claimed_hashes(claimed).withColumn("held", F.lit(True)), "hash", "left")
    done = held.where(F.col("reason").isNotNull() | F.col("held")).select("hash", "route")
    return first.join(done, ["hash", "route"], "left_anti").select("first.object_key", "first.uploaded_at")


def judged_uploads(index: DataFrame, contents: DataFrame) -> DataFrame:
    """Every upload of ``index`` with its ``reason``, given that of every content."""
    reasons = contents.groupBy("hash", "route").agg(F.max("reason").alias("found"))
    judged = index.join(reasons, ["hash", "route"], "left")
    return judged.select(*CARRY, F.coalesce(undecoded_reason(), "found").alias("reason"))


def claimed_hashes(ledger: DataFrame) -> DataFrame:
    """Content hashes the ledger holds as successfully processed."""
    return ledger.where(F.col("file_events") == "Success").select("hash").distinct()


def outcomes(status: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``outcome``: rejected, duplicate or ingested (see module docstring)."""
    readable = status.where(F.col("reason").isNull())
    first = readable.groupBy("hash").agg(
        F.min(F.struct("uploaded_at", "object_key")).alias("_first")
    )
    claimed = claimed_hashes(ledger).withColumn("_claimed", F.lit(True))
    decided = status.join(first, "hash", "left").join(claimed, "hash", "left")
    is_first = (F.col("_first.uploaded_at") == F.col("uploaded_at")) & (
        F.col("_first.object_key") == F.col("object_key")
    )
    outcome = (
        F.when(F.col("reason").isNotNull(), F.lit("rejected"))
        .when(F.col("_claimed"), F.lit("duplicate"))
        .when(is_first, F.lit("ingested"))
        .otherwise(F.lit("duplicate"))
    )
    return decided.withColumn("outcome", outcome).drop("_first", "_claimed")


def ingest_outcomes(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per distinct upload with names, hash, energy, reason and outcome."""
    uploads = prepared_uploads(raw)
    status = upload_status(uploads, decoded_workbooks(uploads), decoded_csvs(uploads))
    return outcomes(status, ledger)


def registrations(decided: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger rows for ingested uploads: new consecutive ids in upload order."""
    ingested = decided.where(F.col("outcome") == "ingested").select(
        "object_key", "uploaded_at", "file_name", "hash", "energy", "extension"
    )
    start = next_id(ledger, "file_id")
    numbered = assign_ids(ingested, ["uploaded_at", "object_key"], start, "file_id")
    return numbered.withColumn("file_events", F.lit("Processing"))


def rejects(decided: DataFrame) -> DataFrame:
    """Uploads that cannot be ingested, with the reason; they stay in the bucket."""
    return decided.where(F.col("reason").isNotNull()).select(
        F.col("object_key").alias("path"), "uploaded_at", "reason"
    )


def rejected_sheets(report: DataFrame) -> DataFrame:
    """Damaged sheets of a sheet report in the form of rejects, with their sheet's name."""
    return report.where(F.col("status") == "damaged").select(
        F.col("object_key").alias("path"), "uploaded_at", F.lit("damaged sheet").alias("reason"), "sheet_name")


def report_by_upload(contents: DataFrame, index: DataFrame) -> DataFrame:
    """The sheets of every workbook upload, given those of every content (by hash)."""
    uploads = index.where(F.col("route") == "workbook").select("hash", "object_key", "uploaded_at")
    return uploads.join(contents.dropDuplicates(["hash", "sheet_index"]), "hash").drop("hash")


def sheet_report(workbooks: DataFrame, keys: tuple[str, ...] = ("object_key", "uploaded_at")) -> DataFrame:
    """Every sheet of every workbook that opens: 'read' with its number of kept cells,
    'empty', or 'damaged' with the reason why it was left out."""
    read = F.transform("sheets", lambda s: F.struct(
        s["sheet_index"].alias("sheet_index"), s["sheet_name"].alias("sheet_name"),
        F.lit(None).cast("string").alias("reason"),
        F.size(F.filter(s["cells"], kept_cell)).cast("long").alias("cells")))
    damaged = F.transform("skipped", lambda s: F.struct(
        s["sheet_index"].alias("sheet_index"), s["sheet_name"].alias("sheet_name"),
        s["reason"].alias("reason"), F.lit(0).cast("long").alias("cells")))
    status = (F.when(F.col("reason").isNotNull(), "damaged").when(F.col("cells") > 0, "read")
              .otherwise("empty"))
    return workbooks.where(F.col("problem").isNull()).select(
        *keys, F.inline(F.concat(read, damaged))
    ).select(*keys, "sheet_index", "sheet_name", status.alias("status"), "cells", "reason")


def archive_plan(decided: DataFrame) -> DataFrame:
    """Moves of ingested and duplicate uploads to ``<hash>/<file name>``."""
    return decided.where(F.col("outcome").isin("ingested", "duplicate")).select(
        F.col("object_key").alias("source"),
        "uploaded_at",
        F.concat_ws("/", "hash", "file_name").alias("archive_path"),
        "hash",
    )


def sheet_documents(workbooks: DataFrame) -> DataFrame:
    """One document per sheet with kept cells: sheet_index, sheet_name, cell_count, json_data."""
    kept = with_kept_cells(workbooks.where(F.col("problem").isNull()))
    sheets = kept.select(*[c for c in kept.columns if c not in ("sheets", "skipped", "problem")],
                         F.explode("sheets").alias("s"))
    return sheets.select(
        *[c for c in sheets.columns if c != "s"],
        F.col("s.sheet_index").alias("sheet_index"),
        F.col("s.sheet_name").alias("sheet_name"),
        F.size("s.cells").cast("long").alias("cell_count"),
        sheet_json(F.col("s.cells")).alias("json_data"),
    )


def csv_documents(csvs: DataFrame) -> DataFrame:
    """One document per CSV with records: record_count and its records as a JSON array."""
    readable = csvs.where(F.col("problem").isNull() & (F.size("records") > 0))
    return readable.select(
        *[c for c in csvs.columns if c not in ("problem", "header", "records")],
        F.size("records").cast("long").alias("record_count"),
        csv_json().alias("json_data"),
    )


def ingested_only(decoded: DataFrame, decided: DataFrame) -> DataFrame:
    """Decoded files whose outcome is ingested (the key set is broadcast when small)."""
    keys = decided.where(F.col("outcome") == "ingested").select(*UPLOAD_KEY)
    return filter_by_keys(decoded, keys, UPLOAD_KEY)


def manifest(workbooks: DataFrame) -> DataFrame:
    """Per readable workbook with kept cells: its non-empty sheet names in workbook order."""
    kept = with_kept_cells(workbooks.where(F.col("problem").isNull()))
    return kept.where(F.size("sheets") > 0).select(
        "object_key", "uploaded_at", "file_name",
        F.transform("sheets", lambda s: s["sheet_name"]).alias("sheet_names"),
    )
