"""Table-level jobs: each takes a session and a folder of Parquet tables.

The folder holds the landing bucket's upload events (``bucket_objects``), the ledger
as it stands (``file_registry``), the staging store (``staged_sheets``) and exported
user lists (``user_exports``). Every job reads whole tables and returns a DataFrame;
jobs that write state (ingest, process, loads) write under a fresh folder below the
session's checkpoint directory and return what they committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formgrid.functions import lenient_float as to_float
from formgrid.operators import market, reports, reshape
from formgrid.operators.forms import detect_form_family as detect
from formgrid.operators.tabular import filter_contains as keep
from formgrid.operators.tabular import rename_select as project
from formgrid.operators.tabular import sort_rows as order
from formgrid.plans import csv_load
from formgrid.plans import ingest as I
from formgrid.plans import process as P
from formgrid.plans import verification
from formgrid.plans.corrections import corrected_uploads
from formgrid.plans.corrections import correction_diff as diff
from formgrid.plans.corrections import current_figures as current
from formgrid.plans.pipeline import committed_fact_counts, ledger_state, run_ingest, run_process
from formgrid.session import checkpoint_root, new_run_dir, read_table
from formgrid.sinks.archive import archive_uploads
from formgrid.sinks.store import Store
from formgrid.sinks.tables import metrics_frame
from formgrid.sources import csvfile, workbook
from formgrid.sources.bucket import upload_index
from formgrid.sources.staged import staged_cells
from formgrid.streaming.jobs import (
    start_ingest_stream,
    start_process_stream,
    stream_outcomes,
    stream_status,
)

DEFAULT_PATTERN = "ra"


def _index(spark: SparkSession, root: str) -> DataFrame:
    return upload_index(read_table(spark, root, "bucket_objects"))


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "file_registry")


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staged_sheets")


def _users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_exports")


# -- uploads -------------------------------------------------------------------

def scan_files(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct upload with its name, extension, size and content hash."""
    return reports.scan_files(_index(spark, root))


def file_name_parts(spark: SparkSession, root: str) -> DataFrame:
    """Every object key split into file name and lower-case extension."""
    return reports.file_name_parts(_index(spark, root))


def energy_type(spark: SparkSession, root: str) -> DataFrame:
    """Energy type (Gas, Strom or Unknown) of every object key, from its file name."""
    return reports.energy_types(_index(spark, root))


def route_by_format(spark: SparkSession, root: str) -> DataFrame:
    """Reader of every upload by extension: workbook, csv or skip."""
    return reports.route_by_format(_index(spark, root))


def content_hash(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct content with its size, upload count and key count."""
    return reports.content_hashes(_index(spark, root))


def duplicate_upload_groups(spark: SparkSession, root: str) -> DataFrame:
    """Contents uploaded more than once, with the upload a deduplicating ingest keeps."""
    return reports.duplicate_upload_groups(_index(spark, root))


def diff_new_files(spark: SparkSession, root: str) -> DataFrame:
    """First upload of each key and the later uploads a path-only check would miss."""
    return reports.diff_new_files(_index(spark, root))


def latest_object_versions(spark: SparkSession, root: str) -> DataFrame:
    """The latest upload of every object key."""
    return reports.latest_object_versions(_index(spark, root))


def uploads_per_account(spark: SparkSession, root: str) -> DataFrame:
    """Uploads, bytes and distinct contents per account and UTC month."""
    return reports.uploads_per_account(_index(spark, root))


def approx_distinct_contents(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct contents per account (HyperLogLog++, 1% standard error)."""
    return reports.approx_distinct_contents(_index(spark, root))


def iso_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Upload times as ISO 8601 text in UTC, fraction only when not zero."""
    return reports.iso_timestamps(_index(spark, root))


def month_name(spark: SparkSession, root: str) -> DataFrame:
    """Austrian German name of every upload's month."""
    return reports.month_names(_index(spark, root))


def month_cell(spark: SparkSession, root: str) -> DataFrame:
    """First-row balance-form cell of every upload's month."""
    return reports.month_cells(_index(spark, root))


def skip_processed_files(spark: SparkSession, root: str) -> DataFrame:
    """Uploads whose content the ledger already records as processed, which are copied to
    the archive instead of being ingested."""
    known = reports.skip_processed_files(_index(spark, root), _ledger(spark, root))
    processed = known.where("processed").select(F.col("object_key").alias("source"), "uploaded_at")
    archive_uploads(read_table(spark, root, "bucket_objects"), processed,
                    f"{new_run_dir(spark, 'processed')}/archive")
    return known


def flag_known_hashes(spark: SparkSession, root: str) -> DataFrame:
    """Uploads whose content hash the ledger knows with any status."""
    return reports.flag_known_hashes(_index(spark, root), _ledger(spark, root))


# -- decoded uploads -----------------------------------------------------------

def _decoded(spark: SparkSession, root: str):
    uploads = I.prepared_uploads(read_table(spark, root, "bucket_objects"))
    return uploads, I.decoded_workbooks(uploads), I.decoded_csvs(uploads)


def read_workbook_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every kept cell of every readable workbook upload."""
    _, books, _ = _decoded(spark, root)
    return workbook.workbook_cells(books)


def build_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty sheet names, in workbook order, of every readable workbook upload."""
    _, books, _ = _decoded(spark, root)
    return I.manifest(books)


def drop_null_cells(spark: SparkSession, root: str) -> DataFrame:
    """Per workbook sheet, the cells kept and those dropped as missing."""
    _, books, _ = _decoded(spark, root)
    sheets = books.where(F.col("problem").isNull()).select(
        "object_key", "uploaded_at", F.explode("sheets").alias("s")
    )
    below = F.filter("s.cells", lambda c: c["row"] > 1)
    counted = sheets.select(
        "object_key", "uploaded_at", F.col("s.sheet_name").alias("sheet_name"),
        F.size(F.filter(below, workbook.kept_cell)).cast("long").alias("kept"),
        F.size(F.filter(below, lambda c: ~workbook.kept_cell(c))).cast("long").alias("dropped"),
    )
    return counted.where((F.col("kept") + F.col("dropped")) > 0)


def workbook_error_cells(spark: SparkSession, root: str) -> DataFrame:
    """Error cells per workbook sheet (the reader drops them as missing)."""
    _, books, _ = _decoded(spark, root)
    sheets = books.where(F.col("problem").isNull()).select(
        "object_key", "uploaded_at", F.explode("sheets").alias("s")
    )
    counted = sheets.select(
        "object_key", "uploaded_at", F.col("s.sheet_name").alias("sheet_name"),
        F.size(F.filter("s.cells", lambda c: c["value_type"] == "error")).cast("long").alias("errors"),
    )
    return counted.where(F.col("errors") > 0)


def read_csv_records(spark: SparkSession, root: str) -> DataFrame:
    """Every CSV upload's records, one row per record and header field."""
    _, _, tables = _decoded(spark, root)
    return csvfile.csv_records(tables)


def csv_header_families(spark: SparkSession, root: str) -> DataFrame:
    """CSV uploads grouped by header line."""
    _, _, tables = _decoded(spark, root)
    readable = tables.where(F.col("problem").isNull() & (F.size("header") > 0))
    return readable.groupBy(F.array_join("header", ",").alias("header")).agg(
        F.count(F.lit(1)).alias("uploads"),
        F.count(F.when(F.size("records") > 0, 1)).alias("with_records"),
    )


def list_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Uploads that cannot be ingested, with the reason."""
    return I.rejects(I.upload_status(*_decoded(spark, root)))


def removable_uploads(spark: SparkSession, root: str,
                      until: str = "2025-01-01 00:00:00+00:00") -> DataFrame:
    """Which objects may leave the bucket, as the archive run at ``until`` took their content."""
    return reports.removable_uploads(_index(spark, root), I.upload_status(*_decoded(spark, root)), until)


def _ingested(spark: SparkSession, root: str, archive: bool = False) -> Store:
    """A new store into which every upload was ingested."""
    store = Store(spark, new_run_dir(spark, "ingest"))
    run_ingest(spark, read_table(spark, root, "bucket_objects"), store, "ingest-1",
               _ledger(spark, root), _documents(spark, root),
               archive_root=f"{store.root}/archive" if archive else None)
    return store


def archive_files(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every upload, then copy ingested and duplicate ones to <hash>/<file name>."""
    log = _ingested(spark, root, archive=True).read("archive_log")
    return log.select("source", "uploaded_at", "archive_path")


def register_files(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows appended for ingested uploads, with consecutive ids after the ledger's."""
    return _ingested(spark, root).read("ledger").select(
        "file_id", "object_key", "uploaded_at", "file_name", "hash", "energy", "file_events")


def sheet_read_report(spark: SparkSession, root: str) -> DataFrame:
    """Whether each sheet of every workbook could be read, as ingesting them all found out."""
    return _ingested(spark, root).read("sheet_report").select(
        "object_key", "uploaded_at", "sheet_index", "sheet_name", "status", "cells")


def verify_staging(spark: SparkSession, root: str) -> DataFrame:
    """Staged sheets compared with the workbooks they came from: cells that are equal,
    different, missing and extra."""
    checkpoint_root(spark)
    ledger = _ledger(spark, root)
    books = verification.registered_workbooks(read_table(spark, root, "bucket_objects"), ledger)
    return verification.verify_staging(books, _documents(spark, root), ledger)


def _staged(spark: SparkSession, root: str) -> DataFrame:
    """Documents staged by ingesting every upload, with the upload they come from."""
    store = _ingested(spark, root)
    files = store.read("ledger").select("file_id", "object_key", "uploaded_at")
    return store.read("staged").join(files, "file_id")


def stage_sheets(spark: SparkSession, root: str) -> DataFrame:
    """One staged JSON document per non-empty sheet of every ingested workbook."""
    cells = F.size(F.json_object_keys("json_data")).cast("long")
    return _staged(spark, root).where("sheet_name IS NOT NULL").select(
        "object_key", "uploaded_at", "sheet_name", cells.alias("cell_count"), "json_data")


def stage_csv(spark: SparkSession, root: str) -> DataFrame:
    """One staged JSON array document per ingested CSV upload."""
    records = F.json_array_length("json_data").cast("long")
    return _staged(spark, root).where("sheet_name IS NULL").select(
        "object_key", "uploaded_at", records.alias("record_count"), "json_data")


# -- ledger and staging --------------------------------------------------------

def orphan_staged_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Staged documents whose file has no ledger row."""
    return reports.orphan_staged_sheets(_documents(spark, root), _ledger(spark, root))


def stale_processing_files(spark: SparkSession, root: str) -> DataFrame:
    """CSV files left in Processing."""
    return reports.stale_processing_files(_ledger(spark, root))


def status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Ledger files and distinct contents by status and energy type."""
    return reports.status_summary(_ledger(spark, root))


def sheet_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Staged documents and files per sheet name."""
    return reports.sheet_inventory(_documents(spark, root))


def staged_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per staged file: documents, sheets, known sheets, ledger presence, first staging."""
    return reports.staged_file_summary(_documents(spark, root), _ledger(spark, root))


def route_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Fact table fed by every staged document, if any."""
    return reports.route_sheets(_documents(spark, root))


def attach_energy_type(spark: SparkSession, root: str) -> DataFrame:
    """Ledger energy type and layout family of every staged file."""
    return reports.attach_energy_type(_documents(spark, root), _ledger(spark, root))


def pending_files(spark: SparkSession, root: str) -> DataFrame:
    """Files awaiting processing that have staged sheets, with their sheet names."""
    return reports.pending_files(_ledger(spark, root), _documents(spark, root))


def read_staged_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Every stored cell of every staged sheet document."""
    return staged_cells(_documents(spark, root)).drop("raw")


def cell_address(spark: SparkSession, root: str) -> DataFrame:
    """Every stored cell address parsed and written in A1 form."""
    return reports.cell_addresses(staged_cells(_documents(spark, root)))


def lenient_float(spark: SparkSession, root: str) -> DataFrame:
    """Every stored cell value converted to a number where possible."""
    cells = staged_cells(_documents(spark, root))
    return cells.select("staging_id", "cell", to_float(F.col("value_type"), F.col("text"), F.col("number")).alias("number"))


# -- facts ---------------------------------------------------------------------

def unpivot_balance(spark: SparkSession, root: str) -> DataFrame:
    """Monthly balance facts of every staged balance sheet with a ledger row."""
    return reshape.unpivot_balance(_documents(spark, root), _ledger(spark, root))


def unpivot_switching(spark: SparkSession, root: str) -> DataFrame:
    """Supplier-switching facts of every staged switching sheet with a ledger row."""
    return reshape.unpivot_switching(_documents(spark, root), _ledger(spark, root))


def extract_tariff_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Fourteen tariff rows of every staged volume and reactive-power sheet."""
    return reshape.extract_tariff_blocks(_documents(spark, root), _ledger(spark, root))


def _balance(spark: SparkSession, root: str) -> DataFrame:
    docs = reshape.documents_with_family(_documents(spark, root), _ledger(spark, root), reshape.BALANCE_SHEET)
    return reshape.balance_facts(docs)


def _switching(spark: SparkSession, root: str) -> DataFrame:
    docs = reshape.documents_with_family(_documents(spark, root), _ledger(spark, root), reshape.SWITCHING_SHEET)
    return reshape.switching_facts(docs)


def form_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Reported months and their sum per balance sheet and key."""
    return reports.form_coverage(_balance(spark, root))


def last_reported_month(spark: SparkSession, root: str) -> DataFrame:
    """Last month with any value, per balance sheet."""
    return reports.last_reported_month(_balance(spark, root))


def balance_total_check(spark: SparkSession, root: str) -> DataFrame:
    """Monthly values against the annual total, per balance sheet and key."""
    docs = reshape.documents_with_family(_documents(spark, root), _ledger(spark, root), reshape.BALANCE_SHEET)
    return reports.balance_total_check(reshape.balance_facts(docs), reshape.balance_totals(docs))


def reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of months for which a network operator's report is missing."""
    return market.reporting_gaps(market.cover_reports(_documents(spark, root), _ledger(spark, root)))


def market_totals(spark: SparkSession, root: str) -> DataFrame:
    """Figures of all network operators per year, key and month, each operator's latest once."""
    covers = market.cover_reports(_documents(spark, root), _ledger(spark, root))
    return market.market_totals(covers, _balance(spark, root), _switching(spark, root))


def switching_totals(spark: SparkSession, root: str) -> DataFrame:
    """Switching figures totalled over all files per family, key and month."""
    return reports.switching_totals(_switching(spark, root))


def value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of switching figures per family and key."""
    return reports.value_quantiles(_switching(spark, root))


def tariff_level_totals(spark: SparkSession, root: str) -> DataFrame:
    """End-consumer volumes per tariff block and level over all files."""
    docs = reshape.documents_with_family(_documents(spark, root), _ledger(spark, root), reshape.TARIFF_SHEET)
    return reports.tariff_level_totals(reshape.tariff_rows(docs))


def non_numeric_form_cells(spark: SparkSession, root: str) -> DataFrame:
    """Layout cells present in a document whose value is not a number."""
    documents, ledger = _documents(spark, root), _ledger(spark, root)
    out = []
    for sheet in (reshape.BALANCE_SHEET, reshape.SWITCHING_SHEET):
        docs = reshape.documents_with_family(documents, ledger, sheet)
        cells = reshape.layout_cells(docs, sheet)
        out.append(cells.where(F.col("value").isNull()).select(
            "file_id", F.lit(sheet).alias("sheet_name"), F.col("e.cell").alias("cell"),
            F.col("e.decoded").alias("raw_value"),
        ))
    return out[0].unionByName(out[1])


# -- processing ----------------------------------------------------------------

def process_status(spark: SparkSession, root: str, failing=()) -> DataFrame:
    """Status and fact counts of every pending file (the plan, without writing)."""
    return P.plan(_documents(spark, root), _ledger(spark, root), failing)["status"]


def _store(spark: SparkSession, name: str):
    return Store(spark, new_run_dir(spark, name))


def ingest_files(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every upload into a new store: ledger, staging, rejects and archive.

    Returns one row per distinct upload with its outcome.
    """
    return _ingested(spark, root, archive=True).read("outcomes").select(*I.OUTCOME_COLUMNS)


def process_files(spark: SparkSession, root: str) -> DataFrame:
    """Process every pending file into the three fact tables of a new store."""
    store = _store(spark, "process")
    out = run_process(spark, store, "process-1", _ledger(spark, root), _documents(spark, root))
    return out.select(*P.STATUS_COLUMNS)


def update_file_status(spark: SparkSession, root: str) -> DataFrame:
    """The ledger as it stands after processing every pending file."""
    store = _store(spark, "status")
    ledger = _ledger(spark, root)
    run_process(spark, store, "process-1", ledger, _documents(spark, root))
    return ledger_state(store, ledger).select("file_id", "file_name", "hash", "energy", "file_events")


def commit_per_file(spark: SparkSession, root: str, failing=()) -> DataFrame:
    """Process pending files with ``failing`` ids made to fail; per file, its status and
    the rows it has in the three committed targets afterwards."""
    store = _store(spark, "commit")
    status = run_process(spark, store, "process-1", _ledger(spark, root), _documents(spark, root),
                         failing=failing)
    counts = committed_fact_counts(store)
    return status.join(counts, "file_id", "left").select(
        "file_id", "status", F.coalesce("facts", F.lit(0)).cast("long").alias("facts")
    )


# -- user lists ----------------------------------------------------------------

def filter_contains(spark: SparkSession, root: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """User-export rows whose first name contains a match of ``pattern``."""
    return keep(_users(spark, root), "first_name", pattern)


def sort_rows(spark: SparkSession, root: str) -> DataFrame:
    """All user-export rows by first name, code-point order, nulls last."""
    return order(_users(spark, root), "first_name", ["export_file", "line_no"])


def rename_select(spark: SparkSession, root: str) -> DataFrame:
    """User exports as one column field_name holding the first name."""
    return project(_users(spark, root), "first_name", "field_name")


def _load(spark: SparkSession, root: str, sort: bool, pattern: str):
    target = f"{new_run_dir(spark, 'load')}/{csv_load.DEFAULT_TARGET}"
    result = csv_load.csv_filter_load(_users(spark, root), target, pattern, sort)
    return result, csv_load.read_loaded(spark, target, sort)


def csv_filter_load(spark: SparkSession, root: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Append matching first names, unsorted, to a one-column table; returns its rows."""
    return _load(spark, root, False, pattern)[1]


def csv_filter_load_sorted(spark: SparkSession, root: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Append matching first names, sorted, to a one-column table; returns its rows."""
    return _load(spark, root, True, pattern)[1]


def load_metrics(spark: SparkSession, root: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Rows written by the user-list load and the target table."""
    result, rows = _load(spark, root, False, pattern)
    return metrics_frame(rows, result)


# -- streams -------------------------------------------------------------------

def _stream_folders(spark: SparkSession, name: str):
    run = new_run_dir(spark, name)
    return Store(spark, f"{run}/store"), f"{run}/progress"


def ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the bucket read as a stream (all available data, then stop); returns the
    committed outcome of every upload."""
    store, progress = _stream_folders(spark, "ingest-stream")
    query = start_ingest_stream(spark, f"{root}/bucket_objects.parquet", store, _ledger(spark, root),
                                _documents(spark, root), progress,
                                archive_root=f"{store.root}/archive")
    query.awaitTermination()
    return stream_outcomes(store)


def process_pending(spark: SparkSession, root: str) -> DataFrame:
    """Process pending ledger files read as a stream; returns each processed file's status."""
    store, progress = _stream_folders(spark, "process-stream")
    query = start_process_stream(spark, f"{root}/file_registry.parquet", store,
                                 lambda: _ledger(spark, root), lambda: _documents(spark, root),
                                 progress)
    query.awaitTermination()
    return stream_status(store)


def ingest_and_process(spark: SparkSession, root: str) -> DataFrame:
    """New uploads end to end in one streaming job: ledger, staging, facts and archive.

    Returns, per upload, its ingest outcome and (for ingested workbooks) the processing
    status and fact counts of the file it became.
    """
    store, progress = _stream_folders(spark, "end-to-end")
    query = start_ingest_stream(spark, f"{root}/bucket_objects.parquet", store, _ledger(spark, root),
                                _documents(spark, root), progress,
                                archive_root=f"{store.root}/archive", then_process=True)
    query.awaitTermination()
    outcomes = store.read("outcomes").select("object_key", "uploaded_at", "outcome", "file_id")
    status = store.read("process_status").select("file_id", "status", "bil_rows", "wechsel_rows", "tariff_rows")
    return outcomes.join(status, "file_id", "left")


# -- form analysis -------------------------------------------------------------

def detect_form_family(spark: SparkSession, root: str) -> DataFrame:
    """Per staged workbook, the layout family its content shows versus its name's."""
    return detect(_documents(spark, root), _ledger(spark, root))


def current_figures(spark: SparkSession, root: str) -> DataFrame:
    """Monthly figures of the latest version of every workbook, equal contents only once."""
    checkpoint_root(spark)
    _, books, _ = _decoded(spark, root)
    return current(books)


def correction_diff(spark: SparkSession, root: str) -> DataFrame:
    """Cells that changed between consecutive uploads of the same workbook key."""
    checkpoint_root(spark)
    uploads = I.prepared_uploads(read_table(spark, root, "bucket_objects"))
    index = uploads.select("object_key", "route", "hash").checkpoint(eager=True)
    books = I.decoded_workbooks(corrected_uploads(uploads, index))
    return diff(books.checkpoint(eager=True))
